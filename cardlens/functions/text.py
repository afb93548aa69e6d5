"""Text comparison that ignores case, accents and trailing spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    length,
    lit,
    rtrim,
    struct,
    when,
)

COLLATION = "UNICODE_CI_AI_RTRIM"


def folded(text: Column | str) -> Column:
    """Apply to ``text`` the collation under which 'José', 'jose' and 'JOSE ' are equal.

    Collated comparison is far slower than binary comparison and prevents hash aggregation, so deduplicate
    the raw values before grouping or joining on it (see ``operators.spelling``).
    """
    return collate(text, COLLATION)


def is_any_of(text: Column | str, *values: str) -> Column:
    """Check whether ``text`` equals any of ``values`` under the collation. Null input returns null."""
    return folded(text).isin(*values)


def alphabetical_min(col_name: str) -> Column:
    """Aggregate to the minimum non-null value in collation order, breaking ties by binary order."""
    sort_key = struct(folded(col_name).alias("rank"), col(col_name).alias("spelling"))
    return F.min(when(col(col_name).isNotNull(), sort_key))["spelling"]


def is_longer_than(text: Column | str, max_length: int) -> Column:
    """Check whether ``text`` exceeds ``max_length`` code points, ignoring trailing spaces. Null input returns false."""
    return coalesce(length(rtrim(text)) > max_length, lit(False))
