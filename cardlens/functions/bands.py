"""Amount bands, age bands and day types."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, elt, lit, when

from cardlens.functions.times import age_in_years

# Display labels for published reports and dashboards. The numeric prefixes make them sort in band order.
AMOUNT_BAND_LABELS = (
    "1) Unter 10 USD",
    "2) 10 - 50 USD",
    "3) 50 - 100 USD",
    "4) 100 - 500 USD",
    "5) Über 500 USD",
)
AGE_BAND_LABELS = (
    "1) Unter 25",
    "2) 25-34",
    "3) 35-44",
    "4) 45-54",
    "5) 55-64",
    "6) 65+",
)
WEEKEND_LABEL = "Wochenende"
WORKDAY_LABEL = "Werktag"

# Inclusive lower bounds of age bands 2 to 6.
AGE_BAND_STARTS = (25, 35, 45, 55, 65)


def amount_band(amount: Column) -> Column:
    """Return the amount band: 1 (< 10), 2 (<= 50), 3 (<= 100), 4 (<= 500) or 5 (larger or null)."""
    return _first_match_index([amount < 10, amount <= 50, amount <= 100, amount <= 500])


def age_band(birth_date: Column | str, as_of: Column | date | None = None) -> Column:
    """Return the age band: 1 (under 25), 2 to 5 (ten years each) or 6 (65 and over, or null birth date)."""
    age = age_in_years(birth_date, as_of)
    return _first_match_index([age < lower_bound for lower_bound in AGE_BAND_STARTS])


def band_label(band: Column | str, labels: Sequence[str]) -> Column:
    """Return the label for a 1-based band number."""
    return elt(band, *map(lit, labels))


def day_type(is_weekend: Column) -> Column:
    """Return the weekend label if the flag is 1, otherwise the workday label."""
    return when(is_weekend == 1, WEEKEND_LABEL).otherwise(WORKDAY_LABEL)


def _first_match_index(conditions: Sequence[Column]) -> Column:
    """Return the 1-based index of the first true condition, or ``len(conditions) + 1`` if none is true."""
    matches = [
        when(condition, index) for index, condition in enumerate(conditions, start=1)
    ]
    return coalesce(*matches, lit(len(conditions) + 1))
