"""Validation rules for staging rows. Each rule is a non-null boolean expression that is true on violation."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, when

from cardlens.functions.text import is_longer_than
from cardlens.functions.times import parse_date, purchase_time
from cardlens.schema import CUSTOMER_KEY, MERCHANT_KEY, STAGING_SCHEMA, TEXT_LIMITS

Rules = Mapping[str, Column]

_COLUMN_LENGTH_LIMITS = {**TEXT_LIMITS, "merchant": TEXT_LIMITS["merchant_name"]}


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(col(name).isNull() for name in columns)


def all_present(*columns: str) -> Column:
    """Check whether all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return ~any_null(columns)


def exceeds_length_limit(columns: Iterable[str]) -> Column:
    """Check whether any of the given staging or star columns exceeds its length limit in the typed star schema."""
    return any_of(
        is_longer_than(name, _COLUMN_LENGTH_LIMITS[name])
        for name in columns
        if name in _COLUMN_LENGTH_LIMITS
    )


def fact_rules() -> Rules:
    """Return the dimension join key rules. A row that violates one has no dimension match and produces no fact."""
    return {
        "no_customer_key": any_null(CUSTOMER_KEY),
        "no_merchant_key": any_null(MERCHANT_KEY),
        "bad_time": purchase_time().isNull(),
    }


def typed_star_rules() -> Rules:
    """Return ``fact_rules`` plus the date and length constraints of the typed star schema."""
    return {
        **fact_rules(),
        "bad_dob": col("dob").isNotNull() & parse_date("dob").isNull(),
        "too_long": exceeds_length_limit(STAGING_SCHEMA.names),
    }


def trans_num_rules() -> Rules:
    """Return the rule requiring a transaction number, which is needed to deduplicate redelivered rows."""
    return {"no_number": col("trans_num").isNull()}


def passes_rules(rules: Rules) -> Column:
    """Check whether a row violates none of the rules."""
    return ~any_of(rules.values())


def reasons(rules: Rules) -> Column:
    """Return the names of all violated rules as the array column ``reasons``."""
    return array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    ).alias("reasons")
