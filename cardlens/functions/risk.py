"""Fraud label predicates, fraud aggregates and transaction risk flags."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from cardlens.functions.exact import money_sum
from cardlens.functions.text import is_any_of
from cardlens.functions.times import age_in_years

NIGHT_HOURS = (22, 23)
LARGE_AMOUNT = 500
ONLINE_CATEGORY = "online_shopping"
SENIOR_AGE = 65


def is_fraud() -> Column:
    """Check whether the fraud label is 1."""
    return col("is_fraud") == 1


def is_legitimate() -> Column:
    """Check whether the fraud label is 0."""
    return col("is_fraud") == 0


def is_labelled() -> Column:
    """Check whether the fraud label is 0 or 1. Other rows cannot be used for training or evaluation."""
    return col("is_fraud").isin(0, 1)


def fraud_count() -> Column:
    """Count the rows labelled as fraud, aliased as ``frauds``."""
    return count_if(is_fraud()).alias("frauds")


def fraud_loss(amount_col: str = "amount") -> Column:
    """Sum the amounts of rows labelled as fraud (0 if there are none), aliased as ``fraud_loss``."""
    return money_sum(when(is_fraud(), col(amount_col))).alias("fraud_loss")


def night() -> Column:
    """Flag transactions made during ``NIGHT_HOURS``."""
    return _risk_flag("night", col("hour").isin(*NIGHT_HOURS))


def weekend() -> Column:
    """Flag transactions made on a Saturday or Sunday."""
    return _risk_flag("weekend", col("is_weekend") == 1)


def large() -> Column:
    """Flag transactions with an amount above ``LARGE_AMOUNT``."""
    return _risk_flag("large", col("amount") > LARGE_AMOUNT)


def online() -> Column:
    """Flag merchants in ``ONLINE_CATEGORY``, including its spelling variants."""
    return _risk_flag("online", is_any_of("category", ONLINE_CATEGORY))


def senior(as_of: date | None) -> Column:
    """Flag cardholders aged ``SENIOR_AGE`` or older on ``as_of`` (default: today)."""
    return _risk_flag("senior", age_in_years("date_of_birth", as_of) >= SENIOR_AGE)


def _risk_flag(name: str, condition: Column) -> Column:
    """Return ``condition`` as a named boolean column, treating null as false."""
    return coalesce(condition, lit(False)).alias(name)
