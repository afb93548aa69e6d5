"""Exact decimal arithmetic for money, means and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from cardlens.schema import MONEY, PERCENT

_WIDE_DECIMAL = DecimalType(38, 6)


def _to_wide_decimal(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast(_WIDE_DECIMAL)


def ratio(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType
) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0.

    Decimal division already rounds, and double rounding can be off by a cent. To avoid this, the quotient is
    truncated exactly to one digit beyond the scale of ``result_type`` and only then rounded.
    """
    scale = result_type.scale + 1
    scaled = _to_wide_decimal(numerator) * 10**scale
    divisor = _to_wide_decimal(denominator)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        DecimalType(28, 0)
    )
    return (truncated * lit(Decimal(1).scaleb(-scale))).cast(result_type)


def percentage(
    part: Column | str, total: Column | str, result_type: DecimalType = PERCENT
) -> Column:
    """Return ``100 * part / total``, with the same rounding as ``ratio``."""
    return ratio(_to_wide_decimal(part) * 100, total, result_type)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts and cast to ``MONEY``, returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY)
