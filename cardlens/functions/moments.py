"""Mean, population standard deviation and outlier thresholds from exact, additive sums.

Floating-point ``stddev_pop`` depends on row order, so an amount on a threshold can be classified either way. The
count, sum and sum of squares are exact decimals, and can be rolled up across merchants, spelling variants and time.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

from cardlens.schema import MONEY

MOMENT_COLUMNS = ["amounts", "amount_sum", "amount_squares"]

_CENT = Decimal("0.01")


def moment_aggregates(
    amount_col: str = "amount", copies: str | None = None
) -> list[Column]:
    """Build the aggregates for ``MOMENT_COLUMNS``. ``copies`` optionally names a column of frequency weights."""
    value = col(amount_col)
    if copies is None:
        aggs = [F.count(value), F.sum(value), F.sum(value * value)]
    else:
        weight = when(value.isNotNull(), col(copies))
        aggs = [F.sum(weight), F.sum(value * weight), F.sum(value * value * weight)]
    return [agg.alias(name) for agg, name in zip(aggs, MOMENT_COLUMNS, strict=True)]


@dataclass(frozen=True, eq=False)
class Moments:
    """Statistics of a non-empty set of amounts, derived from its count, sum and sum of squares."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def from_columns(cls, prefix: str = "") -> "Moments":
        """Create an instance from ``MOMENT_COLUMNS``, with an optional column name prefix."""
        return cls(*(col(prefix + name) for name in MOMENT_COLUMNS))

    def mean(self) -> Column:
        """Return the unrounded mean."""
        return self.total.cast("double") / self.count

    def stddev(self) -> Column:
        """Return the population standard deviation."""
        return sqrt(self._spread()) / self.count

    def z_score(self, amount: Column) -> Column:
        """Return the z-score of ``amount``, or null if the variance is zero."""
        return try_divide(self._excess(amount), sqrt(self._spread()))

    def varies(self) -> Column:
        """Check whether the variance is non-zero."""
        return self._spread() > 0

    def is_beyond(self, amount: Column, sigmas: float) -> Column:
        """Check whether ``amount`` is strictly above the mean plus ``sigmas`` standard deviations.

        Both sides are squared to keep the comparison exact. A square that overflows must exceed the threshold.
        """
        deviation = self._excess(amount)
        squared_threshold = self._spread() * Decimal(str(sigmas)) ** 2
        return (deviation > 0) & coalesce(
            try_multiply(deviation, deviation) > squared_threshold, lit(True)
        )

    def _excess(self, amount: Column) -> Column:
        """Return ``count * (amount - mean)``."""
        return self.count * amount - self.total

    def _spread(self) -> Column:
        """Return ``count**2 * variance``. This does not overflow for a trillion amounts of around $100,000."""
        return self.count * self.squares - self.total * self.total


def with_upper_limit(df: DataFrame, sigmas: float) -> DataFrame:
    """Add ``upper_limit``, the mean plus ``sigmas`` standard deviations floored to a cent, from ``MOMENT_COLUMNS``."""
    moments = Moments.from_columns()
    rounded_limit = col("upper_limit")
    rounded_df = df.withColumn(
        "upper_limit", (moments.mean() + sigmas * moments.stddev()).cast(MONEY)
    )
    floored_limit = when(
        moments.is_beyond(rounded_limit, sigmas), rounded_limit - _CENT
    ).otherwise(rounded_limit)
    return rounded_df.withColumn("upper_limit", floored_limit.cast(MONEY))
