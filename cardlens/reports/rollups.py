"""Additive fact table totals per dimension row, and the report measures derived from them.

Fact rows are pre-aggregated by foreign key before the dimension join. This avoids skew, since a merchant with a
third of all rows becomes a single join row, and lets reports on the same dimension share one fact table scan.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when, zeroifnull

from cardlens.functions.bands import amount_band
from cardlens.functions.exact import percentage, ratio
from cardlens.functions.risk import fraud_loss, is_fraud
from cardlens.functions.times import HOUR, time_bucket
from cardlens.operators.joins import is_broadcastable
from cardlens.operators.spelling import merge_spellings
from cardlens.schema import AMOUNT, MONEY
from cardlens.session import run_concurrently
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

TOTAL_COLUMNS = ["txns", "amounts", "revenue", "frauds", "fraud_loss"]
CALENDAR_COLUMNS = ["year", "month", "hour", "weekday", "is_weekend"]


def fact_total_aggs() -> list[Column]:
    """Return aggregates that compute ``TOTAL_COLUMNS`` from fact rows. Revenue includes fraud and refunds."""
    return [
        count("*").alias("txns"),
        count("amount").alias("amounts"),
        F.sum("amount").alias("revenue"),
        F.sum("is_fraud").alias("frauds"),
        fraud_loss(),
    ]


def _single_fact_totals() -> list[Column]:
    """Return expressions that compute ``TOTAL_COLUMNS`` for a single fact row, without aggregating."""
    amount = col("amount")
    return [
        lit(1).alias("txns"),
        amount.isNotNull().cast("int").alias("amounts"),
        amount.alias("revenue"),
        col("is_fraud").alias("frauds"),
        zeroifnull(when(is_fraud(), amount)).alias("fraud_loss"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return aggregates that sum existing ``TOTAL_COLUMNS``."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def time_span_aggs() -> list[Column]:
    """Return aggregates for the earliest ``first_ts`` and the latest ``last_ts``."""
    return [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def sum_totals_by(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the totals grouped by the exact values of ``keys``."""
    return totals.groupBy(*keys).agg(*rollup_total_aggs())


def sum_totals_by_text(totals: DataFrame, column: str) -> DataFrame:
    """Sum the totals by a string column, merging spelling variants under the bytewise smallest one."""
    return merge_spellings(
        sum_totals_by(totals, column), [column], *rollup_total_aggs()
    )


_MEASURES = {
    "txns": lambda: zeroifnull("txns"),
    "revenue": lambda: col("revenue").cast(MONEY),
    "avg_amount": lambda: ratio("revenue", "amounts", AMOUNT),
    "fraud_pct": lambda: percentage("frauds", "txns"),
    "fraud_loss": lambda: zeroifnull("fraud_loss").cast(MONEY),
    "year": lambda: col("year").cast("int"),
    "month": lambda: col("month").cast("int"),
    "hour": lambda: col("hour").cast("int"),
    "is_weekend": lambda: col("is_weekend").cast("int"),
}


def select_report_columns(totals: DataFrame, *columns: str) -> DataFrame:
    """Select report columns from ``totals``, deriving any measures and casting them to their output types."""
    return totals.select(
        *(
            _MEASURES[name]().alias(name) if name in _MEASURES else name
            for name in columns
        )
    )


def sort_small_report(report: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort a report in a single partition to avoid a sampling job and a shuffle.

    Use only when the row count is bounded, e.g. by the calendar or a fixed list of bands.
    """
    return report.coalesce(1).orderBy(*keys)


class Rollups:
    """Lazily computed star schema totals. Dimension rollups include only fact rows with a matching foreign key."""

    def __init__(self, star: Star):
        self.star = star

    @cached_property
    def by_merchant(self) -> DataFrame:
        """Totals and dimension attributes for each merchant with transactions."""
        return self._per("merchant_id").join(self.star.merchants, "merchant_id")

    @cached_property
    def by_customer(self) -> DataFrame:
        """Totals and dimension attributes for each customer with transactions."""
        return self._per("customer_id").join(self.star.customers, "customer_id")

    @cached_property
    def by_time(self) -> DataFrame:
        """Totals with calendar columns. Each row spans ``first_ts`` to ``last_ts`` within a single hour.

        Few transactions share the same second, so pre-aggregation is skipped when the date dimension can be
        broadcast. Only the report's few final groups are then shuffled.
        """
        dates = self.star.dates
        if is_broadcastable(dates):
            joined = self.star.facts.select("date_id", *_single_fact_totals()).join(
                broadcast(dates), "date_id"
            )
        else:
            joined = self._per("date_id").join(dates, "date_id")
        span_cols = [
            col("full_date").alias("first_ts"),
            col("full_date").alias("last_ts"),
        ]
        return joined.select(*CALENDAR_COLUMNS, *span_cols, *TOTAL_COLUMNS)

    @cached_property
    def by_amount_band(self) -> DataFrame:
        """Totals and minimum and maximum amounts per amount band, covering all fact rows."""
        min_max_aggs = [
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
        ]
        return self._per(amount_band(col("amount")).alias("amount_band"), *min_max_aggs)

    def stored(self) -> "Rollups":
        """Return a materialized copy of the rollups, for reuse in jobs that run many reports."""
        hour_slot = time_bucket(col("first_ts"), HOUR).alias("hour_slot")
        hourly = self.by_time.groupBy(hour_slot, *CALENDAR_COLUMNS).agg(
            *time_span_aggs(), *rollup_total_aggs()
        )
        tables = (
            self.by_merchant,
            self.by_customer,
            hourly.drop("hour_slot"),
            self.by_amount_band,
        )
        materialized = Rollups(self.star)
        (
            materialized.by_merchant,
            materialized.by_customer,
            materialized.by_time,
            materialized.by_amount_band,
        ) = run_concurrently(
            hourly.sparkSession, [partial(materialize, table) for table in tables]
        )
        return materialized

    def _per(self, key: Column | str, *extra_aggs: Column) -> DataFrame:
        return self.star.facts.groupBy(key).agg(*fact_total_aggs(), *extra_aggs)
