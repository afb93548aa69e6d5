"""Revenue and fraud time series reports.

Window functions here run on pre-aggregated data (one row per month, day or hour), so their input size is
bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    floor,
    hour,
    lead,
    sequence,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from cardlens.functions.exact import percentage, ratio
from cardlens.functions.row_rules import all_present
from cardlens.functions.times import iso_day_of_week
from cardlens.reports.rollups import (
    Rollups,
    sort_small_report,
    select_report_columns,
    sum_totals_by,
    sum_totals_by_text,
)
from cardlens.schema import LARGE_PERCENT, MONEY

MONTH_KEY = ["year", "month"]


def monthly_revenue(rollups: Rollups) -> DataFrame:
    """Return volume, revenue and fraud for each month with transactions, sorted by month."""
    monthly_df = sum_totals_by(rollups.by_time, *MONTH_KEY)
    return sort_small_report(
        select_report_columns(
            monthly_df, *MONTH_KEY, "txns", "revenue", "frauds", "fraud_pct"
        ),
        *MONTH_KEY,
    )


def monthly_fraud_trend(rollups: Rollups) -> DataFrame:
    """Return fraud count, loss and rate for each month with transactions, sorted by month."""
    monthly_df = sum_totals_by(rollups.by_time, *MONTH_KEY)
    return sort_small_report(
        select_report_columns(
            monthly_df, *MONTH_KEY, "frauds", "fraud_loss", "fraud_pct"
        ),
        *MONTH_KEY,
    )


def weekday_revenue(rollups: Rollups) -> DataFrame:
    """Return volume, revenue and fraud per day of the week, sorted by transaction count descending."""
    weekday_df = sum_totals_by_text(rollups.by_time, "weekday")
    return sort_small_report(
        select_report_columns(
            weekday_df, "weekday", "txns", "revenue", "frauds", "fraud_pct"
        ),
        desc("txns"),
        "weekday",
    )


def hourly_activity(rollups: Rollups) -> DataFrame:
    """Return volume and revenue per hour of the day, sorted by hour."""
    return sort_small_report(
        select_report_columns(
            sum_totals_by(rollups.by_time, "hour"),
            "hour",
            "txns",
            "revenue",
            "avg_amount",
        ),
        "hour",
    )


def monthly_moving_avg(rollups: Rollups, months: int = 3) -> DataFrame:
    """Compute moving averages over the last ``months`` months with transactions; initial windows are partial."""
    trailing_window = Window.orderBy(MONTH_KEY).rowsBetween(1 - months, 0)

    def moving_avg(col_name: str, result_type: DecimalType) -> Column:
        return ratio(
            F.sum(col_name).over(trailing_window),
            count(col_name).over(trailing_window),
            result_type,
        )

    moving_avg_df = sum_totals_by(rollups.by_time, *MONTH_KEY).withColumns(
        {
            "revenue_ma": moving_avg("revenue", MONEY),
            "frauds_ma": moving_avg("frauds", DecimalType(19, 0)).cast("bigint"),
        }
    )
    return select_report_columns(
        moving_avg_df, *MONTH_KEY, "revenue", "revenue_ma", "frauds", "frauds_ma"
    ).orderBy(MONTH_KEY)


def yearly_running_total(rollups: Rollups) -> DataFrame:
    """Compute year-to-date revenue and each month's share of annual revenue."""
    year_window = Window.partitionBy("year")
    ytd_df = sum_totals_by(rollups.by_time, *MONTH_KEY).withColumns(
        {
            "revenue_ytd": F.sum("revenue")
            .over(year_window.orderBy("month"))
            .cast(MONEY),
            "year_share_pct": percentage(
                "revenue", F.sum("revenue").over(year_window), LARGE_PERCENT
            ),
        }
    )
    return sort_small_report(
        select_report_columns(
            ytd_df, *MONTH_KEY, "revenue", "revenue_ytd", "year_share_pct"
        ),
        *MONTH_KEY,
    )


def weekday_hour_heatmap(rollups: Rollups) -> DataFrame:
    """Return all 168 weekday-by-hour cells (1 is Monday), including those with no transactions."""
    hour_of_week = (iso_day_of_week("first_ts") - 1) * 24 + hour("first_ts")
    hourly_df = sum_totals_by(
        rollups.by_time.filter(all_present("first_ts")), hour_of_week.alias("id")
    )
    grid_df = (
        hourly_df.sparkSession.range(7 * 24)
        .join(hourly_df, "id", "left")
        .select(
            (floor(col("id") / 24) + 1).cast("int").alias("day_no"),
            (col("id") % 24).alias("hour"),
            *(zeroifnull(name).alias(name) for name in ("txns", "revenue", "frauds")),
        )
        .withColumn(
            "day_share_pct",
            percentage("txns", F.sum("txns").over(Window.partitionBy("day_no"))),
        )
    )
    return select_report_columns(
        grid_df,
        "day_no",
        "hour",
        "txns",
        "revenue",
        "frauds",
        "fraud_pct",
        "day_share_pct",
    )


def daily_fraud_trend(rollups: Rollups, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Return one row per day from the first transaction to the last, with a rolling fraud rate per span of days."""
    daily_df = sum_totals_by(
        rollups.by_time.filter(all_present("first_ts")),
        to_date("first_ts").alias("day"),
    )
    # Fill date gaps: each day with transactions also generates rows for the missing days that follow it.
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    calendar_df = daily_df.withColumn("through", gap_end).withColumn(
        "calendar_day", explode(sequence("day", "through"))
    )
    is_source_day = col("calendar_day") == col("day")
    measures = ["txns", "frauds", "fraud_loss"]
    zero_filled_df = calendar_df.withColumns(
        {name: zeroifnull(when(is_source_day, col(name))) for name in measures}
    )

    def rolling_fraud_rate(span: int) -> Column:
        trailing_window = Window.orderBy("calendar_day").rowsBetween(1 - span, 0)
        return percentage(
            F.sum("frauds").over(trailing_window), F.sum("txns").over(trailing_window)
        )

    rate_cols = {f"fraud_pct_{span}d": rolling_fraud_rate(span) for span in spans}
    return select_report_columns(
        zero_filled_df.withColumns(rate_cols), "calendar_day", *measures, *rate_cols
    )
