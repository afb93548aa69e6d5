"""Per-category revenue forecasts using a linear trend and monthly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
)

from cardlens.reports.seasons import monthly_category_revenue, month_index
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star


def category_forecast(
    star: Star, horizon: int = 6, min_history_months: int = 24
) -> DataFrame:
    """Forecast revenue per category for the ``horizon`` months after the latest month in the data.

    The model is a least-squares fit with one slope and an intercept per calendar month. It has a closed-form
    solution, so two aggregations fit all categories: the slope is pooled from the regressions within each
    calendar month, and each month's line passes through that month's mean. A category needs at least
    ``min_history_months`` observed months, covering all twelve calendar months.
    """
    history_df = materialize(monthly_category_revenue(star)).withColumn(
        "index", month_index()
    )
    revenue = col("revenue").cast("double")
    category_window = Window.partitionBy("category")
    seasonal_stats_df = (
        history_df.groupBy("category", "month")
        .agg(
            count("*").alias("years"),
            avg("index").alias("mean_index"),
            avg(revenue).alias("mean_revenue"),
            regr_sxx(revenue, "index").alias("sxx"),
            regr_sxy(revenue, "index").alias("sxy"),
        )
        .withColumns(
            {
                "history_months": F.sum("years").over(category_window).cast("int"),
                "months_of_year": count("*").over(category_window),
                "slope": try_divide(
                    F.sum("sxy").over(category_window),
                    F.sum("sxx").over(category_window),
                ),
            }
        )
        .filter(
            (col("history_months") >= min_history_months)
            & (col("months_of_year") == 12)
        )
        .withColumn("latest", history_df.agg(F.max("index")).scalar())
    )
    forecast_index = col("index")
    latest_index = col("latest")
    return (
        seasonal_stats_df.withColumn(
            "index", explode(sequence(latest_index + 1, latest_index + horizon, lit(1)))
        )
        .filter(pmod(forecast_index - col("month"), lit(12)) == 0)
        .select(
            "category",
            ((forecast_index - col("month")) / 12).cast("int").alias("year"),
            "month",
            "history_months",
            (
                col("mean_revenue")
                + col("slope") * (forecast_index - col("mean_index"))
            ).alias("forecast"),
        )
    )
