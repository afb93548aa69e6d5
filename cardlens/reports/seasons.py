"""Monthly revenue, growth and seasonality reports by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, when, year

from cardlens.functions.exact import money_sum, percentage, ratio
from cardlens.functions.row_rules import all_present
from cardlens.operators.spelling import normalized_text_window
from cardlens.schema import LARGE_PERCENT, MONEY
from cardlens.star.model import Star


def month_index() -> Column:
    """Return a sequential month number that increases by 1 each calendar month."""
    return col("year") * 12 + col("month")


def monthly_category_revenue(star: Star) -> DataFrame:
    """Sum ``revenue`` by category, year and month, excluding facts with a null amount, category or timestamp."""
    month_cols = [year("full_date").alias("year"), month("full_date").alias("month")]
    keys = ["category", "year", "month"]
    return (
        star.facts_with(date=month_cols, merchant=["category"])
        .filter(all_present("amount", *keys))
        .groupBy(keys)
        .agg(F.sum("amount").alias("revenue"))
        .withColumn(
            "category", F.min("category").over(normalized_text_window("category"))
        )
        .groupBy(keys)
        .agg(money_sum("revenue").alias("revenue"))
    )


def category_growth(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year growth; null unless the baseline month had positive revenue."""

    def lagged_revenue(months: int) -> Column:
        lag_window = (
            Window.partitionBy("category")
            .orderBy(month_index())
            .rangeBetween(-months, -months)
        )
        return F.max("revenue").over(lag_window)

    def growth_pct(baseline: Column) -> Column:
        return when(
            baseline > 0, percentage(col("revenue") - baseline, baseline, LARGE_PERCENT)
        )

    monthly_df = monthly_category_revenue(star)
    return monthly_df.withColumns(
        {"last_month": lagged_revenue(1), "last_year": lagged_revenue(12)}
    ).select(
        *monthly_df.columns,
        growth_pct(col("last_month")).alias("mom_pct"),
        growth_pct(col("last_year")).alias("yoy_pct")
    )


def category_seasonality(star: Star) -> DataFrame:
    """Compute average revenue per month of the year and a seasonal index (100 is the category's monthly average)."""
    category_window = Window.partitionBy("category")
    totals_df = (
        monthly_category_revenue(star)
        .groupBy("category", "month")
        .agg(count("*").alias("years"), F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "all_months": F.sum("years").over(category_window),
                "all_revenue": F.sum("revenue").over(category_window),
            }
        )
    )
    seasonal_index = percentage(
        col("revenue") * col("all_months"),
        col("all_revenue") * col("years"),
        LARGE_PERCENT,
    )
    return totals_df.select(
        "category",
        "month",
        "years",
        ratio("revenue", "years", MONEY).alias("avg_revenue"),
        when(col("all_revenue") > 0, seasonal_index).alias("seasonal_index"),
    )
