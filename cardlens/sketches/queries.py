"""Approximate queries over the star schema in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.sketches import summaries
from cardlens.sources.folder import read_star
from cardlens.sources.warehouse import Warehouse


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly customer sketches and use them to estimate distinct customers per month, per year and overall.

    Distinct counts are not additive, but sketches are mergeable, so a customer who is active in several
    months is counted once without rescanning the fact table.
    """
    table = Warehouse.temporary(spark).table("monthly_customer_sketches")
    sketches_df = table.replace(
        summaries.monthly_customer_sketches(read_star(spark, data_dir))
    )
    return summaries.estimate_active_customers(sketches_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category, separately for fraudulent and legitimate transactions.

    The median and the 90th and 99th percentiles help to set amount limits. They are computed in a single pass
    without sorting, and each is an observed amount with a rank error of at most 0.1%.
    """
    return summaries.estimate_amount_quantiles(read_star(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with at least 1% of all transactions or of all fraudulent transactions.

    These heavy hitters dominate reports and joins. They are found in bounded memory, so counts are approximate.
    """
    return summaries.find_heavy_hitter_merchants(read_star(spark, data_dir).facts)
