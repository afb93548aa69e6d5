"""Approximate distinct counts, quantiles and frequent items in a single pass over the fact table.

Each scan task builds its own sketches. They are merged in two stages, first per bucket (the ``lane`` column) and
then globally, so that no single task has to merge sketches from hundreds of thousands of scan tasks.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    pmod,
    spark_partition_id,
    when,
    year,
)

from cardlens.functions.risk import is_fraud
from cardlens.functions.row_rules import all_present
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.spelling import canonicalize_key
from cardlens.schema import AMOUNT
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

MERGE_BUCKETS = 256

# A HyperLogLog sketch with 2^15 registers takes 16 KiB and has a standard error of 0.6%.
HLL_PRECISION = 15

# A KLL sketch of this size is within 0.04% of the true rank with 99% confidence.
KLL_SIZE = 8192


def monthly_customer_sketches(star: Star) -> DataFrame:
    """Compute the exact ``txns`` count and a HyperLogLog ``sketch`` of customer IDs per calendar month."""
    month_cols = [year("full_date").alias("year"), month("full_date").alias("month")]
    return (
        star.facts_with(date=month_cols)
        .filter(all_present("customer_id", "year"))
        .withColumn("lane", _merge_bucket())
        .groupBy("year", "month", "lane")
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
        .groupBy("year", "month")
        .agg(F.sum("txns").alias("txns"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_customers(monthly_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall, using only the monthly sketches."""
    level = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    rollup_df = monthly_sketches_df.rollup("year", "month").agg(
        level.alias("level"),
        F.sum("txns").alias("txns"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return rollup_df.select("level", "year", "month", "txns", "customers")


def estimate_amount_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount quantiles per category and fraud label. Each estimate is an amount observed in its group."""
    merchants_df = star.merchants.filter(all_present("category")).select(
        "merchant_id", "category", col("category").alias("spelling")
    )
    # Group by the canonical category spelling to limit the number of sketches each task holds.
    merchants_df = materialize(canonicalize_key(merchants_df, ["category"]))
    facts_df = skew_aware_join(
        star.facts.filter(all_present("amount")),
        merchants_df,
        "merchant_id",
        hot=star.hot_keys,
    )
    amount_cents = (col("amount") * 100).cast("bigint")
    min_spelling = F.min("spelling").alias("spelling")
    sketches_df = (
        facts_df.withColumn("lane", _merge_bucket())
        .groupBy("category", "is_fraud", "lane")
        .agg(
            min_spelling,
            count("*").alias("txns"),
            kll_sketch_agg_bigint(amount_cents, KLL_SIZE).alias("sketch"),
        )
        .groupBy("category", "is_fraud")
        .agg(
            min_spelling,
            F.sum("txns").alias("txns"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )

    def quantile(percentile: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (quantile_cents * Decimal("0.01")).cast(AMOUNT).alias(f"p{percentile}")

    category_label = (
        F.min("spelling").over(Window.partitionBy("category")).alias("category")
    )
    return sketches_df.select(
        category_label, col("is_fraud").cast("int"), "txns", *map(quantile, percentiles)
    )


def find_heavy_hitter_merchants(
    facts_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find merchants with at least ``min_share`` of all transactions (scope 'all') or of all fraud (scope 'fraud').

    The count error is less than a tenth of that share. Every merchant at or above ``min_share`` is returned, and
    none below half of it.
    """
    max_items_tracked = lit(math.ceil(30 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    scopes = when(is_fraud(), array(lit("all"), lit("fraud"))).otherwise(
        array(lit("all"))
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("merchant_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_merchants = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        facts_df.filter(all_present("merchant_id"))
        .select(
            "merchant_id", _merge_bucket().alias("lane"), explode(scopes).alias("scope")
        )
        .groupBy("scope", "lane")
        .agg(count("*").alias("txns"), partial_sketch.alias("sketch"))
        .groupBy("scope")
        .agg(F.sum("txns").alias("scope_txns"), merged_sketch.alias("sketch"))
        .select(
            "scope",
            inline(top_merchants).alias("merchant_id", "est_txns"),
            "scope_txns",
        )
        .filter(col("est_txns") >= 0.75 * min_share * col("scope_txns"))
    )


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_BUCKETS))
