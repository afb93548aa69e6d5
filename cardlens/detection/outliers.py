"""Detect unusually high transaction amounts within each merchant category.

Facts with a null amount or category are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide, when
from pyspark.sql.types import DecimalType

from cardlens.functions.exact import sum_or_zero
from cardlens.functions.moments import (
    MOMENT_COLUMNS,
    Moments,
    moment_aggregates,
    with_upper_limit,
)
from cardlens.functions.risk import fraud_count
from cardlens.functions.row_rules import all_present
from cardlens.functions.text import folded
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.ordered import with_running_sums
from cardlens.operators.spelling import canonicalize_key, normalized_text_window
from cardlens.reports.rollups import fact_total_aggs, select_report_columns
from cardlens.schema import MONEY
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

SIGMAS = 3


def category_baselines(star: Star, sigmas: float = SIGMAS) -> DataFrame:
    """Compute each category's count, mean, population stddev and ``upper_limit``, one row per stored ``spelling``."""
    per_merchant = (
        star.facts.filter(all_present("amount"))
        .groupBy("merchant_id")
        .agg(*moment_aggregates())
    )
    per_spelling = (
        per_merchant.join(star.merchants.filter(all_present("category")), "merchant_id")
        .groupBy(col("category").alias("spelling"))
        .agg(*(F.sum(name).alias(name) for name in MOMENT_COLUMNS))
    )
    category_window = normalized_text_window("spelling")
    category_moments = per_spelling.select(
        "spelling",
        F.min("spelling").over(category_window).alias("category"),
        *(F.sum(name).over(category_window).alias(name) for name in MOMENT_COLUMNS),
    )
    moments = Moments.from_columns()
    return with_upper_limit(category_moments, sigmas).select(
        "spelling",
        "category",
        moments.count.alias("txns"),
        moments.mean().alias("category_mean"),
        moments.stddev().alias("category_stddev"),
        "upper_limit",
    )


def category_amount_stats(star: Star, sigmas: float = SIGMAS) -> DataFrame:
    """Return one row per category with the baseline statistics used for outlier detection."""
    return (
        category_baselines(star, sigmas)
        .filter(col("spelling") == col("category"))
        .drop("spelling")
    )


def z_score(amount_col: str) -> Column:
    """Return the ``z_score`` of ``amount_col``. Requires the ``category_mean`` and ``category_stddev`` columns."""
    deviation = col(amount_col).cast("double") - col("category_mean")
    return try_divide(deviation, "category_stddev").alias("z_score")


def filter_above_baselines(staging: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return rows whose ``amt`` exceeds their category's limit in ``category_amount_stats``, with a ``z_score``."""
    valid_baselines = (
        baselines.filter(col("category_stddev") > 0)
        .withColumn("key", folded("category"))
        .drop("category")
    )
    joined = skew_aware_join(
        staging.withColumn("key", folded("category")), valid_baselines, "key"
    )
    return joined.filter(col("amt") > col("upper_limit")).select(
        *staging.columns, z_score("amt")
    )


def anomalous_transactions(star: Star, sigmas: float = SIGMAS) -> DataFrame:
    """Return facts strictly more than ``sigmas`` standard deviations above their category's mean."""
    baselines = materialize(category_baselines(star, sigmas))
    merchants = star.merchants.select("merchant_id", col("category").alias("spelling"))
    # Prefilter on the lowest limit to drop most facts at scan time, before any join.
    lowest_limit = baselines.agg(F.min("upper_limit")).scalar()
    candidates = star.facts.filter(col("amount") > lowest_limit)
    joined = skew_aware_join(
        candidates,
        skew_aware_join(merchants, baselines, "spelling"),
        "merchant_id",
        hot=star.hot_keys,
    )
    return joined.filter(col("amount") > col("upper_limit")).select(
        "transaction_id",
        "category",
        "amount",
        col("is_fraud").cast("int"),
        "category_mean",
        "category_stddev",
        z_score("amount"),
    )


def category_anomalies(star: Star, sigmas: float = SIGMAS) -> DataFrame:
    """Aggregate ``anomalous_transactions`` by category, ordered by descending anomaly count."""
    totals = (
        anomalous_transactions(star, sigmas)
        .groupBy("category")
        .agg(
            *fact_total_aggs(),
            F.max("z_score").cast(DecimalType(10, 2)).alias("max_z_score"),
        )
    )
    report = select_report_columns(
        totals, "category", "txns", "frauds", "fraud_pct", "avg_amount", "max_z_score"
    )
    return report.withColumnRenamed("txns", "anomalies").orderBy(
        desc("anomalies"), "category"
    )


def robust_outliers(star: Star, iqr_multiplier: int = 3) -> DataFrame:
    """Compute exact quartiles per category and count the facts above the fence ``Q3 + iqr_multiplier * IQR``.

    Quartiles use the nearest-rank method, so they are observed amounts and are never interpolated.
    """
    cumulative = with_running_sums(
        _amount_histogram(star), ["category"], ["amount"], ["txns"]
    )
    histogram = materialize(cumulative)
    category_sizes = histogram.groupBy("category").agg(F.sum("txns").alias("size"))

    def quartile(n: int) -> Column:
        return F.min(when(col("running_txns") * 4 >= col("size") * n, col("amount")))

    quartiles = (
        skew_aware_join(histogram, category_sizes, "category")
        .groupBy("category")
        .agg(
            quartile(1).alias("q1"),
            quartile(2).alias("median"),
            quartile(3).alias("q3"),
        )
        .withColumn(
            "upper_fence",
            (col("q3") + iqr_multiplier * (col("q3") - col("q1"))).cast(MONEY),
        )
    )
    is_outlier = col("amount") > col("upper_fence")
    return (
        skew_aware_join(histogram, quartiles, "category")
        .groupBy(quartiles.columns)
        .agg(
            F.sum("txns").alias("txns"),
            sum_or_zero(when(is_outlier, col("txns"))).alias("outliers"),
            sum_or_zero(when(is_outlier, col("frauds"))).alias("outlier_frauds"),
        )
        .select(
            "category",
            "txns",
            "q1",
            "median",
            "q3",
            "upper_fence",
            "outliers",
            "outlier_frauds",
        )
    )


def sigma_clipping(
    star: Star, sigmas: float = SIGMAS, max_iterations: int = 10
) -> DataFrame:
    """Compute each category's mean and stddev after iteratively removing amounts above ``mean + sigmas * stddev``.

    The retained amounts are always those up to some limit, so only that limit is carried between iterations. A
    category has converged once an iteration removes nothing; ``rounds`` counts the iterations that removed rows.
    """
    histogram = materialize(_amount_histogram(star))
    is_inlier = col("amount") <= col("upper_limit")
    removed_cols = {"removed": "txns", "removed_frauds": "frauds"}
    aggregates = [
        *moment_aggregates("kept_amount", copies="txns"),
        *(
            sum_or_zero(when(~is_inlier, col(count_col))).alias(name)
            for name, count_col in removed_cols.items()
        ),
    ]
    round_increment = (col("removed") > col("removed_before")).cast("int")

    state = histogram.groupBy("category").agg(
        *moment_aggregates(copies="txns"),
        *(lit(0).alias(name) for name in ["rounds", *removed_cols]),
    )
    for _ in range(max_iterations):
        limits = with_upper_limit(state, sigmas).select(
            "category", "upper_limit", "rounds", col("removed").alias("removed_before")
        )
        state = (
            skew_aware_join(histogram, materialize(limits), "category")
            .withColumn("kept_amount", when(is_inlier, col("amount")))
            .groupBy("category", "rounds", "removed_before")
            .agg(*aggregates)
            .withColumn("rounds", col("rounds") + round_increment)
        )
    moments = Moments.from_columns()
    return state.select(
        "category",
        "rounds",
        moments.count.alias("kept"),
        "removed",
        "removed_frauds",
        moments.mean().alias("clipped_mean"),
        moments.stddev().alias("clipped_stddev"),
    )


def _amount_histogram(star: Star) -> DataFrame:
    """Count ``txns`` and ``frauds`` per category and amount.

    The result scales with the number of distinct amounts, not with the fact table. A (category, amount) pair
    appears once per stored spelling of the category.
    """
    facts = star.facts_with(merchant=["category"]).filter(
        all_present("category", "amount")
    )
    counts = facts.groupBy("category", "amount").agg(
        count("*").alias("txns"), fraud_count()
    )
    return canonicalize_key(materialize(counts), ["category"])
