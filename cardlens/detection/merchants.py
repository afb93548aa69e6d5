"""Detect merchants with a significantly elevated fraud rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from cardlens.functions.exact import percentage
from cardlens.functions.risk import fraud_count, fraud_loss, is_labelled
from cardlens.functions.row_rules import all_present
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.spelling import normalized_text_window
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star


def high_fraud_merchants(
    star: Star, sigmas: float = 3, min_frauds: int = 3
) -> DataFrame:
    """Find merchants with at least ``min_frauds`` frauds and a fraud rate significantly above their category's.

    Ranking by raw rate favors small samples, such as one fraud in two sales. Instead, the lower bound of the rate's
    Wilson score interval (z = ``sigmas``) must exceed the category's rate; ``proven_lift`` is the ratio of the two.
    Only labelled facts whose merchant has a category are included.
    """
    by_merchant = star.facts.filter(is_labelled()).groupBy("merchant_id")
    merchant_dim = star.merchants.filter(all_present("category")).select(
        "merchant_id", "merchant_name", "category"
    )
    merchant_totals = materialize(
        merchant_dim.join(
            by_merchant.agg(count("*").alias("txns"), fraud_count(), fraud_loss()),
            "merchant_id",
        )
    )

    count_cols = ["txns", "frauds"]
    category_totals = (
        merchant_totals.groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "category",
            *(
                F.sum(name)
                .over(normalized_text_window("category"))
                .alias(f"category_{name}")
                for name in count_cols
            ),
        )
    )
    lift_numerator = _wilson_lower_bound(col("frauds"), col("txns"), sigmas) * col(
        "category_txns"
    )
    return (
        skew_aware_join(
            merchant_totals.filter(col("frauds") >= min_frauds),
            category_totals,
            "category",
        )
        .select(
            *merchant_totals.columns,
            percentage("frauds", "txns").alias("fraud_pct"),
            percentage("category_frauds", "category_txns").alias("category_fraud_pct"),
            try_divide(lift_numerator, "category_frauds").alias("proven_lift"),
        )
        .filter(col("proven_lift") > 1)
    )


def _wilson_lower_bound(successes: Column, trials: Column, sigmas: float) -> Column:
    margin = sigmas * sqrt(successes / trials * (trials - successes) + sigmas**2 / 4)
    return (successes + sigmas**2 / 2 - margin) / (trials + sigmas**2)
