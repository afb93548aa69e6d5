"""Discovery and backtesting of simple alert rules."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cardlens.functions import risk
from cardlens.functions.bands import amount_band
from cardlens.functions.exact import money_sum, percentage, sum_or_zero
from cardlens.operators.spelling import canonicalize_columns
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

SEGMENT_COLUMNS = ["category", "hour", "amount_band", "gender"]
ALERT_FLAGS = ["night", "large", "online", "senior"]


def aggregate_by_risk_flags(
    star: Star, flags: list[str], as_of: date | None, how: str
) -> DataFrame:
    """Group labelled facts by the given risk flags and compute ``txns``, ``frauds`` and ``fraud_loss``."""
    facts = star.facts_with(
        date=[risk.night(), risk.weekend()],
        merchant=[risk.online()],
        customer=[risk.senior(as_of)],
        how=how,
    )
    flagged = (
        facts.filter(risk.is_labelled()).select("*", risk.large()).fillna(False, flags)
    )
    return flagged.groupBy(flags).agg(
        count("*").alias("txns"), risk.fraud_count(), risk.fraud_loss()
    )


def backtest_rules(star: Star, as_of: date | None = None) -> DataFrame:
    """Compute each alert rule's flagged count, precision, recall and detected fraud count and loss.

    A fact with no matching dimension row does not trigger rules on that dimension, but still counts in the totals.
    """
    flag_count = sum(col(flag).cast("int") for flag in ALERT_FLAGS)
    rules = {
        **{flag: col(flag) for flag in ALERT_FLAGS},
        "any": flag_count >= 1,
        "two_or_more": flag_count >= 2,
    }

    def build_rule_metrics(rule_name: str, condition: Column) -> Column:
        return struct(
            lit(rule_name).alias("rule"),
            sum_or_zero(when(condition, col("txns"))).alias("flagged"),
            sum_or_zero(when(condition, col("frauds"))).alias("caught"),
            money_sum(when(condition, col("fraud_loss"))).alias("caught_loss"),
        )

    metrics = aggregate_by_risk_flags(star, ALERT_FLAGS, as_of, how="left").agg(
        F.sum("frauds").alias("all_frauds"),
        array(
            *(build_rule_metrics(name, condition) for name, condition in rules.items())
        ).alias("outcomes"),
    )
    return metrics.select("all_frauds", inline("outcomes")).select(
        "rule",
        "flagged",
        "caught",
        percentage("caught", "flagged").alias("precision_pct"),
        percentage("caught", "all_frauds").alias("recall_pct"),
        "caught_loss",
    )


def risky_combinations(
    star: Star, min_lift: int = 2, min_frauds: int = 5, min_fraud_pct: int = 1
) -> DataFrame:
    """Find high-fraud segments defined by up to three of category, hour, amount band and gender.

    A segment needs a fraud rate of at least ``min_lift`` times the overall rate, at least ``min_frauds`` frauds
    and at least ``min_fraud_pct`` percent of all frauds. Columns outside its grouping set are null.
    """
    base_counts = materialize(
        star.facts_with(
            date=[col("hour").cast("int")], merchant=["category"], customer=["gender"]
        )
        .withColumn("amount_band", amount_band(col("amount")))
        .groupBy(SEGMENT_COLUMNS)
        .agg(count("*").alias("txns"), risk.fraud_count())
    )
    total_txns, total_frauds = base_counts.agg(
        sum_or_zero("txns"), sum_or_zero("frauds")
    ).first()

    grouping_sets = [
        list(subset)
        for size in (1, 2, 3)
        for subset in combinations(SEGMENT_COLUMNS, size)
    ]
    null_key_count = sum(
        col(name).isNull().cast("int") - grouping(name) for name in SEGMENT_COLUMNS
    )
    segments = (
        canonicalize_columns(base_counts, ["category", "gender"])
        .groupingSets(grouping_sets, *SEGMENT_COLUMNS)
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("frauds").alias("frauds"),
            null_key_count.alias("missing"),
        )
    )
    frauds = col("frauds")
    observed = frauds.cast("decimal(19,0)") * total_txns
    expected = col("txns").cast("decimal(19,0)") * total_frauds
    has_min_support = (frauds >= min_frauds) & (
        frauds * 100 >= total_frauds * min_fraud_pct
    )
    return segments.filter(
        (col("missing") == 0) & has_min_support & (observed >= expected * min_lift)
    ).select(
        *SEGMENT_COLUMNS,
        "txns",
        "frauds",
        try_divide(observed.cast("double"), expected).alias("lift")
    )
