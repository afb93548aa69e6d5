"""Unsupervised anomaly scoring of transactions, which can detect fraud patterns that have no labels yet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    greatest,
    lit,
    log2,
    struct,
    to_date,
    when,
    zeroifnull,
)

from cardlens.functions.row_rules import all_present
from cardlens.models.features import build_transaction_features
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.operators.spelling import normalized_text_window
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

# Maps each score component to the feature column it evaluates within a category.
FEATURE_COLUMNS = {
    "amount": "amount_bin",
    "time": "hour",
    "distance": "distance_bin",
    "pace": "pace_bin",
}


def anomaly_scores(star: Star) -> DataFrame:
    """Score each fact row by the surprisal, in bits, of its category, amount, hour, distance from home and velocity.

    This is a histogram-based outlier score (Goldstein and Dengel, 2012) with one set of histograms per
    category. Each component is centered on its mean surprisal, so 0 is typical and each additional bit means
    twice as rare. A null feature contributes 0. ``main_reason`` names the largest component.
    """
    cell = struct("category", *FEATURE_COLUMNS.values()).alias("cell")
    features_df = _with_velocity_bin(
        materialize(build_transaction_features(star).drop("is_fraud", "age_decade"))
    )
    facts_df = features_df.select("transaction_id", "amount", cell)
    # Features are binned, so the number of histogram cells per category is bounded regardless of row count.
    cells_df = facts_df.groupBy("cell").count().select("cell", "cell.*", "count")
    cells_df = materialize(
        cells_df.withColumn(
            "category", F.min("category").over(normalized_text_window("category"))
        )
    )

    score_cols = [f"{name}_surprise" for name in ("category", *FEATURE_COLUMNS)]
    scored_df = skew_aware_join(
        cells_df, _compute_category_surprisal(cells_df), "category", "left"
    )
    scored_df = scored_df.withColumns(
        {f"{name}_bits": _bits(column) for name, column in FEATURE_COLUMNS.items()}
    )
    scored_df = scored_df.withColumns(
        {
            f"{name}_surprise": _center_surprisal(f"{name}_bits")
            for name in FEATURE_COLUMNS
        }
    )
    top_component = greatest(
        *(
            struct(col(c).alias("bits"), lit(c.removesuffix("_surprise")).alias("name"))
            for c in score_cols
        )
    )
    scored_df = scored_df.fillna(0.0, score_cols).select(
        "cell",
        "category",
        sum(map(col, score_cols)).alias("score"),
        top_component["name"].alias("main_reason"),
        *score_cols,
    )
    return skew_aware_join(
        facts_df,
        materialize(scored_df),
        "cell",
        hot=HotKeys(cells_df, "transaction_id", "count"),
    ).drop("cell")


def _with_velocity_bin(features_df: DataFrame) -> DataFrame:
    """Add ``pace_bin``, the log2 bin of the customer's transaction count that day relative to their daily average."""
    dated_df = features_df.withColumn("day", to_date("full_date"))
    daily_df = (
        dated_df.filter(all_present("customer_id", "day"))
        .groupBy("customer_id", "day")
        .count()
    )
    ratio_to_avg = F.round(
        col("count") / avg("count").over(Window.partitionBy("customer_id"))
    )
    velocity_bin = ceil(log2(greatest(ratio_to_avg, lit(1)))).alias("pace_bin")
    # High-velocity days are rare, so materialize and join only those.
    high_velocity_df = materialize(
        daily_df.select("customer_id", "day", velocity_bin).filter(col("pace_bin") > 0)
    )
    joined_df = skew_aware_join(
        dated_df,
        high_velocity_df,
        ["customer_id", "day"],
        "left",
        HotKeys(dated_df, "transaction_id"),
    )
    return joined_df.withColumn(
        "pace_bin", when(all_present("customer_id", "day"), zeroifnull("pace_bin"))
    )


def _windowed_count(condition: Column, *partition_cols: str) -> Column:
    return F.sum(when(condition, col("count"))).over(
        Window.partitionBy("category", *partition_cols)
    )


def _bits(feature_col: str) -> Column:
    """Return the surprisal, in bits, of a cell's ``feature_col`` value among the non-null values in its category."""
    is_present = all_present(feature_col)
    return log2(_windowed_count(is_present) / _windowed_count(is_present, feature_col))


def _center_surprisal(surprisal_col: str) -> Column:
    weighted_sum = F.sum(col(surprisal_col) * col("count")).over(
        Window.partitionBy("category")
    )
    return col(surprisal_col) - weighted_sum / _windowed_count(
        all_present(surprisal_col)
    )


def _compute_category_surprisal(cells_df: DataFrame) -> DataFrame:
    sizes_df = (
        cells_df.filter(all_present("category"))
        .groupBy("category")
        .agg(F.sum("count").alias("size"))
    )
    mean_log_size = sizes_df.agg(
        F.sum(col("size") * log2("size")) / F.sum("size")
    ).scalar()
    return sizes_df.select(
        "category", (mean_log_size - log2("size")).alias("category_surprise")
    )
