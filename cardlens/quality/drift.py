"""Detect distribution drift between incoming and stored transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, log, row_number, when

from cardlens.functions.bands import amount_band
from cardlens.functions.exact import percentage
from cardlens.functions.times import purchase_time
from cardlens.operators.spelling import merge_spellings
from cardlens.star.model import Star

DRIFT_FEATURES = ["category", "hour", "amount_band", "gender", "state", "is_fraud"]

# Conventional thresholds for the population stability index (PSI).
PSI_MODERATE_THRESHOLD = 0.1
PSI_MAJOR_THRESHOLD = 0.25

_COUNT_COLUMNS = ["stored", "staged"]


def compute_drift(staging: DataFrame, star: Star) -> DataFrame:
    """Compute the drift of each feature between ``staging`` and ``star``. Returns no rows if either is empty.

    ``psi`` is the population stability index, smoothed by adding 0.5 to every count so that it stays finite when
    a value appears in only one dataset. Null counts as a value, so a feed that stops populating a column is
    detected. ``verdict`` is 'stable', 'shifted' or 'changed'. ``top_value`` is the largest contributor to the PSI,
    reported with its percentage of each dataset.
    """
    feature_window = Window.partitionBy("trait")
    counts = _count_feature_values(staging, star).withColumns(
        {
            "values": count("*").over(feature_window),
            **{
                f"all_{count_col}": F.sum(count_col).over(feature_window)
                for count_col in _COUNT_COLUMNS
            },
        }
    )

    def smoothed_share(count_col: str) -> Column:
        return (col(count_col) + 0.5) / (col(f"all_{count_col}") + col("values") / 2)

    psi = col("psi")
    return (
        counts.filter((col("all_stored") > 0) & (col("all_staged") > 0))
        .withColumn(
            "part",
            (smoothed_share("staged") - smoothed_share("stored"))
            * log(smoothed_share("staged") / smoothed_share("stored")),
        )
        .withColumn("psi", F.sum("part").over(feature_window))
        .withColumn(
            "place",
            row_number().over(
                feature_window.orderBy(F.round("part", 12).desc(), "value")
            ),
        )
        .filter(col("place") == 1)
        .select(
            "trait",
            psi,
            when(psi < PSI_MODERATE_THRESHOLD, "stable")
            .when(psi < PSI_MAJOR_THRESHOLD, "shifted")
            .otherwise("changed"),
            "value",
            *(
                percentage(count_col, f"all_{count_col}")
                for count_col in _COUNT_COLUMNS
            ),
        )
        .toDF("trait", "psi", "verdict", "top_value", "stored_pct", "staged_pct")
    )


def _count_feature_values(staging: DataFrame, star: Star) -> DataFrame:
    """Count ``stored`` and ``staged`` rows per ``trait`` and ``value``, scanning each dataset once."""
    stored_df = star.facts_with(
        date=["full_date"],
        merchant=["category"],
        customer=["gender", "state"],
        how="left",
    )
    staged_df = staging.select("*", purchase_time(), col("amt").alias("amount"))

    def count_by_features(df: DataFrame, count_col: str) -> DataFrame:
        binned = df.withColumns(
            {"hour": hour("full_date"), "amount_band": amount_band(col("amount"))}
        )
        counts = binned.groupBy(DRIFT_FEATURES).agg(count("*").alias(count_col))
        return counts.select(
            count_col, *(col(feature).cast("string") for feature in DRIFT_FEATURES)
        )

    combined = (
        count_by_features(stored_df, "stored")
        .unionByName(count_by_features(staged_df, "staged"), allowMissingColumns=True)
        .fillna(0, _COUNT_COLUMNS)
    )
    sums = [F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS]
    raw_value_counts = (
        combined.unpivot(_COUNT_COLUMNS, DRIFT_FEATURES, "trait", "value")
        .groupBy("trait", "value")
        .agg(*sums)
    )
    return merge_spellings(raw_value_counts, ["value"], *sums, exact=["trait"])
