"""Train a fraud classifier on earlier labelled transactions and score later ones."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    lower,
    rtrim,
    sqrt,
    try_divide,
    when,
)

from cardlens.functions.exact import percentage, sum_or_zero
from cardlens.functions.risk import fraud_count, is_fraud, is_labelled
from cardlens.models.features import build_transaction_features
from cardlens.sources import files
from cardlens.sources.scratch import materialize
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star

SCORES_TABLE = "fraud_scores"
QUALITY_TABLE = "fraud_model_quality"

FEATURES = ["category_name", "hour", "amount_bin", "distance_bin", "age_decade"]

_NUM_HASH_FEATURES = 2**14
_L2_PENALTY = 2.0
_SCORE_BINS = 10_000


def fit(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the one-hot encoded features of the labelled rows.

    Rows with identical features and label are pre-aggregated into one weighted row. The fit is unchanged,
    but the optimizer iterates over the aggregated counts and the fact table is scanned only once. Unless both
    classes are present, the model predicts the overall fraud rate for every row.
    """
    counts_df = materialize(
        _with_features(features_df)
        .filter(is_labelled())
        .groupBy(*FEATURES, "is_fraud")
        .count()
    )
    num_rows, num_frauds = counts_df.agg(
        sum_or_zero("count"), sum_or_zero(when(is_fraud(), col("count")))
    ).first()
    if num_frauds in (0, num_rows):
        fraud_rate = num_frauds / max(num_rows, 1)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({fraud_rate}) AS score FROM __THIS__"
                )
            ]
        )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    classifier = LogisticRegression(
        labelCol="is_fraud",
        weightCol="count",
        regParam=_L2_PENALTY / num_rows,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, classifier]).fit(counts_df)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return ``transaction_id``, ``is_fraud`` and a non-null fraud probability ``score`` for each row."""
    scored_df = model.transform(_with_features(features_df))
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    return scored_df.select("transaction_id", "is_fraud", "score")


def quality(scores_df: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the labelled scores: counts, fraud rate, mean score and ROC AUC.

    AUC is approximated from a 10,000-bin histogram, with narrower bins near 0, to avoid sorting the scores.
    """
    histogram_df = (
        scores_df.filter(is_labelled())
        .groupBy(floor(sqrt("score") * _SCORE_BINS).alias("bin"))
        .agg(count("*").alias("txns"), fraud_count(), F.sum("score").alias("score_sum"))
        .withColumn("genuine", (col("txns") - col("frauds")).cast("double"))
        .withColumn(
            "genuine_below",
            F.sum("genuine").over(Window.orderBy("bin")) - col("genuine") / 2,
        )
    )
    concordant_pairs = F.sum(col("frauds") * col("genuine_below"))
    return histogram_df.agg(
        sum_or_zero("txns").alias("txns"),
        sum_or_zero("frauds").alias("frauds"),
        try_divide(F.sum("frauds"), F.sum("txns")).alias("fraud_share"),
        try_divide(F.sum("score_sum"), F.sum("txns")).alias("mean_score"),
        try_divide(concordant_pairs, F.sum("frauds") * F.sum("genuine")).alias(
            "roc_auc"
        ),
    )


def alert_thresholds(scores_df: DataFrame) -> DataFrame:
    """Compute alert counts, precision and recall for labelled rows scoring at least ``threshold_pct`` percent.

    Returns one row for each integer percentage at which the results change.
    """
    histogram_df = (
        scores_df.filter(is_labelled())
        .groupBy(floor(col("score") * 100).cast("int").alias("threshold_pct"))
        .agg(count("*").alias("txns"), fraud_count())
    )
    descending_window = Window.orderBy(desc("threshold_pct"))
    cumulative_df = histogram_df.select(
        "threshold_pct",
        F.sum("txns").over(descending_window).alias("flagged"),
        F.sum("frauds").over(descending_window).alias("caught"),
        F.sum("frauds").over(Window.partitionBy()).alias("all_frauds"),
    )
    metrics = {
        "precision_pct": percentage("caught", "flagged"),
        "recall_pct": percentage("caught", "all_frauds"),
    }
    return (
        cumulative_df.withColumns(metrics).drop("all_frauds").orderBy("threshold_pct")
    )


def train_and_score(star: Star, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train on fact rows before ``cutoff``, score those on or after it, and return the persisted scores.

    The model is saved to a new directory and reloaded for scoring, so the saved model is the one that gets
    evaluated. Its path and holdout metrics are written to ``QUALITY_TABLE``.
    """
    features_df = build_transaction_features(star)
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    models_dir = warehouse.job_folder("fraud_model")
    model_path = (
        f"{models_dir}/model-{len(files.list_names(warehouse.spark, models_dir)) + 1}"
    )
    fit(features_df.filter(col("full_date") < cutoff_ts)).save(model_path)

    holdout_df = features_df.filter(col("full_date") >= cutoff_ts)
    scores_df = warehouse.table(SCORES_TABLE).replace(
        score(PipelineModel.load(model_path), holdout_df)
    )
    warehouse.table(QUALITY_TABLE).replace(
        quality(scores_df).withColumn("model", lit(model_path))
    )
    return scores_df


def _with_features(features_df: DataFrame) -> DataFrame:
    """Add ``category_name``, normalized by a fixed rule so that saved models stay valid when new spellings appear."""
    return features_df.withColumn("category_name", lower(rtrim("category")))
