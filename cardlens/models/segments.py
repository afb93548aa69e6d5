"""Customer segmentation by purchase category."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from cardlens.functions.row_rules import all_present
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.numbering import with_sequential_ids
from cardlens.operators.spelling import build_id_lookup, merge_spellings
from cardlens.session import run_concurrently
from cardlens.sources.literals import create_literal_df
from cardlens.sources.scratch import materialize
from cardlens.star.model import Star

_OUTPUT_SCHEMA = "customer_id bigint, txns bigint, segment int, distance double"


def customer_profiles(star: Star, min_txns: int = 10) -> DataFrame:
    """Return ``txns`` and a ``profile`` of category shares per customer with at least ``min_txns`` categorized rows."""
    spellings_df = (
        star.merchants.select("category").filter(all_present("category")).distinct()
    )
    categories_df = with_sequential_ids(
        merge_spellings(spellings_df, ["category"]), "category_no", ["category"]
    )
    lookup_df = materialize(
        build_id_lookup(spellings_df, categories_df, ["category"], "category_no")
    )
    merchants_df = materialize(
        skew_aware_join(star.merchants, lookup_df, "category").select(
            "merchant_id", "category_no"
        )
    )
    facts_df = skew_aware_join(
        star.facts.filter(all_present("customer_id")),
        merchants_df,
        "merchant_id",
        hot=star.hot_keys,
    )

    # The collected map is bounded: each customer has at most one entry per category.
    counts_df = (
        facts_df.groupBy("customer_id", "category_no")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("txns"),
            map_from_entries(collect_list(struct("category_no", "count"))).alias(
                "counts"
            ),
        )
        .filter(col("txns") >= min_txns)
    )
    category_ids = sequence(lit(1), lit(categories_df.count()))
    profile = transform(
        category_ids, lambda i: zeroifnull(try_element_at("counts", i)) / col("txns")
    )
    return counts_df.select("customer_id", "txns", profile.alias("profile"))


def customer_segments(
    star: Star, segments: int = 5, min_txns: int = 10, num_runs: int = 4
) -> DataFrame:
    """Cluster customer profiles with k-means, keeping the lowest-cost model from ``num_runs`` different seeds.

    Segments are numbered from 1 in order of their smallest customer ID. ``distance`` is the Euclidean distance
    from the customer's profile to the segment centroid.
    """
    profiles_df = materialize(customer_profiles(star, min_txns))
    spark = profiles_df.sparkSession
    first_row = profiles_df.first()
    if first_row is None:
        return create_literal_df(spark, [], _OUTPUT_SCHEMA)

    # Deduplicate profiles into weighted points so that a frequent profile cannot become several initial centroids.
    points = _with_features(materialize(profiles_df.groupBy("profile").count()))
    models = run_concurrently(
        spark,
        [partial(_fit_kmeans, points, segments, seed) for seed in range(num_runs)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions_df = best_model.transform(_with_features(profiles_df))

    mean_profile = array(
        *(avg(col("profile")[i]) for i in range(len(first_row.profile)))
    )
    centroids_df = (
        predictions_df.groupBy("prediction")
        .agg(mean_profile.alias("centre"), F.min("customer_id").alias("first_customer"))
        .withColumn("segment", row_number().over(Window.orderBy("first_customer")))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per segment.
    return predictions_df.join(broadcast(centroids_df), "prediction").select(
        "customer_id", "txns", "segment", distance.alias("distance")
    )


def _with_features(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.withColumn("features", array_to_vector(col("profile")))


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    return KMeans(
        k=segments, seed=seed, weightCol="count", initSteps=3, maxIter=100, tol=1e-4
    ).fit(points)
