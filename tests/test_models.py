"""Test models against independent reference fits and held-out labels."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, to_date, when

from cardlens.functions.sql import STAR_JOIN, collation_key
from cardlens.models import forecast, novelty, queries, risk_factors, scoring, segments
from cardlens.reports.sql import CATEGORY_MONTHS
from cardlens.schema import FACT_TABLE
from cardlens.sources.folder import read_star
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star
from tests.comparing import assert_plan_scales, run_duckdb_query
from tests.tables import collect_column, collect_rows, collect_sorted_rows, make_star

CUTOFF_DATE = date(2019, 7, 1)


def roc_auc(labelled_scores) -> float:
    pdf = pd.DataFrame(
        [pair for pair in labelled_scores if pair[0] in (0, 1)],
        columns=["label", "score"],
    )
    fraud_count = pdf.label.sum()
    return (pdf.score.rank()[pdf.label == 1].mean() - (fraud_count + 1) / 2) / (
        len(pdf) - fraud_count
    )


def test_holdout_scores_have_high_auc_and_are_calibrated(
    spark, warehouse, large_sample_dir
):
    scores_df = scoring.train_and_score(
        read_star(spark, large_sample_dir), warehouse, CUTOFF_DATE
    )
    labelled_scores = collect_rows(scores_df, "is_fraud", "score")
    metrics = warehouse.table(scoring.QUALITY_TABLE).read().first()
    assert all(0 <= score <= 1 for _, score in labelled_scores)
    assert roc_auc(labelled_scores) >= 0.9
    assert metrics.roc_auc == pytest.approx(roc_auc(labelled_scores), abs=1e-3)
    assert 0.5 < metrics.mean_score / metrics.fraud_share < 2
    assert PipelineModel.load(metrics.model).stages


def test_scoring_has_no_label_leakage_and_covers_edge_case_rows(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    is_holdout = to_date("full_date") >= lit(CUTOFF_DATE)
    relabelled_df = star.dated_facts().withColumn(
        "is_fraud", when(is_holdout, 1).otherwise(col("is_fraud"))
    )
    relabelled_star = Star(
        lambda name: (
            relabelled_df.drop("full_date") if name == FACT_TABLE else star.table(name)
        )
    )
    original_scores, relabelled_scores = (
        dict(
            collect_rows(
                scoring.train_and_score(
                    variant, Warehouse.temporary(spark), CUTOFF_DATE
                ),
                "transaction_id",
                "score",
            )
        )
        for variant in (star, relabelled_star)
    )
    assert len(original_scores) == star.dated_facts().where(is_holdout).count() > 0
    assert len(set(original_scores.values())) > 10
    assert original_scores == pytest.approx(relabelled_scores, rel=1e-4)


@pytest.mark.parametrize(("earlier_label", "share"), [(1, 1.0), (None, 0.0)])
def test_scores_fall_back_to_fraud_rate_when_a_class_is_missing(
    spark, warehouse, earlier_label, share
):
    star = make_star(
        spark,
        {"at": "2019-06-30 23:59:59", "is_fraud": earlier_label},
        {"at": "2019-07-01"},
    )
    assert collect_rows(scoring.train_and_score(star, warehouse, CUTOFF_DATE)) == [
        (2, 0, share)
    ]


def test_alert_thresholds_flag_labelled_scores_at_or_above_threshold(spark):
    scores_df = spark.sql(
        "VALUES (1, 1D), (0, 0.5D), (1, 0.509D), (NULL, 0.7D), (0, 1e-3), (1, 0D) AS (is_fraud, score)"
    )
    assert collect_rows(scoring.alert_thresholds(scores_df)) == [
        (0, 5, 3, "60.00", "100.00"),
        (50, 3, 2, "66.67", "66.67"),
        (100, 1, 1, "100.00", "33.33"),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_odds_ratios_minimise_row_level_regularised_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT hour IN (22, 23), is_weekend = 1, amount > 500, {collation_key("category")} = {collation_key("'online_shopping'")},
            date_of_birth <= DATE '1955-06-30', true, is_fraud
        FROM {STAR_JOIN} WHERE is_fraud IN (0, 1)"""
    rows = np.nan_to_num(np.array(run_duckdb_query(sql, data_dir)[1], dtype=float))
    design_matrix, labels = rows[:, :-1], rows[:, -1]

    factors, txns, ratios = zip(
        *queries.fraud_risk_factors(spark, data_dir).collect(), strict=True
    )
    weights = np.log(ratios)
    errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
    gradient = design_matrix.T @ errors / len(rows) + 2 * 0.00005 * weights * [
        1,
        1,
        1,
        1,
        1,
        0,
    ]
    assert factors == ("night", "weekend", "large", "online", "senior", "intercept")
    assert list(txns) == design_matrix.sum(axis=0).tolist()
    assert np.abs(gradient).max() < 1e-12


def test_odds_ratios_require_both_classes_and_handle_perfect_separation(spark):
    assert risk_factors.odds_ratios(make_star(spark, {}, {"is_fraud": None})).isEmpty()
    ratios_df = risk_factors.odds_ratios(
        make_star(spark, {}, {"is_fraud": 1, "amount": 900})
    )
    ratios = dict(collect_rows(ratios_df, "factor", "odds_ratio"))
    assert ratios["large"] > 1000
    assert [ratios["night"], ratios["weekend"]] == pytest.approx([1, 1])


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT customer_id, {collation_key("category")} FROM fact_transactions JOIN dim_merchant USING (merchant_id)
        WHERE customer_id IS NOT NULL AND category IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) >= 10"""
    purchases = pd.DataFrame(run_duckdb_query(sql, data_dir)[1])
    profiles = pd.crosstab(purchases[0], purchases[1], normalize="index")
    actual = (
        queries.customer_segments(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )

    centroids = profiles.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.segment - 1]
    assert list(actual.index) == list(profiles.index)
    assert list(actual.segment.unique()) == [1, 2, 3, 4, 5]
    assert actual.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segment_count_is_capped_by_distinct_profiles(spark):
    purchases = [
        (1, 1, "fuel"),
        (2, 2, "cafés"),
        (3, 3, "FUEL "),
        (4, 4, None),
        (None, 1, "fuel"),
    ]
    star = make_star(
        spark,
        *(
            {"customer_id": customer, "merchant_id": merchant, "category": category}
            for customer, merchant, category in purchases
        ),
    )
    assert collect_sorted_rows(segments.customer_segments(star, min_txns=1)) == [
        (1, 1, 1, 0.0),
        (2, 1, 2, 0.0),
        (3, 1, 1, 0.0),
    ]


def test_forecasts_match_numpy_least_squares(spark, sample_dir):
    def build_features(index):
        return [index - 24_000, *np.eye(12)[index % 12]]

    history = defaultdict(dict)
    for category, year, month, revenue in run_duckdb_query(CATEGORY_MONTHS, sample_dir)[
        1
    ]:
        history[category][12 * year + month] = float(revenue)
    latest_index = max(max(months) for months in history.values())
    expected = {}
    for category, months in history.items():
        weights = np.linalg.lstsq(
            [build_features(index) for index in months], list(months.values())
        )[0]
        expected |= {
            (category, index, len(months)): build_features(index) @ weights
            for index in range(latest_index + 1, latest_index + 7)
        }

    forecast_df = queries.category_revenue_forecast(spark, sample_dir)
    assert_plan_scales(forecast_df)
    actual = {
        (name, 12 * year + month, month_count): value
        for name, year, month, month_count, value in forecast_df.collect()
    }
    assert actual == pytest.approx(expected)


def test_forecasts_extrapolate_trend_and_seasonality_and_skip_short_or_incomplete_histories(
    spark,
):
    def make_monthly_facts(merchant_id, category, month_offsets):
        """Build facts whose revenue grows by 2 per month from January 2017, plus 50 each December."""
        merchant = {"merchant_id": merchant_id, "category": category}
        return [
            {
                **merchant,
                "at": f"{2017 + n // 12}-{n % 12 + 1:02}-15",
                "amount": 100 + 2 * n + 50 * (n % 12 == 11),
            }
            for n in month_offsets
        ]

    variants_with_gap = make_monthly_facts(1, "cafés", range(10)) + make_monthly_facts(
        2, "CAFES", range(11, 30)
    )
    too_short = make_monthly_facts(3, "fuel", range(10, 33))
    no_january = make_monthly_facts(4, "toys", [n for n in range(33) if n % 12])
    with_nulls = [
        {"merchant_id": 2, "category": "CAFES", "at": "2020-05-01", "amount": None},
        *make_monthly_facts(5, None, [50]),
    ]
    star = make_star(spark, *variants_with_gap, *too_short, *no_january, *with_nulls)

    expected = {
        (2019, 10): 166,
        (2019, 11): 168,
        (2019, 12): 220,
        (2020, 1): 172,
        (2020, 2): 174,
        (2020, 3): 176,
    }
    actual = collect_sorted_rows(forecast.category_forecast(star))
    assert actual == [
        ("CAFES", *month, 29, pytest.approx(revenue))
        for month, revenue in expected.items()
    ]


def test_anomaly_scores_rank_fraud_high_without_labels(spark, sample_dir):
    star = read_star(spark, sample_dir)
    unlabelled_df = star.facts.withColumn("is_fraud", lit(None))
    scores_df = novelty.anomaly_scores(
        Star(lambda name: unlabelled_df if name == FACT_TABLE else star.table(name))
    )
    assert (
        roc_auc(
            collect_rows(
                scores_df.join(star.facts, "transaction_id"), "is_fraud", "score"
            )
        )
        > 0.85
    )


def test_anomaly_scores_report_main_reason(spark):
    edge_cases = [
        {"amount": 5000},
        {"at": "2019-01-05 03:00"},
        {"amount": None, "date_id": None, "merchant_id": None},
    ]
    scores_df = novelty.anomaly_scores(
        make_star(spark, *edge_cases, *[{}] * 62)
    ).orderBy("transaction_id")
    assert collect_column(scores_df, "main_reason")[:2] == ["amount", "time"]
    assert collect_column(scores_df, "score")[:4] == pytest.approx(
        [5.79, 5.79, 0, -0.19], abs=0.01
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fraud_scoring,
        queries.fraud_score_thresholds,
        queries.fraud_risk_factors,
        queries.customer_segments,
        queries.category_revenue_forecast,
        queries.unlabelled_anomaly_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
