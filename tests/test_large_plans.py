"""Test large-table query plans (salted or pruned joins) by forcing them on small tables."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from cardlens.detection import queries as detection
from cardlens.models.segments import customer_profiles
from cardlens.plans import queries as plans
from cardlens.reports import queries as reports
from cardlens.schema import ARCHIVE_TABLE, STAGING_TABLE, STAR_SCHEMAS
from cardlens.session import run_concurrently
from cardlens.sources.folder import read_star
from cardlens.sources.scratch import materialize
from cardlens.star import queries as star
from tests.comparing import (
    assert_plan_scales,
    assert_samples_only_scans,
    get_physical_plan,
    watching_writes,
)

LOAD_QUERIES = [
    plans.import_csv_to_staging,
    plans.refresh_star,
    plans.upsert_dim_customer,
    plans.merge_fact_transactions,
    plans.repair_fact_transactions,
    plans.dashboard_extract,
    star.fact_key_lookup,
    star.customer_history,
]
MERGE_QUERIES = [
    star.fact_key_lookup,
    plans.upsert_dim_customer,
    plans.merge_fact_transactions,
    plans.refresh_monthly_summary,
]
ANALYSIS_QUERIES = [
    reports.kpi_cube,
    detection.anomalous_transactions,
    detection.card_velocity,
    detection.double_charges,
    detection.fraud_episodes,
    detection.compromised_merchants,
    detection.cardholder_identities,
    detection.fraud_rings,
    detection.merchant_risk_propagation,
]


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Disable broadcast joins and treat any key with 0.5% of the rows as a hot key."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cardlens.operators.joins.HOT_SHARE", 0.02)
    monkeypatch.setattr("cardlens.operators.joins._SAMPLED_SHARE", 1.0)


def test_hot_foreign_keys_are_salted(spark, awkward_dir, nothing_is_small):
    assert "_salt" in get_physical_plan(
        reports.fraud_by_home_distance(spark, awkward_dir)
    )


def test_hot_key_detection_does_not_recompute_shuffles(
    spark, empty_dir, nothing_is_small
):
    jobs = [
        partial(query, spark, empty_dir)
        for query in (detection.cardholder_identities, detection.fraud_rings)
    ]
    with watching_writes(assert_samples_only_scans):
        run_concurrently(
            spark, [*jobs, partial(customer_profiles, read_star(spark, empty_dir))]
        )
        with pytest.raises(AssertionError, match="Sample"):
            materialize(spark.range(9).distinct().sample(0.5))


def test_plan_check_detects_unscalable_operators_in_materialized_steps(
    spark, sample_dir, warehouse
):
    facts_df = read_star(spark, sample_dir).facts
    with watching_writes(assert_plan_scales):
        with pytest.raises(AssertionError, match="NestedLoop"):
            materialize(facts_df.crossJoin(spark.range(2)))
        with pytest.raises(AssertionError, match="rows in one window"):
            warehouse.table("ranked").replace(
                facts_df.selectExpr("rank() OVER (ORDER BY amount) AS place")
            )
