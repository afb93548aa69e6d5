"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from cardlens.detection.sql import CATEGORISED_FACTS
from cardlens.functions.sql import DATED_FACTS
from cardlens.sketches import queries, summaries
from tests.comparing import run_duckdb_query


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent_at_every_rollup_level(
    spark, data_dir
):
    sql = f"""
        SELECT year(full_date) AS y, month(full_date) AS m, count(*), count(DISTINCT customer_id)
        FROM {DATED_FACTS} WHERE customer_id IS NOT NULL GROUP BY ROLLUP (y, m) HAVING count(*) > 0"""
    exact = {row[:2]: row[2:] for row in run_duckdb_query(sql, data_dir)[1]}
    actual = queries.approx_active_customers(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for level, year, month, txns, estimate in actual:
        exact_txns, exact_customers = exact[year, month]
        assert (level, txns) == (
            "month" if month else "year" if year else "all",
            exact_txns,
        )
        assert abs(estimate - exact_customers) <= max(2, 0.05 * exact_customers)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT category, is_fraud, list(amount ORDER BY amount) FROM {CATEGORISED_FACTS} GROUP BY ALL"
    exact = {row[:2]: row[2] for row in run_duckdb_query(sql, data_dir)[1]}
    actual = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for category, label, txns, *estimates in actual:
        amounts = exact[category, label]
        tolerance = 0.001 * txns + 1
        assert txns == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * txns <= max_rank + tolerance


def assert_heavy_hitters_found(facts_df, heavy_hitters):
    for scope, scope_df in (
        ("all", facts_df),
        ("fraud", facts_df.filter("is_fraud = 1")),
    ):
        counts = dict(
            scope_df.filter("merchant_id IS NOT NULL")
            .groupBy("merchant_id")
            .count()
            .collect()
        )
        total = sum(counts.values())
        rows_by_merchant = {
            row.merchant_id: row for row in heavy_hitters if row.scope == scope
        }
        assert {
            merchant_id
            for merchant_id, count in counts.items()
            if count >= 0.01 * total
        } <= set(rows_by_merchant)
        for merchant_id, row in rows_by_merchant.items():
            assert row.scope_txns == total
            assert counts[merchant_id] >= 0.005 * total
            assert abs(row.est_txns - counts[merchant_id]) <= 0.001 * total


def test_finds_heavy_hitter_merchants(spark, data_dir):
    facts_df = spark.read.parquet(f"{data_dir}/fact_transactions.parquet")
    assert_heavy_hitters_found(
        facts_df, queries.approx_heavy_merchants(spark, data_dir).collect()
    )


def test_finds_heavy_hitter_merchants_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    merchant_id = (
        when(row_id % 100 < 40, row_id % 100)
        .when(row_id % 250 == 50, -1)
        .otherwise(row_id + 100)
    )
    facts_df = spark.range(300_000, numPartitions=6).select(
        merchant_id.alias("merchant_id"), (row_id % 3).alias("is_fraud")
    )
    assert_heavy_hitters_found(
        facts_df, summaries.find_heavy_hitter_merchants(facts_df).collect()
    )
