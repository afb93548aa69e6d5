"""Test report sort order, tie-breaking, missing periods and query plans."""

import re

import pytest

from cardlens.detection.queries import category_anomalies
from cardlens.reports import customers, overview, queries, seasons, trends
from cardlens.reports.rollups import Rollups
from tests.comparing import get_physical_plan
from tests.tables import collect_column, collect_rows, collect_sorted_rows, make_star

ASCENDING_SORT_KEYS = {
    queries.yearly_kpis: ["year"],
    queries.monthly_revenue: ["year", "month"],
    queries.monthly_fraud_trend: ["year", "month"],
    queries.monthly_moving_avg: ["year", "month"],
    queries.yearly_running_total: ["year", "month"],
    queries.hourly_activity: ["hour"],
    queries.fraud_by_amount_band: ["amount_band"],
    queries.fraud_by_age_band: ["age_band"],
    queries.category_ranking: ["revenue_rank"],
}
DESCENDING_SORT_KEYS = {
    queries.fraud_by_category: ["fraud_pct"],
    queries.fraud_by_hour: ["fraud_pct"],
    queries.fraud_by_day_type: ["fraud_pct"],
    queries.weekday_revenue: ["txns"],
    queries.top_merchants: ["revenue"],
    queries.top_customers: ["revenue"],
    queries.top_states: ["revenue"],
    queries.top_jobs_by_fraud_loss: ["fraud_loss"],
    category_anomalies: ["anomalies"],
}


@pytest.mark.parametrize(
    "report",
    ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS,
    ids=lambda report: report.__name__,
)
def test_reports_are_sorted_with_null_as_lowest_value(spark, awkward_dir, report):
    sort_columns = (ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS)[report]
    sort_keys = [
        [(row[name] is not None, row[name]) for name in sort_columns]
        for row in report(spark, awkward_dir).collect()
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=report in DESCENDING_SORT_KEYS)


def test_top_n_breaks_ties_by_smallest_id(spark):
    star = make_star(
        spark,
        *({"merchant_id": i} for i in range(11, 0, -1)),
        {"merchant_id": 0, "amount": None}
    )
    assert collect_column(overview.top_merchants(Rollups(star)), "merchant_id") == list(
        range(1, 11)
    )


def test_tied_categories_share_a_rank_and_leave_a_gap(spark):
    revenues = {"a": 30, "b": 30, "c": 10, "d": None}
    facts = [
        {"merchant_id": ord(name), "category": name, "amount": amount}
        for name, amount in revenues.items()
    ]
    assert collect_column(
        overview.category_ranking(Rollups(make_star(spark, *facts))), "revenue_rank"
    ) == [1, 1, 3, 4]


def test_empty_fact_table_returns_zero_count_and_null_kpis(spark):
    assert collect_rows(overview.overall_kpis(Rollups(make_star(spark)))) == [
        (0, *[None] * 6)
    ]


def test_year_share_is_null_when_annual_revenue_is_zero(spark):
    star = make_star(
        spark, {"at": "2019-01-01", "amount": 5}, {"at": "2019-02-01", "amount": -5}
    )
    report_df = trends.yearly_running_total(Rollups(star))
    assert collect_rows(report_df, "revenue_ytd", "year_share_pct") == [
        ("5.00", None),
        ("0.00", None),
    ]


def test_growth_is_null_when_comparison_month_is_missing(spark):
    revenues = {"2018-12-01": 10, "2019-01-01": 15, "2019-03-01": 30, "2019-12-01": 5}
    star = make_star(
        spark, *({"at": day, "amount": amount} for day, amount in revenues.items())
    )
    growth = collect_rows(
        seasons.category_growth(star).orderBy("year", "month"), "mom_pct", "yoy_pct"
    )
    assert growth == [(None, None), ("50.00", None), (None, None), (None, "-50.00")]


def test_concentration_accumulates_in_descending_revenue_order(spark):
    star = make_star(
        spark,
        *(
            {"customer_id": i, "amount": amount}
            for i, amount in enumerate([10, 60, None, 10])
        )
    )
    assert collect_sorted_rows(customers.revenue_concentration(Rollups(star))) == [
        (0, "10.00", 2, 5, "70.00", "87.50"),
        (1, "60.00", 1, 3, "60.00", "75.00"),
        (2, "0.00", 4, 10, "80.00", "100.00"),
        (3, "10.00", 3, 8, "80.00", "100.00"),
    ]


def test_cohort_retention_spans_year_boundaries_and_inactive_months(spark):
    purchases = [
        (1, "2018-12-31"),
        (2, "2018-12-01"),
        (1, "2019-02-01"),
        (1, "2019-02-28"),
        (3, "2019-02-10"),
    ]
    star = make_star(
        spark,
        *({"customer_id": customer_id, "at": day} for customer_id, day in purchases)
    )
    assert collect_sorted_rows(customers.cohort_retention(star)) == [
        ("2018-12-01", 0, 2, 0, "20.00", "100.00"),
        ("2018-12-01", 2, 1, 0, "20.00", "50.00"),
        ("2019-02-01", 0, 1, 0, "10.00", "100.00"),
    ]


def test_report_prunes_columns_and_aggregates_facts_before_shuffle_join(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(queries.fraud_by_hour(spark, sample_dir))
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "date_id:bigint,hour:tinyint",
        "date_id:bigint,is_fraud:tinyint",
    ]
    assert plan.index("Join") < plan.index("HashAggregate(keys=[date_id")


def test_report_with_small_date_dimension_shuffles_only_on_grouping_key(
    spark, sample_dir
):
    plan = get_physical_plan(queries.fraud_by_hour(spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<date_id:bigint,(\w+):tinyint>", plan) == [
        "is_fraud",
        "hour",
    ]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["hour"]


def test_top_n_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        queries.top_customers(spark, sample_dir)
    )
