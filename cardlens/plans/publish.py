"""Publishing reports and dashboard data as tables."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardlens.detection import outliers
from cardlens.functions.bands import age_band, amount_band
from cardlens.operators.joins import union_all
from cardlens.reports import customers, fraud, overview, seasons, trends
from cardlens.reports.rollups import Rollups
from cardlens.schema import MONEY
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.literals import create_literal_df
from cardlens.sources.versions import Version
from cardlens.sources.warehouse import Table, Warehouse
from cardlens.star.model import Star

STANDARD_REPORTS = (
    "overall_kpis",
    "category_summary",
    "top_merchants",
    "yearly_kpis",
    "fraud_by_category",
    "fraud_by_hour",
    "fraud_by_amount_band",
    "fraud_by_day_type",
    "monthly_revenue",
    "weekday_revenue",
    "hourly_activity",
    "monthly_fraud_trend",
    "top_customers",
    "fraud_by_gender",
    "fraud_by_age_band",
    "top_jobs_by_fraud_loss",
    "category_ranking",
    "monthly_moving_avg",
    "yearly_running_total",
    "category_anomalies",
)

# Each entry is (page, visual type, source report).
DASHBOARD_VISUALS = (
    ("summary", "figure cards", "executive_summary"),
    ("summary", "columns", "yearly_kpis"),
    ("summary", "bars", "category_summary"),
    ("summary", "ranked list", "top_merchants"),
    ("fraud", "figure cards", "riskiest_segments"),
    ("fraud", "columns", "fraud_by_hour"),
    ("fraud", "columns", "fraud_by_amount_band"),
    ("fraud", "bars", "fraud_by_category"),
    ("fraud", "bars", "fraud_by_day_type"),
    ("time", "lines", "monthly_moving_avg"),
    ("time", "lines", "monthly_fraud_trend"),
    ("time", "lines", "yearly_running_total"),
    ("time", "heatmap", "weekday_hour_heatmap"),
    ("time", "heatmap", "category_seasonality"),
    ("customers_and_geography", "columns", "fraud_by_age_band"),
    ("customers_and_geography", "bars", "fraud_by_gender"),
    ("customers_and_geography", "ranked list", "top_jobs_by_fraud_loss"),
    ("customers_and_geography", "ranked list", "top_customers"),
    ("customers_and_geography", "ranked list", "top_states"),
    ("customers_and_geography", "map", "state_summary"),
)

_CONTROL_TOTAL_TYPES = {"txns": "bigint", "revenue": MONEY, "frauds": "bigint"}


@scratch.scope()
def publish_reports(
    star: Star,
    target: Warehouse,
    as_of: date | None = None,
    names: Iterable[str] = STANDARD_REPORTS,
) -> dict[str, DataFrame]:
    """Write each report to a table of the same name, overwriting any existing one, and return the stored reports.

    The reports share one fact table scan per dimension. No report is published until all have been written.
    """
    report_builders = _get_report_builders(Rollups(star).stored(), as_of)

    def write_draft(name: str) -> tuple[str, Version]:
        return name, target.table(name).draft(report_builders[name]())

    drafts = dict(
        run_concurrently(target.spark, [partial(write_draft, name) for name in names])
    )
    target.publish(drafts)
    return {name: version.read(target.spark) for name, version in drafts.items()}


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count and its sums of txns, revenue and frauds (null for missing columns)."""
    return union_all(
        df.agg(
            lit(name).alias("report"),
            count("*").alias("n_rows"),
            *(
                (F.sum(column) if column in df.columns else lit(None))
                .cast(dtype)
                .alias(column)
                for column, dtype in _CONTROL_TOTAL_TYPES.items()
            ),
        )
        for name, df in reports.items()
    )


def publish_dashboard_pages(
    star: Star, target: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Write the source table for each dashboard visual, and a ``dashboard_visuals`` manifest listing them by page.

    Returns the manifest, which includes each table's control totals.
    """
    published_reports = publish_reports(
        star, target, as_of, [report for _, _, report in DASHBOARD_VISUALS]
    )
    visuals_df = create_literal_df(
        target.spark, DASHBOARD_VISUALS, "page string, visual string, report string"
    )
    manifest_df = visuals_df.join(
        compute_control_totals(published_reports), "report"
    ).select(*visuals_df.columns, "n_rows", *_CONTROL_TOTAL_TYPES)
    return target.table("dashboard_visuals").replace(manifest_df)


def publish_extract(star: Star, table: Table, as_of: date | None = None) -> DataFrame:
    """Write the star schema as a denormalized table partitioned by year and month, and return the stored table.

    There is one row per fact. If a foreign key has no match in its dimension, that dimension's columns are null.
    """
    date_parts = [col(name).cast("int") for name in ("year", "month", "hour")]
    denormalized_df = star.facts_with(
        date=["full_date", *date_parts, "weekday"],
        merchant=["merchant_name", "category"],
        customer=[
            "gender",
            "job",
            "city",
            "state",
            age_band("date_of_birth", as_of).alias("age_band"),
        ],
        how="left",
    ).select(
        "transaction_id",
        "amount",
        col("is_fraud").cast("int"),
        *("full_date", "year", "month", "hour", "weekday"),
        *("merchant_name", "category", "gender", "job", "city", "state"),
        amount_band(col("amount")).alias("amount_band"),
        "age_band",
    )
    # Rebalance to avoid small files in each month partition and to split large months across tasks.
    return table.replace(
        denormalized_df.hint("rebalance", "year", "month"),
        partition_by=["year", "month"],
    )


def _get_report_builders(
    rollups: Rollups, as_of: date | None
) -> dict[str, Callable[[], DataFrame]]:
    """Map each publishable report's name to a zero-argument function that builds it."""
    rollup_reports = (
        overview.overall_kpis,
        overview.executive_summary,
        overview.yearly_kpis,
        overview.category_summary,
        overview.category_ranking,
        overview.top_merchants,
        fraud.fraud_by_category,
        fraud.fraud_by_hour,
        fraud.fraud_by_amount_band,
        fraud.fraud_by_day_type,
        trends.monthly_revenue,
        trends.monthly_fraud_trend,
        trends.weekday_revenue,
        trends.hourly_activity,
        trends.monthly_moving_avg,
        trends.yearly_running_total,
        trends.weekday_hour_heatmap,
        trends.daily_fraud_trend,
        customers.top_customers,
        customers.fraud_by_gender,
        customers.top_jobs_by_fraud_loss,
        customers.state_summary,
        customers.top_states,
    )
    builders = [
        *(partial(report, rollups) for report in rollup_reports),
        partial(customers.fraud_by_age_band, rollups, as_of),
        partial(fraud.riskiest_segments, rollups, as_of),
        partial(outliers.category_anomalies, rollups.star),
        partial(seasons.category_seasonality, rollups.star),
    ]
    return {builder.func.__name__: builder for builder in builders}
