"""Top-level KPI, category and merchant reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank

from cardlens.reports.rollups import (
    Rollups,
    rollup_total_aggs,
    sort_small_report,
    select_report_columns,
    time_span_aggs,
    sum_totals_by,
    sum_totals_by_text,
)


def overall_kpis(rollups: Rollups) -> DataFrame:
    """Return one row of KPIs for the whole fact table, including rows with unmatched foreign keys."""
    totals = rollups.by_amount_band.agg(
        *rollup_total_aggs(),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount")
    )
    return select_report_columns(
        totals,
        "txns",
        "revenue",
        "avg_amount",
        "max_amount",
        "min_amount",
        "frauds",
        "fraud_pct",
    )


def executive_summary(rollups: Rollups) -> DataFrame:
    """Return one row with the period covered, volume, revenue, fraud rate and total loss."""
    totals = rollups.by_time.agg(*time_span_aggs(), *rollup_total_aggs())
    return select_report_columns(
        totals,
        "first_ts",
        "last_ts",
        "txns",
        "revenue",
        "frauds",
        "fraud_pct",
        "fraud_loss",
    )


def yearly_kpis(rollups: Rollups) -> DataFrame:
    """Return yearly volume, revenue and fraud metrics, sorted by year."""
    yearly_totals = sum_totals_by(rollups.by_time, "year")
    return sort_small_report(
        select_report_columns(
            yearly_totals,
            "year",
            "txns",
            "revenue",
            "avg_amount",
            "frauds",
            "fraud_pct",
        ),
        "year",
    )


def category_summary(rollups: Rollups) -> DataFrame:
    """Return revenue and fraud metrics per merchant category."""
    category_totals = sum_totals_by_text(rollups.by_merchant, "category")
    return select_report_columns(
        category_totals,
        "category",
        "txns",
        "revenue",
        "frauds",
        "fraud_pct",
        "avg_amount",
    )


def category_ranking(rollups: Rollups) -> DataFrame:
    """Rank categories by revenue and by rounded fraud rate. Ties share a rank and leave a gap."""
    categories = select_report_columns(
        sum_totals_by_text(rollups.by_merchant, "category"),
        "category",
        "revenue",
        "txns",
        "fraud_pct",
    )
    ranks = {
        "revenue_rank": rank().over(Window.orderBy(desc("revenue"))),
        "fraud_rank": rank().over(Window.orderBy(desc("fraud_pct"))),
    }
    return categories.withColumns(ranks).orderBy("revenue_rank", "category")


def top_merchants(rollups: Rollups, n: int = 10) -> DataFrame:
    """Return the top ``n`` merchants by revenue. Merchants that share a name are ranked separately by id."""
    merchants = select_report_columns(
        rollups.by_merchant,
        "merchant_id",
        "merchant_name",
        "category",
        "txns",
        "revenue",
        "frauds",
    )
    return merchants.orderBy(desc("revenue"), "merchant_id").limit(n)
