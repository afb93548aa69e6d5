"""Fraud rate and loss reports by segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from cardlens.functions.bands import AMOUNT_BAND_LABELS, band_label, day_type
from cardlens.functions.geo import great_circle_km, home_position, shop_position
from cardlens.functions.risk import fraud_count, fraud_loss
from cardlens.functions.row_rules import all_present
from cardlens.operators.joins import union_all
from cardlens.reports.customers import fraud_by_age_band
from cardlens.reports.rollups import (
    Rollups,
    sort_small_report,
    select_report_columns,
    sum_totals_by,
    sum_totals_by_text,
)
from cardlens.star.model import Star

DISTANCE_EDGES_KM = (25, 100, 500)


def fraud_by_category(rollups: Rollups) -> DataFrame:
    """Return the fraud rate and loss per merchant category, highest rate first."""
    category_totals = sum_totals_by_text(rollups.by_merchant, "category")
    report = select_report_columns(
        category_totals, "category", "txns", "frauds", "fraud_pct", "fraud_loss"
    )
    return report.orderBy(desc("fraud_pct"), "category")


def fraud_by_hour(rollups: Rollups) -> DataFrame:
    """Return the fraud rate per hour of the day, highest rate first."""
    report = select_report_columns(
        sum_totals_by(rollups.by_time, "hour"), "hour", "txns", "frauds", "fraud_pct"
    )
    return sort_small_report(report, desc("fraud_pct"), "hour")


def fraud_by_amount_band(rollups: Rollups) -> DataFrame:
    """Return the fraud rate and loss for five amount bands, sorted by band."""
    band_totals = rollups.by_amount_band.withColumn(
        "amount_band", band_label("amount_band", AMOUNT_BAND_LABELS)
    )
    return sort_small_report(
        select_report_columns(
            band_totals, "amount_band", "txns", "frauds", "fraud_pct", "fraud_loss"
        ),
        "amount_band",
    )


def fraud_by_day_type(rollups: Rollups) -> DataFrame:
    """Compare weekend and weekday fraud rates. A null ``is_weekend`` gets a separate row, labeled as a weekday."""
    day_type_totals = sum_totals_by(rollups.by_time, "is_weekend").withColumn(
        "day_type", day_type(col("is_weekend"))
    )
    report = select_report_columns(
        day_type_totals,
        "is_weekend",
        "day_type",
        "txns",
        "frauds",
        "fraud_pct",
        "avg_amount",
    )
    return sort_small_report(report, desc("fraud_pct"), "is_weekend")


def riskiest_segments(rollups: Rollups, as_of: date | None = None) -> DataFrame:
    """Return the hour, category, age band and amount band with the highest fraud rate, regardless of segment size."""
    reports = {
        "hour": fraud_by_hour(rollups),
        "category": fraud_by_category(rollups),
        "age_band": fraud_by_age_band(rollups, as_of),
        "amount_band": fraud_by_amount_band(rollups),
    }
    return union_all(
        report.filter(all_present(dimension, "fraud_pct"))
        .orderBy(desc("fraud_pct"), dimension)
        .limit(1)
        .select(
            lit(dimension).alias("dimension"),
            col(dimension).cast("string").alias("segment"),
            "txns",
            "frauds",
            "fraud_pct",
        )
        for dimension, report in reports.items()
    )


def fraud_by_home_distance(star: Star) -> DataFrame:
    """Return the fraud rate and loss by distance from the cardholder's home to the merchant."""
    distance_km = col("km")
    band = coalesce(
        when(distance_km.isNull(), "unknown"),
        *(when(distance_km < edge, f"under_{edge}") for edge in DISTANCE_EDGES_KM),
        lit(f"{DISTANCE_EDGES_KM[-1]}_plus"),
    )
    totals = (
        star.facts_with(merchant=[shop_position()], customer=[home_position()])
        .withColumn("km", great_circle_km("home", "shop"))
        .groupBy(band.alias("distance_band"))
        .agg(count("*").alias("txns"), fraud_count(), fraud_loss())
    )
    return select_report_columns(
        totals, "distance_band", "txns", "frauds", "fraud_pct", "fraud_loss"
    )
