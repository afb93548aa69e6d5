"""A ranked daily queue of cards for investigators, merged from the card detectors."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    size,
    to_date,
)

from cardlens.detection import cards, outliers
from cardlens.functions.row_rules import all_present
from cardlens.functions.times import purchase_time
from cardlens.operators.joins import skew_aware_join, union_all
from cardlens.operators.ordered import with_running_sums
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star

QUEUE_TABLE = "review_queue"
ALERTS_TABLE = "review_alerts"

ALERT_TYPES = ("double", "travel", "burst", "amount")
CASE = ["calendar_day", "cc_num"]


@scratch.scope()
def publish_review_queue(
    staging: DataFrame, history: Star, warehouse: Warehouse
) -> DataFrame:
    """Publish the alerts and review queue tables for ``staging``, and return the queue.

    A case is a (day, card) pair with at least one alert. Each day's cases are ranked by distinct alert types,
    then by the card's largest amount that day. Amount outliers use per-category baselines from ``history``.
    """
    day = to_date("full_date").alias("calendar_day")
    alerts = warehouse.table(ALERTS_TABLE).draft(
        _alerts(staging, history).select(day, "cc_num", "kind", "full_date")
    )
    cases = (
        alerts.read(warehouse.spark)
        .groupBy(CASE)
        .agg(
            size(collect_set("kind")).alias("signals"),
            *(
                count_if(col("kind") == alert_type).alias(f"{alert_type}_alerts")
                for alert_type in ALERT_TYPES
            ),
            F.min("full_date").alias("first_alert_ts"),
        )
    )
    cases = scratch.materialize(cases)

    transactions = staging.select("cc_num", "amt", purchase_time()).select(
        day, "cc_num", "amt"
    )
    enriched = (
        skew_aware_join(transactions, cases, CASE)
        .groupBy(cases.columns)
        .agg(F.max("amt").alias("max_amount"))
    )
    priority_order = [desc("signals"), desc_nulls_last("max_amount"), "cc_num"]
    ranked = with_running_sums(
        enriched.withColumn("cases", lit(1)),
        ["calendar_day"],
        priority_order,
        ["cases"],
    )
    queue = ranked.select(
        *CASE, col("running_cases").alias("position"), *enriched.drop(*CASE).columns
    )
    warehouse.publish(
        {ALERTS_TABLE: alerts, QUEUE_TABLE: warehouse.table(QUEUE_TABLE).draft(queue)}
    )
    return warehouse.table(QUEUE_TABLE).read()


def _alerts(staging: DataFrame, history: Star) -> DataFrame:
    detectors = [
        partial(cards.double_charges, staging),
        partial(cards.impossible_travel, staging),
        lambda: cards.card_bursts(staging).withColumnRenamed("first_ts", "full_date"),
        partial(_find_amount_outliers, staging, history),
    ]
    results = zip(
        ALERT_TYPES, run_concurrently(staging.sparkSession, detectors), strict=True
    )
    return union_all(
        df.select("cc_num", lit(alert_type).alias("kind"), "full_date")
        for alert_type, df in results
    )


def _find_amount_outliers(staging: DataFrame, history: Star) -> DataFrame:
    baselines = scratch.materialize(outliers.category_amount_stats(history))
    anomalies = outliers.filter_above_baselines(staging, baselines).select(
        "cc_num", purchase_time(), "trans_num"
    )
    return anomalies.filter(all_present("cc_num", "full_date")).distinct()
