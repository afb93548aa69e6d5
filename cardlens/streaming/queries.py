"""Queries that replay a table from a data directory through a streaming job in chunks and return its output.

Late data is never dropped, so the results do not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardlens.functions.exact import money_sum, sum_or_zero
from cardlens.operators.joins import skew_aware_join
from cardlens.schema import BATCH_ID, STAGING_SCHEMA, STAGING_TABLE
from cardlens.sources.deliveries import archived_file_id
from cardlens.sources.folder import read_archive, read_staging, read_star
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star
from cardlens.streaming import deduplication, loading, monitors
from cardlens.streaming.inputs import replay_archived_files, replay_staging
from cardlens.streaming.sinks import EventTimePartitioning

# Every replay chunk contains rows from every day, so daily partitions would only produce small files.
_REPLAY_PERIODS = EventTimePartitioning(days=64)


def stream_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land and return the loaded row count, revenue and fraud count per file.

    Validation matches the batch import, but each file is loaded exactly once, even across restarts.
    """
    warehouse = Warehouse.temporary(spark)
    replay_archived_files(
        read_archive(spark, data_dir),
        partial(loading.import_deliveries, warehouse=warehouse),
    )
    return (
        warehouse.table(STAGING_TABLE)
        .read()
        .groupBy(archived_file_id("source_file").alias("file_id"))
        .agg(
            count("*").alias("loaded_rows"),
            money_sum("amt").alias("revenue"),
            sum_or_zero("is_fraud").alias("frauds"),
        )
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staging into an empty star schema and return facts with customer and merchant transaction counts.

    Reports stay current without a rebuild. Each customer, merchant and timestamp gets a surrogate key when first
    seen and keeps it across later spelling variants. The two counts verify that no entity was split across keys.
    """
    star = Star.stored_in(
        _run_replay(
            spark,
            data_dir,
            loading.load_star,
            STAGING_SCHEMA.names,
            periods=_REPLAY_PERIODS,
        )
    )
    facts_df = star.facts_with(date=["full_date"])
    for dimension in ("customer", "merchant"):
        txn_counts_df = star.facts.groupBy(f"{dimension}_id").agg(
            count("*").alias(f"{dimension}_txns")
        )
        facts_df = skew_aware_join(
            facts_df, txn_counts_df, f"{dimension}_id", hot=star.hot_keys
        )
    return facts_df.select(
        "trans_num", "amount", "is_fraud", "full_date", "customer_txns", "merchant_txns"
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of every transaction and of every correction.

    Duplicates are dropped however late they arrive, while rows that change the amount or label are kept. Rows
    without a transaction number are quarantined.
    """
    warehouse = _run_replay(
        spark, data_dir, deduplication.deduplicate, STAGING_SCHEMA.names
    )
    return warehouse.table(deduplication.DISTINCT_TABLE).read().drop(BATCH_ID)


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue and fraud metrics per clock hour.

    These feed a live dashboard. A late row updates the hour it belongs to.
    """
    warehouse = _run_replay(
        spark, data_dir, monitors.track_hourly_kpis, monitors.INPUT_COLUMNS
    )
    return monitors.get_hourly_kpi_table(warehouse).read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming transactions more than three standard deviations above their category's historical mean.

    Alerts are appended as rows arrive. The baseline is fixed on the first run, so a surge of large fraudulent
    transactions cannot raise it.
    """
    job = partial(monitors.alert_on_anomalies, history=read_star(spark, data_dir))
    return (
        _run_replay(spark, data_dir, job, monitors.INPUT_COLUMNS)
        .table(monitors.ALERTS_TABLE)
        .read()
        .drop(BATCH_ID)
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more transactions on one card.

    Rapid use is typical of a stolen card. A gap of more than 30 minutes ends a burst, redelivered rows count once,
    and a late row can extend a burst or merge two.
    """
    warehouse = _run_replay(
        spark,
        data_dir,
        monitors.track_card_bursts,
        monitors.INPUT_COLUMNS,
        periods=_REPLAY_PERIODS,
    )
    return monitors.get_burst_table(warehouse).read()


def stream_merchant_fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants whose fraud rate spikes within a sliding 24-hour window.

    This detects an ongoing attack on a single merchant. Windows slide every six hours, and a spike requires at
    least two frauds and a fraud rate of at least 10%. Late legitimate transactions can retract a spike.
    """
    warehouse = _run_replay(
        spark,
        data_dir,
        monitors.track_fraud_spikes,
        monitors.INPUT_COLUMNS,
        periods=_REPLAY_PERIODS,
    )
    return monitors.get_spike_table(warehouse).read()


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable,
    columns: Sequence[str],
    **job_kwargs,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    replay_staging(
        read_staging(spark, data_dir).select(*columns),
        partial(job, warehouse=warehouse, **job_kwargs),
    )
    return warehouse
