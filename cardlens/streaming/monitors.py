"""Real-time metrics and alerts computed from a stream of staging rows.

No watermarks are used: rows can arrive months late and must still be counted, so results are updated instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardlens.detection.cards import BURST_GAP, BURST_MIN_TXNS
from cardlens.detection.outliers import (
    SIGMAS,
    filter_above_baselines,
    category_amount_stats,
)
from cardlens.functions.exact import money_sum, percentage
from cardlens.functions.risk import fraud_count, fraud_loss
from cardlens.functions.row_rules import all_present
from cardlens.functions.times import (
    DAY,
    HOUR,
    duration,
    purchase_time,
    time_bucket,
    time_bucket_start,
)
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.sessions import aggregate_time_slots
from cardlens.operators.spelling import find_matching_ids, merge_spellings
from cardlens.reports.rollups import time_span_aggs
from cardlens.sources.scratch import materialize
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star
from cardlens.streaming.deduplication import aggregate_with_new_key_flag
from cardlens.streaming.sinks import (
    TOMBSTONE_COLUMN,
    EventTimePartitioning,
    MergeOnReadTable,
    read_previous_batches,
    read_partitions,
    start_stream,
    write_batch,
)

# The staging columns that the monitors read.
INPUT_COLUMNS = [
    "trans_num",
    "trans_datetime",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "is_fraud",
]

ALERTS_TABLE = "anomaly_alerts"
BASELINES_TABLE = "anomaly_baselines"

# Bursts are partitioned by start date, and a batch looks them up within one day of its rows. The few bursts longer
# than this threshold go to a dedicated partition that every batch reads.
_LONG_BURST_THRESHOLD = 22 * HOUR
_LONG_BURSTS_PERIOD = -(10**9)
# Types of card activity span, in the order used to merge spans with the same start time.
_STORED_BURST, _STORED_SLOT, _NEW_SLOT = range(3)

# Spikes are detected over 24-hour windows that slide every 6 hours.
SPIKE_WINDOW_SLIDE = 6 * HOUR
SPIKE_SLIDES_PER_WINDOW = 4
SPIKE_MIN_FRAUDS = 2
SPIKE_MIN_FRAUD_PCT = 10


def get_hourly_kpi_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the output table of ``track_hourly_kpis``, with one row per clock hour."""
    return MergeOnReadTable(warehouse, "hourly_kpis", ["window_start"])


def get_burst_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the output table of ``track_card_bursts``, with one row per card and burst start time."""
    return MergeOnReadTable(warehouse, "card_bursts", ["cc_num", "first_ts"])


def get_spike_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the output table of ``track_fraud_spikes``, with one row per window and merchant."""
    return MergeOnReadTable(
        warehouse, "merchant_fraud_spikes", ["window_start", "merchant"]
    )


def get_existing_monitor_tables(warehouse: Warehouse) -> list[MergeOnReadTable]:
    """Return the monitor tables that a stream has already written to."""
    tables = (
        get_hourly_kpi_table(warehouse),
        get_burst_table(warehouse),
        get_spike_table(warehouse),
    )
    return [table for table in tables if table.revisions.exists()]


def track_hourly_kpis(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert volume, revenue and fraud metrics into the hourly KPI table. The state holds one row per clock hour."""
    hourly_df = (
        staging.withColumn("hour", time_bucket(purchase_time(), HOUR))
        .filter(all_present("hour"))
        .groupBy("hour")
        .agg(
            count("*").alias("txns"),
            money_sum("amt").alias("revenue"),
            fraud_count(),
            fraud_loss("amt"),
        )
    )
    kpis_df = hourly_df.select(
        time_bucket_start(col("hour"), HOUR).alias("window_start"),
        *hourly_df.drop("hour").columns,
        percentage("frauds", "txns").alias("fraud_pct"),
    )
    checkpoint_dir = warehouse.job_folder("hourly_kpis")
    return start_stream(
        kpis_df,
        get_hourly_kpi_table(warehouse).upsert,
        checkpoint_dir,
        every,
        mode="update",
    )


def alert_on_anomalies(
    staging: DataFrame,
    warehouse: Warehouse,
    history: Star | None = None,
    sigmas: float = SIGMAS,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows more than ``sigmas`` standard deviations above their category's mean amount to ``ALERTS_TABLE``.

    Baselines are computed from ``history`` (default: the warehouse's star schema). They are persisted on the
    first run and stay fixed across restarts.
    """
    baselines_table = warehouse.table(BASELINES_TABLE)
    if not baselines_table.exists():
        baselines_table.replace(
            category_amount_stats(history or Star.stored_in(warehouse), sigmas)
        )
    baselines_df = baselines_table.read()
    min_threshold = baselines_df.agg(F.min("upper_limit")).first()[0]
    alert_columns = ["trans_num", "trans_datetime", "cc_num", "category", "amt"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            warehouse.table(ALERTS_TABLE),
            filter_above_baselines(batch_df, baselines_df),
            batch_id,
        )

    candidates_df = staging.select(alert_columns).filter(
        col("amt") > lit(min_threshold or 0)
    )
    return start_stream(
        candidates_df, process_batch, warehouse.job_folder("anomaly_alerts"), every
    )


def track_card_bursts(
    staging: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    periods: EventTimePartitioning = EventTimePartitioning(),
) -> StreamingQuery:
    """Maintain the burst table: per-card sessions of three or more transactions at most 30 minutes apart.

    The state store identifies new transactions. Each batch writes its deltas per card and 30-minute slot, then
    merges them with the card's stored bursts and slots from the surrounding days. A late row can therefore extend
    or merge bursts, and older history is never needed, even for a continuously active card.
    """
    dedup_key = ["cc_num", "trans_num", "full_date"]
    valid_df = staging.select("cc_num", "trans_num", purchase_time(), "amt").filter(
        all_present(*dedup_key)
    )
    transactions_df = aggregate_with_new_key_flag(
        valid_df, dedup_key, F.max("amt").alias("max_amount")
    )
    activity_table = warehouse.table("card_activity")
    burst_table = get_burst_table(warehouse)
    first_ts = col("first_ts")
    max_amount = F.max("max_amount").alias("max_amount")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots_df = aggregate_time_slots(
            batch_df,
            "cc_num",
            "full_date",
            BURST_GAP,
            count_if("is_new").alias("txns"),
            max_amount,
        )
        slots_df = materialize(slots_df.select("*", periods.of(first_ts)))
        write_batch(activity_table, slots_df, batch_id)

        nearby_periods = periods.around(slots_df, first_ts, DAY)
        cards_df = materialize(slots_df.select("cc_num").distinct())
        previous_by_slot = skew_aware_join(
            read_previous_batches(activity_table, batch_id, nearby_periods),
            cards_df,
            "cc_num",
            "left_semi",
        ).groupBy("cc_num", "slot")
        stored_by_kind = {
            _STORED_SLOT: previous_by_slot.agg(
                *time_span_aggs(), F.sum("txns").alias("txns"), max_amount
            )
        }
        if burst_table.revisions.exists():
            stored_by_kind[_STORED_BURST] = burst_table.before(
                batch_id, cards_df, {*nearby_periods, _LONG_BURSTS_PERIOD}
            )
        spans_df = slots_df.withColumn("kind", lit(_NEW_SLOT))
        for kind, stored_df in stored_by_kind.items():
            spans_df = spans_df.unionByName(
                stored_df.withColumn("kind", lit(kind)), allowMissingColumns=True
            )
        burst_table.revise(_build_burst_changes(spans_df, periods), batch_id)

    return start_stream(
        transactions_df,
        process_batch,
        warehouse.job_folder("card_bursts"),
        every,
        mode="update",
    )


def _build_burst_changes(
    spans_df: DataFrame, periods: EventTimePartitioning
) -> DataFrame:
    """Return an upsert for each burst with a new slot, plus tombstones for the stored bursts merged into it."""
    first_ts = col("first_ts")
    last_ts = col("last_ts")
    kind = col("kind")
    card_window = Window.partitionBy("cc_num").orderBy(first_ts, kind)
    preceding_window = card_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_session = first_ts <= F.max(last_ts).over(preceding_window) + duration(
        BURST_GAP
    )
    is_already_counted = (kind == _STORED_SLOT) & (
        last_ts <= F.max(when(kind == _STORED_BURST, last_ts)).over(preceding_window)
    )
    flagged_df = spans_df.withColumns(
        {
            "starts": when(continues_session, 0).otherwise(1),
            "txns": when(is_already_counted, 0).otherwise(col("txns")),
        }
    )
    sessions = flagged_df.withColumn(
        "session_no", F.sum("starts").over(card_window)
    ).groupBy("cc_num", "session_no")
    tombstone = struct(
        first_ts.alias("start"), periods.name, lit(True).alias(TOMBSTONE_COLUMN)
    )
    updated_bursts_df = sessions.agg(
        *time_span_aggs(),
        F.sum("txns").alias("txns"),
        F.max("max_amount").alias("max_amount"),
        F.max(kind).alias("kind"),
        collect_list(when(kind == _STORED_BURST, tombstone)).alias("absorbed"),
    ).filter((kind == _NEW_SLOT) & (col("txns") >= BURST_MIN_TXNS))

    period = when(
        last_ts > first_ts + duration(_LONG_BURST_THRESHOLD), _LONG_BURSTS_PERIOD
    ).otherwise(periods.of(first_ts))
    upsert = struct(
        first_ts.alias("start"),
        period.alias(periods.name),
        lit(False).alias(TOMBSTONE_COLUMN),
    )
    revisions = concat(
        array(upsert), F.filter("absorbed", lambda burst: burst["start"] != first_ts)
    )
    changes_df = updated_bursts_df.select(
        "cc_num", inline(revisions), last_ts, "txns", "max_amount"
    )
    return changes_df.withColumnRenamed("start", "first_ts")


def track_fraud_spikes(
    staging: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    periods: EventTimePartitioning = EventTimePartitioning(),
) -> StreamingQuery:
    """Maintain the spike table: windows in which a merchant has two or more frauds and a fraud rate of at least 10%.

    Each batch writes its counts per merchant and six-hour bucket, then recomputes the affected windows from the
    counts of the surrounding days. Late legitimate transactions can lower the rate enough to retract a spike.
    """
    counts_table = warehouse.table("merchant_activity")
    bucket_start = time_bucket_start(col("step"), SPIKE_WINDOW_SLIDE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("step", "merchant").agg(
            count("*").alias("txns"), fraud_count(), fraud_loss("amt")
        )
        counts_df = materialize(counts_df.select("*", periods.of(bucket_start)))
        write_batch(counts_table, counts_df, batch_id)

        affected_buckets_df = materialize(counts_df.select("step").distinct())
        nearby_periods = periods.around(affected_buckets_df, bucket_start, DAY)
        windows_df = (
            _explode_sliding_windows(affected_buckets_df)
            .select("window_start")
            .distinct()
        )
        spikes_df = _detect_spikes(
            read_partitions(counts_table, nearby_periods), windows_df
        ).select("*", periods.of(col("window_start")))
        get_spike_table(warehouse).replace_within(
            windows_df, spikes_df, batch_id, nearby_periods
        )

    bucketed_df = staging.select(
        time_bucket(purchase_time(), SPIKE_WINDOW_SLIDE).alias("step"),
        "merchant",
        "amt",
        "is_fraud",
    )
    valid_df = bucketed_df.filter(all_present("step", "merchant"))
    return start_stream(
        valid_df, process_batch, warehouse.job_folder("merchant_fraud_spikes"), every
    )


def _explode_sliding_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window (``window_start``) that covers its ``step`` bucket."""
    first_steps = sequence(col("step") - (SPIKE_SLIDES_PER_WINDOW - 1), col("step"))
    return df.withColumn("first_step", explode(first_steps)).withColumn(
        "window_start", time_bucket_start(col("first_step"), SPIKE_WINDOW_SLIDE)
    )


def _detect_spikes(counts_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the fraud spikes in ``windows_df``.

    Fraud is rare, so frauds are counted first and full totals are computed only where the minimum count is met.
    """
    agg_exprs = [
        F.sum("txns").alias("txns"),
        F.sum("frauds").alias("frauds"),
        money_sum("fraud_loss").alias("fraud_loss"),
    ]

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return merge_spellings(df, ["merchant"], *agg_exprs, exact=["first_step"])

    first_step = col("first_step")
    frauds_df = _explode_sliding_windows(counts_df.filter(col("frauds") > 0)).join(
        windows_df, "window_start", "left_semi"
    )
    candidates_df = aggregate_by_window(frauds_df).filter(
        col("frauds") >= SPIKE_MIN_FRAUDS
    )
    covered_steps = explode(
        sequence(first_step, first_step + (SPIKE_SLIDES_PER_WINDOW - 1))
    )
    candidate_keys_df = find_matching_ids(
        counts_df, candidates_df, ["merchant"], "first_step"
    ).withColumn("step", covered_steps)
    return (
        aggregate_by_window(
            skew_aware_join(
                counts_df, materialize(candidate_keys_df), ["merchant", "step"]
            )
        )
        .filter(col("frauds") * 100 >= col("txns") * SPIKE_MIN_FRAUD_PCT)
        .select(
            time_bucket_start(first_step, SPIKE_WINDOW_SLIDE).alias("window_start"),
            "merchant",
            "txns",
            "frauds",
            "fraud_loss",
        )
    )
