"""Streaming deduplication that drops redelivered transactions but keeps corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.row_rules import all_present, trans_num_rules, passes_rules
from cardlens.quality.staging import rejected_rows
from cardlens.sources.scratch import cached
from cardlens.sources.warehouse import Warehouse
from cardlens.streaming.sinks import start_stream, write_batch

DISTINCT_TABLE = "distinct_transactions"
MISSING_TRANS_NUM_TABLE = "unnumbered_rows"

# A row that differs from all earlier rows in any of these columns is a correction, not a duplicate.
DEDUP_KEY_COLUMNS = ["trans_num", "trans_datetime", "cc_num", "amt", "is_fraud"]


def aggregate_with_new_key_flag(
    stream_df: DataFrame, key_columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by key and set ``is_new`` for keys that no earlier micro-batch contained.

    In update mode, this emits one row per key in the batch. ``dropDuplicates`` would send every duplicate of a
    key to one task, whereas an aggregation combines them before the shuffle. Keys are never evicted from the
    state store, so duplicates are detected however late they arrive. Batches are distinguished by their batch
    timestamp, which stays the same on a retry.
    """
    timestamped_df = stream_df.withColumn("seen_at", current_timestamp())
    return timestamped_df.groupBy(*key_columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"), *agg_exprs
    )


def deduplicate(
    staging: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append first occurrences to ``DISTINCT_TABLE`` and rows missing ``trans_num`` to ``MISSING_TRANS_NUM_TABLE``."""
    deduplicated_df = (
        aggregate_with_new_key_flag(
            staging.filter(passes_rules(trans_num_rules())), DEDUP_KEY_COLUMNS
        )
        .filter("is_new")
        .select(DEDUP_KEY_COLUMNS)
    )
    rejected_df = rejected_rows(staging, trans_num_rules()).select(
        struct("*").alias("unnumbered")
    )

    distinct_table = warehouse.table(DISTINCT_TABLE)
    rejected_table = warehouse.table(MISSING_TRANS_NUM_TABLE)
    is_rejected = all_present("unnumbered")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(
                distinct_table,
                batch_df.filter(~is_rejected).select(DEDUP_KEY_COLUMNS),
                batch_id,
            )
            write_batch(
                rejected_table,
                batch_df.filter(is_rejected).select("unnumbered.*"),
                batch_id,
            )

    combined_df = deduplicated_df.unionByName(rejected_df, allowMissingColumns=True)
    return start_stream(
        combined_df,
        process_batch,
        warehouse.job_folder("deduplicate"),
        every,
        mode="update",
    )
