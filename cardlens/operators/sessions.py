"""Sessionization of events per key, based on an inactivity gap.

Events are bucketed into time slots as long as the gap. A key's events in one slot always belong to the same
session, so they can be pre-aggregated and the per-key window processes at most one row per slot, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from cardlens.functions.times import duration, time_bucket


def aggregate_time_slots(
    events_df: DataFrame, key: str, time_col: str, gap_seconds: int, *aggs: Column
) -> DataFrame:
    """Compute ``first_ts``, ``last_ts`` and ``aggs`` for each key and ``slot`` of length ``gap_seconds``."""
    return events_df.groupBy(
        key, time_bucket(col(time_col), gap_seconds).alias("slot")
    ).agg(F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts"), *aggs)


def assign_session_numbers(
    slots_df: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_no``, starting at 1 per key. The slots must have been aggregated with the same ``gap_seconds``."""
    key_window = Window.partitionBy(key).orderBy("slot")
    is_same_session = col("first_ts") <= lag("last_ts").over(key_window) + duration(
        gap_seconds
    )
    flagged_df = slots_df.withColumn("_starts", when(is_same_session, 0).otherwise(1))
    return flagged_df.withColumn(
        "session_no", F.sum("_starts").over(key_window).cast("int")
    ).drop("_starts")


def with_session_bounds(slots_df: DataFrame, key: str) -> DataFrame:
    """Replace each slot's ``first_ts`` and ``last_ts`` with its session's start and end. Requires ``session_no``."""
    window = Window.partitionBy(key, "session_no")
    return slots_df.withColumns(
        {
            "first_ts": F.min("first_ts").over(window),
            "last_ts": F.max("last_ts").over(window),
        }
    )
