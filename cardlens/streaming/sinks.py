"""Exactly-once table sinks for streaming jobs.

After a restart, Spark may rerun the last micro-batch with the same rows and batch id. To stay idempotent, each
batch overwrites its own partitions and looks up state only in those of earlier batches. Tables used for such
lookups are partitioned by event time first, so a batch reads only the days around its rows.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.times import DAY, duration, time_bucket
from cardlens.schema import BATCH_ID
from cardlens.sources import files, scratch
from cardlens.sources.versions import list_partition_values
from cardlens.sources.warehouse import Table, Warehouse

TOMBSTONE_COLUMN = "withdrawn"

_PERIOD_PREFIX = "event_period_"


@dataclass(frozen=True)
class EventTimePartitioning:
    """Event-time partitioning into periods of ``days`` days. An existing table's period length cannot change."""

    days: int = 1

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"{_PERIOD_PREFIX}{self.days}d"

    def of(self, event_time: Column) -> Column:
        """Return the period that contains ``event_time``."""
        return time_bucket(event_time, self.days * DAY).alias(self.name)

    def around(
        self, rows: DataFrame, event_time: Column, margin_seconds: int = 0
    ) -> set[int]:
        """Collect the periods within ``margin_seconds`` of any row's ``event_time``.

        The result size is bounded by the date range, not the row count.
        """
        period_range = sequence(
            self.of(event_time - duration(margin_seconds)),
            self.of(event_time + duration(margin_seconds)),
        )
        return set(
            rows.select(explode(period_range).alias("period"))
            .agg(collect_set("period"))
            .first()[0]
        )


def start_stream(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, e.g. '1 minute'. If unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = rows.writeStream.outputMode(mode).foreachBatch(
        scratch.scope()(process_batch)
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def write_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Overwrite this batch's partitions of ``table`` with ``rows``, creating the table if needed.

    Raises if a later batch has already started: a stream that has lost its checkpoint restarts at batch 0 and
    would otherwise overwrite old batches.
    """
    markers_dir = f"{table.folder}/batches"
    if files.exists(table.spark, f"{markers_dir}/{batch_id + 1}"):
        raise RuntimeError(
            f"{table.name} already holds a later batch, so batch {batch_id} is from another checkpoint"
        )
    files.make_dirs(table.spark, f"{markers_dir}/{batch_id}")
    period_columns = _find_period_columns(rows.columns)
    rebalanced_df = rows.hint("rebalance", *period_columns) if period_columns else rows
    table.replace_partitions(
        _with_batch_id(rebalanced_df, batch_id), [*period_columns, BATCH_ID]
    )


def list_batch_ids(table: Table) -> list[int]:
    """Return the sorted ids of batches with rows in ``table``, listing partition directories instead of scanning."""
    if not table.exists() or BATCH_ID not in (version := table.version()).partition_by:
        return []
    parent_dirs = [version.path]
    if _find_period_columns(version.partition_by):
        parent_dirs = [
            f"{version.path}/{name}"
            for name in files.list_names(table.spark, version.path)
        ]
    return sorted(
        {
            batch_id
            for parent_dir in parent_dirs
            for batch_id in list_partition_values(table.spark, parent_dir, BATCH_ID)
        }
    )


def list_batch_ids_before(table: Table, batch_id: int) -> list[int]:
    """Return the ids from ``list_batch_ids`` that precede ``batch_id``."""
    return [stored_id for stored_id in list_batch_ids(table) if stored_id < batch_id]


def read_partitions(table: Table, partition_values: Collection[int]) -> DataFrame:
    """Read rows whose first partition column is in ``partition_values``, without listing other partitions' files."""
    version = table.version()
    partition_column = version.partition_by[0]
    existing_values = list_partition_values(table.spark, version.path, partition_column)
    return version.read(
        table.spark,
        [
            f"{version.path}/{partition_column}={value}"
            for value in existing_values
            if value in partition_values
        ],
    )


def read_previous_batches(
    table: Table, batch_id: int, periods: Collection[int] | None = None
) -> DataFrame:
    """Read earlier batches, optionally limited to ``periods``. Excludes output from failed attempts at this batch."""
    return (
        table.read() if periods is None else read_partitions(table, periods)
    ).filter(col(BATCH_ID) < batch_id)


def compact(
    table: Table, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Compact a streaming table's small batches into one. Run this only while the stream is stopped.

    The latest batch keeps its own partition because Spark may rerun it. ``keep`` selects the rows to retain
    from all earlier batches.
    """
    batch_ids = list_batch_ids(table)
    if len(batch_ids) > 2:
        compacted_df = _with_batch_id(
            keep(read_previous_batches(table, batch_ids[-1])), batch_ids[-2]
        )
        output_df = (
            table.read()
            .filter((col(BATCH_ID) == batch_ids[-1]) | col(BATCH_ID).isNull())
            .unionByName(compacted_df)
        )
        table.rewrite(
            output_df.hint("rebalance", *_find_period_columns(output_df.columns))
        )


def _find_period_columns(columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column.startswith(_PERIOD_PREFIX)]


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))


class MergeOnReadTable:
    """A keyed merge-on-read table that supports streaming upserts and deletes.

    Late data can change any part of the table, so overwriting partitions would rewrite nearly all of it in
    every batch. Instead, each batch writes only its changed rows to ``<name>_revisions``. The table itself is a
    catalog view called ``name`` that returns the latest revision of each key, unless that revision is a tombstone.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]):
        self.key = list(key)
        self.name = warehouse.table(name).name
        self.revisions = warehouse.table(f"{name}_revisions")

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        snapshot_df = self._current(self.revisions.read())
        return snapshot_df.drop(*_find_period_columns(snapshot_df.columns))

    def before(
        self, batch_id: int, scope_df: DataFrame, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Return the snapshot before ``batch_id``, semi-joined to ``scope_df``, which holds some of the key columns."""
        return self._current(
            read_previous_batches(self.revisions, batch_id, periods).join(
                scope_df, scope_df.columns, "left_semi"
            )
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert ``rows``, replacing existing rows with the same key."""
        self.revise(_mark_active(rows), batch_id)

    def replace_within(
        self,
        scope_df: DataFrame,
        rows: DataFrame,
        batch_id: int,
        periods: Collection[int] | None = None,
    ) -> None:
        """Replace all rows matching ``scope_df`` with ``rows``.

        Pass ``periods`` to prune partitions. They must cover every matching row.
        """
        if not self.revisions.exists():
            self.upsert(rows, batch_id)
            return
        join_keys = [*self.key, *_find_period_columns(rows.columns)]
        value_struct = struct(*rows.drop(*join_keys).columns)
        existing_df = self.before(batch_id, scope_df, periods).select(
            *join_keys, value_struct.alias("old")
        )
        joined_df = rows.select(*join_keys, value_struct.alias("new")).join(
            existing_df, join_keys, "full"
        )
        changed_df = joined_df.filter(~col("new").eqNullSafe(col("old")))
        self.revise(
            changed_df.select(
                *join_keys, "new.*", col("new").isNull().alias(TOMBSTONE_COLUMN)
            ),
            batch_id,
        )

    def revise(self, revisions_df: DataFrame, batch_id: int) -> None:
        """Write change records, each of which upserts its key or, if ``TOMBSTONE_COLUMN`` is true, deletes it."""
        write_batch(self.revisions, revisions_df, batch_id)
        self.register()

    def compact(self) -> None:
        """Purge superseded revisions and tombstones. Run this only while the stream is stopped."""
        compact(
            self.revisions,
            keep=lambda revisions_df: _mark_active(self._current(revisions_df)),
        )

    def register(self) -> None:
        """Create the catalog view if it does not exist. The revisions table must already be registered."""
        spark = self.revisions.spark
        if not spark.catalog.tableExists(self.name):
            view_columns = [
                column
                for column in self.revisions.version().schema.names
                if not _find_period_columns([column])
            ]
            spark.sql(
                f"CREATE VIEW {self.name} AS {self._latest_rows_sql(view_columns, self.revisions.name)}"
            )

    def _current(self, revisions_df: DataFrame) -> DataFrame:
        return revisions_df.sparkSession.sql(
            self._latest_rows_sql(revisions_df.columns, "{rows}"), rows=revisions_df
        )

    def _latest_rows_sql(self, columns: Sequence[str], source: str) -> str:
        key_sql = ", ".join(self.key)
        value_columns = [
            column
            for column in columns
            if column not in (*self.key, BATCH_ID, TOMBSTONE_COLUMN)
        ]
        return f"""
            SELECT {key_sql}, {", ".join(f"latest.{column}" for column in value_columns)}
            FROM (
                SELECT {key_sql}, max_by(struct({TOMBSTONE_COLUMN}, {", ".join(value_columns)}), {BATCH_ID}) AS latest
                FROM {source}
                GROUP BY {key_sql}
            )
            WHERE NOT latest.{TOMBSTONE_COLUMN}
        """


def _mark_active(rows: DataFrame) -> DataFrame:
    return rows.withColumn(TOMBSTONE_COLUMN, lit(False))
