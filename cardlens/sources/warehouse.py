"""Versioned Parquet tables under one location, registered in one catalog namespace for SQL access.

Replacing a table writes a new version directory and then switches to it atomically, so readers see either the old
or the new data and a failed job changes nothing. Superseded versions are left to the storage retention policy.
The directories are self-describing, so a new process can discover the tables even without a persistent catalog.
Concurrent writes to the same table are not supported.
"""

import atexit
import json
import logging
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from uuid import uuid4
from zlib import crc32

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, count, struct
from pyspark.sql.types import StructType

from cardlens.sources import files, scratch
from cardlens.sources.columns import Columns
from cardlens.sources.versions import (
    Version,
    get_current_version,
    list_partition_values,
    list_version_paths,
)

log = logging.getLogger(__name__)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a valid table or namespace name: {name!r}")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Table:
    """A handle to a ``Warehouse`` table, which may not exist yet. ``name`` is its qualified catalog name."""

    spark: SparkSession
    name: str
    folder: str

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._current() is not None

    def version(self) -> Version:
        """Return the current published version."""
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"There is no table {self.name} at {self.folder}")
        return version

    def path(self) -> str:
        """Return the directory of the current version."""
        return self.version().path

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later appends and replacements do not affect the result."""
        return self.version().read(self.spark)

    def create(
        self, columns: StructType | Columns, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Create an empty table if it does not exist. Declared types, limits and defaults persist across overwrites."""
        self._current_or_new(columns, partition_by)
        return self

    def make_room(self, df: DataFrame) -> None:
        """Widen only the columns that are too narrow for the values in ``df``, matching columns by name."""
        _widen_schemas([self], df)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Append ``df`` by column name, creating the table if needed. Return the number of rows written."""
        return self._write(self._current_or_new(df.schema, partition_by), df, "append")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored rows.

        ``df`` may be derived from this table.
        """
        self.publish(self.draft(df, partition_by))
        return self.read()

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Overwrite an existing table with ``df``, preserving its partitioning."""
        return self.replace(df, self.version().partition_by)

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Write ``df`` as the next version, which is hidden from readers until it is published."""
        previous = self._current()
        schema = df.schema.toNullable()
        version = self._next_version(
            previous.columns.succeeded_by(schema) if previous else Columns(schema),
            partition_by,
        )
        version.writer(df).parquet(version.path)
        return version

    def publish(self, version: Version) -> None:
        """Commit a draft version and update the catalog."""
        previous = self._current()
        existing_comment = self._catalog_comment()
        if previous and previous.path > version.path:
            raise RuntimeError(
                f"{self.name} has been replaced since {version.path} was drafted"
            )
        version.mark_complete(self.spark)
        if current := self._current():
            self._update_catalog(current, existing_comment)

    def clear(self) -> None:
        """Truncate the table if it exists, preserving its schema."""
        if version := self._current():
            self.publish(self._next_version(version.columns, version.partition_by))

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        version = self._current_or_new(df.schema, partition_by)
        if not partition_by or version.partition_by != list(partition_by):
            raise ValueError(
                f"{self.name} is partitioned by {version.partition_by}, not {partition_by}"
            )
        self._write(version, df, "overwrite")

    def show_through(self, high_water_mark: int) -> None:
        """Expose integer partitions up to and including ``high_water_mark``; any written beyond it stay hidden."""
        version = self.version()
        partition_values = list_partition_values(
            self.spark, version.path, *version.partition_by
        )
        self._list_partitions(
            version,
            [
                [n]
                for n in partition_values
                if (version.visible_through or 0) < n <= high_water_mark
            ],
        )
        replace(version, visible_through=high_water_mark).mark_complete(self.spark)

    def swap(self, outdated_files: Collection[str], df: DataFrame) -> None:
        """Replace ``outdated_files`` with the rows of ``df``, leaving all other data files untouched.

        New files are written to a work directory, then the moves are recorded in a manifest and applied. Reads
        fail while moves are pending; if the job is interrupted, ``finish_swap`` completes them. Outdated files
        are retained under ``superseded_paths``.
        """
        version = self.version()
        work_dir = f"{self.folder}/swaps/{uuid4().hex}"
        rebalanced_df = (
            df.hint("rebalance", *version.partition_by) if version.partition_by else df
        )
        version.writer(rebalanced_df).parquet(work_dir)
        new_files = files.list_paths_at_depth(
            self.spark, work_dir, len(version.partition_by)
        )
        moves = {f"{work_dir}/{name}": f"{version.path}/{name}" for name in new_files}
        moves |= {
            path: f"{work_dir}/outdated/{index}"
            for index, path in enumerate([*outdated_files, version.pending_moves])
        }
        files.write_text(self.spark, version.pending_moves, json.dumps(moves))
        self.finish_swap()

    def finish_swap(self) -> None:
        """Apply any file moves still pending from a ``swap``."""
        version = self.version()
        if not files.exists(self.spark, version.pending_moves):
            return
        moves = json.loads(files.read_text(self.spark, version.pending_moves))
        self.register()
        self._list_partitions(version, set(map(version.partition_of, moves.values())))
        for source, target in moves.items():
            if files.exists(self.spark, source):
                files.make_dirs(self.spark, target.rpartition("/")[0])
                files.move(self.spark, source, target)
        self.spark.catalog.refreshTable(self.name)

    def register(self) -> None:
        """Create or update the table's catalog entry."""
        version = self.version()
        if version.waits_for:
            # The dependency has committed. Clear it so this version stays valid once that directory is deleted.
            replace(version, waits_for=None).mark_complete(self.spark)
        self._update_catalog(version, self._catalog_comment())

    def unregister(self) -> None:
        """Drop the catalog entry if it exists. The table is external, so its files are not deleted."""
        if self._catalog_comment():
            self.spark.sql(f"DROP TABLE {self.name}")

    def superseded_paths(self) -> list[str]:
        """List old version directories and swap work directories, which a retention job may delete between loads."""
        current_path = self.path()
        swaps_dir = f"{self.folder}/swaps"
        old_version_paths = [
            path
            for path in list_version_paths(self.spark, self.folder)
            if path < current_path
        ]
        return old_version_paths + [
            f"{swaps_dir}/{name}" for name in files.list_names(self.spark, swaps_dir)
        ]

    def _current(self) -> Version | None:
        return get_current_version(self.spark, self.folder)

    def _next_version(self, columns: Columns, partition_by: Sequence[str]) -> Version:
        version_number = (
            max(
                (
                    int(path[-8:])
                    for path in list_version_paths(self.spark, self.folder)
                ),
                default=0,
            )
            + 1
        )
        return Version(
            f"{self.folder}/v{version_number:08d}", columns, list(partition_by)
        )

    def _current_or_new(
        self, columns: StructType | Columns, partition_by: Sequence[str]
    ) -> Version:
        version = self._current()
        if version is None:
            declared_columns = (
                columns
                if isinstance(columns, Columns)
                else Columns(columns.toNullable())
            )
            self.publish(version := self._next_version(declared_columns, partition_by))
        elif (existing_comment := self._catalog_comment()) != self._comment(version):
            self._update_catalog(version, existing_comment)
        return version

    def _write(self, version: Version, df: DataFrame, mode: str) -> int:
        """Write ``df`` to ``version``, register only the affected partitions, and return the row count."""
        metrics = Observation()
        partition_values = array(
            *(col(name).cast("string") for name in version.partition_by)
        )
        observed_df = df.observe(
            metrics,
            count("*").alias("rows"),
            collect_set(partition_values).alias("partitions"),
        )
        version.writer(observed_df).mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(version.path)
        if version.visible_through is None:
            self._list_partitions(version, metrics.get["partitions"])
        return metrics.get["rows"]

    def _catalog_comment(self) -> str | None:
        """Return the catalog entry's comment, or None if unregistered. Raise if the entry belongs to another table."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        comment = self.spark.catalog.getTable(self.name).description or ""
        if not comment.startswith(self._comment()):
            raise ValueError(
                f"The catalog entry {self.name} does not belong to the table at {self.folder}"
            )
        return comment

    def _comment(self, version: Version | None = None) -> str:
        """Build the catalog comment: an ownership marker and a checksum of metadata that cannot be altered in place."""
        immutable_metadata = version and version.definition() + (
            version.path if version.partition_by else ""
        )
        return f"Maintained by cardlens at {self.folder}, layout {crc32(immutable_metadata.encode()) if immutable_metadata else ''}"

    def _update_catalog(self, version: Version, existing_comment: str | None) -> None:
        comment = self._comment(version)
        location = _quote_sql_string(version.path)
        if existing_comment == comment:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
            return
        if existing_comment:
            self.unregister()
        self.spark.sql(
            f"CREATE TABLE {self.name} {version.definition()} COMMENT {_quote_sql_string(comment)} LOCATION {location}"
        )
        if version.visible_through is not None:
            partition_values = list_partition_values(
                self.spark, version.path, *version.partition_by
            )
            self._list_partitions(
                version,
                [
                    [value]
                    for value in partition_values
                    if value <= version.visible_through
                ],
            )
        elif version.partition_by and files.list_names(self.spark, version.path):
            self.spark.catalog.recoverPartitions(self.name)

    def _list_partitions(
        self, version: Version, partitions: Iterable[Sequence]
    ) -> None:
        def format_partition_spec(values: Sequence) -> str:
            literals = (
                "NULL" if value is None else _quote_sql_string(str(value))
                for value in values
            )
            return f"PARTITION ({', '.join(map('{} = {}'.format, version.partition_by, literals))})"

        if partition_specs := " ".join(
            format_partition_spec(values) for values in partitions if values
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        else:
            self.spark.catalog.refreshTable(self.name)


def _widen_schemas(tables: Iterable[Table], df: DataFrame) -> None:
    candidates = [
        (table, version, struct(*aggregates))
        for table in tables
        if (version := table._current())
        and (aggregates := version.columns.room_needed(df))
    ]
    if not candidates:
        return
    stats = df.agg(*(aggregates for _, _, aggregates in candidates)).first()
    for (table, version, _), required_sizes in zip(candidates, stats, strict=True):
        if (
            widened_columns := version.columns.widened_for(
                df.schema, required_sizes.asDict()
            )
        ) != version.columns:
            log.warning("Widening %s to (%s)", table.name, widened_columns.definition())
            table.publish(replace(version, columns=widened_columns))


class Warehouse:
    """A catalog namespace, created if needed, whose tables are stored in directories under ``location``."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = _validate_name(namespace)
        self.location = files.qualify_path(spark, location)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(self.location)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """An empty warehouse in scratch space, for trial runs. It lasts as long as the process."""
        warehouse = cls(
            spark, f"cardlens_{uuid4().hex[:12]}", scratch.new_path(spark, "warehouse")
        )

        @atexit.register
        def drop_temporary_namespace() -> None:
            with suppress(Py4JError, PySparkException, ConnectionError):
                spark.sql(f"DROP NAMESPACE IF EXISTS {warehouse.namespace} CASCADE")

        return warehouse

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(
            self.spark,
            f"{self.namespace}.{_validate_name(name)}",
            f"{self.location}/{name}",
        )

    def make_room(self, table_names: Iterable[str], df: DataFrame) -> None:
        """Widen the columns of several tables, as ``Table.make_room`` does, in a single pass over ``df``."""
        _widen_schemas(map(self.table, table_names), df)

    def publish(self, drafts: Mapping[str, Version]) -> None:
        """Atomically publish draft versions, keyed by table name. All become visible when the last one commits.

        The catalog cannot be updated atomically, so the last table is unregistered until the others are updated.
        SQL queries that join them then fail instead of mixing old and new data.
        """
        *other_drafts, (last_table, last_version) = (
            (self.table(name), version) for name, version in drafts.items()
        )
        for table, version in other_drafts:
            table.publish(
                replace(
                    version,
                    waits_for=last_version.path.removeprefix(f"{self.location}/"),
                )
            )
        try:
            last_table.unregister()
            last_version.mark_complete(self.spark)
        finally:
            for table in filter(Table.exists, map(self.table, drafts)):
                table.register()

    def tables(self) -> list[Table]:
        """List all tables stored under the warehouse location."""
        table_names = filter(
            str.isidentifier, files.list_names(self.spark, self.location)
        )
        return [table for table in map(self.table, table_names) if table.exists()]

    def job_folder(self, job_name: str) -> str:
        """Return the directory for a job's non-table state, such as a streaming checkpoint or a fitted model."""
        return f"{self.location}/job-state/{_validate_name(job_name)}"
