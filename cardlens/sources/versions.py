"""Self-describing version directories of a warehouse table."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardlens.sources import files
from cardlens.sources.columns import Columns
from cardlens.sources.literals import create_literal_df

_LAYOUTS_DIR = "_layouts"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class Version:
    """A table version directory. It is committed once it contains a layout file; the latest one applies.

    In a multi-table commit, ``waits_for`` points to the last table's version, which must also be committed.
    ``visible_through`` is a high-water mark: partitions with a greater value are hidden from readers.
    """

    path: str
    columns: Columns
    partition_by: list[str]
    visible_through: int | None = None
    waits_for: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Version | None":
        """Load the version at ``path``, or return None if it is not committed."""
        if not (layout_files := _list_layout_files(spark, path)):
            return None
        layout = json.loads(
            files.read_text(spark, f"{path}/{_LAYOUTS_DIR}/{layout_files[-1]}")
        )
        if layout["waits_for"] and not _list_layout_files(
            spark, f"{path.rsplit('/', 2)[0]}/{layout['waits_for']}"
        ):
            return None
        columns = Columns(
            StructType.fromJson(layout.pop("schema")),
            layout.pop("limits"),
            layout.pop("defaults"),
        )
        return cls(path, columns, **layout)

    @property
    def schema(self) -> StructType:
        return self.columns.schema

    @property
    def pending_moves(self) -> str:
        """Path of the manifest that lists the file moves of an in-progress swap."""
        return f"{self.path}/_moves.json"

    def mark_complete(self, spark: SparkSession) -> None:
        """Commit this version by writing a layout file, which makes it and its metadata visible to readers."""
        layout = {**vars(self), **vars(self.columns), "schema": self.schema.jsonValue()}
        del layout["path"], layout["columns"]
        layout_number = len(_list_layout_files(spark, self.path))
        files.write_text(
            spark,
            f"{self.path}/{_LAYOUTS_DIR}/{layout_number:08d}.json",
            json.dumps(layout),
        )

    def read(
        self, spark: SparkSession, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read this version, published or not, optionally limited to the files and directories in ``paths``."""
        if files.exists(spark, self.pending_moves):
            raise RuntimeError(
                f"Files of {self.path} are being swapped; if the job has stopped, run it again"
            )
        if paths is not None and not paths:
            return create_literal_df(spark, [], self.schema)
        df = (
            spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*(paths or [self.path]))
        )
        if self.visible_through is not None:
            partition_col = col(self.partition_by[0])
            df = df.filter(
                partition_col.isNull() | (partition_col <= self.visible_through)
            )
        return df.select(self.schema.names)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` that applies this version's schema and partitioning."""
        return self.columns.conform(df).write.partitionBy(self.partition_by)

    def partition_of(self, file_path: str) -> tuple[str | None, ...]:
        """Parse the partition values from a data file path. Return an empty tuple for files outside this version."""
        dirs = (
            file_path.removeprefix(f"{self.path}/").split("/")[:-1]
            if file_path.startswith(f"{self.path}/")
            else []
        )
        values = (unquote(dir_name.partition("=")[2]) for dir_name in dirs)
        return tuple(None if value == _NULL_PARTITION else value for value in values)

    def definition(self) -> str:
        """Return the column, format and partitioning clauses for ``CREATE TABLE``."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        return f"({self.columns.definition()}) USING parquet {partition_clause}"


def get_current_version(spark: SparkSession, table_dir: str) -> Version | None:
    """Return the latest committed version of a table, or None if there is none."""
    return next(
        filter(
            None,
            (
                Version.load(spark, path)
                for path in reversed(list_version_paths(spark, table_dir))
            ),
        ),
        None,
    )


def list_version_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """List all version directories of a table, committed or not, oldest first."""
    return [
        f"{table_dir}/{name}"
        for name in files.list_names(spark, table_dir)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def list_partition_values(spark: SparkSession, base_dir: str, column: str) -> list[int]:
    """Return the sorted integer values of the ``column`` partitions directly under ``base_dir``."""
    matches = (
        re.fullmatch(rf"{column}=(-?[0-9]+)", name)
        for name in files.list_names(spark, base_dir)
    )
    return sorted(int(match[1]) for match in matches if match)


def _list_layout_files(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, f"{path}/{_LAYOUTS_DIR}")
        if name.endswith(".json")
    ]
