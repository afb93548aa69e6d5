"""Read and validate delivered CSV files, and restore them from the archive table.

A delivery is either a single file or a folder with one ``from_line=<n>`` subfolder per part.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cardlens.functions import csv_lines
from cardlens.operators.joins import skew_aware_join
from cardlens.schema import STAGING_SCHEMA
from cardlens.sources import files
from cardlens.sources.literals import create_literal_df
from cardlens.sources.scratch import materialize

LINES_PER_PART = 100_000

_PART_COLUMN = "from_line"
_HEADER_IN_OTHER_BATCH = -1


class ValidatedLines(NamedTuple):
    """Validation result. Every line is in exactly one of the two DataFrames, except the headers of accepted files."""

    loaded: DataFrame
    """Valid rows, with the staging columns and ``source_file``."""
    rejected: DataFrame
    """Rejected rows, with ``source_file``, ``reason`` and the raw ``line``."""


def read_lines(
    reader: DataFrameReader | DataStreamReader, source: str | list[str]
) -> DataFrame:
    """Read the lines of all files under ``source``, using ``spark.read`` or ``spark.readStream``.

    Large files are split across tasks, so only a delivery's first split can contain its header.
    """
    path = col("_metadata.file_path")
    is_first_part = ~path.contains(f"/{_PART_COLUMN}=") | path.contains(
        f"/{_PART_COLUMN}=1/"
    )
    return reader.text(source, recursiveFileLookup=True).select(
        substring_index(path, f"/{_PART_COLUMN}=", 1).alias("source_file"),
        (is_first_part & (col("_metadata.file_block_start") == 0)).alias(
            "in_first_split"
        ),
        col("value").alias("line"),
    )


def find_hidden_files(spark: SparkSession, source: str) -> list[str]:
    """List the CSV files under ``source`` that Spark skips because their names begin with '_' or '.'."""
    return [
        path
        for path in files.glob_recursive(spark, source, "[_.]*.[cC][sS][vV]*")
        if not path.endswith(".crc")
    ]


def validate_lines(lines_df: DataFrame) -> ValidatedLines:
    """Parse the output of ``read_lines`` with the staging schema and split it into valid and rejected rows.

    If a delivery's header is missing or is not 23 well-formed fields, the whole delivery is rejected with the
    reason 'bad_header'. Lines are parsed once and materialized as typed columns, keeping the raw text only for
    invalid lines. Only rejected deliveries are read a second time. One header check result per delivery is
    collected to the driver, which is comparable in size to Spark's own file listing.
    """
    record, line = col("record"), col("line")
    parsed_df = materialize(
        lines_df.withColumns(
            {"place": _line_position(), "record": csv_lines.parse_line(line)}
        ).select(
            "source_file",
            "place",
            when(~csv_lines.is_loadable(record), line).alias("line"),
            *csv_lines.staging_columns(record),
        )
    )
    header_positions = _find_header_positions(parsed_df)
    headers_df = create_literal_df(
        lines_df.sparkSession,
        header_positions.items(),
        "source_file string, header_place bigint",
    ).dropna()
    body_df = skew_aware_join(parsed_df, headers_df, "source_file").filter(
        ~col("place").eqNullSafe(col("header_place"))
    )

    invalid_df = body_df.filter(line.isNotNull()).select(
        "source_file", csv_lines.rejection_reason(line).alias("reason"), line
    )
    bad_header_df = lines_df.filter(
        col("source_file").isin(
            [name for name in header_positions if header_positions[name] is None]
        )
    )
    return ValidatedLines(
        loaded=body_df.filter(line.isNull()).select(
            *STAGING_SCHEMA.names, "source_file"
        ),
        rejected=invalid_df.union(
            bad_header_df.select("source_file", lit("bad_header"), line)
        ),
    )


def restore_files(
    archive_df: DataFrame,
    folder: str,
    grouped_by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> str:
    """Write archived lines back as CSV files under the new ``folder``, partitioned as ``delivery=<file_id>``.

    A large delivery is split into parts so that no single task has to write all of it. No line is added or
    duplicated. ``grouped_by`` lists extra parent partition columns, which must be constant within a delivery.
    """
    partition_cols = [*grouped_by, "delivery", _PART_COLUMN]
    line_no = col("line_no")
    part_window = Window.partitionBy("file_id", floor(line_no / lines_per_part))
    parts_df = archive_df.filter(line_no >= 1).select(
        *grouped_by,
        col("file_id").alias("delivery"),
        F.min(line_no).over(part_window).alias(_PART_COLUMN),
        line_no,
        _to_single_line(col("line_text")).alias("line_text"),
    )
    sorted_df = parts_df.sortWithinPartitions(*partition_cols, line_no).drop("line_no")
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(partition_cols).text(
        folder
    )
    return folder


def archived_file_id(source_file: Column | str) -> Column:
    """Extract the ``file_id`` from the path of a delivery written by ``restore_files``."""
    return regexp_extract(source_file, r"/delivery=(-?[0-9]+)$", 1).cast("bigint")


def _line_position() -> Column:
    return when(col("in_first_split"), monotonically_increasing_id())


def _find_header_positions(lines_df: DataFrame) -> dict[str, int | None]:
    """Map each delivery to its header position (``place``), or to None if the header is missing or invalid.

    A null ``line`` marks a line that parsed successfully. In a stream, the parts of a delivery may arrive in
    different micro-batches, in which case the header is read from the first part.
    """

    def collect_header_checks(df: DataFrame) -> list[Row]:
        is_valid = col("line").isNull() | csv_lines.is_valid_header(col("line"))
        return (
            df.groupBy("source_file")
            .agg(F.min("place"), min_by(is_valid, "place"))
            .collect()
        )

    spark = lines_df.sparkSession
    header_checks = collect_header_checks(lines_df)
    positions = {
        name: position if is_valid else None
        for name, position, is_valid in header_checks
    }
    first_part_paths = [
        f"{unquote(name)}/{_PART_COLUMN}=1"
        for name, position, _ in header_checks
        if position is None
    ]
    if existing_paths := [
        path for path in first_part_paths if files.exists(spark, path)
    ]:
        other_batch_checks = collect_header_checks(
            read_lines(spark.read, existing_paths).withColumn("place", _line_position())
        )
        positions |= {
            name: _HEADER_IN_OTHER_BATCH
            for name, _, is_valid in other_batch_checks
            if is_valid
        }
    return positions


def _to_single_line(text: Column) -> Column:
    """Escape line breaks so a multiline record stays on one line, and prepend a stray quote so it stays malformed."""
    escaped = concat(lit('\\"'), regexp_replace(text, r"[\r\n]", r"\\n"))
    return when(csv_lines.has_line_break(text), escaped).otherwise(text)
