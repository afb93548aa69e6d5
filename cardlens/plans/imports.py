"""Importing delivered CSV files into the append-only staging table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardlens.schema import BATCH_ID
from cardlens.sources import files, scratch
from cardlens.sources.deliveries import validate_lines, find_hidden_files, read_lines
from cardlens.sources.literals import create_literal_df
from cardlens.sources.warehouse import Table

REJECTED_LINES_TABLE = "rejected_lines"

# Batch imports share their tables with the streaming import, whose batch ids start at 0.
_NON_STREAMING_BATCH_ID = -1

log = logging.getLogger(__name__)


class ImportCounts(NamedTuple):
    """Number of lines an import appended to the staging and quarantine tables."""

    loaded: int
    rejected: int


@scratch.scope()
def import_deliveries(source: str, staging: Table, quarantine: Table) -> ImportCounts:
    """Append the lines of the CSV files under ``source`` to ``staging``, creating the table if needed.

    Invalid lines, and all lines of a file with a bad header, go to ``quarantine`` with their source file and a
    rejection reason. A file that Spark skips because of its name is recorded there as 'hidden_file', with no line.
    Staging is not deduplicated: reimporting the same files duplicates their rows. It is therefore written last,
    and quarantine writes are idempotent, so a failed import is safe to retry.
    """
    spark = staging.spark
    if not files.exists(spark, source):
        raise FileNotFoundError(f"There are no deliveries at {source}")
    valid_df, rejected_df = validate_lines(read_lines(spark.read, source))
    if hidden_files := find_hidden_files(spark, source):
        log.warning("Rename these files to import them: %s", ", ".join(hidden_files))
        hidden_file_rows = [(path, "hidden_file", None) for path in hidden_files]
        rejected_df = rejected_df.union(
            create_literal_df(spark, hidden_file_rows, rejected_df.schema)
        )
    if quarantine.exists():
        rejected_df = rejected_df.exceptAll(
            quarantine.read().select(rejected_df.columns)
        )

    counts = ImportCounts(
        rejected=_append(quarantine, rejected_df), loaded=_append(staging, valid_df)
    )
    log.info(
        "Loaded %d rows into %s and quarantined %d lines",
        counts.loaded,
        staging.name,
        counts.rejected,
    )
    return counts


def _append(table: Table, df: DataFrame) -> int:
    """Append ``df`` with its source file and batch id, unless the existing table's schema lacks those columns."""
    batch_df = df.withColumn(BATCH_ID, lit(_NON_STREAMING_BATCH_ID).cast("bigint"))
    return table.append(
        batch_df.select(table.version().schema.names) if table.exists() else batch_df,
        [BATCH_ID],
    )
