"""Version history of each delivered transaction's amount and fraud label, in arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from cardlens.functions import csv_lines
from cardlens.operators.joins import skew_aware_join
from cardlens.operators.ordered import POSITION, with_running_sums
from cardlens.schema import STAGING_SCHEMA
from cardlens.session import run_concurrently
from cardlens.sources import scratch
from cardlens.sources.warehouse import Warehouse

VERSIONS_TABLE = "transaction_versions"
CURRENT_TABLE = "current_transactions"
UNUSABLE_LINES_TABLE = "unusable_lines"

_LINE_KEY = ["file_id", "line_no"]
_ARRIVAL_ORDER = ["delivered_at", *_LINE_KEY]
_TRACKED_COLUMNS = ["amt", "is_fraud"]


@scratch.scope()
def track_corrections(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return every version of each transaction in the archived deliveries, with its validity interval.

    A version is a distinct amount and label, dated by its first arrival, so the latest correction is current and a
    redelivered line never reverts it. ``CURRENT_TABLE`` receives the first line of each latest version, and
    ``UNUSABLE_LINES_TABLE`` the lines that an import would reject or that have no transaction number.
    """
    lines_df = scratch.materialize(_validate_lines(archive))
    valid_df = lines_df.filter(col("reason").isNull())
    first_seen_df = valid_df.groupBy("trans_num", *_TRACKED_COLUMNS).agg(
        F.min(struct(_ARRIVAL_ORDER)).alias("first"), count("*").alias("deliveries")
    )
    arrivals_df = first_seen_df.select(
        "trans_num",
        *_TRACKED_COLUMNS,
        "first.*",
        "deliveries",
        lit(1).alias("versions"),
    )
    versions_df = _with_adjacent_versions(
        scratch.materialize(
            with_running_sums(arrivals_df, ["trans_num"], _ARRIVAL_ORDER, ["versions"])
        )
    )

    tables = {
        UNUSABLE_LINES_TABLE: lines_df.filter(col("reason").isNotNull()).select(
            *_ARRIVAL_ORDER, "reason", "line_text"
        ),
        CURRENT_TABLE: valid_df.join(
            versions_df.filter(col("known_to").isNull()), _LINE_KEY, "left_semi"
        ).select(STAGING_SCHEMA.names),
        VERSIONS_TABLE: versions_df.drop("line_no"),
    }
    write_tasks = [
        partial(warehouse.table(name).draft, df) for name, df in tables.items()
    ]
    warehouse.publish(
        dict(zip(tables, run_concurrently(warehouse.spark, write_tasks), strict=True))
    )
    return warehouse.table(VERSIONS_TABLE).read()


def _validate_lines(archive: DataFrame) -> DataFrame:
    """Parse all lines except valid headers as an import would. Invalid lines keep their text and get a ``reason``."""
    line_text = col("line_text")
    line_no = col("line_no")
    record = col("record")
    headers_df = archive.filter((line_no == 1) & csv_lines.is_valid_header(line_text))
    valid_files_df = scratch.materialize(
        headers_df.select("file_id", lit(True).alias("accepted"))
    )
    has_bad_header = col("accepted").isNull()
    reason = (
        when(has_bad_header, "bad_header")
        .when(line_no < 1, "before_header")
        .when(~csv_lines.is_loadable(record), csv_lines.rejection_reason(line_text))
        .when(record["trans_num"].isNull(), "no_number")
    )
    body_df = skew_aware_join(archive, valid_files_df, "file_id", "left").filter(
        has_bad_header | (line_no != 1)
    )
    validated_df = body_df.withColumn(
        "record", csv_lines.parse_line(line_text)
    ).withColumn("reason", reason)
    rejected_text = when(col("reason").isNotNull(), line_text).alias("line_text")
    return validated_df.select(
        *_ARRIVAL_ORDER, "reason", rejected_text, *csv_lines.staging_columns(record)
    )


def _with_adjacent_versions(numbered_df: DataFrame) -> DataFrame:
    """Derive each version's change type from the previous version and its end time from the next.

    Positions are unique, so the self-joins cannot be skewed.
    """
    position = col(POSITION)
    version_no = col("running_versions")
    corrections_df = numbered_df.filter(version_no > 1)
    end_times_df = corrections_df.select(
        (position - 1).alias(POSITION), col("delivered_at").alias("known_to")
    )
    intervals_df = numbered_df.join(end_times_df, POSITION, "left")
    superseded_df = intervals_df.filter(col("known_to").isNotNull())
    previous_df = superseded_df.select(
        (position + 1).alias(POSITION), struct(_TRACKED_COLUMNS).alias("before")
    )
    same_amount, same_label = (
        col(name).eqNullSafe(col(f"before.{name}")) for name in _TRACKED_COLUMNS
    )
    change_type = (
        when(version_no == 1, "new")
        .when(same_label, "amount")
        .when(same_amount, "label")
        .otherwise("both")
    )
    return intervals_df.join(previous_df, POSITION, "left").select(
        "trans_num",
        version_no.cast("int").alias("version_no"),
        *_TRACKED_COLUMNS,
        *_LINE_KEY,
        col("delivered_at").alias("known_from"),
        "known_to",
        "deliveries",
        change_type.alias("change"),
    )
