"""Audit archived deliveries before they are imported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    nullif,
    sha2,
    substring,
    when,
)

from cardlens.functions import csv_lines
from cardlens.operators.joins import skew_aware_join
from cardlens.sources.scratch import materialize

_DIGEST_WORDS = 4
_HEX_DIGITS_PER_WORD = 14


def audit_files(archive: DataFrame) -> DataFrame:
    """Return one row per delivered file with its status, its loadable line count and the file it duplicates, if any.

    ``status`` is 'no_header', 'wrong_width', 'empty' or 'ok'. ``copy_of`` is the smallest earlier file id with
    identical lines at the same line numbers.
    """
    line = col("line_text")
    is_data_line = col("line_no") > 1
    digest = sha2(concat_ws(":", "line_no", line), 256)
    file_stats = materialize(
        archive.withColumns({"record": csv_lines.parse_line(line), "digest": digest})
        .groupBy("file_id")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            F.max(when(col("line_no") == 1, csv_lines.is_valid_header(line))).alias(
                "accepted"
            ),
            count_if(is_data_line).alias("data_lines"),
            count(when(is_data_line & csv_lines.is_loadable(col("record")), 1)).alias(
                "loadable"
            ),
            _fingerprint("digest").alias("fingerprint"),
        )
    )
    original_files = file_stats.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    has_valid_header = col("accepted")
    status = (
        when(has_valid_header.isNull(), "no_header")
        .when(~has_valid_header, "wrong_width")
        .when(col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    return skew_aware_join(file_stats, original_files, "fingerprint").select(
        "file_id",
        "delivered_at",
        status.alias("status"),
        "data_lines",
        when(has_valid_header, col("loadable")).otherwise(0).alias("loadable_lines"),
        nullif("original", "file_id").alias("copy_of"),
    )


def _fingerprint(digest_column: str) -> Column:
    """Sum 224 bits of the line digests into a checksum. Sums are order-independent, so no file has to be collected."""
    offsets = range(1, _DIGEST_WORDS * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
    words = [
        conv(substring(digest_column, offset, _HEX_DIGITS_PER_WORD), 16, 10)
        for offset in offsets
    ]
    return array(*(F.sum(word.cast("bigint").cast("decimal(18,0)")) for word in words))
