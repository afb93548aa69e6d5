"""Streaming file sources, and helpers that replay stored tables through them for backfills and test runs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cardlens.schema import STAGING_SCHEMA
from cardlens.sources import files, scratch
from cardlens.sources.deliveries import read_lines, restore_files

REPLAY_CHUNKS = 3
# Maximum input size per micro-batch, used unless ``files_per_batch`` is set.
BATCH_BYTES = 64 << 30

StreamingJob = Callable[[DataFrame], StreamingQuery]


def watch_staging(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream staging rows from the Parquet files that land under ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(STAGING_SCHEMA)
        .parquet(folder, recursiveFileLookup=True)
    )


def watch_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the CSV files that land under ``folder``. Each file must appear atomically."""
    return read_lines(_create_stream_reader(spark, files_per_batch), folder)


def replay_staging(
    staging_df: DataFrame, job: StreamingJob, num_chunks: int = REPLAY_CHUNKS
) -> None:
    """Replay ``staging_df`` through ``job`` in chunks, restarting the job for each chunk.

    This copies the data, so pass only the columns that the job reads. To backfill without a copy, stream from
    the table's own directory instead.
    """
    spark = staging_df.sparkSession
    pending_dir = scratch.new_path(spark, "instalments")
    chunk_id = pmod(monotonically_increasing_id(), lit(num_chunks))
    staging_df.withColumn("instalment", chunk_id).write.partitionBy(
        "instalment"
    ).parquet(pending_dir)
    if not files.list_names(spark, pending_dir):
        staging_df.write.parquet(f"{pending_dir}/empty")
    _replay_files(spark, pending_dir, partial(watch_staging, spark), job)


def replay_archived_files(
    archive_df: DataFrame, job: StreamingJob, num_chunks: int = REPLAY_CHUNKS
) -> None:
    """Replay archived CSV files through ``job`` in chunks, restarting the job for each chunk."""
    spark = archive_df.sparkSession
    chunked_df = archive_df.withColumn("instalment", pmod("file_id", lit(num_chunks)))
    pending_dir = restore_files(
        chunked_df, scratch.new_path(spark, "instalments"), grouped_by=["instalment"]
    )
    if not files.list_names(spark, pending_dir):
        files.write_text(spark, f"{pending_dir}/empty.csv", "")
    _replay_files(spark, pending_dir, partial(watch_deliveries, spark), job)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def _replay_files(
    spark: SparkSession,
    pending_dir: str,
    read_stream: Callable[[str], DataFrame],
    job: StreamingJob,
) -> None:
    landing_dir = files.make_dirs(spark, scratch.new_path(spark, "inbox"))
    for name in files.list_names(spark, pending_dir):
        files.move(spark, f"{pending_dir}/{name}", f"{landing_dir}/{name}")
        job(read_stream(landing_dir)).awaitTermination()
