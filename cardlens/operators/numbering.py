"""Distributed generation of integer row IDs, without a single-partition bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from cardlens.sources.literals import create_literal_df
from cardlens.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id() stores the row's index within its partition.
_ROW_BITS = 33


def with_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str] = (), above: int = 0
) -> DataFrame:
    """Prepend a column ``id_col`` of consecutive unique IDs starting at ``above + 1``.

    With ``order_by``, the IDs follow that order regardless of the input partitioning; without it, the rows are
    not shuffled. Each partition numbers its own rows, offset by the row count of the preceding partitions. The
    rows are materialized in between, because range boundaries are sampled and would change on recomputation.
    """
    ordered_df = _range_sort(df, order_by) if order_by else df
    indexed_df = materialize(
        ordered_df.withColumn("_mark", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_part", shiftright("_mark", _ROW_BITS))

    # There is one offset per partition, so the list is small enough to collect and broadcast.
    offsets, next_id = [], above + 1
    for partition_id, row_count in sorted(
        indexed_df.groupBy("_part").count().collect()
    ):
        offsets.append((partition_id, next_id - (partition_id << _ROW_BITS)))
        next_id += row_count
    offsets_df = broadcast(
        create_literal_df(df.sparkSession, offsets, "_part bigint, _shift bigint")
    )
    sequential_id = (col("_mark") + col("_shift")).alias(id_col)
    return indexed_df.join(offsets_df, "_part").select(sequential_id, *df.columns)


def with_unique_ids(df: DataFrame, id_col: str, above: int = 0) -> DataFrame:
    """Prepend a column ``id_col`` of unique IDs greater than ``above``, computed in the same pass as the write.

    Intended for streaming micro-batches. The IDs have gaps and are stable only once persisted. They are
    interleaved across at most ``spark.sql.shuffle.partitions`` tasks, so they grow with the number of rows
    written and do not exhaust the 64-bit range.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return df.coalesce(num_partitions).select(
        (row_index * num_partitions + spark_partition_id() + above + 1).alias(id_col),
        "*",
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum ID in ``id_col``, or 0 if there are no positive IDs."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0)


def _range_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally by range partitioning. Ties are split by source partition so that duplicates do not cause skew."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return (
        tagged_df.repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )
