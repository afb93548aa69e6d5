"""Join helpers for large tables with skewed keys."""

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cardlens.functions.row_rules import any_null
from cardlens.sources.scratch import materialize

# A key is hot if its row count exceeds this fraction of an average shuffle partition. A join over n partitions
# therefore has fewer than n / HOT_SHARE hot keys, regardless of the data.
HOT_SHARE = 0.5

# Salts hash to arbitrary partitions, so an even distribution needs many salts per HOT_SHARE of a partition.
_SALTS_PER_SHARE = 16
_SAMPLED_SHARE = 0.01
_MAX_PARTITIONS = 2**31 - 1


class HotKeys:
    """Lazily detects the hot keys of ``source`` when a join first needs them.

    Key frequencies are estimated from a sample, unless ``source`` is pre-aggregated and ``counted_in`` names its
    row count column. ``spread_by`` determines the salt that distributes a hot key's rows across tasks. Pass a
    unique column if there is one: the default, the partition ID, can also spread exact duplicates, but prevents
    predicate pushdown through the join.
    """

    def __init__(
        self,
        source: DataFrame,
        spread_by: Column | str | None = None,
        counted_in: str | None = None,
    ):
        self.source = source
        self.spread_by = (
            spark_partition_id() if spread_by is None else xxhash64(spread_by)
        )
        self.counted_in = counted_in
        self.among = cache(self._among)

    def _among(self, *keys: str) -> DataFrame | None:
        """Return the hot values of ``keys`` with the number of ``_salts`` each needs, or ``None`` if there are none."""
        if self.counted_in:
            counts_df = self.source.groupBy(*keys).agg(
                F.sum(self.counted_in).alias("_rows")
            )
        elif is_broadcastable(self.source):
            return None
        else:
            counts_df = (
                self.source.sample(_SAMPLED_SHARE, seed=0)
                .groupBy(*keys)
                .agg(count("*").alias("_rows"))
            )
        num_partitions = int(
            self.source.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = counts_df.select(F.sum("_rows")).scalar() * (
            HOT_SHARE / num_partitions
        )
        salts_df = counts_df.select(
            *keys,
            ceil(_SALTS_PER_SHARE * col("_rows") / threshold)
            .cast("int")
            .alias("_salts"),
        )
        hot_keys_df = materialize(salts_df.filter(col("_salts") > _SALTS_PER_SHARE))
        return None if hot_keys_df.isEmpty() else hot_keys_df


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join ``left_df``, whose keys may be skewed, to ``right_df``, which may be of any size.

    A small ``right_df`` is broadcast. Otherwise both sides are shuffled, with hot keys salted on the left and
    their matching rows replicated for each salt on the right. The result always equals that of a plain join.
    Detecting hot keys scans ``left_df`` once more; if that is expensive, pass ``hot`` built on its source table.
    """
    join_keys = [on] if isinstance(on, str) else on
    if is_broadcastable(right_df):
        return left_df.join(broadcast(right_df), join_keys, how)

    hot = hot or HotKeys(left_df)
    if (hot_keys_df := hot.among(*join_keys)) is None:
        return hide_partitioning(
            left_df.join(hide_partitioning(right_df), join_keys, how)
        )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys_df), join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    # Null keys never match, so they can be salted without replicating the right side.
    left_salt = pmod(
        hot.spread_by, when(any_null(join_keys), _MAX_PARTITIONS).otherwise(num_salts)
    ).cast("int")
    right_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        with_salt(left_df, left_salt)
        .join(with_salt(right_df, right_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_for_join(df: DataFrame, other_df: DataFrame, on: list[str]) -> DataFrame:
    """Filter ``df`` to the join keys in ``other_df`` with a broadcast semi-join, if only ``other_df`` is small.

    This avoids shuffling an entire stored table to join it with a small batch. The size check uses all columns
    of ``other_df``, because Spark underestimates the size of key columns that compress poorly.
    """
    if is_broadcastable(other_df) and not is_broadcastable(df):
        return df.join(broadcast(other_df.select(on)), on, "left_semi")
    return df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``df`` from the planner without moving any rows.

    Adaptive query execution splits skewed join partitions only if each side has its own shuffle and no downstream
    operator relies on the join's partitioning. A join adjacent to an aggregation on the same key needs this barrier.
    """
    return df.coalesce(_MAX_PARTITIONS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
