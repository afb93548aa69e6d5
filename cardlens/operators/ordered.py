"""Per-key ``lag`` and running sums for keys with too many rows for one task.

A window partitioned by card sends a hot card's entire history to one task. These operators instead number the
rows by (key, order), split them into fixed-size blocks regardless of key, and evaluate windows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cardlens.functions.row_rules import any_of
from cardlens.operators.numbering import with_sequential_ids

BLOCK_ROWS = 16_384

POSITION = "position"


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous_<column>``, the value from the preceding row with the same key, or null for a key's first row."""
    position = col(POSITION)
    block_id = _block(position, block_rows)
    # Replicate each block's last row into the next block, whose first row needs it for the lag.
    block_ids = explode(sequence(block_id, _block(position + 1, block_rows)))
    exploded_df = with_sequential_ids(df, POSITION, [*keys, *order_by]).withColumn(
        "_block", block_ids
    )

    block_window = Window.partitionBy("_block").orderBy(POSITION)
    lagged_df = exploded_df.withColumns(
        {f"_before_{name}": lag(name).over(block_window) for name in [*keys, *columns]}
    )
    is_new_key = any_of(~col(f"_before_{name}").eqNullSafe(col(name)) for name in keys)
    lag_cols = [
        when(~is_new_key, col(f"_before_{name}")).alias(f"previous_{name}")
        for name in columns
    ]
    return lagged_df.filter(col("_block") == block_id).select(*df.columns, *lag_cols)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``running_<column>``, the inclusive cumulative sum per key, and ``position``, the global row number.

    Nulls count as 0. If ``keys`` is empty, the sums span the whole DataFrame.
    """
    numbered_df = with_sequential_ids(df, POSITION, [*keys, *order_by])
    block_key = struct(_block(col(POSITION), block_rows).alias("block"), *keys)
    numbered_df = numbered_df.withColumn("_run", block_key)

    # This window processes only one row per (key, block), and few keys span more than one block.
    prior_window = (
        Window.partitionBy(*(f"_run.{key}" for key in keys))
        .orderBy("_run.block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals_df = numbered_df.groupBy("_run").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    prior_sums = struct(
        *(F.sum(name).over(prior_window).alias(name) for name in columns)
    )
    offsets_df = block_totals_df.select(
        "_run", when(count("*").over(prior_window) > 0, prior_sums).alias("_before")
    )

    running_window = (
        Window.partitionBy("_run")
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": zeroifnull(F.sum(name).over(running_window))
        + zeroifnull(f"_before.{name}")
        for name in columns
    }
    joined_df = numbered_df.join(
        offsets_df.filter(col("_before").isNotNull()), "_run", "left"
    )
    return joined_df.withColumns(running_sums).drop("_run", "_before")


def _block(position: Column, block_rows: int) -> Column:
    return floor(position / block_rows)
