"""Connected components by randomized contraction.

Each iteration maps every node to the lowest-hash node among itself and its neighbors, then relabels the edges.
The graph shrinks by a constant factor on average, so even a long path needs only a logarithmic number of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Iterations use
only aggregations and joins, so no node's adjacency list is ever collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.sources.scratch import materialize


def with_connected_component(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Add a ``component`` label, equal for two nodes if and only if a path of shared link keys connects them.

    Each row associates the integer node in ``node_col`` with the key in ``link_cols``; a key containing a null
    creates no edge. ``df`` is scanned several times, so pass a materialized DataFrame.
    """
    # Connecting each node to one hub per link key gives the same components as generating all pairs.
    hubs_df = df.groupBy(*link_cols).agg(F.min(node_col).alias("b"))
    edges_df = materialize_edges(
        skew_aware_join(df, hubs_df, list(link_cols)).select(
            col(node_col).alias("a"), "b"
        )
    )

    mappings = []
    while not edges_df.isEmpty():
        mapping_df = _compute_contraction_map(edges_df, seed=len(mappings))
        mappings.append(mapping_df)
        edges_df = materialize_edges(relabel_nodes(edges_df, mapping_df, "a", "b"))

    labelled_df = df.withColumn("component", col(node_col))
    if not mappings:
        return labelled_df
    # Compose the mappings in reverse, smallest first, so that each iteration's nodes are processed only once.
    composed_mapping_df = mappings.pop()
    for mapping_df in reversed(mappings):
        composed_mapping_df = relabel_nodes(mapping_df, composed_mapping_df, "target")
    return materialize(relabel_nodes(labelled_df, composed_mapping_df, "component"))


def materialize_edges(pairs_df: DataFrame) -> DataFrame:
    """Materialize the deduplicated undirected edges between ``a`` and ``b``, excluding self-loops."""
    undirected_df = pairs_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected_df.filter(col("a") != col("b")).distinct())


def _compute_contraction_map(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbors."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
    )
    return candidates_df.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )


def relabel_nodes(df: DataFrame, mapping_df: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their targets in ``mapping_df``. Unmapped nodes are unchanged."""
    result_df, hot_keys = df, HotKeys(df)
    for column in columns:
        lookup_df = mapping_df.select(
            col("node").alias(column), col("target").alias("_to")
        )
        result_df = (
            skew_aware_join(result_df, lookup_df, column, "left", hot_keys)
            .withColumn(column, coalesce("_to", column))
            .drop("_to")
        )
    return result_df.select(df.columns)
