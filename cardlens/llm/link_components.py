"""Connected components of the near-duplicate graph.

Edges are repartitioned evenly into tasks of bounded size. Each task computes its local components and proposes the
member with the lowest hash as the root of each. Every node is mapped to its lowest-hash candidate root and the edges
are relabelled, until no edges remain. This is randomised contraction with larger steps, so even a long chain
converges in logarithmically many iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from cardlens.operators.components import relabel_nodes, materialize_edges
from cardlens.sources.scratch import materialize


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the materialized ``edges`` (``a``, ``b``) with a ``component``, a member node's id."""
    mappings = []
    while (n_edges := edges.count()) or not mappings:
        mappings.append(
            materialize(
                _contraction_mapping(
                    edges, math.ceil(n_edges / links_per_task) or 1, seed=len(mappings)
                )
            )
        )
        edges = materialize_edges(relabel_nodes(edges, mappings[-1], "a", "b"))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(relabel_nodes(mapping, components, "target"))
    return components.withColumnRenamed("target", "component")


def _contraction_mapping(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    partitioned = edges.repartition(n_partitions)
    ranked = partitioned.select(
        "a", "b", *(xxhash64(lit(seed), name).alias(f"{name}_rank") for name in "ab")
    )
    local_roots = ranked.mapInArrow(_local_component_roots, "node long, target long")
    return local_roots.groupBy("node").agg(
        min_by("target", xxhash64(lit(seed), "target")).alias("target")
    )


def _local_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    a, b, a_rank, b_rank = (
        column.to_numpy() for column in pa.concat_batches(batch_list).columns
    )
    _, first_index, endpoints = np.unique(
        np.concatenate([a_rank, b_rank]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_index]
    endpoints = endpoints.reshape(2, -1)

    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "target": nodes[roots]})
