"""A multi-index Hamming join of signatures (Norouzi, Punjani and Fleet, "Fast search in Hamming space", 2012).

When split into m chunks, two signatures that differ in fewer than m (e + 1) symbols must have a chunk with at most
e mismatches. Each signature is therefore assigned to one bucket per chunk and combination of e masked positions,
which guarantees that every pair within the radius shares a bucket.

Buckets can be very large, so pairs are never materialized. Instead, nodes are partitioned into blocks, and the join
returns the other blocks that contain a neighbour of each node. A pair is counted only in its first shared bucket.
"""

from dataclasses import dataclass
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    overlay,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from cardlens.llm.minhash import SIGNATURE_DTYPE, SIGNATURE_LENGTH, signature_matrix
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.sources.scratch import materialize


def build_probes(
    radius: int, chunk_errors: int, n_symbols: int = SIGNATURE_LENGTH
) -> list[list[int]]:
    """Return one probe per bucket of a signature, as ``[chunk_start, chunk_length, *masked_positions]``."""
    n_chunks = radius // (chunk_errors + 1) + 1
    if n_symbols // n_chunks <= chunk_errors:
        raise ValueError(
            f"A radius of {radius} leaves nothing of {n_symbols} symbols to look up"
        )
    bounds = [n_symbols * i // n_chunks for i in range(n_chunks + 1)]
    return [
        [start, end - start, *masked_positions]
        for start, end in pairwise(bounds)
        for masked_positions in combinations(range(end - start), chunk_errors)
    ]


@dataclass(frozen=True)
class HammingIndex:
    """The ``members`` (``bucket``, ``node``) of all non-singleton buckets, with each bucket's ``size`` and ``hub``."""

    members: DataFrame
    buckets: DataFrame
    hot: HotKeys
    radius: int
    layout: list[list[int]]

    @classmethod
    def build(cls, nodes: DataFrame, radius: int, chunk_errors: int) -> "HammingIndex":
        """Build the index from a materialized DataFrame with a unique integer ``node`` and its ``signature``."""
        probes = build_probes(radius, chunk_errors)
        members = materialize(
            _drop_singleton_buckets(_bucket_entries(nodes, probes, chunk_errors))
        )
        buckets = materialize(
            members.groupBy("bucket").agg(
                count("*").alias("size"), F.min("node").alias("hub")
            )
        )
        return cls(
            members,
            buckets,
            HotKeys(buckets, spread_by="node", counted_in="size"),
            radius,
            probes,
        )

    def members_with(self, buckets: DataFrame) -> DataFrame:
        """Join the members to ``buckets`` on ``bucket``, handling skewed keys."""
        return skew_aware_join(self.members, buckets, "bucket", hot=self.hot)

    def partner_blocks(self, assignments: DataFrame, cell_size: int) -> DataFrame:
        """Pair each ``node`` with every ``other_block`` containing a node of another component within the radius.

        ``assignments`` provides each member's ``signature``, ``component`` and ``block``. Large buckets are split into
        cells of about ``cell_size`` nodes, and each task compares two cells. A bucket's largest component gets its own
        cells, which are not compared with each other, so a bucket of near-duplicates with a few outliers takes linear
        time.
        """
        assigned_members = self.members.join(
            assignments.select("node", "component", "block"), "node"
        )
        block_range = F.min("block").alias("low"), F.max("block").alias("high")
        component_stats = assigned_members.groupBy("bucket", "component").agg(
            count("*").alias("size"), *block_range
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max(struct("size", "component"))["component"].alias("main"),
            ceil(F.max("size") / cell_size).alias("main_cells"),
            ceil((F.sum("size") - F.max("size")) / cell_size).alias("rest_cells"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        unresolved = materialize(
            bucket_stats.filter(col("spans_blocks") & (col("rest_cells") > 0))
        )

        is_main = col("component") == col("main")
        n_rest = col("rest_cells")
        n_main = col("main_cells")
        cell = when(is_main, n_rest + pmod(xxhash64("node"), n_main)).otherwise(
            pmod(xxhash64("node"), n_rest)
        )
        other_cell = explode(
            sequence(lit(0), when(is_main, n_rest).otherwise(n_rest + n_main) - 1)
        )
        replicated = (
            self.members_with(unresolved)
            .join(assignments, "node")
            .withColumn("cell", cell)
            .withColumn("met", other_cell)
        )
        cell_pairs = replicated.select(
            "bucket",
            least("cell", "met").alias("low"),
            greatest("cell", "met").alias("high"),
            *("cell", "node", "component", "block", "signature"),
        )
        radius, probes = self.radius, self.layout

        def compare_cells(cell_pair: pa.Table) -> pa.Table:
            return _candidate_block_pairs(cell_pair, radius, probes)

        grouped = cell_pairs.groupBy("bucket", "low", "high")
        matches = grouped.applyInArrow(
            compare_cells, "block long, other_block long, node_list array<long>"
        )
        # Each pair is counted once, so the data collected for a block pair is bounded by the sizes of the two blocks.
        nodes = array_distinct(flatten(collect_list("node_list"))).alias("nodes")
        return (
            matches.groupBy("block", "other_block")
            .agg(nodes)
            .select(explode("nodes").alias("node"), "other_block")
        )


def _bucket_entries(
    nodes: DataFrame, probes: list[list[int]], chunk_errors: int
) -> DataFrame:
    """Return one (``bucket``, ``node``) row per node and probe. ``bucket`` modulo the probe count is the probe index."""

    def probe_field_bytes(field_index: int) -> Column:
        return col("probe")[field_index] * SIGNATURE_DTYPE.itemsize

    chunk = substr("signature", probe_field_bytes(0) + 1, probe_field_bytes(1))
    for mask_index in range(chunk_errors):
        chunk = overlay(
            chunk,
            lit(bytes(SIGNATURE_DTYPE.itemsize)),
            probe_field_bytes(2 + mask_index) + 1,
        )
    probe_array = from_json(lit(str(probes)), "array<array<int>>")
    exploded = nodes.select(
        "node", "signature", posexplode(probe_array).alias("probe_no", "probe")
    )
    bucket = shiftright(xxhash64(chunk), len(probes).bit_length()) * len(probes) + col(
        "probe_no"
    )
    return exploded.select(bucket.alias("bucket"), "node")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets, which account for most entries. Hot buckets are salted and always kept."""
    hot = HotKeys(entries).among("bucket")
    salted = (
        entries.withColumn("_salts", lit(1))
        if hot is None
        else entries.join(broadcast(hot), "bucket", "left")
    )
    salt = when(col("_salts") > 1, pmod(F.hash("node"), "_salts"))
    bucket_size = count("*").over(Window.partitionBy("bucket", "salt"))
    with_sizes = salted.select("bucket", "node", salt.alias("salt")).withColumn(
        "company", bucket_size
    )
    return with_sizes.filter((col("company") > 1) | col("salt").isNotNull()).select(
        "bucket", "node"
    )


def _candidate_block_pairs(
    cell_pair: pa.Table, radius: int, probes: list[list[int]]
) -> pa.Table:
    cells, nodes, components, blocks = (
        cell_pair[name].to_numpy() for name in ("cell", "node", "component", "block")
    )
    left, right = (
        np.flatnonzero(cells == cell_pair[side][0].as_py()) for side in ("low", "high")
    )
    symbols = signature_matrix(cell_pair["signature"]).T
    probe_no = cell_pair["bucket"][0].as_py() % len(probes)
    is_match = _is_first_match_within_radius(
        symbols.take(left, axis=1),
        symbols.take(right, axis=1),
        radius,
        probes,
        probe_no,
    )
    is_eligible = (components[left, None] != components[right]) & (
        blocks[left, None] != blocks[right]
    )
    left_idx, right_idx = np.nonzero(is_match & is_eligible)

    block_ids, block_idx = np.unique(blocks, return_inverse=True)
    has_neighbour = np.zeros((len(nodes), len(block_ids)), bool)
    has_neighbour[left[left_idx], block_idx[right[right_idx]]] = True
    has_neighbour[right[right_idx], block_idx[left[left_idx]]] = True
    rows, columns = np.nonzero(has_neighbour)
    candidates = pa.table(
        {"block": blocks[rows], "other_block": block_ids[columns], "node": nodes[rows]}
    )
    return candidates.group_by(["block", "other_block"], use_threads=False).aggregate(
        [("node", "list")]
    )


def _is_first_match_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int, probes: list, probe_no: int
) -> np.ndarray:
    """Return a mask of the column pairs that are within ``radius`` and not matched by a probe before ``probe_no``."""
    distances = np.zeros((left.shape[1], right.shape[1]), np.uint8)
    already_matched = np.zeros(distances.shape, bool)
    for (start, length), chunk_probes in groupby(
        enumerate(probes), key=lambda probe: probe[1][:2]
    ):
        mismatches = (
            left[start : start + length, :, None] != right[start : start + length, None]
        ).view(np.uint8)
        chunk_distances = mismatches.sum(axis=0, dtype=np.uint8)
        distances += chunk_distances
        earlier_masks = [probe[2:] for i, probe in chunk_probes if i < probe_no]
        if start < probes[probe_no][0]:
            already_matched |= chunk_distances <= len(earlier_masks[0])
        else:
            for masked_positions in earlier_masks:
                already_matched |= chunk_distances == mismatches[masked_positions].sum(
                    axis=0, dtype=np.uint8
                )
    return (distances <= radius) & ~already_matched
