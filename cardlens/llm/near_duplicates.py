"""Near-duplicate detection with b-bit MinHash signatures and a multi-index Hamming join.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. The Hamming index finds the nodes that share a bucket with another. Only these candidates need full shingle sets.
3. Members of oversized buckets are compared within small random groups, which connects a large cluster of near
   duplicates in linear time. This is only an optimisation to reduce the work in the next step.
4. Candidates are partitioned into blocks, with neighbours co-located. Each block is compared with itself and with the
   blocks in which the join finds matches. This covers every pair within the radius that is not yet connected.

Each comparison verifies edges on the full shingle sets and emits only a spanning forest. Bucket sizes are not capped.
A large cluster of similar texts that are mostly below the threshold takes quadratic time, spread over many tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardlens.llm import minhash
from cardlens.llm.documents import document_key, join_documents
from cardlens.llm.hamming_join import HammingIndex
from cardlens.llm.link_components import connected_components
from cardlens.llm.workers import map_text_batches
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.sources.scratch import materialize

# A node occupies one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_PLACE = 2048
# Maximum number of oversized buckets in which a node is compared before the exact search.
_VISITS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``. A
    pair exactly at the threshold falls outside the search radius with probability ``miss_rate``, and more similar
    pairs far less often. ``chunk_errors`` and ``block_size`` affect only performance.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    chunk_errors: int = 1
    block_size: int = 512

    @property
    def radius(self) -> int:
        return minhash.hamming_radius(self.percent, self.miss_rate)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with ``component_id``, the smallest ``doc_id`` in its connected component of near duplicates.

    The result also has ``doc_id``, ``n_shingles``, ``kept`` (whether ``doc_id`` equals ``component_id``) and the
    document's ``key``. Text is split on ASCII whitespace and compared after ASCII lowercasing. A short text is a
    single shingle, and a null or blank text has no shingles and matches nothing. Duplicate rows produce identical
    output rows. A row with a null id is matched like any other, but is kept only if every id in its component is
    null. Empty input returns no rows, and other columns are ignored.
    """
    signature_fn = partial(_signature_structs, config.shingle_words)
    sketch = map_text_batches(
        docs,
        signature_fn,
        "struct<set_id: binary, n_shingles: long, signature: binary>",
    )
    hashed = materialize(
        docs.select(document_key(docs).alias("key"), sketch.alias("found")).select(
            "key", "found.*"
        )
    )
    by_shingle_set = hashed.filter(col("n_shingles") > 0).groupBy("set_id")
    nodes = by_shingle_set.agg(
        F.min("key.doc_id").alias("first_id"),
        F.min("key").alias("key"),
        first("n_shingles").alias("n_shingles"),
        first("signature").alias("signature"),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    members = materialize(
        _find_components(nodes, docs, config).join(
            nodes.select("node", "first_id"), "node"
        )
    )
    min_id = F.min("first_id").alias("leader")
    size = count("*").alias("size")
    stats = materialize(members.groupBy("component").agg(min_id, size))
    min_ids = skew_aware_join(
        members, stats, "component", hot=HotKeys(stats, "node", "size")
    ).select("node", "leader")
    labels = nodes.join(min_ids, "node", "left").select(
        "set_id", coalesce("leader", "first_id").alias("leader")
    )

    component_id = coalesce("leader", "key.doc_id")
    return skew_aware_join(hashed, labels, "set_id", "left").select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("key.doc_id").eqNullSafe(component_id).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, unchanged. Duplicate rows appear once."""
    retained_keys = (
        find_near_duplicates(docs, config).filter("kept").select("key").distinct()
    )
    return join_documents(retained_keys, docs).select("row.*")


def _find_components(
    nodes: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one edge."""
    index = HammingIndex.build(nodes, config.radius, config.chunk_errors)
    candidates = _find_candidates(index, nodes, docs, config)

    bucket_members = candidates.select("*", inline("crowds")).withColumn(
        "component", col("node")
    )
    salt = pmod(
        xxhash64("node", "bucket"),
        ceil(col("size") * col("places") / config.block_size),
    )
    initial_edges = _verify_edges(bucket_members, col("bucket"), salt, config)

    assignments = _assign_blocks(
        candidates, connected_components(initial_edges), config.block_size
    )
    own_blocks = assignments.select("node", col("block").alias("other_block"))
    target_blocks = index.partner_blocks(
        assignments, 2 * config.block_size
    ).unionByName(own_blocks)
    replicated = assignments.join(candidates.select("node", "shingles"), "node").join(
        target_blocks, "node"
    )
    block_pair = least("block", "other_block"), greatest("block", "other_block")
    return connected_components(
        initial_edges.unionByName(_verify_edges(replicated, *block_pair, config))
    )


def _find_candidates(
    index: HammingIndex, nodes: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a bucket with another node.

    Each row has the node's ``shingles``, smallest neighbour (``hub``) and largest oversized buckets (``crowds``).
    """
    oversized_bucket = when(col("size") > config.block_size, struct("size", "bucket"))
    largest = F.slice(sort_array(collect_list(oversized_bucket), asc=False), 1, _VISITS)
    collided = (
        index.members_with(index.buckets)
        .groupBy("node")
        .agg(F.min("hub").alias("hub"), largest.alias("crowds"))
    )
    texts = join_documents(
        collided.join(nodes, "node"), docs.select("doc_id", "text")
    ).select("*", "row.text")
    shingles = map_text_batches(
        texts, partial(_serialize_shingle_sets, config.shingle_words), "binary"
    )
    slots = greatest(col("n_shingles") / _SHINGLES_PER_PLACE, lit(1))
    return materialize(
        texts.select(
            "node",
            "hub",
            "crowds",
            "signature",
            slots.alias("places"),
            shingles.alias("shingles"),
        )
    )


def _assign_blocks(
    candidates: DataFrame, known_components: DataFrame, block_size: int
) -> DataFrame:
    """Assign candidates to blocks, returning ``node``, ``signature``, the current ``component`` and ``block``.

    Nodes with the same ``hub`` are co-located. Nodes with no edges yet go into separate blocks, so that few blocks
    need to be compared with all the others.
    """
    labelled = candidates.select("node", "hub", "places", "signature").join(
        known_components, "node", "left"
    )
    grouped = labelled.withColumn("group", xxhash64("hub", col("component").isNull()))
    group_sizes = materialize(
        grouped.groupBy("group").agg(F.sum("places").alias("size"))
    )
    salt = pmod(xxhash64("node"), ceil(col("size") / block_size))
    with_sizes = skew_aware_join(
        grouped, group_sizes, "group", hot=HotKeys(group_sizes, "node", "size")
    )
    component = coalesce("component", "node").alias("component")
    return materialize(
        with_sizes.select(
            "node", "signature", component, xxhash64("group", salt).alias("block")
        )
    )


def _verify_edges(
    rows: DataFrame, first_key: Column, second_key: Column, config: SimilarityConfig
) -> DataFrame:
    """Group nodes by the two keys and return edges (``a``, ``b``) between the components of matching nodes."""
    radius, percent = config.radius, config.percent

    def verify_group(group: pa.Table) -> pa.Table:
        sets = [
            np.frombuffer(packed, np.uint64) for packed in group["shingles"].to_pylist()
        ]
        signatures = minhash.signature_matrix(group["signature"])
        edges = minhash.spanning_edges(
            group["component"].to_numpy(), signatures, sets, radius, percent
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    keyed = rows.select(
        first_key.alias("first"),
        second_key.alias("second"),
        "component",
        "signature",
        "shingles",
    )
    return materialize(
        keyed.groupBy("first", "second").applyInArrow(verify_group, "a long, b long")
    )


def _signature_structs(width: int, texts: pa.Array) -> pa.Array:
    sets = minhash.shingle_sets(texts, width)
    columns = {
        "set_id": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "signature": pa.array(
            [row.tobytes() for row in minhash.compute_signatures(sets)], pa.binary()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _serialize_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [shingles.tobytes() for shingles in minhash.shingle_sets(texts, width)],
        pa.binary(),
    )
