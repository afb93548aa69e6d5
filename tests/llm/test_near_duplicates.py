"""Tests that compare near-duplicate detection and each of its stages with brute-force results."""

import random
from collections import defaultdict
from itertools import batched, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cardlens.llm import minhash
from cardlens.llm.hamming_join import HammingIndex
from cardlens.llm.link_components import connected_components
from cardlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import make_docs_df, words


def shingles_of(text: str) -> set:
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def replace_random_words(base_words: list[str], num_edits: int, seed: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base_words)), num_edits))
    return " ".join(
        f"edit{seed}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


def generate_edge_case_texts() -> list[str]:
    """Generate a cluster of matches and near misses, a long chain, a shared passage, and pairs at the threshold."""
    cluster_words = words(150, 1)
    chain_words = words(400, 2)
    shared_passage = words(60, 3)
    unique_words = [f"w{i}" for i in range(104)]
    texts = [replace_random_words(cluster_words, seed % 4, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [" ".join(shared_passage + words(12, seed)) for seed in range(60)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:89]),
        " ".join(unique_words[16:]),
    ]
    texts += [
        "Two  words",
        "two\nWORDS ",
        "words two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "",
        " ",
    ]
    texts += ["go " * 9, "go " * 5, "go " * 4]
    random.Random(0).shuffle(texts)
    return texts


def test_hashed_shingles_preserve_set_and_intersection_sizes():
    texts = generate_edge_case_texts()
    hashed = map(set, minhash.shingle_sets(pa.array(["skipped", *texts])[1:], 5))
    exact = map(shingles_of, texts)
    assert all(
        len(a & b) == len(c & d) and len(a) == len(c)
        for (a, c), (b, d) in combinations(zip(hashed, exact), 2)
    )


def test_signature_distances_are_binomial_and_within_hamming_radius():
    hashes = np.random.default_rng(0).integers(2**64, size=(3000, 100), dtype=np.uint64)
    distances = (
        minhash.compute_signatures(hashes) != minhash.compute_signatures(hashes[:, :85])
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(minhash.SIGNATURE_LENGTH * 0.15, rel=0.02)
    assert distances.var() == pytest.approx(
        minhash.SIGNATURE_LENGTH * 0.15 * 0.85, rel=0.1
    )
    assert distances.max() < minhash.hamming_radius(85, 1e-6)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, chunk_errors):
    rng = np.random.default_rng(chunk_errors)
    radius = 29
    signatures = np.repeat(
        rng.integers(1, 2**15, size=(10, minhash.SIGNATURE_LENGTH)).astype(
            minhash.SIGNATURE_DTYPE
        ),
        6,
        axis=0,
    )
    for i, signature in enumerate(signatures):
        num_errors = (0, 1, radius - 1, radius, radius, radius + 1)[i % 6]
        # Evenly spaced errors are the worst case for a chunk-based search.
        signature[
            (np.arange(num_errors) * minhash.SIGNATURE_LENGTH // max(num_errors, 1) + i)
            % minhash.SIGNATURE_LENGTH
        ] += i
    nodes = create_literal_df(
        spark, enumerate(map(bytes, signatures)), "node long, signature binary"
    )
    nodes_with_blocks = nodes.withColumns(
        {"component": col("node"), "block": col("node")}
    )
    actual = (
        HammingIndex.build(nodes, radius, chunk_errors)
        .partner_blocks(nodes_with_blocks, cell_size=3)
        .collect()
    )
    pairs_within_radius = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= radius
    ).tolist()
    assert sorted(actual) == [(a, b) for a, b in pairs_within_radius if a != b]


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 300)
    chain = pairwise(nodes[:200])
    star = ((nodes[200], node) for node in nodes[201:290])
    edges = [*chain, *star, *batched(nodes[290:], 2)]
    components = defaultdict(set)
    for node, component in connected_components(
        create_literal_df(spark, edges, "a long, b long"), links_per_task=80
    ).collect():
        components[component].add(node)
    assert {
        node: min(members) for members in components.values() for node in members
    } == find_connected_components(nodes, edges)


@pytest.mark.parametrize(
    ("similarity", "broadcast_limit"),
    [(SimilarityConfig(80), "10m"), (SimilarityConfig(85, block_size=12), "-1")],
)
def test_components_match_all_pairs_comparison(
    spark, configure, similarity, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    texts = generate_edge_case_texts()
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    actual = (
        find_near_duplicates(make_docs_df(spark, texts), similarity)
        .drop("key")
        .collect()
    )
    assert sorted(actual) == [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]
