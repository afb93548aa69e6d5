"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest

from cardlens.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import collect_ordered_by_id, make_docs_df


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000])
def test_hits_match_brute_force_across_segments_and_shards(spark, broadcast_bytes):
    rng = random.Random(0)
    items = {
        item_id: rng.choices("abcd", k=rng.randint(3, 9)) for item_id in range(5, 17)
    }
    texts = [
        rng.choices("abcd", k=length) for length in (1, 3, 5, 255, 256, 257, 512, 900)
    ]
    texts += [["x"] * start + items[5] for start in range(248, 258)]

    def brute_force_search(words):
        ngrams = [
            (item[i : i + 5], str(n))
            for n, item in items.items()
            for i in range(max(len(item) - 4, 1))
        ]
        matches = [
            (i, len(ngram), n)
            for ngram, n in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        hit_positions = {
            i + offset + 1 for i, width, _ in matches for offset in range(width)
        }
        return len(words), sorted(hit_positions), sorted({n for *_, n in matches})

    benchmark = make_benchmark_df(
        spark, [(item_id, "-".join(item).upper()) for item_id, item in items.items()]
    )
    contamination = find_contamination(
        make_docs_df(spark, map(" ".join, texts)),
        benchmark,
        5,
        broadcast_bytes=broadcast_bytes,
    )
    actual = contamination.select(
        "doc_id", "n_words", "hit_words", "item_ids"
    ).collect()
    assert sorted(actual) == [
        (doc_id, *brute_force_search(words)) for doc_id, words in enumerate(texts)
    ]


def test_contamination_threshold_is_five_percent_and_only_ascii_case_is_ignored(spark):
    texts = [
        "Straße É " + "x " * 38,
        "STRAßE_É " + "x " * 39,
        "straße é",
        "straße\xa0É",
        "straße",
    ]
    docs = make_docs_df(spark, texts)
    contamination = find_contamination(
        docs, make_benchmark_df(spark, [(1, "straße, É!")])
    )
    assert collect_ordered_by_id(contamination, "n_hit") == [2, 2, 0, 0, 0]
    assert (
        collect_ordered_by_id(drop_contaminated(docs, contamination), "text")
        == texts[1:]
    )


def test_removes_only_contaminated_spans(spark):
    texts = [
        "Intro: What is, 2+2? Outro.",
        "what is 2 2",
        " (what is 2 2) and WHAT IS 2/2\n",
        "what is it",
        "",
        None,
    ]
    docs = make_docs_df(spark, texts)
    cleaned = cut_contaminated_spans(
        docs,
        find_contamination(docs, make_benchmark_df(spark, [(1, "What is 2 + 2?")])),
    )
    assert collect_ordered_by_id(cleaned, "text") == [
        "Intro: ? Outro.",
        "",
        " () and \n",
        "what is it",
        "",
        None,
    ]
