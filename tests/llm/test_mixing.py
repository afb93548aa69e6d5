"""Tests for per-source mixing targets and the dependent rounding used to meet them."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cardlens.llm.mixing import apply_mix, plan_mix, round_robin_weights, pivotal_step
from cardlens.sources.literals import create_literal_df
from tests.tables import collect_sorted_rows


def make_docs_with_word_counts(spark, doc_specs):
    """Create one document for each (source, word count) pair."""
    rows = [
        (doc_id, source, "w\xa0w \n" * word_count)
        for doc_id, (source, word_count) in enumerate(doc_specs)
    ]
    return create_literal_df(spark, rows, "doc_id long, source string, text string")


@pytest.fixture(scope="module")
def corpus(spark):
    return make_docs_with_word_counts(
        spark,
        [(["hot", "hot", "a", None, "z"][n % 5], 1 + n * n % 97) for n in range(1500)],
    )


@pytest.fixture(scope="module")
def plan(corpus):
    return plan_mix(corpus, round_robin_weights(corpus, (1, 2, 3)), fan_in=10)


@pytest.mark.parametrize(
    "pair",
    [(0.3, 10, 0.3, 10), (0.9, 1, 0.6, 50), (0.01, 700, 0.99, 3), (0.5, 4, 0.5, 4)],
)
def test_pivotal_step_rounds_one_probability_and_preserves_word_total_and_expectations(
    pair,
):
    first_prob, first_size, second_prob, second_size = pair
    outcomes = np.array(
        [pivotal_step(*pair, draw) for draw in (np.arange(10_000) + 0.5) / 10_000]
    )
    assert (
        np.isin(outcomes, (0, 1)).any(axis=1).all()
        and 0 <= outcomes.min() <= outcomes.max() <= 1
    )
    assert outcomes @ (first_size, second_size) == pytest.approx(
        first_prob * first_size + second_prob * second_size
    )
    assert outcomes.mean(axis=0) == pytest.approx((first_prob, second_prob), abs=1e-3)


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_docs_with_word_counts(
        spark, [(source, 1) for source in ("😀", None, "a", "～", "B", "a")]
    )
    expected = [(None, 2), ("B", 1), ("a", 2), ("～", 3), ("😀", 1)]
    assert collect_sorted_rows(round_robin_weights(docs, (1, 2, 3))) == expected


def test_excess_target_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_docs_with_word_counts(
        spark, [("a", 870), ("b", 120), ("c", 10), ("d", 0), ("unlisted", 20)]
    )
    weights = create_literal_df(
        spark, zip("abcde", (1, 2, 3, 1, 9)), "source string, weight int"
    )
    expected = [
        ("a", 630, 870),
        ("b", 360, 360),
        ("c", 30, 30),
        ("d", 0, 0),
        ("unlisted", 0, 0),
    ]
    assert (
        collect_sorted_rows(plan_mix(docs, weights), "source", "target", "taken")
        == expected
    )


def test_each_source_is_within_half_a_document_of_its_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        sum(size for _, size, _ in rows_by_source)
    )
    for (_, source_size, target), rows in rows_by_source.items():
        assert sum(row.size for row in rows) == source_size
        assert abs(sum(row.taken for row in rows) - target) <= 97 / 2
        assert all(abs(row.copies - target / source_size) < 1 for row in rows)
        assert np.mean([row.copies for row in rows if row.size < 40]) == pytest.approx(
            target / source_size, abs=0.15
        )


def test_mix_depends_on_seed_but_not_on_partitioning_or_batch_size(
    corpus, plan, configure, many_partitions
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    weights = round_robin_weights(corpus, (1, 2, 3))
    same_seed_plan, other_seed_plan = (
        plan_mix(corpus.repartition(5), weights, seed=seed, fan_in=10)
        for seed in (0, 1)
    )
    copies = [
        collect_sorted_rows(df, "doc_id", "copies")
        for df in (same_seed_plan, plan, other_seed_plan)
    ]
    assert copies[0] == copies[1] != copies[2]


def test_mixed_corpus_matches_planned_copy_counts(corpus, plan):
    copies = dict(plan.select("doc_id", "copies").collect())
    assert Counter(apply_mix(corpus, plan).collect()) == +Counter(
        {row: copies[row.doc_id] for row in corpus.collect()}
    )
