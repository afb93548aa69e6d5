"""Tests for secret scanning. All credentials are fake."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cardlens.llm import queries
from cardlens.llm.chain_crf import OUTSIDE, TAGS, ChainCrf, Sequences

HEX_TOKEN = "0f" * 20


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


def score_all_tag_paths(transitions, emissions):
    """Return the score of every possible tag path for one sequence."""

    def score_path(tags):
        tag_pairs = pairwise((OUTSIDE, *tags, OUTSIDE))
        return emissions[range(len(tags)), tags].sum() + sum(
            transitions[pair] for pair in tag_pairs
        )

    return {tags: score_path(tags) for tags in product(TAGS, repeat=len(emissions))}


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 1, 0, 6, 2, 4])
    for bias in np.linspace(0, 6, 20):
        crf = ChainCrf(np.empty(0), rng.normal(size=(3, 3)))
        emissions = 2 * rng.normal(size=(lengths.sum(), 3)) + [bias, 0, 0]
        path_scores = [
            score_all_tag_paths(crf.transitions, seq)
            for seq in np.split(emissions, lengths.cumsum()[:-1])
            if len(seq)
        ]
        assert crf.viterbi(emissions, lengths).tolist() == [
            tag for scores in path_scores for tag in max(scores, key=scores.get)
        ]


def test_gradients_match_finite_differences_of_log_likelihood():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    sequences = Sequences(rng.integers(4, size=(2, 6)), np.array([4, 2]))
    tags = rng.integers(3, size=6)

    def log_likelihood():
        path_scores = [
            score_all_tag_paths(crf.transitions, seq)
            for seq in np.split(crf.scores(sequences), [4])
        ]
        gold_paths = (tuple(tags[:4]), tuple(tags[4:]))
        return sum(
            scores[gold] - np.logaddexp.reduce(list(scores.values()))
            for scores, gold in zip(path_scores, gold_paths, strict=True)
        )

    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(sequences, tags), strict=True
    ):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
