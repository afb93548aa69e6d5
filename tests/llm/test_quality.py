"""Tests that check the quality classifier against its reference formula and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cardlens.llm import queries
from cardlens.llm.quality import QualityModel, fit_quality_model
from cardlens.llm.text_statistics import STATISTICS, text_statistics
from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import (
    collect_ordered_by_id,
    make_docs_df,
    generate_junk_text,
    generate_prose,
)


def test_probabilities_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 // 2
    features = (
        rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) * (1 + labels[:, None])
        + labels[:, None]
    )
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]

    def weighted_density(label):
        blended_cov = (
            0.7 * covariances[label] + 0.3 * (2 * covariances[0] + covariances[1]) / 3
        )
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.trace(blended_cov) / 3 * np.eye(3)
        centred = features - features[labels == label].mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(shrunk_cov), centred
        )
        return (
            np.mean(labels == label)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    expected = weighted_density(1) / (weighted_density(0) + weighted_density(1))
    assert QualityModel.estimate(features, labels, 0.3, 0.1).probability(
        features
    ) == pytest.approx(expected, abs=1e-5)


def test_text_statistics_are_independent_of_batching():
    texts = [
        "A",
        "A a a",
        "",
        "a a a a",
        "B",
        generate_junk_text(30, 0),
        generate_prose(40, 1),
        " ",
        "€ 12",
    ]
    assert np.array_equal(
        text_statistics(texts), np.vstack([text_statistics([text]) for text in texts])
    )


def test_text_statistics_measure_repetition():
    ratios = dict(
        zip(
            STATISTICS,
            np.sin(text_statistics(["go go go go on and on ok"])[0]) ** 2,
            strict=True,
        )
    )
    assert (ratios["doubled_words"], ratios["repeated_word_triples"]) == pytest.approx(
        (3 / 16, 1 / 16)
    )


def test_held_out_recall_meets_thresholds(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored.filter("held_out").collect()
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = queries.read_table(spark, sample_dir, "labels")
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores = [
        collect_ordered_by_id(queries.quality_scores(spark, data_dir), "score")
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([(0, 1)], [1, 1]),
        ([(1, 0)], [0, 0]),
        ([(0, 1), (1, 0)], [1, 0]),
        ([(1, 0), (1, 1), (9, 0)], [1, 1]),
    ],
)
def test_fits_model_with_very_few_labels(spark, labels, expected):
    texts = [generate_prose(50, 0), generate_junk_text(50, 0)]
    model = fit_quality_model(
        make_docs_df(spark, texts),
        create_literal_df(spark, labels, "doc_id long, quality int"),
    )
    assert model.probability(text_statistics(texts)) == pytest.approx(expected)
