"""Tests for language identification on synthetic languages and the held-out split of the sample corpus."""

import numpy as np
import pytest

from cardlens.llm import queries
from cardlens.llm.languages import (
    estimate_shares,
    fit_language_model,
    identify_languages,
)
from cardlens.sources.literals import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_ordered_by_id,
    make_docs_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def training(spark):
    valid_rows = [
        (lang, generate_prose(300, seed, lang))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [(None, generate_prose(9, 0)), ("digits", "123"), ("aa", None)]
    return create_literal_df(
        spark, valid_rows + invalid_rows, "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == list(SYLLABLES)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.array([[0.7, 0.2, 0.1], [0.05, 0.25, 0.7]])
    counts = np.array([50.0, 20, 30])
    best_share = max(
        np.linspace(0, 1, 1001),
        key=lambda share: np.log([share, 1 - share] @ likelihoods) @ counts,
    )
    assert estimate_shares(likelihoods, counts, np.array([0.1, 0.9])) == pytest.approx(
        [best_share, 1 - best_share], abs=0.005
    )


def test_mixture_contains_only_present_languages_in_proportion(spark, model):
    major = generate_prose(300, 50, "bb")
    minor = generate_prose(150, 51, "aa")
    mixed, monolingual = collect_ordered_by_id(
        identify_languages(
            make_docs_df(spark, [f"{minor} {major}", minor.upper()]), model
        ),
        "mixture",
    )
    assert [lang for lang, _ in mixed] == ["bb", "aa"]
    assert mixed[0].share == pytest.approx(len(major) / len(major + minor), abs=0.05)
    assert monolingual == [("aa", 1.0)]


def test_higher_penalty_excludes_language_with_small_share(model):
    text = f"{generate_prose(300, 50)} {generate_prose(2, 51, 'cc')}"
    assert [len(model.predict(text, penalty)[2]) for penalty in (1, 100)] == [2, 1]


def test_text_without_letters_is_undetermined_and_unknown_script_has_low_confidence(
    model,
):
    assert {model.predict(text, 1)[:2] for text in ("", "12 + 3 😀", "́")} == {
        ("und", 0)
    }
    lang, score, _ = model.predict("中", 1)
    assert lang in SYLLABLES and score < 0.6


def test_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(training, max_languages=2)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.98
