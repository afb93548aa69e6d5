"""Language identification with support for mixed-language documents.

Each language is a distribution over hashed character n-grams, counted across all training documents. A document is
modelled as a mixture of languages, with shares estimated by expectation-maximisation. Languages are added greedily
while they improve the penalised likelihood. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardlens.llm.characters import LOWER, MARK, UPPER, code_points, kind_table
from cardlens.llm.workers import (
    sanitize_utf8,
    map_text_batches,
    ship_package_to_executors,
)
from cardlens.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 4)

_HASH_BITS = 18
_HASH_BASE = np.uint32(0x9E3779B1)
# Minimum weight for interpolating each language with the mean distribution, so no n-gram has zero probability.
_MIN_SMOOTHING = 1e-4
# Initial mixture share of a candidate language.
_INITIAL_SHARE = 0.01
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Likelihoods per n-gram bucket and language, relative to the mean across languages."""

    languages: list[str]
    likelihoods: np.ndarray
    log_priors: np.ndarray

    def predict(
        self, text: str, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the dominant language of ``text``, its score, and all (language, share) pairs by descending share."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        buckets, counts = np.unique(ngram_buckets(text), return_counts=True)
        # Each character ends one n-gram of every length, so rescale to count it as a single observation.
        counts = (counts / len(NGRAM_LENGTHS)).astype(np.float32)
        likelihoods = self.likelihoods.take(buckets, axis=0).T.copy()
        log_joint = np.log(likelihoods) @ counts + self.log_priors
        selected, shares = _select_languages(
            likelihoods,
            counts,
            int(log_joint.argmax()),
            penalty * np.log1p(counts.sum()),
        )

        posterior = np.exp(log_joint - log_joint.max())
        confidence = posterior[selected].sum() / posterior.sum()
        mixture = [
            (self.languages[selected[i]], float(shares[i]))
            for i in np.argsort(-shares, kind="stable")
        ]
        return mixture[0][0], min(mixture[0][1] * float(confidence), 1.0), mixture


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit the model from the n-gram counts of rows with a non-null ``lang`` and at least one letter in the text.

    The model takes 1 MiB per language and is broadcast, so more than ``max_languages`` labels raise ``ValueError``.
    """
    ship_package_to_executors(docs.sparkSession)
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_utf8(docs).alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    totals_by_lang = dict(
        counts.groupBy("lang").agg(F.sum("count")).limit(max_languages + 1).collect()
    )
    if len(totals_by_lang) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} language labels"
        )

    languages = sorted(totals_by_lang)
    totals = np.array([totals_by_lang[language] for language in languages], float)
    frequencies = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    smoothing = np.zeros(len(languages), np.float32)
    for lang_idx, language in enumerate(languages):
        table = (
            counts.where(col("lang") == language).select("bucket", "count").toArrow()
        )
        buckets, bucket_counts = (column.to_numpy() for column in table.columns)
        frequencies[buckets, lang_idx] = bucket_counts / totals[lang_idx]
        # Good-Turing: the share of n-grams seen once estimates the probability mass of unseen ones (Good, 1953).
        smoothing[lang_idx] = max(
            np.count_nonzero(bucket_counts == 1) / totals[lang_idx], _MIN_SMOOTHING
        )
    mean = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    ratios = np.divide(frequencies, mean, out=np.ones_like(frequencies), where=mean > 0)
    return LanguageModel(
        languages, (1 - smoothing) * ratios + smoothing, np.log(totals)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the full language ``mixture`` for each row.

    Each additional language must improve the log likelihood by ``penalty`` times the log of the text length.
    ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is that share, discounted
    by the probability that the text is in a language outside the mixture. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Duplicate rows and rows with a null ID each
    produce an output row, empty input returns no rows, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    arrow_type = to_arrow_type(DataType.fromDDL(_PREDICTION_SCHEMA))

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(text, penalty)
                for text in texts.to_pylist()
            ],
            arrow_type,
        )

    return docs.select(
        "doc_id",
        map_text_batches(docs, predict_batch, _PREDICTION_SCHEMA).alias("found"),
    ).select("doc_id", "found.*")


def ngram_buckets(text: str) -> np.ndarray:
    """Hash the character n-grams of ``text`` into buckets, after lowercasing and delimiting words by single spaces."""
    codes = _case_folding_table().take(code_points(f" {text} "), mode="clip")
    is_letter = codes != ord(" ")
    codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    hashes = [codes * _HASH_BASE]
    for length in range(1, max(NGRAM_LENGTHS)):
        hashes.append((hashes[-1][:-1] + codes[length:]) * _HASH_BASE)
    return np.concatenate([hashes[length - 1] for length in NGRAM_LENGTHS]) >> (
        32 - _HASH_BITS
    )


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Refine the mixture ``shares`` by expectation-maximisation. ``likelihoods`` has one row per language."""
    frequencies = counts / counts.sum()
    for _ in range(_MAX_ITERATIONS):
        prev_shares = shares
        shares = shares * (likelihoods @ (frequencies / (shares @ likelihoods)))
        if np.abs(shares - prev_shares).max() < _TOLERANCE:
            break
    return shares


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, initial_lang: int, min_gain: float
) -> tuple[list[int], np.ndarray]:
    """Starting from ``initial_lang``, greedily add languages while the log likelihood gain exceeds ``min_gain``."""
    selected = [initial_lang]
    shares = np.ones(1, np.float32)
    while len(selected) < len(likelihoods):
        ratios = likelihoods / (shares @ likelihoods[selected])
        estimated_gains = np.log(1 - _INITIAL_SHARE + _INITIAL_SHARE * ratios) @ counts
        estimated_gains[selected] = -np.inf
        candidates = [*selected, int(estimated_gains.argmax())]
        initial_shares = np.append(
            shares * (1 - _INITIAL_SHARE), np.float32(_INITIAL_SHARE)
        )
        candidate_shares = estimate_shares(ratios[candidates], counts, initial_shares)
        if np.log(candidate_shares @ ratios[candidates]) @ counts <= min_gain:
            break
        selected, shares = candidates, candidate_shares
    return selected, shares


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << _HASH_BITS, np.int64)
            for value in batch["text"].filter(pc.equal(batch["lang"], language)):
                if any(map(str.isalpha, text := value.as_py())):
                    np.add.at(counts, ngram_buckets(text), 1)
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )


@cache
def _case_folding_table() -> np.ndarray:
    """Return a lookup table that lowercases letters, keeps combining marks and maps everything else to a space."""
    char_classes = kind_table()
    table = np.where(
        np.isin(char_classes, (LOWER, MARK)), np.arange(len(char_classes)), ord(" ")
    ).astype(np.uint32)
    uppercase_codes = np.flatnonzero(char_classes == UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
