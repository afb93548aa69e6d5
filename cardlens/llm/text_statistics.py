"""Text statistics used as features by the quality classifier. None depends on a language's vocabulary."""

from collections.abc import Sequence

import numpy as np

from cardlens.llm.characters import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Characters,
    range_hashes,
    find_runs,
)

# Typical shares in ordinary prose, used as priors for additive smoothing. Each text gets about one sentence's worth
# of pseudo-counts, so that sampling noise cannot give a very short text extreme values.
PRIOR_SHARES = {
    "symbols": 0.0,
    "capitals_after_capitals": 0.0,
    "digits": 0.0,
    "punctuation": 0.03,
    "spaces": 0.16,
    "short_words": 0.35,
    "words_without_initial_letter": 0.0,
    "doubled_words": 0.0,
    "repeated_word_triples": 0.0,
    "commonest_word": 0.07,
}
STATISTICS = (*PRIOR_SHARES, "length")

_SMOOTHING_CHARACTERS = 50
_SMOOTHING_WORDS = 8
_SHORT_WORD_LENGTH = 3


def text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Shares get the variance-stabilising arcsine square root transform, and the length is log-scaled. This puts all
    features on a comparable scale, as required for shrinking a covariance towards a scaled identity matrix.
    """
    chars = Characters(texts)
    char_classes = chars.kinds
    is_upper = chars.kinds == UPPER
    starts, ends = find_runs(char_classes != SPACE)
    text_indices = chars.owners(starts)
    word_hashes = range_hashes(chars.codes, starts, ends)
    starts_with_letter = (char_classes[starts] == LOWER) | is_upper[starts]
    n_chars = np.diff(chars.starts) - 1
    n_words = chars.count_at(starts)

    char_counts = {
        "symbols": chars.count(char_classes == SYMBOL),
        "capitals_after_capitals": chars.count(is_upper & np.roll(is_upper, 1)),
        "digits": chars.count(char_classes == DIGIT),
        "punctuation": chars.count(char_classes == PUNCTUATION),
        "spaces": chars.count(char_classes == SPACE) - 1,
    }
    word_counts = {
        "short_words": chars.count_at(
            starts[starts_with_letter & (ends - starts <= _SHORT_WORD_LENGTH)]
        ),
        "words_without_initial_letter": chars.count_at(starts[~starts_with_letter]),
        "doubled_words": chars.count_at(
            starts[1:][
                (word_hashes[1:] == word_hashes[:-1])
                & (text_indices[1:] == text_indices[:-1])
            ]
        ),
        "repeated_word_triples": _count_repeated_trigrams(
            text_indices, word_hashes, len(texts)
        ),
        "commonest_word": _max_word_frequency(text_indices, word_hashes, len(texts)),
    }
    shares = {
        name: _smoothed_share(name, counts, n_chars, _SMOOTHING_CHARACTERS)
        for name, counts in char_counts.items()
    }
    shares |= {
        name: _smoothed_share(name, counts, n_words, _SMOOTHING_WORDS)
        for name, counts in word_counts.items()
    }
    return np.column_stack(
        [
            *(np.arcsin(np.sqrt(shares[name])) for name in PRIOR_SHARES),
            np.log1p(n_chars) / 10,
        ]
    )


def _smoothed_share(
    name: str, counts: np.ndarray, totals: np.ndarray, pseudo_count: int
) -> np.ndarray:
    return (counts + PRIOR_SHARES[name] * pseudo_count) / (totals + pseudo_count)


def _value_counts(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, 32-bit value) pair."""
    keys, counts = np.unique(text_indices << 32 | values, return_counts=True)
    return keys >> 32, counts


def _max_word_frequency(
    text_indices: np.ndarray, word_hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, *_value_counts(text_indices, word_hashes))
    return max_counts


def _count_repeated_trigrams(
    text_indices: np.ndarray, word_hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    in_same_text = text_indices[:-2] == text_indices[2:]
    trigram_hashes = (word_hashes[:-2] * np.uint32(31) + word_hashes[1:-1]) * np.uint32(
        31
    ) + word_hashes[2:]
    trigram_text_indices, counts = _value_counts(
        text_indices[2:][in_same_text], trigram_hashes[in_same_text]
    )
    return np.bincount(trigram_text_indices, counts - 1, n_texts)
