"""Tokenisation and feature extraction for the secret tagger: token shape, context words and file type."""

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

import numpy as np

from cardlens.llm.chain_crf import Sequences
from cardlens.llm.characters import (
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Characters,
    range_hashes,
)

# Context windows for the word and shape features, as offsets from the current token.
WORD_OFFSETS = (-5, -4, -3, -2, -1, 0, 1, 2)
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
# A token mixing letters and digits may be a password or a product name. Only the words at these offsets disambiguate.
CUE_OFFSETS = (-3, -2)

# A shape encodes which of these alphabets a token uses, and whether it contains non-ASCII characters.
_ALPHABETS = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    set(ascii_letters) - set(hexdigits),
)
_LETTER_BITS, _DIGIT_BIT = 0b011, 0b100
_ALPHABET_BITS = np.array(
    [
        sum((chr(code) in alphabet) << bit for bit, alphabet in enumerate(_ALPHABETS))
        for code in range(128)
    ]
    + [16],
    np.uint8,
)
# It also encodes buckets for the token's length and its number of transitions between character classes.
_LENGTH_CLASS = np.digitize(np.arange(33), (2, 4, 6, 8, 12, 20, 32))
_SWITCH_CLASS = np.digitize(np.arange(9), (2, 4, 8))
_NUM_SHAPES = 32 * 8 * 4
# Files are bucketed by the fraction of tokens that are symbols, and by tokens per line.
_SYMBOL_SHARES = (0.02, 0.1, 0.25)
_LINE_LENGTHS = (8, 16, 32)
_MAX_OFFSET = max(map(abs, WORD_OFFSETS + SHAPE_OFFSETS))


class Tokens:
    """A tokenised batch of texts. A token is an alphanumeric run or any other single non-whitespace character."""

    def __init__(self, texts: Sequence[str]):
        self.chars = chars = Characters(texts)
        char_classes = chars.kinds
        is_non_space = chars.kinds != SPACE
        # Scripts from the CJK blocks onwards are written without spaces, so their letters must not merge with a secret.
        is_word_char = (
            is_non_space
            & (char_classes != PUNCTUATION)
            & (char_classes != SYMBOL)
            & (chars.codes < 0x2E80)
        )
        self._continues = is_word_char & np.roll(is_word_char, 1)
        self.starts = np.flatnonzero(is_non_space & ~self._continues)
        self.ends = np.flatnonzero(is_non_space & ~np.roll(self._continues, -1)) + 1
        self.lengths, self.owners = chars.count_at(self.starts), chars.owners(
            self.starts
        )
        lowercase_codes = chars.codes | (char_classes == UPPER).view(np.uint8) << 5
        self.words = range_hashes(lowercase_codes, self.starts, self.ends)

    def sequences(self, lexicon: np.ndarray) -> Sequences:
        """Build the features of all tokens. Words not in ``lexicon`` (sorted hashes) share one out-of-vocabulary id."""
        lexicon_indices = np.searchsorted(lexicon, self.words)
        word_ids = np.where(
            lexicon.take(lexicon_indices, mode="clip") == self.words,
            lexicon_indices + 2,
            1,
        )
        has_space_before, has_space_after = (
            self.chars.kinds[positions] == SPACE
            for positions in (self.starts - 1, self.ends)
        )
        spacing = 2 * has_space_before + has_space_after
        shapes, run_shapes = self._shapes(has_space_before, has_space_after)
        is_mixed = (shapes & _LETTER_BITS > 0) & (shapes & _DIGIT_BIT > 0)

        columns = [
            *self._around(word_ids, WORD_OFFSETS),
            *self._around(shapes + 1, SHAPE_OFFSETS),
            *(cue * is_mixed for cue in self._around(word_ids, CUE_OFFSETS)),
            run_shapes,
            shapes % 32 * 4 + spacing,
            shapes % 32 * 16 + self._file_kinds()[self.owners],
        ]
        features = np.array(columns, np.int32)
        features += np.arange(len(columns), dtype=np.int32)[
            :, None
        ] * _values_per_column(lexicon)
        return Sequences(features, self.lengths)

    def _shapes(
        self, has_space_before: np.ndarray, has_space_after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shape of each token and the shape of the whitespace-delimited run that contains it."""
        char_classes = self.chars.kinds
        alphabet_bits = np.bitwise_or.reduceat(
            _ALPHABET_BITS.take(self.chars.codes, mode="clip"), self.starts
        )
        transition_positions = np.flatnonzero(
            self._continues & (char_classes != np.roll(char_classes, 1))
        )
        n_transitions = np.bincount(
            np.searchsorted(self.starts, transition_positions) - 1,
            minlength=len(self.starts),
        )

        run_starts = np.flatnonzero(has_space_before)
        run_shapes = _encode_shape(
            np.bitwise_or.reduceat(alphabet_bits, run_starts),
            self.ends[has_space_after] - self.starts[run_starts],
            np.add.reduceat(n_transitions, run_starts),
        )
        return (
            _encode_shape(alphabet_bits, self.ends - self.starts, n_transitions),
            run_shapes[np.cumsum(has_space_before) - 1],
        )

    def _file_kinds(self) -> np.ndarray:
        n_symbols = self.chars.count(self.chars.kinds == SYMBOL)
        n_lines = self.chars.count(self.chars.codes == ord("\n"))
        symbol_buckets = np.digitize(
            n_symbols / np.maximum(self.lengths, 1), _SYMBOL_SHARES
        )
        return 4 * symbol_buckets + np.digitize(self.lengths / n_lines, _LINE_LENGTHS)

    def _around(self, values: np.ndarray, offsets: Sequence[int]) -> list[np.ndarray]:
        """For each offset, return the value of the token at that offset, padded with 0 at text boundaries."""
        padded_indices = np.arange(len(values)) + (self.owners + 1) * _MAX_OFFSET
        padded = np.zeros(len(values) + (len(self.lengths) + 1) * _MAX_OFFSET, np.int32)
        padded[padded_indices] = values
        return [padded.take(padded_indices + offset) for offset in offsets]


def feature_count(lexicon: np.ndarray) -> int:
    """Return the size of the feature space, an exclusive upper bound on feature ids."""
    return (
        len(WORD_OFFSETS) + len(SHAPE_OFFSETS) + len(CUE_OFFSETS) + 3
    ) * _values_per_column(lexicon)


def _values_per_column(lexicon: np.ndarray) -> int:
    return max(len(lexicon), _NUM_SHAPES) + 2


def _encode_shape(
    alphabet_bits: np.ndarray, lengths: np.ndarray, n_transitions: np.ndarray
) -> np.ndarray:
    return alphabet_bits + 32 * (
        _LENGTH_CLASS.take(lengths, mode="clip")
        + 8 * _SWITCH_CLASS.take(n_transitions, mode="clip")
    )
