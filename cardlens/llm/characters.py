"""Represent a batch of texts as a single code point array for vectorised character statistics."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, MARK = range(7)

# Punctuation used in ordinary prose. All other punctuation is classified as SYMBOL.
PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"

_MAX_LETTER_CODE_POINT = 0x323AF
_HASH_BASE = 0x9E3779B1


class Characters:
    """The code points (``codes``) and character classes (``kinds``) of ``texts``, with a newline after each text.

    Text ``i`` begins at offset ``starts[i]``; the last entry of ``starts`` is the total length.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = code_points("\n".join([*texts, ""]))
        self.kinds = kind_table().take(self.codes, mode="clip")
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.starts[:-1], dtype=np.uint32
        ).astype(np.int64)

    def count_at(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall in each text. Positions must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.starts))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of ``positions``. Positions must be sorted ascending."""
        return np.repeat(np.arange(len(self.starts) - 1), self.count_at(positions))


def code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 32-bit polynomial hash for each range of ``codes``."""
    powers, inverse_powers = _hash_powers(len(codes).bit_length())
    prefix_sums = np.zeros(len(codes) + 1, np.uint32)
    np.cumsum(codes * powers[: len(codes)], out=prefix_sums[1:])
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
        * np.uint32(_HASH_BASE)
    )


@cache
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 32))
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint32), dtype=np.uint32)
        for base in bases
    )


@cache
def kind_table() -> np.ndarray:
    """Return a lookup table from code point to character class. The last entry covers all higher code points."""
    return np.array(
        [_classify_character(chr(code)) for code in range(_MAX_LETTER_CODE_POINT + 1)]
        + [SYMBOL],
        np.uint8,
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    if character in PROSE_PUNCTUATION:
        return PUNCTUATION
    return MARK if unicodedata.category(character).startswith("M") else SYMBOL
