"""Word shingling, b-bit MinHash signatures, and exact Jaccard comparison of small batches of shingle sets."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Number of values per signature. Each keeps the low 16 bits of one minimum hash.
SIGNATURE_LENGTH = 120
SIGNATURE_DTYPE = np.dtype("<u2")

_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(SIGNATURE_LENGTH)],
    np.uint32,
)
_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]

    shingles = _shingle_hashes(hashes, width)
    offsets = words.offsets.to_pylist()
    return [
        (
            _sorted_unique(shingles[start : end - width + 1])
            if end - start >= width
            else _shingle_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature of ``SIGNATURE_LENGTH`` values per set.

    Two signatures match at a given position with probability at least the Jaccard similarity of their sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    minima = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint32)
    minima[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(values * factor, starts) for factor in _MULTIPLIERS]
    )
    return (minima >> np.uint32(1)).astype(SIGNATURE_DTYPE)


def signature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column into a matrix with one signature per row."""
    return np.frombuffer(b"".join(column.to_pylist()), SIGNATURE_DTYPE).reshape(
        len(column), -1
    )


def hamming_radius(percent: int, miss_rate: float) -> int:
    """Return the Hamming distance that ``percent``-similar pairs exceed with probability at most ``miss_rate``."""
    p_diff, tail_prob = 1 - percent / 100, 0.0
    for distance in range(SIGNATURE_LENGTH, 0, -1):
        tail_prob += (
            math.comb(SIGNATURE_LENGTH, distance)
            * p_diff**distance
            * (1 - p_diff) ** (SIGNATURE_LENGTH - distance)
        )
        if tail_prob > miss_rate:
            return distance
    return 0


def spanning_edges(
    labels: np.ndarray,
    signatures: np.ndarray,
    sets: Sequence[np.ndarray],
    radius: int,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over ``labels`` that connects all matching sets.

    Two sets match if their signatures are within Hamming distance ``radius`` and their Jaccard similarity is at least
    ``percent``. Sets with the same label are already connected and are not compared.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    bitsets = _shared_shingle_bitsets(sets, sizes)
    for row in range(1, len(sets)):
        candidates = np.flatnonzero(labels[:row] != labels[row])
        candidates = candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) <= radius
        ]
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * intersection
            >= percent * (sizes[candidates] + sizes[row] - intersection)
        ]
        if len(matches):
            root, *merged = np.unique(labels[[row, *matches]]).tolist()
            labels[np.isin(labels, merged)] = root
            yield from ((root, label) for label in merged)


def _shared_shingle_bitsets(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in more than one set."""
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[mask]
    positions = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (rows, positions // 64),
        np.uint64(1) << (positions % 64).astype(np.uint64),
    )
    return bitsets


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _SHINGLE_BASE + word_hashes[
            offset : offset + len(hashes)
        ]
    return hashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
