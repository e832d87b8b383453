"""Shingles of many texts at once, as sorted arrays, and Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bits of a shingle's hash; the bits above hold the row.
HASH_BITS = 44
HASH_MASK = np.int64((1 << HASH_BITS) - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(items: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of ``size`` items; a shorter row that isn't empty is one run."""
    ends = np.cumsum(lengths)
    first, short = ends - lengths, np.flatnonzero((lengths > 0) & (lengths < size))
    # The hash of a run comes from those of two runs of about half its length.
    h, width = np.concatenate([items, np.zeros(size - 1, np.uint64)]) * FACTOR, 1
    while width < size:
        step = min(width, size - width)
        h, width = h[:-step] * FACTOR + (h[step:] ^ (h[step:] >> np.uint64(32))), width + step
    keep = np.ones(len(items), bool)
    for i in range(1, size):
        keep[ends[lengths >= i] - i] = False
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        inside = i < lengths[short]
        whole[inside] = whole[inside] * FACTOR + items[first[short[inside]] + i]
    h[first[short]], keep[first[short]] = whole, True
    h = h[keep]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    rows = np.repeat(np.arange(len(lengths)), np.where(lengths < size, lengths > 0, lengths - size + 1))
    return (h >> np.uint64(64 - HASH_BITS)).astype(np.int64), rows


def word_shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of words, as row << HASH_BITS | hash in order, and how often each is in its text.

    A text without words has one shingle, that of the empty word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string()).fill_null("")))
    lengths, flat = np.diff(words.offsets.to_numpy()), words.flatten()
    coded = flat.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    found, rows = _runs(hashes[coded.indices.to_numpy()], lengths, size)
    return np.unique(rows << HASH_BITS | found, return_counts=True)


def character_runs(texts: pa.Array, size: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each shingle of characters, as often as the text has it."""
    joined = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return _runs(joined + np.uint64(1), pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64), size)


def character_shingles(texts: pa.Array, size: int = 7) -> np.ndarray:
    """Distinct shingles of characters, as row << HASH_BITS | hash in order."""
    found, rows = character_runs(texts, size)
    return np.unique(rows << HASH_BITS | found)


def jaccard(a: np.ndarray, weights_a: np.ndarray, b: np.ndarray, weights_b: np.ndarray, n: int) -> np.ndarray:
    """Weighted Jaccard similarity of rows 0 to n - 1 of two sets of shingles; 0 where both are empty."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.bincount(a[i] >> HASH_BITS, np.minimum(weights_a[i], weights_b[j]), n)
    total = np.bincount(a >> HASH_BITS, weights_a, n) + np.bincount(b >> HASH_BITS, weights_b, n) - both
    return np.divide(both, total, out=np.zeros(n), where=total > 0)
