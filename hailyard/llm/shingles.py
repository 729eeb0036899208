"""Sets of word shingles and their min-max signatures, for a chunk of texts inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hailyard.llm.words import sorted_distinct, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, all its distinct runs of `width` words, with A-Z in lower case, as sorted 64-bit hashes.

    A text with fewer words is a single shingle, and one without words has none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64
    )
    # Zeros after each text keep the window of a short one from reaching into the next.
    padding = width - 1
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.owners()] = hashes[words.codes]
    windows = _combine_hashes(
        [padded[step : len(padded) - padding + step] for step in range(width)]
    )
    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    stops = starts + np.maximum(n_words - padding, n_words > 0)
    return [sorted_distinct(windows[start:stop]) for start, stop in zip(starts, stops)]


def overlap(one: np.ndarray, other: np.ndarray) -> int:
    """The size of the intersection of two shingle sets."""
    return len(np.intersect1d(one, other, assume_unique=True))


def min_max_signatures(
    sets: list[np.ndarray], permutations: int, seed: int
) -> np.ndarray:
    """A row per set: its least element under each permutation, then its greatest (Ji et al., 2013).

    Two sets agree in any one place with the probability of their Jaccard similarity. Both ends come from one
    evaluation, and since they are negatively correlated, the share of agreements varies less than with minima only.
    """
    odd_factors = np.random.default_rng(seed).integers(
        2**32, size=(permutations, 1), dtype=np.uint32
    ) | np.uint32(1)
    least = np.full((len(sets), permutations), 2**32 - 1, np.uint32)
    greatest = np.zeros_like(least)
    for shingles, low, high in zip(sets, least, greatest):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = odd_factors * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(low, permuted.min(axis=1), out=low)
            np.maximum(high, permuted.max(axis=1), out=high)
    return np.hstack([least, greatest])


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Each signature cut into `bands` equal parts, and each part hashed with its number to a signed 64-bit key."""
    parts = signatures.astype(np.uint64).reshape(len(signatures), bands, -1)
    return _combine_hashes(
        [np.arange(1, bands + 1, dtype=np.uint64), *np.moveaxis(parts, 2, 0)]
    ).view(np.int64)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    state = np.uint64(0)
    for column in columns:
        state = (state + column) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state
