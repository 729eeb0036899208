"""Tokenizing and dictionary-encoding text chunks, so that Python processes each distinct word only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CODES_TYPE = pa.list_(pa.int32())
_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 8192


class EncodedTexts(NamedTuple):
    """A batch of texts encoded as one flat integer array. Text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each code belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, EncodedTexts]:
    """Split texts on ASCII whitespace, returning the vocabulary and the texts encoded as indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return words.dictionary.cast(pa.string()), EncodedTexts(
        words.indices.to_numpy(), offsets
    )


class WordEncoder:
    """Encodes texts by mapping each word to integer codes with `encode_words`, using a size-bounded cache."""

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._codes = pa.array([], _CODES_TYPE)

    def __call__(self, texts: pa.Array) -> EncodedTexts:
        vocabulary, words = split_words(texts)
        word_codes = self._look_up(vocabulary).take(words.codes)
        return EncodedTexts(
            word_codes.values.to_numpy(), word_codes.offsets.to_numpy()[words.bounds]
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._codes.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._codes = self._words[:half], self._codes[:half]
        vocab_idx = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        cache_misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        encoded = [
            pa.array(
                self._encode_words(
                    cache_misses[start : start + _WORDS_PER_CALL].to_pylist()
                ),
                _CODES_TYPE,
            )
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._codes = pa.concat_arrays([self._codes, *encoded])
        return self._codes.take(cache_idx)
