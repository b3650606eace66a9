"""Word tokenization and shingling for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmill.llm.arrays import (
    from_binaries,
    splitmix64,
    lengths_to_offsets,
    ragged_arange,
    row_sums,
)

SHINGLE_WORDS = 5
REMEMBERED_BYTES = 32 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), row_sums(
        is_nonempty, word_lists.value_lengths().to_numpy()
    )


def split_words_with_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but keep each word's leading whitespace, so concatenating the words restores the text."""
    data, lengths = from_binaries(texts)
    text_offsets = lengths_to_offsets(lengths)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    # Don't split a whitespace run that may begin with such a character.
    splits = splits[
        (data.take(splits - 2, mode="clip") != 0xC2)
        & (data.take(splits - 3, mode="clip") - 0xE1 > 2)
    ]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[splits] = is_split[text_offsets] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(splits, text_offsets))


def hash_shingles(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle of `shingle_size` lowercased words, as a ragged array with a row per text.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words, word_counts = split_words(pc.utf8_lower(texts))
    data, lengths = from_binaries(words)
    word_hashes = np.add.reduceat(
        splitmix64(ragged_arange(0, lengths) << 8 | data),
        lengths_to_offsets(lengths)[:-1],
    )

    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[ragged_arange(padded_offsets[:-1], word_counts)] = word_hashes
    multipliers = splitmix64(np.arange(shingle_size)) | 1
    window_hashes = sum(
        padded[i : i + padded_offsets[-1]] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    return (
        splitmix64(window_hashes[ragged_arange(padded_offsets[:-1], shingle_counts)]),
        shingle_counts,
    )


class WordCache:
    """Memoizes an expensive per-word function. The cache is cleared when it exceeds its size limit."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = pa.array([], pa.string())
        self._values: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's result for each word, computing it only for cache misses."""
        if (
            sum(array.nbytes for array in (self._words, *self._values))
            > REMEMBERED_BYTES
        ):
            self._words, self._values = self._words[:0], []
        batch = words.dictionary_encode()
        # Look up the cached words in the batch, rather than the reverse, to build the smaller hash table.
        batch_idx = pc.index_in(self._words, batch.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(batch.dictionary), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        uncached_words = batch.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = [
            pa.concat_arrays([*self._values, self._function(uncached_words)])
        ]
        return self._values[0].take(cache_idx[batch.indices.to_numpy()])
