"""Content-defined chunking of text, and exact merging of the chunks' token ids.

Positions are byte offsets into a whole batch of texts.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from inkmill.llm.arrays import (
    from_binaries,
    from_lists,
    splitmix64,
    lengths_to_offsets,
    ragged_arange,
    row_sums,
    runs,
    to_lists,
)
from inkmill.llm.words import split_words_with_whitespace

Encode = Callable[[pa.Array], pa.ListArray]

# Gear hash: each later byte shifts a byte's contribution by one bit, so it leaves the rolling hash after 32 bytes.
WINDOW_BYTES = 32
_GEAR = splitmix64(np.arange(256)).astype(np.uint32)

# The word split by a chunk boundary, plus one more to check that the tokenization has resynchronized.
_INITIAL_WINDOW_RADIUS = 2


def between(texts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of the texts between consecutive `offsets`, which must be ascending."""
    data, _ = from_binaries(texts)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def find_chunk_boundaries(texts: pa.Array, average_bytes: int) -> np.ndarray:
    """Return the byte offsets of all text and chunk boundaries.

    Whether a chunk starts at a character depends only on the bytes just before it. A passage is therefore chunked the
    same way wherever it appears, and an edit changes only the chunks around it.
    """
    data, lengths = from_binaries(texts)
    text_offsets = lengths_to_offsets(lengths)
    rolling_hash = _GEAR[data]
    for shift in (1 << bit for bit in range(WINDOW_BYTES.bit_length() - 1)):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash < (2**32 - 1) // average_bytes)
    relative_offsets = (
        candidates
        - text_offsets[np.searchsorted(text_offsets, candidates, "right") - 1]
    )
    candidates = candidates[
        (relative_offsets >= WINDOW_BYTES) & (data[candidates] & 0xC0 != 0x80)
    ]
    # Enforce a minimum gap, or a short repeating byte pattern would be split at every repetition.
    too_close = np.zeros(len(candidates), bool)
    too_close[1:] = (np.diff(candidates) < average_bytes // 8) & (
        np.diff(np.searchsorted(text_offsets, candidates)) == 0
    )
    return np.union1d(text_offsets, candidates[~too_close])


def _first_and_last_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last id of each list, or -1 for empty lists."""
    ids, counts = from_lists(id_lists)
    ids = np.append(ids, -1)
    offsets = lengths_to_offsets(counts)
    return (
        ids[np.where(counts > 0, offsets[:-1], -1)],
        ids[np.where(counts > 0, offsets[1:] - 1, -1)],
    )


def _matches_at(
    id_lists: pa.ListArray, ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Check whether each list is non-empty and occurs in `ids` at the corresponding start index."""
    expected, counts = from_lists(id_lists)
    is_valid = (counts > 0) & (starts >= 0) & (starts + counts <= len(ids))
    mismatches = (
        ids[ragged_arange(starts, counts * is_valid)]
        != expected[np.repeat(is_valid, counts)]
    )
    return is_valid & (row_sums(mismatches, counts * is_valid) == 0)


def merge_encoded_chunks(
    encode: Encode,
    texts: pa.Array,
    chunk_offsets: np.ndarray,
    encoded_chunks: pa.ListArray,
) -> pa.ListArray:
    """Merge `encoded_chunks`, split at `chunk_offsets`, into the token ids that `encode` returns for the full texts.

    Splitting can change the adjacent tokens, so a window of whole words around each split point is re-encoded. A
    window matches a neighboring chunk if its margin on that side encodes to the chunk's own ids and the window keeps
    the outermost of them. A window that doesn't match on both sides is doubled, at most up to the ends of its text.
    Overlapping windows are merged.
    """
    ids, counts = from_lists(encoded_chunks)
    text_offsets = lengths_to_offsets(from_binaries(texts)[1])
    token_offsets = lengths_to_offsets(counts)
    tokens_per_text = np.diff(
        token_offsets[np.searchsorted(chunk_offsets, text_offsets)]
    )
    splits = np.setdiff1d(chunk_offsets, text_offsets)
    if not len(splits):
        return to_lists(ids, tokens_per_text)

    text_idx = np.searchsorted(text_offsets, splits) - 1
    word_starts = lengths_to_offsets(
        from_binaries(split_words_with_whitespace(texts)[0])[1]
    )
    word_before = np.searchsorted(word_starts, splits)
    word_after = np.searchsorted(word_starts, splits, "right") - 1
    radius = np.full(len(splits), _INITIAL_WINDOW_RADIUS)
    while True:
        low = np.maximum(
            word_starts.take(word_before - radius, mode="clip"), text_offsets[text_idx]
        )
        high = np.minimum(
            word_starts.take(word_after + radius, mode="clip"),
            text_offsets[text_idx + 1],
        )
        low = np.minimum.accumulate(low[::-1])[::-1]
        high = np.maximum.accumulate(high)
        first, splits_per_window = runs(np.cumsum(low >= np.append(0, high[:-1])))
        last = first + splits_per_window - 1

        bounds = np.column_stack([low[first], splits[first], splits[last], high[last]])
        margins = between(texts, bounds.ravel())
        windows = between(texts, bounds[:, [0, 3]].ravel())[::2]
        encoded = encode(pa.concat_arrays([margins[::4], margins[2::4], windows]))
        left, right, encoded_windows = (
            encoded.slice(i * len(first), len(first)) for i in range(3)
        )
        start = (
            token_offsets[np.searchsorted(chunk_offsets, splits[first])]
            - left.value_lengths().to_numpy()
        )
        right_start = token_offsets[np.searchsorted(chunk_offsets, splits[last])]
        first_id, last_id = _first_and_last_ids(encoded_windows)
        left_matches = _matches_at(left, ids, start) & (
            _first_and_last_ids(left)[0] == first_id
        ) | np.isin(bounds[:, 0], text_offsets)
        right_matches = _matches_at(right, ids, right_start) & (
            _first_and_last_ids(right)[1] == last_id
        ) | np.isin(bounds[:, 3], text_offsets)
        if (converged := left_matches & right_matches).all():
            break
        radius[np.repeat(~converged, splits_per_window)] *= 2

    window_ids, window_lengths = from_lists(encoded_windows)
    end = right_start + right.value_lengths().to_numpy()
    np.add.at(tokens_per_text, text_idx[first], window_lengths - (end - start))
    # Take the original ids up to the first window, then alternate between a window's ids and those up to the next one.
    starts = np.column_stack(
        [len(ids) + lengths_to_offsets(window_lengths)[:-1], end]
    ).ravel()
    lengths = np.column_stack(
        [window_lengths, np.append(start[1:], len(ids)) - end]
    ).ravel()
    return to_lists(
        np.append(ids, window_ids)[
            ragged_arange(np.append(0, starts), np.append(start[0], lengths))
        ],
        tokens_per_text,
    )
