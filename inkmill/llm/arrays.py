"""Numpy helpers for the work inside a task. A ragged array is its flat `values` and the `lengths` of its rows."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_arange(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """For each row, `length` consecutive numbers from its `start`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row in 64 bits, which is 0 for an empty one."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which all `keys` stay the same."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A ragged array as Arrow lists."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Arrow lists of numbers as a ragged array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """A ragged array as one Arrow binary value per row, without a copy."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(values.itemsize * lengths)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def from_binaries(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of Arrow strings or binary values as a ragged array, without a copy."""
    _, offsets, data = (binaries := binaries.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(binaries) + 1, 4 * binaries.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    ).astype(np.int64)


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A random-looking unsigned 64-bit number for each integer: the output function of SplitMix64."""
    mixed = numbers.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that have these log-odds."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
