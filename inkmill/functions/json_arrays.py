"""Split a JSON array into its elements, processing each block of bytes independently.

The only state a block needs is whether it starts inside a string and its initial nesting depth. A block may end
anywhere except inside an escape sequence.
"""

import re

import numpy as np

_ESCAPE = re.compile(rb"\\.", re.DOTALL)


def _scan_structure(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three per-byte arrays: the bytes with escapes blanked out, the running quote parity and the depth delta."""
    chars = np.frombuffer(_ESCAPE.sub(b"  ", block), np.uint8)
    depth_delta = np.isin(chars, list(b"[{")).astype(np.int8) - np.isin(
        chars, list(b"]}")
    )
    return chars, np.logical_xor.accumulate(chars == ord('"')), depth_delta


def summary(block: bytes) -> tuple[int, int, int]:
    """Return a block's quote count and its net depth change when starting outside and inside a string, respectively."""
    chars, quote_parity, depth_delta = _scan_structure(block)
    return (
        int((chars == ord('"')).sum()),
        int(depth_delta[~quote_parity].sum()),
        int(depth_delta[quote_parity].sum()),
    )


def pieces(block: bytes, in_string: bool, depth: int) -> list[bytes]:
    """Split the block before each delimiter (bracket or comma) of the top-level array."""
    chars, quote_parity, depth_delta = _scan_structure(block)
    outside_string = quote_parity == in_string
    depths = depth + np.cumsum(depth_delta * outside_string) - depth_delta
    is_delimiter = (chars == ord("[")) & (depths == 0) | np.isin(chars, list(b",]")) & (
        depths == 1
    )
    split_offsets = [0, *np.flatnonzero(outside_string & is_delimiter), len(block)]
    return [block[start:end] for start, end in zip(split_offsets, split_offsets[1:])]
