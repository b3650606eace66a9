"""Balanced-parentheses representation of an ordered tree, with vectorized navigation using a range min-max tree.

A depth-first traversal opens a parenthesis on entering a node and closes it on leaving. The excess at a position is the
number of unclosed parentheses before it. At a node's opening parenthesis, this equals the node's depth.
"""

import numpy as np

from inkmill.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 16


def _to_blocks(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )


class BalancedParenthesesTree:
    """A tree encoded by the boolean array `is_open`. Nodes are numbered in preorder, and node n opens at `opens[n]`."""

    def __init__(self, is_open: np.ndarray):
        self.opens = np.flatnonzero(is_open)
        self.excess = lengths_to_offsets(np.where(is_open, 1, -1)).astype(np.int32)
        self._leaves_before = lengths_to_offsets(is_open[:-1] & ~is_open[1:])
        # Build the range min-max tree: each level holds the minimum and maximum excess per block of the level below.
        mins = maxs = _to_blocks(self.excess)
        self._levels = [(mins, maxs)]
        while len(mins) > 1:
            mins = _to_blocks(mins.min(axis=1))
            maxs = _to_blocks(maxs.max(axis=1))
            self._levels.append((mins, maxs))

    def _nearest(
        self, starts: np.ndarray, excess: np.ndarray, direction: int, level: int = 0
    ) -> np.ndarray:
        """Find the nearest position with the given excess, searching in `direction` from each start (inclusive).

        The excess changes in steps of one, so a block contains every value between its minimum and maximum.
        """
        mins, maxs = self._levels[level]

        def contains_excess(blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
            return (mins[blocks] <= targets[:, None]) & (
                targets[:, None] <= maxs[blocks]
            )

        offsets = np.arange(BLOCK_SIZE)
        blocks, start_offsets = np.divmod(starts, BLOCK_SIZE)
        matches = contains_excess(blocks, excess) & (
            direction * offsets >= direction * start_offsets[:, None]
        )
        unmatched = ~matches.any(axis=1)
        if unmatched.any():
            blocks[unmatched] = self._nearest(
                blocks[unmatched] + direction, excess[unmatched], direction, level + 1
            )
            matches[unmatched] = contains_excess(blocks[unmatched], excess[unmatched])
        return (
            blocks * BLOCK_SIZE
            + offsets[::direction][matches[:, ::direction].argmax(axis=1)]
        )

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the position of the closing parenthesis that matches each opening one."""
        return self._nearest(open_positions + 1, self.excess[open_positions], 1) - 1

    def enclose(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the opening position of each node's parent. The root has no parent and must not be passed."""
        return self._nearest(open_positions - 1, self.excess[open_positions] - 1, -1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes that open before each position."""
        return (positions + self.excess[positions]) // 2

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as `()`, that open before each position."""
        return self._leaves_before[positions]
