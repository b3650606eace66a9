"""A string subsequence kernel, and a support vector machine (SVM) trained on its Nystroem approximation.

The similarity of two strings is based on their shared length-3 subsequences, which need not be contiguous (after Lodhi
et al., "Text Classification using String Kernels", 2002). Each character that a subsequence skips scales it by the same
decay factor. Inserting a letter or space therefore removes no subsequences and costs one decay factor, while deleting
a letter removes many.

The first and last characters are also encoded as separate boundary symbols. Runtime is linear in the string length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from inkmill.llm.arrays import lengths_to_offsets, row_indices, ragged_arange

GAP_DECAY = 0.85

# The shared subsequence count is raised to this power, so near-complete matches score far higher than partial ones.
DEGREE = 4

# The shared subsequence count is normalized by the number of subsequences in a three-letter word.
UNIT = 10

# The hinge loss is the same for all negative examples below this margin, so lower margins are clipped to it.
MIN_MARGIN = -1.0

_CHUNK_STRINGS = 1000
_CODE_POINTS = 0x110000


def _encode_symbols(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode the strings as a ragged array of symbols, including boundary symbols."""
    padded = [f"{text[:1]}{text}{text[-1:]}" for text in strings]
    symbols = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32).copy()
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    offsets = lengths_to_offsets(lengths[lengths > 0])
    symbols[offsets[:-1]] += _CODE_POINTS
    symbols[offsets[1:] - 1] += 2 * _CODE_POINTS
    return symbols, lengths


def _triples(symbols: Sequence[int]) -> set[tuple[int, ...]]:
    subsequences: list[set] = [{()}, set(), set(), set()]
    for symbol in symbols:
        for length in (3, 2, 1):
            subsequences[length] |= {
                (*prefix, symbol) for prefix in subsequences[length - 1]
            }
    return subsequences[3]


def _decay_weights(strings: Sequence[str]) -> np.ndarray:
    return GAP_DECAY ** (np.fromiter(map(len, strings), np.int64, len(strings)) - 1)


def _iter_chunks(strings: Sequence[str]) -> Iterator[Sequence[str]]:
    return (
        strings[start : start + _CHUNK_STRINGS]
        for start in range(0, max(len(strings), 1), _CHUNK_STRINGS)
    )


def _polynomial_kernel(shared_counts: np.ndarray) -> np.ndarray:
    return math.prod([shared_counts] * (DEGREE - 1), start=shared_counts / UNIT**DEGREE)


class Landmarks:
    """Landmark strings for the kernel approximation. Each represents its feature vector, normalized to unit length."""

    def __init__(self, strings: Sequence[str]):
        self.strings = [text for text in strings if text]
        symbols, lengths = _encode_symbols(self.strings)
        self._alphabet, codes = np.unique(symbols, return_inverse=True)
        offsets = lengths_to_offsets(lengths)
        landmark_triples = [
            np.array(sorted(_triples(codes[start:end].tolist()))).T
            for start, end in zip(offsets, offsets[1:])
        ]
        self._norms = (
            np.array([triples.shape[1] for triples in landmark_triples]) / UNIT
        ) ** (DEGREE / 2)
        self._symbol_counts = np.zeros(
            (len(landmark_triples), len(self._alphabet)), np.float32
        )
        np.add.at(self._symbol_counts, (row_indices(lengths), codes), 1)

        # Symbol pairs that start a landmark subsequence get ids from 1. All other pairs map to 0.
        is_used = np.zeros((len(self._alphabet),) * 2, bool)
        for first, second, _ in landmark_triples:
            is_used[first, second] = True
        self._pairs = (
            np.cumsum(is_used, dtype=np.int32).reshape(is_used.shape) * is_used
        )
        self._own = [
            (self._pairs[first, second], third)
            for first, second, third in landmark_triples
        ]

    def _coded(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, position and code of each symbol that is in the landmark alphabet."""
        symbols, lengths = _encode_symbols(strings)
        codes = np.searchsorted(self._alphabet, symbols)
        is_known = np.append(self._alphabet, -1)[codes] == symbols
        return (
            row_indices(lengths)[is_known],
            ragged_arange(0, lengths)[is_known],
            codes[is_known],
        )

    def _shared(self, strings: Sequence[str]) -> np.ndarray:
        """Count the shared subsequences of each (landmark, string) pair.

        A string contains a length-3 subsequence if the earliest match of the first two symbols ends before the last
        occurrence of the third.
        """
        string_indices, positions, codes = self._coded(strings)
        sentinel = positions.max(initial=0) + 1
        positions = positions.astype(np.min_scalar_type(sentinel))

        def reduce_positions(
            num_rows: int,
            fill_value: int,
            reducer: np.ufunc,
            rows: np.ndarray,
            selection: np.ndarray | slice,
        ) -> np.ndarray:
            table = np.full(num_rows * len(strings), fill_value, positions.dtype)
            reducer.at(
                table,
                rows * len(strings) + string_indices[selection],
                positions[selection],
            )
            return table.reshape(num_rows, len(strings))

        first_positions = reduce_positions(
            len(self._alphabet), sentinel, np.minimum, codes, slice(None)
        )
        last_positions = reduce_positions(
            len(self._alphabet), 0, np.maximum, codes, slice(None)
        )
        first_indices = np.flatnonzero(
            first_positions[codes, string_indices] == positions
        )
        suffix_lengths = (
            np.cumsum(np.bincount(string_indices))[string_indices[first_indices]]
            - first_indices
            - 1
        )
        second_indices = ragged_arange(first_indices + 1, suffix_lengths)
        pair_ids = self._pairs[
            np.repeat(codes[first_indices], suffix_lengths), codes[second_indices]
        ]
        pair_ends = reduce_positions(
            self._pairs.max(initial=0) + 1,
            sentinel,
            np.minimum,
            pair_ids,
            second_indices,
        )
        shared_counts = np.empty((len(self._own), len(strings)), np.float32)
        for row, (prefix_ids, third_codes) in zip(shared_counts, self._own):
            is_match = pair_ends.take(prefix_ids, axis=0) < last_positions.take(
                third_codes, axis=0
            )
            row[:] = is_match.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(third_codes))
            )
        return shared_counts

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the strings and the landmarks."""
        raw_kernel = np.hstack(
            [_polynomial_kernel(self._shared(chunk)) for chunk in _iter_chunks(strings)]
        )
        return (raw_kernel * _decay_weights(strings)).T / self._norms

    def expansion(self, strings: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel(strings) @ coefficients` without materializing the full kernel matrix."""
        scaled_coefs = (coefficients / self._norms).astype(np.float32)
        return np.hstack(
            [
                scaled_coefs @ _polynomial_kernel(self._shared(chunk))
                for chunk in _iter_chunks(strings)
            ]
        ) * _decay_weights(strings)

    def ceiling(self, strings: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return an upper bound on `expansion`: a string can only share subsequences whose symbols all occur in it."""
        scaled_coefs = (coefficients / self._norms)[coefficients > 0]
        symbol_counts = self._symbol_counts[coefficients > 0]
        overlap_sizes = np.arange(
            symbol_counts.sum(axis=1).max(initial=0) + 1, dtype=np.float64
        )
        kernel_bounds = _polynomial_kernel(
            overlap_sizes * (overlap_sizes - 1) * (overlap_sizes - 2) / 6
        )

        def compute_chunk_bounds(chunk: Sequence[str]) -> np.ndarray:
            string_indices, _, codes = self._coded(chunk)
            has_symbol = np.zeros((len(self._alphabet), len(chunk)), np.float32)
            has_symbol[codes, string_indices] = 1
            return scaled_coefs @ kernel_bounds.take(
                (symbol_counts @ has_symbol).astype(np.intp)
            )

        return np.hstack(
            [compute_chunk_bounds(chunk) for chunk in _iter_chunks(strings)]
        ) * _decay_weights(strings)

    def likeness(self) -> np.ndarray:
        """Return coefficients that make each landmark contribute 1 to its own expansion, or less if heavily decayed."""
        return 1 / np.maximum(np.diag(self.kernel(self.strings)), 1e-3)

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that maps landmark kernel values to features whose dot products approximate the kernel."""
        gram = _polynomial_kernel(
            self._shared(self.strings).astype(np.float64)
        ) / np.outer(self._norms, self._norms)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


@dataclass(frozen=True)
class KernelSVM:
    """A kernel SVM whose decision function is `bias + landmarks.kernel(strings) @ coefficients`."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's margin, clipped below at `MIN_MARGIN`. A cheap upper bound prunes most strings."""
        margins = np.full(len(strings), MIN_MARGIN)
        candidates = np.flatnonzero(
            self.bias + self.landmarks.ceiling(strings, self.coefficients) > MIN_MARGIN
        )
        margins[candidates] = self.bias + self.landmarks.expansion(
            [strings[i] for i in candidates], self.coefficients
        )
        return np.maximum(margins, MIN_MARGIN)


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss, using Newton steps over the examples that violate the margin."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - targets * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_active = targets * (features @ weights) < 1
        sqrt_costs = np.sqrt(costs[is_active])
        active_features = features[is_active] * sqrt_costs[:, None]
        newton_weights = np.linalg.solve(
            active_features.T @ active_features + np.eye(len(weights)),
            (targets[is_active] * sqrt_costs) @ active_features,
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**num_halvings
                for num_halvings in range(8)
            ),
            key=objective,
        )
        if objective(best_weights) >= 0.999 * objective(weights):
            return weights
        weights = best_weights


def fit_kernel_svm(
    landmarks: Landmarks, strings: Sequence[str], labels: np.ndarray, costs: np.ndarray
) -> KernelSVM:
    """Fit a kernel SVM on strings with boolean `labels`. `costs` weights the loss of each example."""
    feature_map = landmarks.nystroem_map()
    features = np.pad(
        landmarks.kernel(strings) @ feature_map, ((0, 0), (0, 1)), constant_values=1
    )
    weights = _fit_linear_svm(features, np.where(labels, 1.0, -1.0), costs)
    return KernelSVM(landmarks, feature_map @ weights[:-1], float(weights[-1]))
