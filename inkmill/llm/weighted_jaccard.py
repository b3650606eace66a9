"""Weighted Jaccard similarity (sum of minima / sum of maxima): MinHash LSH and exact computation.

Vectors are rows of `shingle_weights.tf_idf_vectors`.
"""

import numpy as np
import pyarrow as pa

from inkmill.llm.arrays import (
    from_lists,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    ragged_arange,
    runs,
)

# Features are processed in batches to keep intermediate arrays small regardless of vector length.
_SAMPLING_BATCH_SIZE = 256
_MATMUL_BATCH_SIZE = 2048


def _deterministic_uniforms(features: np.ndarray, num_samples: int) -> np.ndarray:
    """Return six uniform values in the open interval (0, 1) per (feature, sample) pair, seeded only by that pair."""
    bits = splitmix64(
        features.view(np.uint64)[:, None] ^ splitmix64(np.arange(3 * num_samples))
    ).view(np.uint32)
    uniforms = (bits >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)
    return uniforms.reshape(len(features), 6, num_samples).swapaxes(0, 1)


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of one vector.

    Two signatures match at each position with probability equal to the similarity of their vectors.

    Implements improved consistent weighted sampling from Ioffe, "Improved Consistent Sampling, Weighted Minhash and
    L1 Sketching" (2010). The names r, c, beta, t and a follow the paper.
    """
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    sample_idx = np.arange(num_samples)
    for start in range(0, len(features), _SAMPLING_BATCH_SIZE):
        batch = slice(start, start + _SAMPLING_BATCH_SIZE)
        uniforms = _deterministic_uniforms(features[batch], num_samples)
        r = -np.log(uniforms[0] * uniforms[1])
        c = -np.log(uniforms[2] * uniforms[3])
        beta = uniforms[4]
        t = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        hashes = features[batch][min_idx].view(np.uint64) ^ splitmix64(
            t[min_idx, sample_idx].astype(np.int64)
        )
        signature = np.where(log_a[min_idx, sample_idx] < min_log_a, hashes, signature)
        min_log_a = np.minimum(log_a[min_idx, sample_idx], min_log_a)
    return signature


def compute_band_keys(
    vectors: pa.RecordBatch, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one LSH key per vector and band by hashing that band of the vector's signature."""
    (shingles, lengths), (weights, _) = from_lists(vectors["shingles"]), from_lists(
        vectors["weights"]
    )
    offsets = lengths_to_offsets(lengths)
    private_weights = vectors["private"].to_numpy()
    # Assign the private weight to a synthetic feature that is unique to the vector.
    private_features = splitmix64(vectors["doc_id"].to_numpy()).view(np.int64)
    signatures = np.empty((len(vectors), num_bands * rows_per_band), np.uint64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        features = np.append(shingles[start:end], private_features[row])
        values = np.append(weights[start:end], private_weights[row])
        signatures[row] = compute_weighted_minhash(
            features[values > 0], values[values > 0], signatures.shape[1]
        )
    positional_hashes = splitmix64(
        signatures ^ splitmix64(np.arange(signatures.shape[1]))
    )
    return (
        positional_hashes.reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_paired_similarities(
    left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    """Compute the exact similarity between each vector in `left` and the vector at the same index in `right`."""
    shingles, lengths = from_lists(
        pa.concat_arrays([left.field("shingles"), right.field("shingles")])
    )
    weights, _ = from_lists(
        pa.concat_arrays([left.field("weights"), right.field("weights")])
    )
    pair_ids = np.repeat(np.tile(np.arange(len(left)), 2), lengths)
    # Sort all pairs at once: the two entries of a shingle shared within a pair end up adjacent.
    order = np.argsort(shingles.view(np.uint64) ^ splitmix64(pair_ids))
    shingles = shingles[order]
    weights = weights[order]
    pair_ids = pair_ids[order]
    shared_idx = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (pair_ids[1:] == pair_ids[:-1])
    )
    overlap = np.bincount(
        pair_ids[shared_idx],
        np.minimum(weights[shared_idx], weights[shared_idx + 1]),
        len(left),
    )
    return overlap / (
        left.field("total").to_numpy() + right.field("total").to_numpy() - overlap
    )


def _decompose_into_levels(
    shingles: np.ndarray, weights: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Decompose weights into increments, so that the minimum of two weights is the sum of their shared increments.

    A level is a distinct weight of a shingle, and an entry covers that shingle's levels up to its own weight.
    Returns the levels each entry covers and the matching row IDs, both sorted by level, and each level's increment.
    """
    order = np.lexsort((weights, shingles))
    shingles = shingles[order]
    weights = weights[order]
    row_ids = row_ids[order]
    level_starts, level_sizes = runs(shingles, weights)
    first_levels, levels_per_shingle = runs(shingles[level_starts])
    increments = np.diff(weights[level_starts], prepend=0)
    increments[first_levels] = weights[level_starts[first_levels]]

    base_levels = np.repeat(np.repeat(first_levels, levels_per_shingle), level_sizes)
    levels_per_entry = row_indices(level_sizes) - base_levels + 1
    levels = ragged_arange(base_levels, levels_per_entry)
    order = np.argsort(levels, kind="stable")
    return levels[order], np.repeat(row_ids, levels_per_entry)[order], increments


def compute_similarity_matrix(
    vectors: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the exact similarity matrix between the vectors at row indices `left_idx` and `right_idx`."""
    (shingles, lengths), (weights, _) = from_lists(vectors["shingles"]), from_lists(
        vectors["weights"]
    )
    levels, row_ids, increments = _decompose_into_levels(
        shingles, weights, row_indices(lengths)
    )
    overlap = np.zeros((len(left_idx), len(right_idx)))
    for start in range(0, len(increments), _MATMUL_BATCH_SIZE):
        batch_increments = increments[start : start + _MATMUL_BATCH_SIZE]
        batch = slice(*np.searchsorted(levels, [start, start + len(batch_increments)]))
        indicators = np.zeros((len(vectors), len(batch_increments)))
        indicators[row_ids[batch], levels[batch] - start] = 1
        overlap += (indicators[left_idx] * batch_increments) @ indicators[right_idx].T
    totals = vectors["total"].to_numpy()
    return overlap / (totals[left_idx, None] + totals[right_idx] - overlap)
