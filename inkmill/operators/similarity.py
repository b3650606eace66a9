"""Text similarity join that uses MinHash LSH to avoid comparing every pair of rows."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    col,
    contains,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    transform,
    xxhash64,
)

from inkmill.functions.lists import optimization_barrier
from inkmill.operators.columns import project
from inkmill.operators.keyed import join_skewed, lookup
from inkmill.operators.materialize import checkpoint, checkpoint_with_metrics

FALSE_NEGATIVE_RATE = 0.003
MIN_BAND_LENGTH = 8
# The similarity that two unrelated texts may reach by sharing a common phrase.
BASELINE_SIMILARITY = 0.25


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of a text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))")))


def choose_lsh_params(num_texts: int, threshold: float) -> tuple[int, int]:
    """Return the number of MinHash bands and the band length for searching `num_texts` texts.

    Band length grows logarithmically with table size, limiting random collisions to about one per text and band. The
    band count is chosen so that a pair at the threshold is missed with probability at most `FALSE_NEGATIVE_RATE`.
    """
    band_length = max(
        MIN_BAND_LENGTH, math.ceil(math.log(num_texts + 1, 1 / BASELINE_SIMILARITY))
    )
    return (
        math.ceil(
            math.log(
                FALSE_NEGATIVE_RATE,
                max(1 - threshold**band_length, FALSE_NEGATIVE_RATE),
            )
        ),
        band_length,
    )


def _band_keys(hashed_sets: Column, num_bands: int, band_length: int) -> Column:
    """Compute one LSH key per band for non-empty sets. Two sets collide with probability Jaccard ** `band_length`."""
    # Multiplying by an odd number permutes the 64-bit integers.
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(num_bands, band_length), dtype=np.uint64
        )
        * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        band_hashes = [
            sum(
                np.minimum.reduceat(hashes * multiplier, offsets) for multiplier in band
            )
            for band in multipliers
        ]
        keys = np.stack(band_hashes, axis=1).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), num_bands).cast(
            pa.list_(pa.int64())
        )

    return compute_band_keys.asNondeterministic()(hashed_sets)


def find_similar_pairs(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    threshold: float,
    condition: Column,
) -> DataFrame:
    """Return the row pairs that satisfy `condition` and have a trigram `similarity` of at least `threshold`.

    The similarity is the exact Jaccard index. Candidates come from MinHash bands: texts with identical trigrams are
    always found, a pair at the threshold is missed with probability `FALSE_NEGATIVE_RATE`, and more similar pairs far
    less often. Texts must have at least three characters. Deduplicate the inputs to avoid redundant comparisons.
    """
    if not 2 * BASELINE_SIMILARITY < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above {2 * BASELINE_SIMILARITY} and at most at 1, not at {threshold}"
        )
    left = checkpoint(left.withColumn("left_id", monotonically_increasing_id()))
    right, num_texts = checkpoint_with_metrics(
        right.withColumn("right_id", monotonically_increasing_id()), count("*")
    )

    def explode_bands(df: DataFrame, text_col: str, side: str) -> DataFrame:
        """Emit one row per band key, keeping only the row ID and trigram count to minimize the shuffle."""
        hashed_df = project(
            df,
            f"{side}_id",
            members=transform(trigrams(text_col), lambda trigram: xxhash64(trigram)),
        )
        keys = _band_keys(col("members"), *choose_lsh_params(num_texts, threshold))
        keyed_df = checkpoint(
            project(
                hashed_df,
                f"{side}_id",
                **{f"{side}_size": array_size("members")},
                band=keys,
            )
        )
        return keyed_df.withColumn("band", explode("band"))

    sizes = col("left_size"), col("right_size")
    collisions = join_skewed(
        explode_bands(left, left_text, "left"),
        explode_bands(right, right_text, "right"),
        "band",
    )
    candidates = (
        collisions.filter(least(*sizes) / greatest(*sizes) >= threshold)
        .drop("band")
        .distinct()
    )
    pairs = lookup(
        lookup(candidates, left, "left_id", "inner"), right, "right_id", "inner"
    ).filter(condition)
    intersection_size = array_size(
        F.filter(trigrams(left_text), lambda trigram: contains(right_text, trigram))
    )
    return (
        pairs.withColumn("shared", optimization_barrier(intersection_size))
        .selectExpr(
            *left.columns,
            *right.columns,
            "shared / (left_size + right_size - shared) AS similarity",
        )
        .drop("left_id", "right_id")
        .filter(col("similarity") >= threshold)
    )
