"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once into one bin, which keeps its minimum hash (Li, Owen and Zhang, "One Permutation Hashing",
2012). Empty bins are filled from non-empty ones (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017), and only a few low-order bits of each bin are stored (Li and König, "b-Bit Minwise Hashing", 2010).
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from inkmill.functions.text import ColumnOrName
from inkmill.llm.arrays import splitmix64, row_indices, to_lists
from inkmill.llm.batches import map_text_batches
from inkmill.llm.words import SHINGLE_WORDS, hash_shingles
from inkmill.operators.columns import project
from inkmill.operators.parallel import ensure_parallelism

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` * `bits` bits. Comparisons require identical settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % 64:
            raise ValueError(
                "Bins must have 1, 2, 4, 8 or 16 bits and fill whole 64-bit numbers."
            )

    @functools.cached_property
    def _probes(self) -> np.ndarray:
        """Densification probe table, shared by all texts. Column i is the pseudorandom probe sequence for bin i."""
        return np.argsort(
            splitmix64(np.arange(self.bins**2)).reshape(self.bins, self.bins), axis=0
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        dense = min_hashes.copy()
        text_idx, bin_idx = np.nonzero(min_hashes == _EMPTY_BIN)
        for probe in self._probes:
            candidates = min_hashes[text_idx, probe[bin_idx]]
            dense[text_idx, bin_idx] = candidates
            text_idx = text_idx[candidates == _EMPTY_BIN]
            bin_idx = bin_idx[candidates == _EMPTY_BIN]
            if not len(text_idx):
                break
        return dense

    def of_texts(self, texts: pa.Array) -> pa.ListArray:
        """Compute fingerprints for a batch of texts."""
        hashes, counts = hash_shingles(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        bin_hashes, bin_idx = np.divmod(hashes, self.bins)
        np.minimum.at(
            min_hashes,
            row_indices(counts) * self.bins + bin_idx.astype(np.int64),
            bin_hashes,
        )
        dense = self._densified(min_hashes.reshape(-1, self.bins))
        # Salt by bin index so that bins densified from the same value don't have correlated collisions.
        low_bits = splitmix64(dense ^ splitmix64(np.arange(self.bins))) & (
            2**self.bits - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        return to_lists(
            packed.view(np.int64), np.full(len(texts), self.bins // len(shifts))
        )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text as an array of longs.

        Differences in case and whitespace are ignored, and null text is treated as empty.
        """
        return map_text_batches(text, self.of_texts, "array<bigint>")

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints; null if either is null.

        The estimate is corrected for chance collisions in the stored bits of unequal bins.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_differing_bins(left_bits: Column, right_bits: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_bits.bitwiseXOR(right_bits), shift)
                for shift in range(self.bits)
            )
            diff_bits = functools.reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        num_differing = aggregate(
            zip_with(left, right, count_differing_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - num_differing / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda x: lpad(F.hex(x), 16, "0")), "")
    )


def fingerprint_documents(
    documents: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return the `doc_id` of each document and the `fingerprint` of its `text`.

    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    return project(
        ensure_parallelism(documents.select("doc_id", "text")),
        "doc_id",
        fingerprint=fingerprinter.fingerprint("text"),
    )


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> DataFrame:
    """Add the `fingerprint` of `text` and compare it with each text column in `other_columns`.

    For each column, `<column>_fingerprint` holds its fingerprint and `near_<column>` its estimated similarity to
    `text`. Existing columns with these names are overwritten. Null text is treated as empty.
    """
    fingerprints = {
        f"{column}_fingerprint": fingerprinter.fingerprint(column)
        for column in other_columns
    }
    similarities = {
        f"near_{column}": fingerprinter.likeness("fingerprint", name)
        for column, name in zip(other_columns, fingerprints)
    }
    return df.withColumns(
        {"fingerprint": fingerprinter.fingerprint("text"), **fingerprints}
    ).withColumns(similarities)
