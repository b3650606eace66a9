"""TF-IDF vectors over word shingles, with exact document frequencies.

Nearly all shingles in a corpus occur in only one document. These can't contribute to any intersection, so a vector
lists only its shared shingles and sums the rest into a single `private` weight, which preserves every weighted Jaccard
similarity. To find the shared shingles, postings are packed into blocks and shuffled into buckets by shingle hash.
Only shingles that occur in multiple documents are kept, with one posting list per shingle.

To avoid skew, the postings of a frequent shingle are never collected in one task. They are replaced by a count record
and bypass the aggregation in short posting lists, which get their document frequency from a join that Spark can split.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    log,
    struct,
)

from inkmill.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    ragged_arange,
    row_sums,
    runs,
    to_binaries,
    to_lists,
)
from inkmill.llm.batches import split_batches, to_struct_array
from inkmill.llm.frames import materialize
from inkmill.llm.words import hash_shingles
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup

BUCKET_POSTINGS = 500_000

# A shingle is frequent if it has more postings than this in one batch of documents, or in its bucket.
FREQUENT_IN_BATCH = 8
FREQUENT_IN_BUCKET = 1000

# Document frequencies are smoothed by this fraction of the corpus size. Boilerplate gets a low weight, but a document's
# own shingles aren't down-weighted just because it has many near-duplicates, and weights are comparable across corpus sizes.
SMOOTHING = 0.01

# `count` is the term frequency, or 0 in a count record. `holders` is the number of documents the entry represents, or 0
# in a posting that bypasses the aggregation.
_POSTING_DTYPE = np.dtype(
    [("shingle", "<i8"), ("doc_id", "<i8"), ("count", "<i4"), ("holders", "<i8")]
)
_POSTING_LIST_SCHEMA = "shingle bigint, holders bigint, is_tallied boolean, postings array<struct<doc_id bigint, count int>>"
_PACK_BATCH_SIZE = 8192


def inverse_document_frequency(doc_freq: Column, texts: int) -> Column:
    """Return the IDF of a shingle found in `doc_freq` of `texts` documents, in integer thousandths so sums are exact."""
    prior = 1 + SMOOTHING * texts
    return floor(1000 * (1 + log((texts + prior) / (doc_freq + prior))))


def _iter_byte_planes(
    postings: np.ndarray, block_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield views of the byte planes of `postings`, each with its byte offsets in the packed blocks.

    A block stores the first byte of every posting, then the second and so on, so it compresses well in the shuffle.
    Blocks get smaller as the corpus grows, so all operations are vectorized across blocks.
    """
    base_offsets = ragged_arange(
        lengths_to_offsets(block_sizes)[:-1] * _POSTING_DTYPE.itemsize, block_sizes
    )
    strides = np.repeat(block_sizes, block_sizes)
    as_bytes = postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize)
    for start in range(0, len(postings), _PACK_BATCH_SIZE):
        chunk = slice(start, start + _PACK_BATCH_SIZE)
        offsets = base_offsets[chunk]
        for plane in as_bytes[chunk].T:
            yield plane, offsets
            offsets = offsets + strides[chunk]


def _pack_postings(postings: np.ndarray, block_sizes: np.ndarray) -> pa.Array:
    data = np.empty(postings.nbytes, np.uint8)
    for plane, offsets in _iter_byte_planes(postings, block_sizes):
        data[offsets] = plane
    return to_binaries(data, block_sizes * _POSTING_DTYPE.itemsize).cast(pa.binary())


def _unpack_postings(blocks: pa.Array) -> np.ndarray:
    data, lengths = from_binaries(blocks)
    postings = np.empty(len(data) // _POSTING_DTYPE.itemsize, _POSTING_DTYPE)
    for plane, offsets in _iter_byte_planes(
        postings, lengths // _POSTING_DTYPE.itemsize
    ):
        plane[:] = data.take(offsets)
    return postings


def _preaggregate_frequent_shingles(
    postings: np.ndarray, max_postings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each shingle with more than `max_postings` entries in the sorted `postings` into one count record.

    Return the aggregated postings and the replaced postings, which bypass further aggregation.
    """
    starts, lengths = runs(postings["shingle"])
    keep_mask = np.repeat(lengths <= max_postings, lengths)
    bypassed = postings[~keep_mask & (postings["count"] > 0)]
    bypassed["holders"] = 0
    frequent_starts = starts[lengths > max_postings]
    postings["holders"][frequent_starts] = np.add.reduceat(postings["holders"], starts)[
        lengths > max_postings
    ]
    postings["count"][frequent_starts], keep_mask[frequent_starts] = 0, True
    return postings.compress(keep_mask), bypassed


def _build_postings(batch: pa.RecordBatch, shingle_size: int) -> np.ndarray:
    """Build one posting per distinct (document, shingle) pair, sorted by shingle."""
    hashes, lengths = hash_shingles(batch["text"], shingle_size)
    order = np.argsort(hashes.view(np.int64), kind="stable")
    shingles = hashes.view(np.int64)[order]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)[order]
    starts, counts = runs(shingles, doc_ids)
    postings = np.ones(len(starts), _POSTING_DTYPE)
    postings["shingle"], postings["doc_id"], postings["count"] = (
        shingles[starts],
        doc_ids[starts],
        counts,
    )
    return postings


def _partition_postings(
    batches: Iterable[pa.RecordBatch], shingle_size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        postings, bypassed = _preaggregate_frequent_shingles(
            _build_postings(batch, shingle_size), FREQUENT_IN_BATCH
        )
        bucket_ids = ((postings["shingle"] >> 32) + 2**31) * buckets >> 32
        starts, block_sizes = runs(bucket_ids)
        blocks = pa.concat_arrays(
            [
                _pack_postings(postings, block_sizes),
                _pack_postings(bypassed, np.array([len(bypassed)])),
            ]
        )
        # Bypassed postings aren't aggregated, so they can go to any bucket.
        keys = np.append(bucket_ids[starts], batch["doc_id"][0].as_py() % buckets)
        yield pa.record_batch({"bucket": keys, "block": blocks})


def _to_posting_lists(postings: np.ndarray) -> pa.RecordBatch:
    """Group each run of equal shingles into one posting list. `holders` must be constant within a run.

    Count records are omitted from the list and set `is_tallied` instead.
    """
    starts, lengths = runs(postings["shingle"])
    is_posting = postings["count"] > 0
    list_lengths = row_sums(is_posting, lengths)
    posting_lists = to_lists(
        to_struct_array(
            doc_id=postings["doc_id"][is_posting], count=postings["count"][is_posting]
        ),
        list_lengths,
    )
    shingle_columns = {name: postings[name][starts] for name in ("shingle", "holders")}
    return pa.record_batch(
        {
            **shingle_columns,
            "is_tallied": list_lengths < lengths,
            "postings": posting_lists,
        }
    )


def _count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield posting lists for a bucket's shared shingles, with `holders` summed, and for all bypassed postings."""
    buffered = np.empty(0, _POSTING_DTYPE)
    for batch in batches:
        buffered = np.concatenate((buffered, _unpack_postings(batch["block"])))
        yield _to_posting_lists(buffered[buffered["holders"] == 0])
        counted_indices = np.flatnonzero(buffered["holders"])
        buffered, bypassed = _preaggregate_frequent_shingles(
            buffered.take(
                counted_indices[np.argsort(buffered["shingle"][counted_indices])]
            ),
            FREQUENT_IN_BUCKET,
        )
        yield _to_posting_lists(bypassed)
    starts, lengths = runs(buffered["shingle"])
    buffered["holders"] = np.repeat(
        np.add.reduceat(buffered["holders"], starts), lengths
    )
    yield _to_posting_lists(buffered[buffered["holders"] > 1])


def shared_postings(texts: DataFrame, shingle_size: int, buckets: int) -> DataFrame:
    """Return the postings of shingles that occur in multiple `texts`.

    The columns are `shingle`, `holders` (document frequency), `doc_id` and `count` (term frequency).
    """
    blocks = texts.mapInArrow(
        lambda batches: _partition_postings(batches, shingle_size, buckets),
        "bucket bigint, block binary",
    )
    posting_lists = materialize(
        blocks.groupBy("bucket").applyInArrow(_count_bucket, _POSTING_LIST_SCHEMA)
    )
    doc_freqs = posting_lists.filter("is_tallied").select("shingle", "holders")
    frequent_lists = lookup(
        posting_lists.filter("holders = 0").drop("holders"), doc_freqs, "shingle"
    )
    return (
        posting_lists.filter("holders > 0")
        .unionByName(frequent_lists)
        .select("shingle", "holders", inline("postings"))
    )


def tf_idf_vectors(
    texts: DataFrame, doc_sizes: DataFrame, shingle_size: int
) -> DataFrame:
    """Build TF-IDF vectors for the `texts` that share a shingle with another document.

    The columns are `doc_id`, `shingles`, `weights`, and the `private` and `total` weights. The `size` column of
    `doc_sizes` holds the number of shingles in each document.
    """
    num_docs, num_postings = doc_sizes.agg(count("*"), F.sum("size")).first()
    buckets = max(
        math.ceil((num_postings or 0) / BUCKET_POSTINGS),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    weight = col("count") * inverse_document_frequency(col("holders"), num_docs)
    entries = collect_list(struct("shingle", weight.alias("weight")))
    # A document's postings are spread across all tasks, so map-side aggregation wouldn't reduce the shuffle.
    by_doc = (
        shared_postings(texts, shingle_size, buckets)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    aggregated = by_doc.agg(
        *named(entries=entries, shared=F.sum(weight), listed=F.sum("count"))
    )
    private_weight = (col("size") - col("listed")) * inverse_document_frequency(
        lit(1), num_docs
    )
    return project(
        aggregated.join(doc_sizes, "doc_id"),
        "doc_id",
        shingles="entries.shingle",
        weights="entries.weight",
        private=private_weight,
        total=private_weight + col("shared"),
    )
