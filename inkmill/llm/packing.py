"""Pack tokenized documents into fixed-capacity training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, monotonically_increasing_id, struct, xxhash64

from inkmill.llm.arrays import from_lists, ragged_arange, to_binaries, to_lists
from inkmill.llm.batches import map_text_batches, to_struct_array
from inkmill.llm.tokens import BytePairEncoder
from inkmill.operators.parallel import ensure_parallelism

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512

# Each shard is packed independently and ends with a few partial sequences, so it should be large enough to amortize them.
SHARD_DOCUMENTS = 10_000


def split_token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the result into the fewest pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids` (packed
    little-endian 32-bit integers). Only a document's first piece may be short. Null or empty text yields one piece
    containing only `eos_id`. Every row is processed, including duplicates and null ids; other columns are ignored.
    """
    encoder = BytePairEncoder(tokenizer_file)

    def tokenize_and_split(texts: pa.Array) -> pa.ListArray:
        ids, token_counts = from_lists(encoder.encode(texts))
        ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<u4")
        piece_counts = token_counts // capacity + 1
        piece_index = ragged_arange(0, piece_counts)
        end = (
            np.repeat(token_counts % capacity + 1, piece_counts)
            + piece_index * capacity
        )
        length = np.minimum(end, capacity)
        return to_lists(
            to_struct_array(
                piece=piece_index,
                start=end - length,
                length=length,
                ids=to_binaries(ids, length),
            ),
            piece_counts,
        )

    pieces = map_text_batches(
        "text",
        tokenize_and_split,
        "array<struct<piece int, start bigint, length bigint, ids binary>>",
    )
    return ensure_parallelism(documents.select("doc_id", "text")).select(
        "doc_id", inline(pieces)
    )


class BestFitPacker:
    """Online bin packer that places each item in the fullest open bin with enough free space.

    Open bins are indexed by free space. Bit n of a bitmask is set if some bin has exactly n free, so a shift finds the
    best fit. If opening a new bin would exceed `max_open_bins`, the fullest bin is closed first.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._most_open = max_open_bins
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._free_bits = self._open = self._opened = 0

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        candidate_bits = self._free_bits >> min_free
        free_space = min_free + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._free_bits ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space

    def _take_new(self) -> tuple[int, int]:
        if self._open == self._most_open:
            self._take_fullest(0)
        self._opened += 1
        return self._opened - 1, self._capacity

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if length > self._capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit into a sequence of {self._capacity}."
            )
        bin_id, free_space = (
            self._take_fullest(length)
            if self._free_bits >> length
            else self._take_new()
        )
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._free_bits |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space


def estimate_shard_count(documents: DataFrame) -> int:
    """Estimate the number of shards to use for packing, based on the document count."""
    return max(1, math.ceil(documents.count() / SHARD_DOCUMENTS))


def pack_pieces(
    pieces: DataFrame,
    num_shards: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Assign each row from `split_token_pieces` a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Pieces are distributed round-robin across `num_shards` partitions, so very long or frequently repeated documents
    don't cause skew. Each shard is packed in pseudorandom order, which mixes sources within a sequence and spreads
    copies of a document across sequences. Existing `sequence_id` and `offset` columns are replaced; all other columns
    are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = pieces.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    column_names = schema.names

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, max_open_sequences)
        base_sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            bin_ids, offsets = np.fromiter(
                map(packer.place, batch["length"].to_pylist()), (np.int64, 2)
            ).T
            yield pa.record_batch(
                [*batch.columns, base_sequence_id + bin_ids, offsets], column_names
            )

    # Task retries reproduce the same round-robin partitioning, and the first sort makes row ids deterministic. The
    # second sort orders rows by a hash of that id, which also separates copies of the same piece.
    sharded = pieces.repartition(num_shards).sortWithinPartitions(
        "doc_id", "piece", "length"
    )
    with_sort_key = sharded.select(
        struct("*").alias("row"),
        xxhash64(monotonically_increasing_id()).alias("arrival"),
    )
    return (
        with_sort_key.sortWithinPartitions("arrival")
        .select("row.*")
        .mapInArrow(pack_shard, schema)
    )
