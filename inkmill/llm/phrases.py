"""Find frequent phrases and collocations with set-oriented mining (SETM), one phrase length at a time.

The occurrences of each length are stored as a relation of piece (a text segment between phrase delimiters), position
and phrase, sorted by piece and position. Spark counts each phrase and semi-joins the relation to the frequent phrases
in a single shuffle. The result is merge-joined with itself on piece and adjacent position, which produces the sorted
relation for the next length.

A relation is stored in blocks of whole texts. Each block has one row of packed occurrences, plus one row per distinct
phrase with its partial count. Only the partial counts are grouped and joined, so even the most common word contributes
just one row per block, and the merge join stays local to a block. Phrases are identified by exact ids rather than
hashes: every partial count has a unique id, and a phrase's id is the minimum among its partial counts.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    ifnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from inkmill.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    ragged_arange,
    row_sums,
    runs,
    to_binaries,
)
from inkmill.llm.batches import split_batches, limit_arrow_batch_size, to_valid_utf8
from inkmill.llm.frames import Spool, materialize, materialize_with_metrics
from inkmill.operators.columns import project
from inkmill.operators.keyed import lookup, top_per_group, union_all
from inkmill.operators.parallel import ensure_parallelism

# Phrases never span a phrase delimiter. Words are split on both sets of delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 8 << 20
GROUPS_PER_TASK = 400_000
MAX_PASSES = 4

_PHRASE_KEY = ["head", "tail"]
_COUNT_ID_EXPR = "block + code"
_BLOCK_SCHEMA = "block bigint, occurrences binary, share int, code int, head {key}, tail {key}, times bigint"

# Occurrence columns hold mostly ascending or small integers, which these encodings store in a few bits each.
_ENCODINGS = {
    "piece": "DELTA_BINARY_PACKED",
    "position": "BYTE_STREAM_SPLIT",
    "code": "BYTE_STREAM_SPLIT",
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "column_encoding": _ENCODINGS,
}


class Phrases(NamedTuple):
    """Mining results: `totals` holds the word count `n` per `lang`, and `by_length` the frequent phrases of 1, 2, ... words.

    Each phrase row has a `lang`, the `phrase` text, its count `a` and an `id` that is unique within its length. For
    two or more words, `head` and `tail` are the ids of the phrase without its last and first word, respectively.
    `head_counts` lists the counts of its prefixes of 1, 2, ... words, and `tail_counts` the counts of the suffixes
    left after dropping its first 0, 1, ... words.
    """

    totals: DataFrame
    by_length: list[DataFrame]


def _byte_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))[data]


def _checksums(values: pa.Array) -> np.ndarray:
    return row_sums(*from_binaries(values.cast(pa.string()))).astype(np.uint8)


def _block_rows(
    block: int, places: dict, heads: pa.DictionaryArray, tails: pa.DictionaryArray
) -> pa.Table:
    """Encode a block as `_BLOCK_SCHEMA` rows, assigning each distinct (head, tail) phrase a block-local code.

    A phrase maps to the same hash bucket (`share`) in every block. Rows are sorted by bucket so that Parquet can skip
    the buckets a pass doesn't read.
    """
    phrase_keys = (
        heads.indices.to_numpy().astype(np.int64) << 32 | tails.indices.to_numpy()
    )
    encoded = pa.array(phrase_keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({**places, "code": encoded.indices}), sink, **_PARQUET_OPTIONS
    )
    head = (unique_keys >> 32).astype(np.int32)
    tail = (unique_keys & 0xFFFFFFFF).astype(np.int32)
    bucket = (
        _checksums(heads.dictionary)[head] + _checksums(tails.dictionary)[tail]
    ) % MAX_PASSES
    code = np.argsort(bucket, kind="stable").astype(np.int32)
    groups = {
        "block": np.full(len(unique_keys), block),
        "share": bucket[code].astype(np.int32),
        "code": code,
        "head": heads.dictionary.take(head[code]),
        "tail": tails.dictionary.take(tail[code]),
        "times": np.bincount(encoded.indices.to_numpy())[code],
    }
    occurrences_row = pa.table(
        {"block": [block], "occurrences": [sink.getvalue().to_pybytes()]}
    )
    return pa.concat_tables(
        [occurrences_row, pa.table(groups)], promote_options="default"
    )


def _build_word_block(block: int, languages: pa.Array, texts: pa.Array) -> pa.Table:
    """Tokenize `texts` into a block of word occurrences, using the language as the head and the word as the tail."""
    data, lengths = from_binaries(pc.ascii_lower(texts))
    text_offsets = lengths_to_offsets(lengths)
    in_word = ~_byte_mask(data, PHRASE_DELIMITERS + WORD_DELIMITERS)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = (
        to_binaries(data[in_word], ends - starts).cast(pa.string()).dictionary_encode()
    )

    text_index = np.searchsorted(text_offsets, starts, "right") - 1
    piece = text_index + np.searchsorted(
        np.flatnonzero(_byte_mask(data, PHRASE_DELIMITERS)), starts
    )
    places = {
        "piece": piece.astype(np.int32),
        "position": ragged_arange(0, runs(piece)[1]).astype(np.int32),
    }
    return _block_rows(
        block, places, languages.dictionary_encode().take(text_index), words
    )


def _extend_block(stored: pa.Table, frequent: pa.Table) -> pa.Table:
    """Build a block for the next phrase length from its stored occurrences and each frequent phrase's `code` and `id`."""
    occurrences = pq.ParquetFile(stored["occurrences"][0].as_buffer()).read(
        use_threads=False
    )
    piece, position, code = (column.to_numpy() for column in occurrences.columns)
    row_by_code = np.full(code.max(initial=0) + 1, -1, np.int32)
    row_by_code[frequent["code"].to_numpy()] = np.arange(len(frequent))
    is_frequent = row_by_code[code] >= 0
    piece = piece[is_frequent]
    position = position[is_frequent]
    row_index = row_by_code[code[is_frequent]]

    # This is a self-join on a sorted relation, so an occurrence can only match the next row.
    left = np.flatnonzero(
        (piece[:-1] == piece[1:]) & (position[:-1] + 1 == position[1:])
    )
    phrase_ids = pa.DictionaryArray.from_arrays(
        row_index, frequent["id"].combine_chunks()
    )
    places = {"piece": piece[left], "position": position[left]}
    return _block_rows(
        stored["block"][0].as_py(),
        places,
        phrase_ids.take(left),
        phrase_ids.take(left + 1),
    )


def _build_word_relation(documents: DataFrame, block_bytes: int) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for batch in split_batches(batches, block_bytes):
            yield from _build_word_block(
                block, batch["lang"], batch["text"]
            ).to_batches()
            # A block has fewer phrases than bytes, so advancing by its size keeps `_COUNT_ID_EXPR` unique.
            block += batch["text"].nbytes
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(documents.sparkSession)
    language = make_valid_utf8(ifnull("lang", lit(UNKNOWN_LANGUAGE)))
    texts = project(
        ensure_parallelism(documents.select("lang", "text")),
        lang=language,
        text=to_valid_utf8(),
    )
    return texts.mapInArrow(build_blocks, _BLOCK_SCHEMA.format(key="string"))


def _filter_frequent_groups(groups: DataFrame, min_count: int) -> DataFrame:
    count_id = expr(_COUNT_ID_EXPR)
    totals = groups.groupBy(*_PHRASE_KEY).agg(
        F.min(count_id).alias("id"), F.sum("times").alias("a")
    )
    frequent = groups.join(
        totals.filter(col("a") >= min_count).hint("shuffle_hash"), _PHRASE_KEY
    )
    # Keep `times` so that both sides of the join read the same columns, which lets Spark reuse one shuffle exchange.
    return project(
        frequent,
        "block",
        "code",
        "times",
        "id",
        counted=when(count_id == col("id"), struct(*_PHRASE_KEY, "a")),
    )


class _Relation:
    """Stored occurrences for one phrase length. Large relations are shuffled in multiple passes to bound disk usage."""

    def __init__(self, parts: list[DataFrame]):
        self.spool = Spool(parts)
        self.groups = self.spool.rows.filter("code IS NOT NULL")
        # Size tasks by row count so that their groups fit in memory, and size passes for two tasks per core.
        num_tasks = math.ceil(self.spool.rows.count() / GROUPS_PER_TASK) or 1
        num_passes = min(
            num_tasks // (2 * self.groups.sparkSession.sparkContext.defaultParallelism)
            or 1,
            MAX_PASSES,
        )
        self._pass_shares = list(
            itertools.batched(range(MAX_PASSES), MAX_PASSES // num_passes)
        )
        self._passes = len(self._pass_shares)
        self._tasks = math.ceil(num_tasks / self._passes)

    def _shares(self, rows: DataFrame, *key: str) -> list[DataFrame]:
        return [
            rows.filter(pmod(xxhash64(*key), self._passes) == bucket)
            for bucket in range(self._passes)
        ]

    def _by_phrase(self) -> list[DataFrame]:
        groups_by_pass = (
            self.groups.filter(col("share").isin(*buckets))
            for buckets in self._pass_shares
        )
        return [
            groups.repartition(self._tasks, *_PHRASE_KEY) for groups in groups_by_pass
        ]

    def counted(self, min_count: int) -> DataFrame:
        """Return each frequent phrase's `id`, `head`, `tail` and count `a`, for a relation that won't be extended."""
        totals_by_pass = (
            groups.groupBy(*_PHRASE_KEY).agg(F.sum("times").alias("a"))
            for groups in self._by_phrase()
        )
        frequent = Spool(
            [totals.filter(col("a") >= min_count) for totals in totals_by_pass]
        )
        return frequent.rows.withColumn("id", monotonically_increasing_id())

    def frequent_groups(self, min_count: int) -> Spool:
        """Return the `block`, `code` and `id` of each frequent phrase's groups. One row per id also has `counted` set."""
        return Spool(
            [_filter_frequent_groups(groups, min_count) for groups in self._by_phrase()]
        )

    def extended(self, frequent: Spool) -> "_Relation":
        """Build the next length's relation, then discard this one and `frequent`, its `frequent_groups` result."""
        blocks = project(
            self.spool.rows.filter("occurrences IS NOT NULL"),
            "occurrences",
            block="block",
        )
        pass_inputs = zip(
            self._shares(blocks, "block"),
            self._shares(frequent.rows.select("block", "code", "id"), "block"),
        )
        cogroups = (
            stored.groupBy("block").cogroup(codes.groupBy("block"))
            for stored, codes in pass_inputs
        )
        next_relation = _Relation(
            [
                cogroup.applyInArrow(_extend_block, _BLOCK_SCHEMA.format(key="bigint"))
                for cogroup in cogroups
            ]
        )
        self.spool.discard()
        frequent.discard()
        return next_relation


def _describe_phrases(
    counted: DataFrame, shorter_phrases: DataFrame | None
) -> DataFrame:
    """Convert one length's frequent phrase counts to the `Phrases` schema, resolving heads and tails in `shorter_phrases`."""
    if shorter_phrases is None:
        columns = (
            "head AS lang",
            "tail AS phrase",
            "array(a) AS head_counts",
            "array(a) AS tail_counts",
        )
    else:
        heads = project(shorter_phrases, "lang", "phrase", "head_counts", head="id")
        tails = project(
            shorter_phrases,
            "tail_counts",
            tail="id",
            word=substring_index("phrase", " ", -1),
        )
        counted = lookup(lookup(counted, heads, "head"), tails, "tail")
        count_exprs = (
            "array_append(head_counts, a) AS head_counts",
            "array_prepend(tail_counts, a) AS tail_counts",
        )
        columns = "lang", "concat(phrase, ' ', word) AS phrase", *count_exprs
    return counted.selectExpr("id", "head", "tail", "a", *columns)


def frequent_phrases(
    documents: DataFrame, min_count: int, longest: int, block_bytes: int = BLOCK_BYTES
) -> Phrases:
    """Find all phrases of up to `longest` words that occur at least `min_count` times in the `text` of one `lang`.

    ASCII letters are lowercased, and occurrences may overlap. See `collocations` for null and duplicate handling.
    """
    relation = _Relation([_build_word_relation(documents, block_bytes)])
    totals = materialize(
        relation.groups.groupBy(col("head").alias("lang")).agg(
            F.sum("times").alias("n")
        )
    )
    by_length, shorter_phrases = [], None
    for _ in range(1, longest):
        frequent = relation.frequent_groups(min_count)
        shorter_phrases = materialize(
            _describe_phrases(
                frequent.rows.filter("counted IS NOT NULL").select("id", "counted.*"),
                shorter_phrases,
            )
        )
        by_length.append(shorter_phrases)
        relation = relation.extended(frequent)
    by_length.append(
        materialize(_describe_phrases(relation.counted(min_count), shorter_phrases))
    )
    relation.spool.discard()
    return Phrases(totals, by_length)


def _drop_nested_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, nested_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer one with at least `nested_percent` percent of their count.

    Checking one-word extensions is sufficient, since extending a phrase can never increase its count.
    """
    subphrases = longer_phrases.select(explode(array("head", "tail")).alias("id"), "a")
    max_extension_counts = subphrases.groupBy("id").agg(F.max("a").alias("most"))
    is_nested = f"CAST(most AS DECIMAL(19)) * 100 >= CAST(a AS DECIMAL(19)) * {nested_percent:d}"
    return (
        phrases.join(max_extension_counts, "id", "left")
        .filter(f"({is_nested}) IS NOT TRUE")
        .drop("most")
    )


def collocations(
    documents: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    max_per_language: int = 2000,
    nested_percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the most strongly associated phrases of 2 to `longest` words per `lang`, with a one-based `rank`.

    `a` is the count of the `phrase` (at least `min_count`), and `n` is its language's total word count. `score` is the
    minimum Dice coefficient over all two-way splits, in integer millionths; `l` and `r` are the counts of the left and
    right parts at the first split with that score. A phrase is excluded if a longer frequent phrase containing it has
    at least `nested_percent` percent of its count. Ties are broken by descending `a`, then by the phrase's bytes.

    Null `text` is treated as empty and null `lang` as 'und'. Texts are never truncated, and every row is counted,
    including duplicates. Other columns are ignored. Input that is empty or has no frequent phrases returns no rows.
    """
    if longest < 2:
        raise ValueError(f"A collocation has at least two words, not {longest}.")
    totals, (_, *phrases) = frequent_phrases(documents, min_count, longest, block_bytes)
    candidates = [
        _drop_nested_phrases(*pair, nested_percent)
        for pair in itertools.pairwise(phrases)
    ] + phrases[-1:]
    weakest_split_expr = """array_min(transform(sequence(1, size(head_counts) - 1), k -> named_struct(
        'score', (CAST(a AS DECIMAL(19)) * 2000000) DIV (CAST(head_counts[k - 1] AS DECIMAL(19)) + tail_counts[k]),
        'k', k, 'l', head_counts[k - 1], 'r', tail_counts[k]))) AS cut"""
    with_split = union_all(candidates).selectExpr(
        "lang", "phrase", "a", weakest_split_expr
    )
    scored, num_phrases = materialize_with_metrics(
        with_split.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )

    # Two-stage top-k: rank within salted slices first, so that each sort grows only with the square root of the count.
    sort_order = [desc("score"), desc("a"), "phrase"]
    salted = scored.withColumn(
        "slice",
        pmod(
            xxhash64("phrase"), math.isqrt(num_phrases // max(max_per_language, 1)) + 1
        ),
    )
    top_phrases = top_per_group(
        top_per_group(salted, ["lang", "slice"], sort_order, max_per_language),
        "lang",
        sort_order,
        max_per_language,
    )
    ranked = top_phrases.join(totals, "lang")
    return ranked.selectExpr(
        "lang", "bigint(position) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
