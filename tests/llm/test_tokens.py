"""Tests token counting and sequence packing against the tokenizers library."""

import itertools
import random
import string
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from inkmill.llm import queries, words
from inkmill.llm.packing import BestFitPacker, pack_pieces, split_token_pieces
from inkmill.llm.tokens import BytePairEncoder, MergeTable, count_tokens, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "'s",
    "'ll",
    "aa",
    "1",
    ".",
    "é",
    "́",
    "<|endoftext|>",
]


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def agrees(request):
    encoder = BytePairEncoder(tokenizer_path(request.param))
    reference_encode = load_reference_encoder(request.param)

    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encode, texts)
        )

    return assert_matches_reference


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(agrees, texts):
    agrees(texts)


def test_latin_greek_and_cyrillic_character_classes_match_reference(agrees):
    agrees(
        [f"a{char}b 1{char}2 .{char}. {char} {char}" for char in map(chr, range(0x600))]
    )


def test_long_word_is_merged_in_chunks_without_changing_tokens(agrees, monkeypatch):
    max_lengths, original_apply = [], MergeTable.apply

    def spy_apply(table, symbols, lengths):
        max_lengths.append(lengths.max())
        return original_apply(table, symbols, lengths)

    monkeypatch.setattr(MergeTable, "apply", spy_apply)
    alphabets = string.ascii_lowercase, [chr(code) for code in range(0x4E00, 0x5E00)]
    agrees(
        [
            "".join(random.Random(0).choices(alphabet, k=100_000))
            for alphabet in alphabets
        ]
    )
    assert max(max_lengths) < 1000


def test_full_cache_resets_without_changing_results(agrees, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_BYTES", 2000)
    for seed in range(4):
        agrees([prose(seed, 300), *EDGE_CASE_TEXTS[1:]])


def test_token_counts_match_reference_for_edge_case_rows(spark):
    reference_encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    df = with_conflicting_columns(documents(spark, edge_case_rows()))
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(count_tokens(df, path), expected)
    assert_rows_equal(count_tokens(df.limit(0), path), [])


def reference_free_space(lengths, capacity, max_open_bins):
    """Yield the free space in each item's best-fit bin before placement, using a linear scan of the open bins."""
    free_space = []
    for length in lengths:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity or len(free_space) == max_open_bins:
            free_space.remove(best_fit if best_fit < capacity else min(free_space))
        free_space += [best_fit - length] * (best_fit > length)
        yield best_fit


@pytest.mark.parametrize("most_open", [1, 3, 1000])
def test_best_fit_bin_selection_and_eviction_match_linear_scan(most_open):
    lengths = random.Random(most_open).choices(range(1, 65), k=2000)
    offsets = [offset for _, offset in map(BestFitPacker(64, most_open).place, lengths)]
    assert offsets == [
        64 - space for space in reference_free_space(lengths, 64, most_open)
    ]


def assert_gapless(pieces, capacity):
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (
        zip(*sorted(placements)) for placements in by_sequence.values()
    ):
        assert (
            list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
            and sum(lengths) <= capacity
        )
    return len(by_sequence)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rows = [*edge_case_rows(), (20, " a" * 2047), (21, " a" * 2048), (22, " a" * 4095)]
    packed_df = queries.pack_documents(
        with_conflicting_columns(documents(spark, rows)), with_ids=True
    )
    reference_encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    expected = []
    for doc_id, text in rows:
        token_ids = [*reference_encode(text), 0]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            token_bytes = struct.pack(f"<{end - start}I", *token_ids[start:end])
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_bytes),
                    token_bytes,
                )
            )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_gapless(packed_df.collect(), 2048)
    assert_rows_equal(queries.pack_documents(documents(spark, []), with_ids=False), [])


def test_sharded_packing_is_dense_and_deterministic_across_reruns_and_retries(spark):
    texts = [prose(seed, 1 + seed % 40) for seed in range(900)]
    pieces_df = split_token_pieces(
        documents(spark, texts), tokenizer_path(queries.PACKING_TOKENIZER), 0, 128
    ).checkpoint()
    packed_df = pack_pieces(pieces_df, 3, 128)
    rows = packed_df.collect()
    assert assert_gapless(rows, 128) <= 1.06 * sum(row.length for row in rows) / 128
    assert collect_sorted(packed_df) == collect_sorted(pack_pieces(pieces_df, 3, 128))

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("an executor loss, made up for the test")

    assert collect_sorted(
        packed_df.mapInArrow(fail_first_attempt, packed_df.schema)
    ) == collect_sorted(packed_df)


def test_document_copies_are_spread_across_sequences(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id % 1000 AS doc_id", "0 AS piece", "500L AS length"
    )
    collisions_df = (
        pack_pieces(pieces_df, 2)
        .groupBy("sequence_id", "doc_id")
        .count()
        .filter("count > 1")
    )
    assert collisions_df.count() < 20
