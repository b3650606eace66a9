"""Tests that chunk-deduplicated encoding and decoding match the tokenizers library."""

import hashlib
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkmill.llm import queries
from inkmill.llm.chunks import between, find_chunk_boundaries, merge_encoded_chunks
from inkmill.llm.encoding import decode_token_ids, encode_documents
from inkmill.llm.tokens import BytePairEncoder, tokenizer_path
from tests import support
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\xa0",
    "'s",
    "'ll",
    "aa",
    "the",
    "12",
    ".",
    "e",
    "́",
    "Σ",
    "語",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def tokenizer(request):
    path = tokenizer_path(request.param)
    return path, BytePairEncoder(path).encode, Tokenizer.from_file(path)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def split_into_chunks(*texts):
    batch = pa.array(texts)
    return between(batch, find_chunk_boundaries(batch, 128)).to_pylist()


def encode_with_random_splits(encode, texts, rng, split_rate):
    """Split texts at each character with probability `split_rate`, encode the chunks and merge their token ids."""
    char_offsets = np.cumsum([0, *(len(char.encode()) for char in "".join(texts))])
    text_offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    boundaries = np.union1d(
        text_offsets, char_offsets[[rng.random() < split_rate for _ in char_offsets]]
    )
    batch = pa.array(texts, pa.string())
    return merge_encoded_chunks(
        encode, batch, boundaries, encode(between(batch, boundaries))
    ).to_pylist()


def test_chunk_boundaries_are_content_defined():
    passage = prose(1, 3000)
    chunks = split_into_chunks(passage)
    assert (
        "".join(chunks) == passage and 100 < len(passage.encode()) / len(chunks) < 250
    )
    assert split_into_chunks(prose(2, 77), "", passage)[-len(chunks) :] == chunks
    assert (
        len(
            set(chunks)
            - set(split_into_chunks(f"{prose(3, 41)} {replace_words(passage, {1500})}"))
        )
        <= 5
    )
    assert all(
        len(split_into_chunks(f"{chr(code_point)}b" * 5000)) <= 2
        for code_point in range(32, 700)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
        ).map("".join),
        min_size=1,
    ),
    st.integers(),
    st.sampled_from([0.03, 0.2, 1]),
)
def test_merging_arbitrary_chunks_matches_full_text_encoding(
    tokenizer, texts, seed, split_rate
):
    _, encode, reference = tokenizer
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encode_with_random_splits(encode, texts, random.Random(seed), split_rate)
        == expected
    )


def test_merge_window_expands_until_tokens_converge():
    def encode(texts):
        calls.append(len(texts))
        return pa.array(
            [
                list(map(len, re.findall("(?: a)+|.", text)))
                for text in texts.to_pylist()
            ],
            ids_type,
        )

    # The stub tokenizer encodes an entire run of repeated " a" as a single token.
    calls, ids_type = [], pa.list_(pa.int32())
    texts = pa.array(["x y z" + " a" * 20 + " x y z" * 30])
    boundaries = np.array([0, 25, 225])
    encoded_chunks = encode(between(texts, boundaries))
    expected = encode(texts)
    assert merge_encoded_chunks(encode, texts, boundaries, encoded_chunks) == expected
    assert len(calls) > 4


@pytest.mark.parametrize("plan", [{}, support.LARGE_DATA_SETTINGS])
def test_round_trip_matches_reference_for_edge_cases_and_duplicates(
    spark, tokenizer, plan
):
    path, _, reference = tokenizer
    passage = prose("shared", 400)
    rows = [*edge_case_rows(), (50, passage), (50, passage), (None, passage)]
    rows += [(51, replace_words(passage, {200})), (52, prose(5, 400))]
    rows += [
        (100 + i, f"{prose(i, 3 * i)}{passage[i:]} {prose(-i, i)}") for i in range(30)
    ]
    with support.settings(spark, plan):
        encoded_df = encode_documents(
            with_conflicting_columns(documents(spark, rows)), path, chunk_bytes=64
        ).checkpoint()
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    support.assert_rows_equal(
        encoded_df.select("doc_id", "n_tokens", "ids", decode_token_ids("ids", path)),
        [
            (
                doc_id,
                len(ids),
                pack_ids(ids),
                reference.decode(ids, skip_special_tokens=False),
            )
            for doc_id, ids in expected
        ],
    )
    reused_bytes = dict(encoded_df.select("doc_id", "reused_bytes").collect())
    assert reused_bytes[50] == len(passage.encode()) and reused_bytes[0] == 0
    assert all(
        reused_bytes[doc_id] > 0.6 * reused_bytes[50]
        for doc_id in (51, *range(100, 130))
    )


def test_texts_are_compressed_and_shuffled_once(spark):
    df = documents(spark, [prose(i % 5, 300) for i in range(10)])
    with support.settings(spark, support.LARGE_DATA_SETTINGS):
        plan = support.get_executed_plan(
            encode_documents(df, tokenizer_path(queries.COUNTING_TOKENIZER))
        )
    assert plan.count("ArrowEvalPython") == 1 and "ReusedExchange" in plan


def test_encodes_empty_input_and_decodes_arbitrary_ids(spark, tokenizer):
    path, _, reference = tokenizer
    support.assert_rows_equal(encode_documents(documents(spark, []), path), [])
    rng = random.Random(0)
    id_lists = [
        [],
        [70_000, 5, 2**32 - 1],
        *([rng.randrange(300) for _ in range(9)] for _ in range(200)),
    ]
    df = spark.createDataFrame(
        [(None,), *((pack_ids(ids),) for ids in id_lists)], "ids binary"
    )
    expected = [
        "",
        *(reference.decode(ids, skip_special_tokens=False) for ids in id_lists),
    ]
    support.assert_rows_equal(df.select(decode_token_ids("ids", path)), zip(expected))


def test_token_round_trip_query_matches_reference(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.01")
    reference = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        results = (
            pack_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(result).hexdigest() for result in results),
            )
        )
    support.assert_rows_equal(
        queries.token_round_trip(spark, data_dir).drop("reused_bytes"), expected
    )
