"""Tests that fingerprints give an unbiased estimate of the Jaccard similarity of shingle sets."""

import statistics

import numpy as np
import pyarrow as pa
import pytest

from inkmill.llm.arrays import splitmix64
from inkmill.llm.fingerprints import (
    Fingerprinter,
    as_hex,
    compare_texts,
    fingerprint_documents,
)
from inkmill.llm.neighbours import with_next_text
from inkmill.llm.words import hash_shingles
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    prose,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def jaccard(left, right):
    left = set(make_shingles(left))
    right = set(make_shingles(right))
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("words", [20, 2000], ids=["mostly empty bins", "full bins"])
def test_jaccard_estimate_is_unbiased(spark, bits, words):
    pairs = [
        (text := prose(seed, words), replace_words(text, range(seed % 5 * words // 10)))
        for seed in range(100)
    ]
    fingerprinter = Fingerprinter(bits=bits)
    df = spark.createDataFrame(
        [(*pair, jaccard(*pair)) for pair in pairs],
        "one string, other string, exact double",
    )
    fingerprints_df = df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in ("one", "other")}
    )
    errors = [
        error
        for error, in fingerprints_df.select(
            fingerprinter.likeness("one", "other") - df.exact
        ).collect()
    ]
    assert abs(statistics.mean(errors)) < 0.015
    assert max(map(abs, errors)) < 0.2


def test_distinct_short_texts_have_low_similarity(spark):
    fingerprinter = Fingerprinter()
    df = spark.range(300).selectExpr("string(id) AS one", "string(-id - 1) AS other")
    fingerprints_df = df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in df.columns}
    )
    assert all(
        0 <= score < 0.1
        for score, in fingerprints_df.select(
            fingerprinter.likeness("one", "other")
        ).collect()
    )


def test_edge_case_fingerprints_match_iff_words_match(spark):
    df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (20, "TWO words")])
    )
    fingerprints = (
        fingerprint_documents(df).select("doc_id", as_hex("fingerprint")).collect()
    )
    by_id = dict(fingerprints)
    assert len(fingerprints) == len(edge_case_rows()) + 1 and {
        len(digest) for digest in by_id.values()
    } == {256}
    assert by_id[0] == by_id[1] == by_id[2] and by_id[4] == by_id[20]
    assert len(set(by_id.values())) == len(by_id) - 3
    assert_rows_equal(fingerprint_documents(df.limit(0)), [])


@pytest.mark.parametrize("words", [0, 9, 300])
def test_fingerprint_matches_reference_binning_and_densification(words):
    fingerprinter = Fingerprinter(bins=16)
    texts = pa.array([prose(words, words)])
    min_hashes = {}
    for shingle_hash in sorted(hash_shingles(texts)[0].tolist()):
        min_hashes.setdefault(shingle_hash % 16, shingle_hash // 16)
    salts = splitmix64(np.arange(16 * 16)).tolist()
    source_bins = [
        (
            dst
            if dst in min_hashes
            else min(min_hashes, key=lambda src: salts[16 * src + dst])
        )
        for dst in range(16)
    ]
    low_bits = (
        splitmix64(
            np.array(
                [min_hashes[src] ^ salt for src, salt in zip(source_bins, salts)],
                np.uint64,
            )
        )
        % 16
    )
    ((packed,),) = fingerprinter.of_texts(texts).to_pylist()
    assert [packed >> 4 * i & 15 for i in range(16)] == low_bits.tolist()


def test_compares_each_text_with_text_of_next_distinct_id(spark):
    rows = [
        (None, "loose"),
        (1, None),
        (5, "five"),
        (5, "five"),
        (5, "also five"),
        (9, "five"),
        (9, "five"),
    ]
    paired_df = with_next_text(with_conflicting_columns(documents(spark, rows)))
    next_texts = ["", "five", "", "", "", "five", "five"]
    assert_rows_equal(
        paired_df,
        [
            (doc_id, text or "", other)
            for (doc_id, text), other in zip(rows, next_texts)
        ],
    )
    compared_df = compare_texts(with_conflicting_columns(paired_df), ["next_text"])
    assert [
        row.doc_id for row in compared_df.filter("near_next_text = 1").collect()
    ] == [9, 9]
    assert_rows_equal(
        with_next_text(documents(spark, [(None, "a")])), [(None, "a", "")]
    )
    assert_rows_equal(with_next_text(documents(spark, [])), [])
