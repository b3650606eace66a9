"""Tests collocation extraction against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from inkmill.llm import phrases, queries
from inkmill.llm.phrases import collocations, frequent_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, run_statement, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    scanned_rows,
    settings,
    shuffled_rows,
)


def make_texts_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def extract_ngrams(words, max_n):
    return [
        tuple(words[i : i + n])
        for n in range(1, max_n + 1)
        for i in range(len(words) - n + 1)
    ]


def reference_collocations(rows, min_count, max_n, per_language):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(re.findall(rb"[^ \t]+", segment), max_n)
            )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        candidates = {
            ngram: freq
            for ngram, freq in counts.items()
            if freq >= min_count and len(ngram) > 1
        }
        subphrases = (
            (part, freq)
            for ngram, freq in candidates.items()
            for part in extract_ngrams(ngram, len(ngram) - 1)
        )
        scored = []
        for ngram in candidates.keys() - {
            part for part, freq in subphrases if 100 * freq >= 80 * counts[part]
        }:
            freq, splits = counts[ngram], [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            left, right = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
            scored.append(
                (
                    b" ".join(ngram),
                    freq,
                    left,
                    right,
                    total_words,
                    2_000_000 * freq // (left + right),
                )
            )
        top_phrases = sorted(scored, key=lambda row: (-row[5], -row[1], row[0]))[
            :per_language
        ]
        yield from (
            (lang, rank, phrase.decode(), *stats)
            for rank, (phrase, *stats) in enumerate(top_phrases, 1)
        )


def test_collocations_match_hand_computed_example(spark):
    rows = [
        ("en", "New York City. new york\tcity; NEW YORK CITY, new york city! new york")
    ]
    rows += [
        ("en", "new. york ha ha ha"),
        (None, "Éa b. éa b\nÉa  B"),
        ("de", "new york"),
    ]
    assert_rows_equal(
        collocations(make_texts_df(spark, rows), min_count=2),
        [
            ("en", 1, "new york city", 4, 6, 4, 19, 800_000),
            ("en", 2, "ha ha", 2, 3, 3, 19, 666_666),
            ("und", 1, "Éa b", 2, 2, 3, 6, 800_000),
        ],
    )


@pytest.mark.parametrize(
    "longest, per_language, block_bytes", [(4, 2000, 1 << 20), (5, 7, 3000)]
)
def test_collocations_match_reference_for_any_block_and_pass_size(
    spark, monkeypatch, longest, per_language, block_bytes
):
    monkeypatch.setattr(phrases, "GROUPS_PER_TASK", block_bytes // 15)
    rng = random.Random(longest)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "￮",
        "x\xa0y",
        "one two three four five",
        "left right",
        ".",
        "\r",
        "\t",
    ]
    rows = [
        (rng.choice(["en", "en", "", "und", None]), " ".join(rng.choices(words, k=40)))
        for _ in range(300)
    ]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] * 5 + [
        ("long", "la " * 100_000 + "end"),
        ("rare", "no phrase twice"),
    ]
    df = with_conflicting_columns(make_texts_df(spark, rows)).selectExpr(
        "*", "1 AS block", "2 AS head", "3 AS a", "4 AS id"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = collocations(df, 5, longest, per_language, block_bytes=block_bytes)
        assert_rows_equal(
            result_df, reference_collocations(rows, 5, longest, per_language)
        )


def test_counts_are_shuffled_once_and_each_pass_scans_only_its_partition(
    spark, monkeypatch
):
    num_words, metrics = 200_000, Counter()

    class InstrumentedSpool(phrases.Spool):
        def __init__(self, parts):
            metrics.update(
                scanned=sum(map(scanned_rows, parts)),
                shuffled=sum(map(shuffled_rows, parts)),
            )
            super().__init__(parts)

    monkeypatch.setattr(phrases, "Spool", InstrumentedSpool)
    monkeypatch.setattr(
        phrases,
        "GROUPS_PER_TASK",
        num_words // (8 * spark.sparkContext.defaultParallelism),
    )
    result = frequent_phrases(
        make_texts_df(spark, [("en", " ".join(map(str, range(num_words))) + ". 7 8")]),
        2,
        2,
    )
    assert_rows_equal(result.by_length[1].select("phrase", "a"), [("7 8", 2)])
    assert num_words <= metrics["shuffled"] < 1.01 * num_words
    assert num_words <= metrics["scanned"] < 2 * num_words


def test_phrase_ids_are_unique_across_blocks_with_duplicate_and_empty_texts(spark):
    rows = [
        (None, "a b c"),
        ("en", None),
        ("en", ""),
        ("en", "c b a b"),
        (None, "a b c"),
        ("en", "b a b"),
    ] * 2
    unigrams_df, bigrams_df, trigrams_df = frequent_phrases(
        make_texts_df(spark, rows * 8), 32, 3, block_bytes=1
    ).by_length
    assert [
        df.select("id").distinct().count()
        for df in (unigrams_df, bigrams_df, trigrams_df)
    ] == [5, 4, 2]
    assert_rows_equal(
        trigrams_df.select("lang", "phrase", "head_counts", "tail_counts"),
        [
            ("und", "a b c", [32, 32, 32], [32, 32, 32]),
            ("en", "b a b", [64, 32, 32], [32, 32, 64]),
        ],
    )


@pytest.mark.parametrize("rows", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert_rows_equal(collocations(make_texts_df(spark, rows), longest=3), [])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_statement("phrase_collocations", sample_dir / "sf0.01", "documents")
    assert_rows_equal(
        queries.phrase_collocations(spark, str(sample_dir / "sf0.01")), expected
    )
