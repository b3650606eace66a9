"""Tests that source mixing meets per-source targets and samples documents with the expected probabilities."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from inkmill.llm.mixing import MixConfig, allocate_copies, fixed_weights, mix_documents
from inkmill.llm.queries import CORPUS_MIX
from tests.llm.corpus import (
    documents,
    sorted_doc_ids,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    get_executed_plan,
    collect_sorted,
    settings,
)


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def skewed_rows():
    counts = {"hot": 600, "Zed": 150, "é": 70, "": 40, "tiny": 2, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        *((i, "w " * (i * i % 97), source) for i, source in enumerate(sources)),
        (-1, None, "silent"),
    ]


def test_each_source_is_within_half_a_document_of_target(spark):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in skewed_rows():
        sizes[source] += len(split_words(text))
    targets = reference_mix_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["hot"] < sizes["hot"]

    allocated_df = allocate_copies(documents(spark, skewed_rows()), CORPUS_MIX)
    for row in allocated_df.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            row.copies <= 3
            and abs(row.copies * row.source_size - row.target) <= row.source_size
        )
        sampled_sizes[row.source] += row.copies * row["size"]
    assert all(
        abs(sampled_sizes[source] - target) <= 96 / 2
        for source, target in targets.items()
    )
    assert "Python" not in get_executed_plan(allocated_df)
    with settings(spark, LARGE_DATA_SETTINGS):
        reordered_df = documents(spark, skewed_rows()[::-1]).repartition(5)
        assert collect_sorted(
            allocate_copies(reordered_df, CORPUS_MIX)
        ) == collect_sorted(allocated_df)


def test_sample_cutoff_is_accurate_at_any_position_within_a_slice(spark):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "string(id % 400) AS source", "1 + pmod(hash(id), 50) AS words"
    )
    allocated_df = allocate_copies(
        df, MixConfig(fixed_weights({"0": 1}, otherwise=1), share=0.4, size="words")
    )
    errors = (
        allocated_df.groupBy("source", "target")
        .agg(expr("abs(sum(copies * size) - target) AS miss"))
        .collect()
    )
    assert len(errors) == 400 and max(row.miss for row in errors) <= 50 / 2


def test_unit_size_sample_has_exact_size_and_rates_proportional_to_priority(spark):
    df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'web' AS source", "array(1, 2, 4, 9)[id % 4] AS worth"
    )
    config = MixConfig(
        fixed_weights({"web": 1}), share=0.25, size="1", priority="document.worth"
    )
    counts = defaultdict(int)
    for row in allocate_copies(df, config).collect():
        counts[row.doc_id % 4] += row.copies
    assert sum(counts.values()) == 3000
    assert [counts[tier] / 3000 for tier in range(4)] == pytest.approx(
        [1 / 16, 2 / 16, 4 / 16, 9 / 16], abs=0.025
    )


def test_mix_replicates_edge_case_rows_as_allocated_and_preserves_columns(spark):
    df = with_conflicting_columns(
        documents(
            spark, [(*row, "ab"[i % 2]) for i, row in enumerate(edge_case_rows())]
        )
    )
    allocated_df = allocate_copies(df, CORPUS_MIX)
    assert_rows_equal(
        allocated_df.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text in edge_case_rows()],
    )
    mixed_df = mix_documents(df, CORPUS_MIX)
    assert mixed_df.columns == df.columns
    assert sorted_doc_ids(mixed_df) == sorted_doc_ids(
        allocated_df.selectExpr("explode(array_repeat(doc_id, copies)) AS doc_id")
    )


def test_empty_input_returns_empty_mix(spark):
    assert_rows_equal(mix_documents(documents(spark, []), CORPUS_MIX), [])


def test_sample_matches_full_sort_pareto_sampling(spark):
    df = documents(spark, skewed_rows())
    hashes = dict(
        df.select("doc_id", xxhash64("doc_id", lit(CORPUS_MIX.seed))).collect()
    )
    sizes_by_source, expected = defaultdict(dict), {}
    for doc_id, text, source in skewed_rows():
        sizes_by_source[source][doc_id] = len(split_words(text))
    targets = reference_mix_targets(
        {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    )

    for source, sizes in sizes_by_source.items():
        full_copies, remainder = divmod(targets[source], sum(sizes.values()) or 1)
        scale = remainder / (
            sum(size * math.log1p(size) for size in sizes.values()) or 1
        )
        ranks = {}
        for doc_id, size in sizes.items():
            probability = scale * math.log1p(size)
            uniform = (hashes[doc_id] % 2**64 + 0.5) / 2**64
            expected[doc_id] = full_copies + (probability >= 1)
            if 0 < probability < 1:
                ranks[doc_id] = (
                    uniform / (1 - uniform) * (1 - probability) / probability
                )
        remaining_budget = targets[source] - sum(
            expected[doc_id] * size for doc_id, size in sizes.items()
        )
        for doc_id in sorted(ranks, key=ranks.get):
            if sizes[doc_id] / 2 > remaining_budget:
                break
            expected[doc_id] += 1
            remaining_budget -= sizes[doc_id]
    assert_rows_equal(
        allocate_copies(df, CORPUS_MIX).select("doc_id", "copies"),
        list(expected.items()),
    )
