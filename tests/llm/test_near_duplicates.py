"""Tests near-duplicate clustering against a brute-force comparison of all pairs of TF-IDF vectors."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from inkmill.llm import near_duplicates, shingle_weights
from inkmill.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from inkmill.llm.weighted_jaccard import (
    compute_paired_similarities,
    compute_weighted_minhash,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    sorted_doc_ids,
    edge_case_rows,
    prose,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, settings


def brute_force_clusters(texts, threshold=0.8):
    shingled = [tuple(make_shingles(text)) for text in texts]
    distinct = set(shingled)
    doc_freq = Counter(shingle for shingles in distinct for shingle in set(shingles))
    prior = 1 + 0.01 * len(distinct)
    idf = {
        shingle: int(1000 * (1 + math.log((len(distinct) + prior) / (n + prior))))
        for shingle, n in doc_freq.items()
    }
    vectors = [
        Counter({shingle: n * idf[shingle] for shingle, n in Counter(shingles).items()})
        for shingles in shingled
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(vectors), 2):
        overlap = (left & right).total()
        if overlap / (left.total() + right.total() - overlap) >= threshold:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def near_duplicate_texts():
    """Generate borderline duplicates, a chain with dissimilar endpoints, shared boilerplate and repetitive texts."""
    rng = random.Random(1)
    base = prose("base", 200)
    chain_start = prose("chain", 200)
    boilerplate = prose("passage", 60)
    variants = [
        replace_words(base, rng.sample(range(200), rng.randint(1, 8)), f"v{n}x")
        for n in range(50)
    ]
    near_copies = [
        replace_words(variant, [rng.randrange(200)], "twin")
        for variant in variants[::2]
    ]
    chain = [replace_words(chain_start, range(0, 18 * step, 6)) for step in range(10)]
    with_boilerplate = [f"{boilerplate} {prose(n, n)}" for n in range(1, 40)]
    repetitive = [
        " ".join([prose("refrain", 8)] * repeats) for repeats in (4, 10, 11, 30)
    ]
    uppercased = [variants[0].upper()] * 60
    texts = [
        *variants,
        *near_copies,
        *chain,
        *with_boilerplate,
        *repetitive,
        *uppercased,
        *map(prose, "abc", (3, 9, 90)),
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    expected = brute_force_clusters(near_duplicate_texts())
    assert 20 < len({cluster_id for _, cluster_id in expected}) < 100
    assert_rows_equal(
        duplicate_groups(documents(spark, near_duplicate_texts())), expected
    )


def test_clusters_match_brute_force_with_small_tiles_and_low_frequency_thresholds(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 4000)
    monkeypatch.setattr(shingle_weights, "FREQUENT_IN_BATCH", 3)
    monkeypatch.setattr(shingle_weights, "FREQUENT_IN_BUCKET", 4)
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        assert_rows_equal(
            duplicate_groups(documents(spark, near_duplicate_texts())),
            brute_force_clusters(near_duplicate_texts()),
        )


@pytest.mark.parametrize("buckets", [1, 300, 30_000_000])
def test_shared_shingle_counts_are_exact_for_any_bucket_count(spark, buckets):
    texts = near_duplicate_texts()[:20]
    term_freqs = [Counter(make_shingles(text)) for text in texts]
    doc_freq = Counter(shingle for counts in term_freqs for shingle in counts)
    postings = [
        (doc_freq[shingle], i, n)
        for i, counts in enumerate(term_freqs)
        for shingle, n in counts.items()
    ]
    shared_df = shingle_weights.shared_postings(documents(spark, texts), 5, buckets)
    assert_rows_equal(
        shared_df.drop("shingle"), [posting for posting in postings if posting[0] > 1]
    )


def test_keeps_one_row_per_cluster_with_edge_cases_and_text_larger_than_a_tile(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 20_000)
    long_near_duplicate = 40, replace_words(
        prose("long", 60_000), range(0, 60_000, 500)
    )
    df = with_conflicting_columns(
        documents(
            spark,
            [*edge_case_rows(), long_near_duplicate, (4, "another text for this id")],
        )
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted_doc_ids(deduped_df) == [-1, 0, *range(3, 12)]
    assert deduped_df.filter("doc_id = 4").first().text == "another text for this id"


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(duplicate_groups(documents(spark, [])), [])


@pytest.mark.parametrize("change", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(change):
    rng = np.random.default_rng(0)
    features = rng.integers(2**62, size=600)
    left = rng.uniform(1, 50, 600)
    right = left * np.exp(rng.normal(0, change, 600))
    collision_rate = np.mean(
        compute_weighted_minhash(features, left, 4000)
        == compute_weighted_minhash(features[::-1], right[::-1], 4000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.025
    )


def test_batched_pair_similarities_match_reference():
    rng = random.Random(2)
    vectors = [
        Counter(rng.choices(range(-15, 15), k=rng.choice((0, 1, 40))))
        for _ in range(200)
    ]
    rows = [
        {"shingles": list(vec), "weights": list(vec.values()), "total": vec.total() + 1}
        for vec in vectors
    ]
    expected = [
        (left & right).total() / ((left | right).total() + 2)
        for left, right in zip(vectors, vectors[100:])
    ]
    assert (
        compute_paired_similarities(pa.array(rows)[:100], pa.array(rows)[100:]).tolist()
        == expected
    )


def test_large_pivot_group_with_few_probes_is_split_into_small_tiles(spark):
    members_df = spark.range(2000).selectExpr(
        "-1L AS pivot", "id AS doc_id", "400 AS load", "id < 3 AS probing"
    )
    tiled_df = near_duplicates._tiles(members_df).selectExpr("probing", "inline(tiles)")
    tile_sizes = (
        tiled_df.groupBy("left_block", "right_block")
        .pivot("probing", [True, False])
        .count()
        .collect()
    )
    assert {tile["true"] for tile in tile_sizes} == {3}
    assert sum(tile["false"] or 0 for tile in tile_sizes) == 1997
    assert max(tile["false"] or 0 for tile in tile_sizes) < 40
