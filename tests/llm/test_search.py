"""Tests top-k vector search against brute-force scoring of all pairs."""

import math
import random

import pytest

from inkmill.llm import queries
from inkmill.llm.search import quantize_embeddings, top_k
from tests.llm.corpus import run_statement, with_conflicting_columns
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


@pytest.mark.parametrize("block_postings", [25, 10_000])
def test_top_k_matches_brute_force_for_sparse_tied_and_invalid_vectors(
    spark, block_postings
):
    rng = random.Random(0)
    valid_vectors = {
        i: rng.choices([0.0, 0.0, 0.001, 0.5, -0.25], k=rng.randint(0, 5))
        for i in range(-10, 70)
    }
    invalid_rows = [
        (100, None),
        (110, [1.0, None]),
        (120, [math.nan]),
        (130, [-math.inf]),
        (None, [9.0]),
    ]
    df = quantize_embeddings(
        embeddings(
            spark, [*valid_vectors.items(), (7, valid_vectors[7]), *invalid_rows]
        ),
        256,
    )

    expected = []
    for query_id in range(-10, 70, 10):
        dot_products = {
            vec_id: sum(
                math.floor(256 * x) * math.floor(256 * y)
                for x, y in zip(valid_vectors[query_id], vector)
            )
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(
            dot_products, key=lambda vec_id: (-dot_products[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, dot_products[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_rows_equal(
        top_k(df.filter("vec_id % 10 = 0"), df, 5, block_postings), expected
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = quantize_embeddings(embeddings(spark, [(0, [1.0]), (1, [-1.0])]), 256)
    assert_rows_equal(top_k(df.filter("vec_id = 0"), df, 5), [(0, 1, 1, -65536)])
    assert_rows_equal(top_k(df, df.limit(0), 5), [])
    assert_rows_equal(top_k(df.limit(0), df, 5), [])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_statement("nearest_vectors", sample_dir / "sf0.01", "embeddings")
    assert_rows_equal(
        queries.nearest_vectors(spark, str(sample_dir / "sf0.01")), expected
    )
