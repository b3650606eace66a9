"""Block-wise factorization and top-k search match local reference results with little shuffling. Data is synthetic."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from inkmill.operators import factorization, top_products
from inkmill.operators.factorization import FactorizationConfig, factorize
from inkmill.operators.materialize import checkpoint
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    settings,
    shuffled_rows,
)

RATINGS_SCHEMA = "reader string, work long, value double"


def reference_als_step(ratings, fixed_weights, fitting):
    rows_by_key = defaultdict(list)
    for key, other_key, value in ratings:
        rows_by_key[key].append(
            [1, *fixed_weights[other_key][1:], value - fixed_weights[other_key][0]]
        )
    penalties = np.diag(
        [fitting.bias_penalty] + [fitting.factor_penalty] * fitting.rank
    )
    gram_matrices = {
        key: np.array(rows).T @ np.array(rows) for key, rows in rows_by_key.items()
    }
    return {
        key: np.linalg.solve(gram[:-1, :-1] + penalties, gram[:-1, -1])
        for key, gram in gram_matrices.items()
    }


@pytest.mark.parametrize(
    "fitting",
    [
        FactorizationConfig(rank=2, iterations=3),
        FactorizationConfig(rank=0, iterations=1),
    ],
)
def test_factors_match_reference_als_when_hot_keys_are_split_across_tasks(
    spark, monkeypatch, fitting
):
    monkeypatch.setattr(factorization, "BLOCK_SIZE", 150)
    monkeypatch.setattr(factorization, "ITERATIONS_PER_PLAN", 2)
    rng = random.Random(1)
    pairs = [(f"r{rng.randrange(60)}", rng.randrange(40)) for _ in range(300)] + [
        (None, 1),
        ("r1", None),
    ]
    pairs += [("hot", number) for number in range(300)] + [
        (f"r{number}", 0) for number in range(300)
    ]
    ratings = [(*pair, rng.gauss(0, 5)) for pair in pairs]
    ratings_df = spark.createDataFrame(ratings, RATINGS_SCHEMA)
    initial_factors = (
        F.hash("work", lit(index)) / 2**31 for index in range(fitting.rank)
    )
    works = {
        work: [0, *factors]
        for work, *factors in ratings_df.select("work", *initial_factors).collect()
    }
    for _ in range(fitting.iterations):
        readers = reference_als_step(ratings, works, fitting)
        works = reference_als_step(
            [(work, reader, value) for reader, work, value in ratings], readers, fitting
        )

    for factors_df, expected in zip(
        factorize(ratings_df, "reader", "work", fitting), (readers, works)
    ):
        assert factors_df.count() == len(expected)
        actual = {key: [bias, *factors] for key, bias, factors in factors_df.collect()}
        assert actual == {
            key: pytest.approx(list(weights), rel=1e-9)
            for key, weights in expected.items()
        }


def test_empty_ratings_return_no_factors(spark):
    factor_dfs = factorize(
        spark.createDataFrame([], RATINGS_SCHEMA),
        "reader",
        "work",
        FactorizationConfig(iterations=1),
    )
    assert [df.count() for df in factor_dfs] == [0, 0]


def test_ratings_are_shuffled_once_for_all_iterations(spark, monkeypatch):
    checkpointed_dfs = []
    monkeypatch.setattr(
        factorization,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    ratings_df = spark.range(20_000).selectExpr(
        "string(id % 200) AS reader", "id div 200 AS work", "sin(id) AS value"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        readers_df, works_df = factorize(
            ratings_df, "reader", "work", FactorizationConfig()
        )
    assert (readers_df.count(), works_df.count()) == (200, 100)
    assert 20_000 <= sum(map(shuffled_rows, checkpointed_dfs)) < 25_000


def test_queries_are_not_repeatedly_shuffled_for_equal_norm_items(spark):
    def make_unit_vectors(count, id_col):
        factors = "array(sin(id), cos(id)) AS factors"
        return spark.range(count).selectExpr(
            f"string(id) AS {id_col}", "0D AS bias", factors
        )

    exclusions_df = spark.createDataFrame([], "query string, item string")
    with settings(spark, LARGE_DATA_SETTINGS):
        top_df = top_products.ItemBlocks(make_unit_vectors(8000, "item")).best(
            make_unit_vectors(500, "query"), exclusions_df, 1
        )
        assert [row.product for row in top_df.collect()] == [1.0] * 500
    assert shuffled_rows(top_df) < 12_000


def test_pruning_within_tiles_respects_ties_and_exclusions(spark, monkeypatch):
    monkeypatch.setattr(top_products, "RUN_ITEMS", 3)
    monkeypatch.setattr(top_products, "TILE_EXCLUSIONS", 200)
    rng = random.Random(2)

    def random_vector(max_abs):
        return [float(rng.randint(-max_abs, max_abs)) for _ in range(2)]

    items = [
        (f"i{n}", float(rng.randint(-3, 2)), random_vector(rng.choice([0, 1, 2, 4])))
        for n in range(202)
    ]
    queries = [(f"q{n}", random_vector(n % 3)) for n in range(60)]
    exclusions = {
        (query, row[0])
        for query, _ in queries
        for row in rng.sample(items, rng.choice([0, 40, 190, 200]))
    }
    expected = []
    for query, query_factors in queries:
        ranked = sorted(
            (-bias - math.sumprod(query_factors, item_factors), item)
            for item, bias, item_factors in items
        )
        allowed = [
            (query, item, -product)
            for product, item in ranked
            if (query, item) not in exclusions
        ]
        expected += [(*row, position) for position, row in enumerate(allowed[:5], 1)]

    blocks = top_products.ItemBlocks(
        spark.createDataFrame(items, ["item", "bias", "factors"]), block_items=25
    )
    queries_df = spark.createDataFrame(queries, ["query", "factors"])
    assert_rows_equal(
        blocks.best(
            queries_df, spark.createDataFrame(list(exclusions), ["query", "item"]), 5
        ),
        expected,
    )
