"""Operators return exact results across many partitions and distribute hot keys across tasks."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, least, lit, spark_partition_id

from inkmill.operators import checks
from inkmill.operators.graphs import connected_components, compute_depths_from_roots
from inkmill.operators.keyed import (
    join_skewed,
    get_latest_per_key,
    lookup,
    top_per_group,
)
from inkmill.operators.ordering import with_row_position
from inkmill.operators.paging import pages_read
from inkmill.operators.parallel import deduplicate_and_rebalance
from inkmill.operators.similarity import choose_lsh_params, find_similar_pairs
from tests.brute_force import graphs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    get_executed_plan,
    settings,
)


@pytest.fixture
def spread(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield spark


def make_skewed_df(spark, count):
    """Return a DataFrame of `key` and `id` in which about half the rows have key 0."""
    return spark.range(count).selectExpr("IF(id % 2 = 0, 0, id % 101) AS key", "id")


@pytest.mark.parametrize("key", [["key"], []])
def test_with_row_position_continues_groups_across_partitions(spread, key):
    df = make_skewed_df(spread, 2000).withColumn("value", expr("nullif(id % 3, 0)"))
    groups, expected = defaultdict(list), []
    for row in sorted(df.collect(), key=lambda row: row.id):
        preceding_rows = groups[row.key if key else None]
        expected.append(
            (
                *row,
                len(preceding_rows) + 1,
                (preceding_rows[-1].value,) if preceding_rows else None,
            )
        )
        preceding_rows.append(row)
    assert_rows_equal(with_row_position(df, key, ["id"], previous=["value"]), expected)


def test_with_row_position_distributes_hot_key_evenly_across_tasks(spread):
    numbered_df = with_row_position(
        make_skewed_df(spread, 4000), ["key"], ["id"]
    ).withColumn("task", spark_partition_id())
    rows_by_task = Counter(row.task for row in numbered_df.collect())
    assert len(rows_by_task) == 8 and max(rows_by_task.values()) < 1.5 * 4000 / 8


def test_rebalance_deduplicates_into_several_even_partitions_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 2000 * cores, numPartitions=cores + 1).select(
        least("id", lit(400 * cores)).alias("key")
    )
    rebalanced_df = deduplicate_and_rebalance(df, "key")
    assert_rows_equal(rebalanced_df, zip(range(400 * cores + 1)))
    partition_sizes = [
        size
        for _, size in rebalanced_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 4 * cores and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_lookup_against_aggregate_splits_skewed_partition(spread):
    df = make_skewed_df(spread, 50_000)
    skew_join_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spread, skew_join_settings):
        assert "skew=true" in get_executed_plan(
            lookup(df, df.groupBy("key").count(), "key")
        )
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key", "left")
        )


def test_latest_and_top_n_per_key_reduce_before_shuffle(spread):
    df = make_skewed_df(spread, 100)
    assert (
        "partial_max_by"
        in get_executed_plan(get_latest_per_key(df, "key", "id")).partition("Exchange")[
            2
        ]
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(top_per_group(df, "key", ["id"], 3)).partition("Exchange")[
            2
        ]
    )


@pytest.mark.parametrize("patience", [1, 3])
def test_pages_read_matches_sequential_pagination(spread, patience):
    rng = random.Random(patience)
    rows = [
        (key, page, rng.random() < 0.1)
        for key in range(60)
        for page in range(-1, 15)
        if rng.random() < 0.7
    ]
    expected = []
    for _, pages in itertools.groupby(
        (row for row in rows if row[1] >= 1), lambda row: row[0]
    ):
        last_page = 0
        for row in itertools.takewhile(
            lambda row: row[1] - last_page <= patience, pages
        ):
            expected.append(row)
            last_page = -patience if row[2] else row[1]
    df = spread.createDataFrame(
        [*rows, (0, None, False)], "key int, page int, short boolean"
    )
    assert_rows_equal(pages_read(df, ["key"], col("short"), patience), expected)


def mixed_topology_edges():
    """Return edges for long paths in sorted and shuffled order, a star, a rootless cycle with a tail, and a random graph."""
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1200), 200)
    return [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(shuffled),
        *((spoke, 20_000) for spoke in range(10_000, 12_000)),
        *itertools.pairwise([3000, 3001, 3002, 3003, 3000, 3004, 3005]),
        *(tuple(rng.sample(range(4000, 4080), 2)) for _ in range(90)),
    ]


def test_connected_components(spark, monkeypatch):
    monkeypatch.setattr("inkmill.operators.graphs.EDGES_WORTH_THINNING", 0)
    edges = [*mixed_topology_edges(), (5000, 5000), (1, 0)]
    expected = [
        (node, min_node)
        for node, min_node in graphs.find_connected_components(edges).items()
        if node != min_node
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "source long, target long")),
        expected,
    )


def test_depths_from_roots_match_bfs(spark):
    edges = [*mixed_topology_edges(), (0, 1), (20, 150), (190, 5)]
    assert_rows_equal(
        compute_depths_from_roots(
            spark.createDataFrame(edges, "source long, target long")
        ),
        graphs.compute_bfs_depths(edges),
    )


def test_depths_converge_quickly_on_long_path_with_skip_edges(spark):
    edges = [(node, node + step) for node in range(2000) for step in (1, 2)]
    assert_rows_equal(
        compute_depths_from_roots(
            spark.createDataFrame(edges, "source long, target long")
        ),
        graphs.compute_bfs_depths(edges),
    )


def test_depths_match_bfs_when_component_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("inkmill.operators.graphs.BLOCK_ROUTES", 40)
    rng = random.Random(0)
    edges = [(rng.randrange(60), rng.randrange(5, 60)) for _ in range(200)]
    assert_rows_equal(
        compute_depths_from_roots(
            spark.createDataFrame(edges, "source long, target long")
        ),
        graphs.compute_bfs_depths(edges),
    )


def test_join_skewed_matches_inner_join_and_distributes_hot_key(spread, monkeypatch):
    monkeypatch.setattr("inkmill.operators.keyed.BLOCK_ROWS", 20)
    left_df = make_skewed_df(spread, 400)
    right_df = make_skewed_df(spread, 150).withColumnRenamed("id", "other")
    joined_df = join_skewed(left_df, right_df, "key")
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 4
    )


def test_similar_pairs_have_exact_scores_and_high_recall(spread):
    rng = random.Random(2)
    titles = [
        "the tale of " + "".join(rng.choices("abcdefghij", k=rng.randint(8, 30)))
        for _ in range(200)
    ]
    misspelt = {
        title[:i] + title[i + 1 :]
        for title in titles
        for i in rng.sample(range(len(title) + 1), 3)
    }
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in (*titles, *misspelt)
    }
    scored = {
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in titles
        for b in misspelt
    }
    expected = {pair for pair in scored if pair[2] >= 0.8}

    left_df = spread.createDataFrame(zip(titles), "a string")
    right_df = spread.createDataFrame(zip(misspelt), "b string")
    actual = find_similar_pairs(left_df, "a", right_df, "b", 0.8, lit(True)).collect()
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 200


@pytest.mark.parametrize("texts", [0, 10**5, 10**10])
def test_lsh_params_keep_recall_high_and_collisions_rare_at_any_scale(texts):
    bands, rows_per_band = choose_lsh_params(texts, 0.8)
    assert (1 - 0.8**rows_per_band) ** bands <= 0.003
    assert texts * 0.25**rows_per_band <= 1


def test_checks_count_failures_and_handle_missing_column(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "x"), (1, "x"), (None, None), (None, ""), (11, "a")],
        "n int, s string",
    )
    checks_by_table = {
        "t": {
            "n": [checks.unique(), checks.not_null(), checks.accepted_range(2, 11)],
            "gone": [checks.not_null()],
            "s": [checks.accepted_values("a"), checks.accepted_range("", "z")],
        }
    }
    summary_df = checks.summarize_checks(
        checks.find_failing_values(spark, {"t": df}, checks_by_table), checks_by_table
    )
    assert_rows_equal(
        summary_df.drop("table_name"),
        [
            ("n", "unique", 1, False),
            ("n", "not_null", 2, False),
            ("n", "accepted_range", 3, False),
            ("gone", "not_null", 1, False),
            ("s", "accepted_values", 2, False),
            ("s", "accepted_range", 0, True),
        ],
    )
