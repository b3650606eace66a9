"""Tests the conversation trie against a reference implementation across shard sizes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from inkmill.llm import queries
from inkmill.llm.parentheses import BalancedParenthesesTree
from inkmill.llm.prefix_trie import build_prefix_trie, with_ending_digests
from tests.llm.corpus import run_statement, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, settings


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def digest(*conv_ids):
    return hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def reference_trie(paths):
    """Yield the expected trie nodes for a mapping of conversation ID to a tuple of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    for prefix, ids in ids_by_prefix.items():
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        ending_digest = digest(
            *(conv_id for conv_id in ids if paths[conv_id] == prefix)
        )
        yield *position, len(ids), child_counts[prefix], leaf_counts[
            prefix
        ], saved_bytes[prefix], ending_digest


@pytest.mark.parametrize(
    "nodes, deepening", [(1, 0.5), (9, 0.5), (3000, 0.4), (3000, 0.52), (700, 1.0)]
)
def test_balanced_parentheses_tree_matches_stack_reference(nodes, deepening):
    rng = random.Random(nodes)
    is_open = [True]
    stack = [0]
    closes = {}
    parents = {}
    while stack:
        is_open.append(
            len(parents) + 1 < nodes and (len(stack) == 1 or rng.random() < deepening)
        )
        if is_open[-1]:
            parents[len(is_open) - 1] = stack[-1]
            stack.append(len(is_open) - 1)
        else:
            closes[stack.pop()] = len(is_open) - 1
    tree = BalancedParenthesesTree(np.array(is_open))
    assert dict(zip(tree.opens, tree.find_close(tree.opens))) == closes
    assert dict(zip(tree.opens[1:], tree.enclose(tree.opens[1:]))) == parents
    assert list(tree.rank(tree.opens)) == list(range(nodes))
    assert tree.leaf_rank(np.array([closes[0]])) == sum(
        close == start + 1 for start, close in closes.items()
    )


def test_trie_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "user", "héllo"),
        (7, 1, "bot", "hi"),
        (10, 0, "user", "héllo"),
        (10, 1, "bot", "hi"),
    ]
    rows += [(3, 5, "user", "héllo"), (4, 0, "bot", "héllo")]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), listed=spark.range(3, 6).toDF("conv_id")
    )
    assert_rows_equal(
        with_ending_digests(trie),
        [
            (3, 0, None, 5, 2, 2, 14, digest(5)),
            (3, 1, 3, 3, 1, 1, 14, digest(3)),
            (7, 2, 3, 2, 0, 1, 2, digest(7, 10)),
            (4, 1, 3, 1, 0, 1, 0, digest(4)),
        ],
    )
    unit_size_nodes_df = build_prefix_trie(
        make_turns_df(spark, rows), size=lit(1)
    ).nodes
    assert unit_size_nodes_df.filter("depth = 0").first().saved_tokens == 3


@pytest.mark.parametrize("shard_turns", [1, 13, 100_000])
def test_merged_shards_match_reference_trie(spark, shard_turns):
    rng = random.Random(shard_turns)
    messages = [("user", "a"), ("user", "bé"), ("bot", "a"), ("", ""), ("user", "")]
    paths = {
        conv_id: tuple(rng.choices(messages, [9, 3, 1, 1, 1], k=rng.randrange(7)))
        for conv_id in range(-20, 250)
    }
    paths |= {2**62 + i: (messages[1],) * 3 for i in range(120)} | {
        300: (messages[0],) * 60,
        301: (messages[0],) * 45,
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, path in paths.items()
        for turn, message in enumerate(path)
    ]
    conv_ids_df = spark.createDataFrame(zip(paths), "conv_id bigint")
    with settings(spark, LARGE_DATA_SETTINGS):
        trie = build_prefix_trie(
            make_turns_df(spark, rows), conv_ids_df, shard_turns=shard_turns
        )
        assert_rows_equal(with_ending_digests(trie), reference_trie(paths))
    assert trie.endings.agg(F.max(size("conv_ids"))).first()[0] <= shard_turns


def test_edge_case_turns_are_handled_deterministically(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, 4, "", ""),
        (2, 9, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "a:", "b"), (3, 0, "a:", "b"), (4, 0, "a", ":b")]
    shared_path = ("", ""), ("user", long_text)
    paths = {1: shared_path, 2: shared_path, 3: (("a:", "b"),) * 2, 4: (("a", ":b"),)}
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "1 AS path", "2 AS depth", "3 AS numbered"
    )
    assert_rows_equal(
        with_ending_digests(build_prefix_trie(turns_df)), reference_trie(paths)
    )
    assert_rows_equal(with_ending_digests(build_prefix_trie(turns_df.limit(0))), [])

    tied_df = make_turns_df(
        spark,
        [
            (1, 0, "user", "x"),
            (1, 0, "user", "y"),
            (2, 0, "user", "y"),
            (2, 0, "user", "x"),
        ],
    )
    assert [row.n_convs for row in build_prefix_trie(tied_df).nodes.collect()] == [
        2,
        2,
        2,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_statement(
        "conversation_trie", sample_dir / "sf0.01", "conversations"
    )
    assert_rows_equal(
        queries.conversation_trie(spark, str(sample_dir / "sf0.01")), expected
    )
