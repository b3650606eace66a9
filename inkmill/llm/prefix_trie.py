"""Build a prefix trie over conversation turns and measure the savings from computing each shared prefix once.

Each conversation is encoded as a path of 24 bytes per turn, so no text is shuffled. Paths are range-partitioned,
sorted and split into shards whose size stays bounded even when the data is skewed towards one prefix or one duplicated
conversation. Each shard's trie is stored as balanced parentheses, so every subtree is a contiguous range.

Only nodes on a shard's first and last paths (its spines) can span multiple shards, so only those need to be merged.
"""

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    ifnull,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    substring,
    unhex,
    when,
)

from inkmill.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    row_indices,
    ragged_arange,
    runs,
    to_lists,
)
from inkmill.llm.batches import limit_arrow_batch_size, to_valid_utf8
from inkmill.llm.frames import materialize
from inkmill.llm.parentheses import BalancedParenthesesTree
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import lookup, union_all

SHARD_TURNS = 100_000

# Each path step holds the first 128 bits of the SHA-256 of a turn's role and text, followed by the turn's size.
_STEP_DTYPE = np.dtype([("digest", "S16"), ("size", ">i8")])

_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_METRIC_COLUMNS)
_PARTIAL_NODE_SCHEMA = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, size bigint, ending array<bigint>, spine binary, parent_spine binary, shard bigint"""


class Trie(NamedTuple):
    """A conversation prefix trie in which each node represents a prefix of `depth` turns.

    `nodes` is keyed by `depth` and `conv_id`, the minimum id among the conversations sharing the prefix. It also has
    `parent_conv_id` (null for the root), the conversation count `n_convs`, `n_children`, and the subtree totals
    `n_leaves` and `saved_tokens`. The latter is the sum of turn size * (`n_convs` - 1) over the subtree.
    `endings` lists the `conv_ids` that end at each node in ascending order, split by `part` into bounded-size rows.
    """

    nodes: DataFrame
    endings: DataFrame


def _build_paths(turns: DataFrame, listed: DataFrame | None, size: Column) -> DataFrame:
    role = to_valid_utf8("role")
    digest = sha2(concat_ws(":", octet_length(role), role, to_valid_utf8()), 256)
    step = concat(
        substring(digest, 1, 32),
        lpad(F.hex(ifnull(size.cast("bigint"), lit(0))), 16, "0"),
    )
    steps = project(turns, "conv_id", numbered=struct_of(turn="turn", step=step))
    if listed is not None:
        steps = steps.unionByName(listed.select("conv_id"), allowMissingColumns=True)
    path = unhex(concat_ws("", sort_array(collect_list("numbered"))["step"]))
    conversations = steps.filter("conv_id IS NOT NULL").groupBy(
        col("conv_id").cast("bigint").alias("conv_id")
    )
    return conversations.agg(path.alias("path"))


def _common_prefix_lengths(
    steps: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in steps, of each pair of adjacent paths."""
    lcp = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        steps[ragged_arange(starts[:-1], lcp)] != steps[ragged_arange(starts[1:], lcp)]
    )
    np.minimum.at(
        lcp, row_indices(lcp)[is_mismatch], ragged_arange(0, lcp)[is_mismatch]
    )
    return lcp


def _prefix_digests(steps: np.ndarray) -> list[bytes]:
    """Return a digest for each node on a path, starting at the root, that identifies the node across shards."""
    digests = [b""]
    for step in steps:
        digests.append(hashlib.sha256(digests[-1] + step.tobytes()).digest())
    return digests


def _build_shard_nodes(
    conv_ids: np.ndarray, paths: pa.Array, shard_id: int
) -> pa.RecordBatch:
    """Build the trie nodes for one shard of sorted paths, as a batch matching `_PARTIAL_NODE_SCHEMA`."""
    data, byte_counts = from_binaries(paths)
    steps = data.view(_STEP_DTYPE)
    lengths = byte_counts // _STEP_DTYPE.itemsize
    starts = lengths_to_offsets(lengths)[:-1]

    # Each path opens the nodes not shared with the previous path and closes those not shared with the next.
    lcp = np.pad(_common_prefix_lengths(steps, starts, lengths), 1, constant_values=-1)
    n_opened = lengths - lcp[:-1]
    n_closed = lengths - lcp[1:]
    tree = BalancedParenthesesTree(
        np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([n_opened, n_closed]).ravel(),
        )
    )
    closes = tree.find_close(tree.opens)
    depth = tree.excess[tree.opens].astype(np.int64)
    subtree_end = tree.rank(closes)
    parents = tree.rank(tree.enclose(tree.opens[1:]))

    ending_counts = np.bincount(np.cumsum(n_opened) - 1)
    conv_offsets = lengths_to_offsets(ending_counts)
    conv_start = conv_offsets[:-1]
    conv_end = conv_offsets[subtree_end]
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([conv_start, conv_end]).ravel()
    )[::2]
    size = np.append(0, steps["size"][starts[conv_start[1:]] + depth[1:] - 1])
    cumulative_savings = lengths_to_offsets((conv_end - conv_start - 1) * size)

    spine_keys = np.full(len(depth), None, object)
    spine_keys[conv_start == 0] = _prefix_digests(steps[: lengths[0]])
    spine_keys[conv_end == len(lengths)] = _prefix_digests(steps[starts[-1] :])
    spine_keys = pa.array(spine_keys, pa.binary())
    min_conv_ids = pa.array(min_conv_ids)
    parent_indices = pa.array(np.append(0, parents), mask=depth == 0)
    return pa.record_batch(
        {
            "conv_id": min_conv_ids,
            "depth": depth,
            "parent_conv_id": min_conv_ids.take(parent_indices),
            "n_convs": conv_end - conv_start,
            "n_children": np.bincount(parents, minlength=len(depth)),
            "n_leaves": tree.leaf_rank(closes) - tree.leaf_rank(tree.opens),
            "saved_tokens": cumulative_savings[subtree_end] - cumulative_savings[:-1],
            "size": size,
            "ending": to_lists(conv_ids, ending_counts),
            "spine": spine_keys,
            "parent_spine": spine_keys.take(parent_indices),
            "shard": np.full(len(depth), shard_id),
        }
    )


def _parts(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build a partial trie for each shard. Shard ids increase in path order."""

    def build_shard_tries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            turn_counts = from_binaries(batch["path"])[1] // _STEP_DTYPE.itemsize
            for shard_range in zip(*runs(np.cumsum(turn_counts + 1) // shard_turns)):
                shard = batch.slice(*shard_range)
                yield _build_shard_nodes(
                    shard["conv_id"].to_numpy(), shard["path"], next(shard_ids)
                )

    limit_arrow_batch_size(paths.sparkSession)
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    return sorted_paths.mapInArrow(build_shard_tries, _PARTIAL_NODE_SCHEMA)


def _merged(spines: DataFrame) -> DataFrame:
    """Merge partial spine nodes, annotated with `first_shard` and `last_shard`, into one row per node.

    Partial metrics are summed after correcting for shard boundaries. A node continued from the previous shard counts
    savings for all of its conversations in this shard, and is not counted again as a child of its parent. A leaf
    that continues into the next shard is not counted in this one.
    """
    in_prev_shard = expr("shard > first_shard")
    in_next_shard = expr("shard < last_shard")
    shard_window = Window.partitionBy("shard")
    has_continued_child = in_prev_shard & (
        col("depth") < F.max(when(in_prev_shard, col("depth"))).over(shard_window)
    )
    has_open_leaf = in_next_shard & bool_or(
        in_next_shard & (col("n_children") == 0)
    ).over(shard_window)
    extra_savings = F.sum(when(in_prev_shard, col("size"))).over(
        shard_window.orderBy(desc("depth"))
    )
    corrected_metrics = {
        "n_children": col("n_children") - has_continued_child.cast("int"),
        "n_leaves": col("n_leaves") - has_open_leaf.cast("int"),
        "saved_tokens": col("saved_tokens")
        + when(in_prev_shard, extra_savings).otherwise(0),
    }
    min_aggs = (
        F.min(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id")
    )
    sum_aggs = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    return (
        spines.withColumns(corrected_metrics).groupBy("spine").agg(*min_aggs, *sum_aggs)
    )


def build_prefix_trie(
    turns: DataFrame,
    listed: DataFrame | None = None,
    size: Column | None = None,
    shard_turns: int = SHARD_TURNS,
) -> Trie:
    """Build the prefix trie from `turns`, which has one row per turn with `conv_id`, `turn`, `role` and `text`.

    `size` defaults to the UTF-8 byte length of the turn's full, untruncated text; a token count column can be passed
    instead. Every `conv_id` in `listed` is included as a conversation, even if it has no turns.

    A null role or text is treated as empty. A null `turn` sorts first, ties are broken by digest, and duplicate rows
    count as separate turns. Rows with a null `conv_id` and extra columns are ignored. With no conversations, the
    trie is empty and has no root.
    """
    size = octet_length(to_valid_utf8()) if size is None else size
    partial_nodes = materialize(_parts(_build_paths(turns, listed, size), shard_turns))
    spine_nodes = partial_nodes.filter("spine IS NOT NULL")
    local_nodes = partial_nodes.filter("spine IS NULL")
    spine_aggs = named(
        first_shard=F.min("shard"), last_shard=F.max("shard"), conv_id=F.min("conv_id")
    )
    spines = materialize(
        lookup(
            spine_nodes.drop("conv_id"),
            spine_nodes.groupBy("spine").agg(*spine_aggs),
            "spine",
        )
    )

    # Include the shard in the join key to avoid skew, since the root may be the parent of most nodes.
    parents = project(spines, "shard", parent_spine="spine", parent_conv_id="conv_id")
    spine_children = local_nodes.drop("parent_conv_id").join(
        parents, ["shard", "parent_spine"]
    )
    merged = _merged(
        spines.drop("parent_conv_id").join(parents, ["shard", "parent_spine"], "left")
    )
    nodes = union_all(
        df.select(*_NODE_COLUMNS)
        for df in (local_nodes.filter("parent_spine IS NULL"), spine_children, merged)
    )
    endings = union_all(
        project(df, "conv_id", "depth", part="shard", conv_ids="ending")
        for df in (local_nodes, spines)
    )
    return Trie(nodes, endings.filter("size(conv_ids) > 0"))


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the digest of the sorted, comma-separated conversation ids ending at each.

    The digest is computed incrementally over a node's parts, so it scales to any number of duplicate conversations.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_node_digests() -> Iterator[dict]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for (conv_id, depth), parts in itertools.groupby(rows, lambda row: row[:2]):
                hasher = hashlib.sha256(next(parts)[2].encode())
                for *_, ids in parts:
                    hasher.update(f",{ids}".encode())
                yield {
                    "conv_id": conv_id,
                    "depth": depth,
                    "ends_sha256": hasher.hexdigest(),
                }

        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in itertools.batched(iter_node_digests(), 10_000)
        )

    key_cols = ["conv_id", "depth"]
    sorted_endings = trie.endings.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "part"
    )
    serialized_ids = sorted_endings.select(
        *key_cols, array_join(col("conv_ids").cast("array<string>"), ",").alias("ids")
    )
    digests = serialized_ids.mapInArrow(
        hash_partition, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, key_cols, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
