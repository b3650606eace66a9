"""Exact top-k maximum inner product search using blocked matrix multiplication.

Items are split into blocks by descending norm. The first block gives every query a score threshold. Since an inner
product is bounded by the product of the norms, the query then scans only blocks with a large enough norm (see
Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015). The cross join is
never materialized: a tile (one block and a subset of its queries) emits only the top k per query. Tiles prune their own
items the same way, so blocks can be large and each query is shuffled to few of them. If all items have the same norm,
every block is scanned.
"""

import itertools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from inkmill.operators.columns import named, project
from inkmill.operators.factorization import dot
from inkmill.operators.keyed import lookup, top_per_group
from inkmill.operators.materialize import save

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS_PER_BLOCK = 16384
TILE_QUERIES = 16384
TILE_EXCLUSIONS = 2**21

# Batch size: the number of items per matrix multiplication within a tile.
RUN_ITEMS = 128

# Ratio between consecutive norm buckets. Fewer than 15,000 buckets cover the entire floating-point range.
NORM_BUCKET_RATIO = 1.05

# Scores are rounded to this many decimals, so that identical items tie regardless of their tile.
DECIMALS = 9

_TOP_ITEMS_SCHEMA = "query string, item string, product double"


def _norm_bucket(length: Column) -> Column:
    return floor(log(NORM_BUCKET_RATIO, greatest(length, lit(10.0**-DECIMALS))))


def _to_factor_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["factors"]).to_numpy().reshape(len(rows), -1)


def _top_k_in_tile(queries: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """Return each query's top `count` items in a block, excluding `barred` items and scores below `to_beat`."""
    if not len(queries) or not len(block):
        return pa.table(
            {
                "query": queries["query"][:0],
                "item": block["item"][:0],
                "product": np.zeros(0),
            }
        )
    block = block.sort_by("item")
    exclusions = queries["barred"].combine_chunks()
    item_ids = block["item"].combine_chunks()
    biases = block["bias"].to_numpy()
    query_factors = _to_factor_matrix(queries)
    item_factors = _to_factor_matrix(block)
    query_norms = np.sqrt(1 + (query_factors**2).sum(axis=1))
    item_norms = np.sqrt(np.maximum(biases, 0) ** 2 + (item_factors**2).sum(axis=1))
    item_batches = np.argsort(np.argsort(-item_norms, kind="stable")) // RUN_ITEMS
    excluded_rows = exclusions.value_parent_indices().to_numpy()
    excluded_items = pc.index_in(exclusions.flatten(), item_ids).to_numpy()
    excluded_batches = item_batches[excluded_items]
    thresholds = queries["to_beat"].fill_null(-np.inf).to_numpy().copy()
    top_scores = np.full((len(queries), min(count, len(block))), -np.inf)
    top_items = np.zeros(top_scores.shape, int)

    for batch in range(item_batches.max() + 1):
        items = np.flatnonzero(item_batches == batch)
        is_active = (
            query_norms * item_norms[items].max() + 10.0**-DECIMALS >= thresholds
        )
        if not len(rows := np.flatnonzero(is_active)):
            break
        scores = np.round(
            query_factors[rows] @ item_factors[items].T + biases[items], DECIMALS
        )
        pairs = np.flatnonzero(excluded_batches == batch)
        pairs = pairs[is_active[excluded_rows[pairs]]]
        scores[
            rows.searchsorted(excluded_rows[pairs]),
            items.searchsorted(excluded_items[pairs]),
        ] = -np.inf
        meets_threshold = scores.max(axis=1) >= thresholds[rows]
        rows = rows[meets_threshold]
        scores = np.hstack([top_scores[rows], scores[meets_threshold]])
        candidates = np.hstack([top_items[rows], np.tile(items, (len(rows), 1))])
        order = np.lexsort((candidates, -scores))[:, : top_scores.shape[1]]
        top_scores[rows], top_items[rows] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(candidates, order, 1)
        thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])

    rows, ranks = np.nonzero(
        np.isfinite(top_scores) & (top_scores >= thresholds[:, None])
    )
    top_item_ids = item_ids.take(top_items[rows, ranks])
    return pa.table(
        {
            "query": queries["query"].take(rows),
            "item": top_item_ids,
            "product": top_scores[rows, ranks],
        }
    )


def _top_k_in_blocks(
    visits: DataFrame, items: DataFrame, exclusions: DataFrame, count: int
) -> DataFrame:
    """Return the top items scoring at least `to_beat` per `query` and `block` in `visits`, as `_TOP_ITEMS_SCHEMA`."""

    def score_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_in_tile(queries, block, count)

    query_load = visits.groupBy("block").agg(
        *named(by_queries=F.count("*") * max(1, count / RUN_ITEMS) / TILE_QUERIES)
    )
    exclusion_load = exclusions.groupBy("block").agg(
        *named(by_barred=F.sum(size("barred")) / TILE_EXCLUSIONS)
    )
    num_tiles = ceil(greatest("by_queries", "by_barred"))
    tile_counts = save(
        project(
            query_load.join(exclusion_load, "block", "left"), "block", tiles=num_tiles
        )
    )
    tile_queries = visits.join(
        lookup(exclusions, tile_counts, "block", "left_semi"),
        ["query", "block"],
        "left",
    )
    tile_queries = lookup(tile_queries, tile_counts, "block")
    tile_id = pmod(xxhash64("query"), "tiles")
    tile_queries = project(
        tile_queries,
        "query",
        "factors",
        "to_beat",
        "barred",
        block="block",
        tile=tile_id,
    )
    all_tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    tile_items = project(
        lookup(items, tile_counts, "block", "inner"),
        "item",
        "bias",
        "factors",
        block="block",
        tile=all_tile_ids,
    )
    return (
        tile_queries.groupBy("block", "tile")
        .cogroup(tile_items.groupBy("block", "tile"))
        .applyInArrow(score_tile, _TOP_ITEMS_SCHEMA)
    )


class ItemBlocks:
    """Items in blocks of about `block_items`. Rows need a unique string `item`, `bias` and `factors`, all non-null."""

    def __init__(self, items: DataFrame, block_items: int = ITEMS_PER_BLOCK):
        norm = sqrt(greatest("bias", lit(0.0)) ** 2 + dot("factors", "factors"))
        items = project(items, "item", "bias", "factors", level=_norm_bucket(norm))
        bucket_sizes = dict(items.groupBy("level").count().collect())
        self._top = max(bucket_sizes, default=0)
        self._bottom = min(bucket_sizes, default=0)
        self._block_items = block_items
        ordered_sizes = (
            bucket_sizes.get(level, 0)
            for level in range(self._top + 1, self._bottom - 1, -1)
        )
        self._totals = expr(
            f"array({', '.join(f'{total}L' for total in itertools.accumulate(ordered_sizes))})"
        )
        # Hash each item to a position within its norm bucket's range, which avoids a sort and allows any bucket size.
        start = self._as_long_as(col("level") + 1)
        end = self._as_long_as(col("level"))
        position = start + pmod(xxhash64("item"), end - start)
        self._items = save(items.withColumn("block", floor(position / block_items)))

    def _as_long_as(self, level: Column) -> Column:
        """Return the number of items in norm bucket `level` or higher."""
        return self._totals[
            greatest(self._top + 1 - greatest(level, lit(self._bottom)), lit(0)).cast(
                "int"
            )
        ]

    def last_block(self, to_beat: Column) -> Column:
        """Return the last block that could score at least `to_beat` for a query's `factors`. Null disables pruning."""
        min_norm = (to_beat - 10.0**-DECIMALS) / sqrt(1 + dot("factors", "factors"))
        return floor((self._as_long_as(_norm_bucket(min_norm)) - 1) / self._block_items)

    def best(self, queries: DataFrame, exclusions: DataFrame, count: int) -> DataFrame:
        """Return the top `count` items, with `product` and `position`, for each unique string `query` with `factors`.

        The product includes the item's bias, and ties go to the smaller item ID. The distinct (`query`, `item`) pairs in
        `exclusions` are skipped; a query may have any number of them, since each block receives only its own.
        """
        if count < 1:
            raise ValueError(f"Ask for at least one item, not {count}.")
        queries = save(queries.selectExpr("query", "factors", "0L AS block"))
        excluded_pairs = lookup(
            exclusions.select("query", "item"),
            self._items.select("item", "block"),
            "item",
            "inner",
        )
        block_exclusions = save(
            excluded_pairs.groupBy("query", "block").agg(
                collect_list("item").alias("barred")
            )
        )
        initial_queries = queries.withColumn("to_beat", lit(None).cast("double"))
        initial_top_k = save(
            _top_k_in_blocks(initial_queries, self._items, block_exclusions, count)
        )

        thresholds = initial_top_k.groupBy("query").agg(
            *named(to_beat=when(F.count("*") == count, F.min("product")))
        )
        query_bounds = queries.join(thresholds, "query", "left").withColumn(
            "last", self.last_block(col("to_beat"))
        )
        remaining_blocks = "explode(sequence(1L, last)) AS block"
        query_blocks = query_bounds.filter("last > 0").selectExpr(
            "query", "factors", "to_beat", remaining_blocks
        )
        candidates = initial_top_k.union(
            _top_k_in_blocks(query_blocks, self._items, block_exclusions, count)
        )
        return top_per_group(candidates, "query", [desc("product"), "item"], count)
