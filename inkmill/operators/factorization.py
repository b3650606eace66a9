"""Biased matrix factorization using alternating least squares (ALS).

Row and column keys are hashed into blocks, and the ratings for each pair of blocks are packed once into a tile. After
that, ratings are never shuffled as individual rows: a key's weights are sent once to each block it has ratings with.

MLlib's ALS holds all of a key's ratings in one task. Here the normal equations are built from partial sums, and the
tiles of a skewed block are sharded across tasks, so a hot key with a third of all ratings costs no more than any other
third of the data.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    expr,
    flatten,
    lit,
    pmod,
    transform,
    xxhash64,
)

from inkmill.operators.columns import project
from inkmill.operators.materialize import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of ratings, and of normal equation entries, that a task holds at a time.
BLOCK_SIZE = 4_000_000
MIN_BLOCKS = 8

# Iterations in the same query plan reuse the tile shuffles, but a long plan is slow to optimize.
ITERATIONS_PER_PLAN = 4


@dataclass(frozen=True)
class FactorizationConfig:
    """ALS hyperparameters. The L2 penalties shrink keys with few ratings toward the average."""

    rank: int = 4
    iterations: int = 4
    bias_penalty: float = 2.0
    factor_penalty: float = 10.0


def dot(one: str, other: str) -> Column:
    """Return the dot product of two factor array columns."""
    return expr(
        f"aggregate(zip_with({one}, {other}, (x, y) -> x * y), 0D, (total, product) -> total + product)"
    )


def _serialize_columns(*columns: pa.Array | np.ndarray) -> bytes:
    """Serialize equal-length columns to a compressed Arrow IPC stream."""
    table = pa.table({str(i): column for i, column in enumerate(columns)})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(
    rows: pa.Table, name: str, order: str = "other"
) -> Iterator[list[pa.Array]]:
    """Yield the deserialized columns of each non-null value in column `name`, sorted by column `order`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for i in np.argsort(rows[order].to_numpy()):
        if (payload := rows[name][i]).is_valid:
            table = pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
            yield [column.combine_chunks() for column in table.columns]


def _tiles(ratings: DataFrame, fitting: FactorizationConfig) -> DataFrame:
    """Build one tile per pair of blocks, holding each side's distinct keys and the `ratings` that index into them."""

    def pack_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("row", "ascending"), ("column", "ascending")])
        rows, columns = (
            tile[side].combine_chunks().dictionary_encode("encode")
            for side in ("row", "column")
        )
        return pa.table(
            {
                "row_block": tile["row_block"][:1],
                "column_block": tile["column_block"][:1],
                "size": [len(tile)],
                "row_keys": [_serialize_columns(rows.dictionary)],
                "column_keys": [_serialize_columns(columns.dictionary)],
                "ratings": [
                    _serialize_columns(rows.indices, columns.indices, tile["value"])
                ],
            }
        )

    count, *shape = ratings.agg(
        F.count("*"), approx_count_distinct("row"), approx_count_distinct("column")
    ).first()
    num_blocks = max(
        MIN_BLOCKS,
        math.ceil(max(count, max(shape) * (fitting.rank + 2) ** 2) / BLOCK_SIZE),
    )
    blocked = ratings.withColumns(
        {
            f"{side}_block": pmod(xxhash64(side), num_blocks)
            for side in ("row", "column")
        }
    )
    schema = "row_block long, column_block long, size long, row_keys binary, column_keys binary, ratings binary"
    return checkpoint(
        blocked.groupBy("row_block", "column_block").applyInArrow(pack_tile, schema)
    )


def _normal_equation_indices(
    fitting: FactorizationConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a key's distinct sums: the Gram matrix's upper triangle and the right-hand side column."""
    return np.triu_indices(fitting.rank + 1, m=fitting.rank + 2)


def _solve_ridge(equations: pa.Table, fitting: FactorizationConfig) -> np.ndarray:
    """Combine the partial `sums` of a block's shards and solve the ridge regression for each key's bias and factors."""
    penalties = np.diag(
        [fitting.bias_penalty] + [fitting.factor_penalty] * fitting.rank
    )
    dim, (i, j) = len(penalties), _normal_equation_indices(fitting)
    sums = (
        sum(
            shard.to_numpy()
            for shard, in _deserialize_columns(equations, "sums", "share")
        )
        .reshape(len(i), -1)
        .T
    )
    matrices = np.zeros((len(sums), dim + 1, dim + 1))
    matrices[:, i, j] = matrices[:, j, i] = sums
    return np.linalg.solve(
        matrices[:, :dim, :dim] + penalties, matrices[:, :dim, dim:]
    )[:, :, 0]


def _index_keys(tiles: pa.Table) -> pa.Table:
    """Map each tile's keys to indices (`places`) into the block's `keys`, which are stored in the first row only."""
    tile_keys = [keys for keys, in _deserialize_columns(tiles, "keys")]
    encoded = pa.concat_arrays(tile_keys).dictionary_encode("encode")
    key_indices = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(keys) for keys in tile_keys])[:-1]
    )
    key_counts = [len(encoded.dictionary)] * len(tiles)
    return pa.table(
        {
            "block": tiles["block"],
            "other": tiles["other"].sort(),
            "places": [_serialize_columns(indices) for indices in key_indices],
            "key_count": key_counts,
            "keys": pa.ListArray.from_arrays([0, *key_counts], encoded.dictionary),
        }
    )


class _MatrixSide:
    """The 'row' or 'column' side of the matrix. A tile has a `block` on this side and an `other` on the opposite."""

    def __init__(
        self, tiles: DataFrame, side: str, key_type: str, fitting: FactorizationConfig
    ):
        self._is_rows = side == "row"
        self._fitting = fitting
        other = "column_block" if self._is_rows else "row_block"
        tiles = project(
            tiles,
            "size",
            "ratings",
            block=f"{side}_block",
            other=other,
            keys=f"{side}_keys",
        )
        sizes = dict(tiles.groupBy("block").sum("size").collect())
        self._shares = [
            max(1, round(sizes.get(block, 0) / BLOCK_SIZE))
            for block in range(max(sizes, default=0) + 1)
        ]
        schema = f"block long, other long, places binary, key_count long, keys array<{key_type}>"
        key_index = checkpoint(
            tiles.drop("size", "ratings")
            .groupBy("block")
            .applyInArrow(_index_keys, schema)
        )
        self._key_type = key_type
        self.keys = key_index.filter("size(keys) > 0").select("block", "keys")
        self._places = key_index.drop("keys")
        self._tiles = tiles.drop("size", "keys").unionByName(
            self._places, allowMissingColumns=True
        )

    def with_share(self, tiles: DataFrame) -> DataFrame:
        """Add a `share` column assigning each tile to a shard of its block. Only skewed blocks have multiple shards."""
        num_shards = expr(f"array({', '.join(map(str, self._shares))})[int(block)]")
        return tiles.withColumn("share", col("other") % num_shards)

    def offers(
        self, block_df: DataFrame, get_weights: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Build one message per tile for the opposite side, holding the `weights` of the keys the tile references."""

        def build_messages(block: pa.Table, tiles: pa.Table) -> pa.Table:
            weights = get_weights(block)
            payloads = [
                _serialize_columns(weights[idx.to_numpy()].ravel())
                for idx, in _deserialize_columns(tiles, "places")
            ]
            return pa.table(
                {
                    "block": tiles["other"].sort(),
                    "other": tiles["block"],
                    "weights": payloads,
                }
            )

        cogrouped = block_df.groupBy("block").cogroup(self._places.groupBy("block"))
        return cogrouped.applyInArrow(
            build_messages, "block long, other long, weights binary"
        )

    def equations(self, messages: DataFrame) -> DataFrame:
        """Compute each shard's partial `sums` of the normal equations from the opposite side's weight `messages`."""
        is_rows = self._is_rows
        dim = self._fitting.rank + 1
        terms = list(zip(*_normal_equation_indices(self._fitting)))

        def sum_equations(tiles: pa.Table, incoming: pa.Table) -> pa.Table:
            sums = np.zeros((len(terms), tiles["key_count"].drop_null()[0].as_py()))
            readers = (
                _deserialize_columns(tiles, "ratings"),
                _deserialize_columns(tiles, "places"),
                _deserialize_columns(incoming, "weights"),
            )
            for parts in zip(*readers, strict=True):
                rows, columns, values, key_indices, weights = (
                    column.to_numpy() for part in parts for column in part
                )
                own_idx, other_idx = (rows, columns) if is_rows else (columns, rows)
                bias, *factors = weights.reshape(-1, dim).T.take(other_idx, axis=1)
                features = [np.ones(len(own_idx)), *factors, values - bias]
                sums[:, key_indices] += [
                    np.bincount(own_idx, features[i] * features[j]) for i, j in terms
                ]
            return pa.table(
                {
                    "block": tiles["block"][:1],
                    "share": tiles["share"][:1],
                    "sums": [_serialize_columns(sums.ravel())],
                }
            )

        tiles, incoming = (
            self.with_share(df).groupBy("block", "share")
            for df in (self._tiles, messages)
        )
        return tiles.cogroup(incoming).applyInArrow(
            sum_equations, "block long, share long, sums binary"
        )

    def fitted(self, equations: DataFrame, key: str) -> DataFrame:
        """Solve the normal equations and return the `bias` and `factors` of each key."""
        fitting = self._fitting

        def solve_block(sums: pa.Table, block: pa.Table) -> pa.Table:
            weights = _solve_ridge(sums, fitting)
            factors = pa.ListArray.from_arrays(
                np.arange(len(weights) + 1) * fitting.rank, weights[:, 1:].ravel()
            )
            return pa.table(
                {
                    key: block["keys"][0].values,
                    "bias": weights[:, 0],
                    "factors": factors,
                }
            )

        cogrouped = equations.groupBy("block").cogroup(self.keys.groupBy("block"))
        return checkpoint(
            cogrouped.applyInArrow(
                solve_block,
                f"`{key}` {self._key_type}, bias double, factors array<double>",
            )
        )


def factorize(
    ratings: DataFrame, row_key: str, column_key: str, fitting: FactorizationConfig
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return a DataFrame of `bias` and `factors` for the row keys and another for the column keys.

    The model approximates `value` as the sum of both biases and the dot product of the factors. Null keys are treated
    like any other key, but values must not be null. The ratings are read twice.
    """

    def init_weights(key: Column) -> Column:
        return array(
            lit(0.0),
            *(F.hash(key, lit(index)) / 2**31 for index in range(fitting.rank)),
        )

    def read_weights(block: pa.Table) -> np.ndarray:
        return block["weights"][0].values.to_numpy().reshape(-1, fitting.rank + 1)

    ratings = project(
        ratings, row=row_key, column=column_key, value=col("value").cast("double")
    )
    tiles = _tiles(ratings, fitting)
    solver = partial(_solve_ridge, fitting=fitting)
    rows, columns = (
        _MatrixSide(tiles, side, key_type, fitting)
        for side, key_type in ratings.dtypes[:2]
    )
    messages = columns.offers(
        project(
            columns.keys, "block", weights=flatten(transform("keys", init_weights))
        ),
        read_weights,
    )
    for remaining in reversed(range(fitting.iterations)):
        row_equations = rows.equations(messages)
        if remaining % ITERATIONS_PER_PLAN == 0:
            row_equations = checkpoint(row_equations)
        column_equations = columns.equations(rows.offers(row_equations, solver))
        messages = columns.offers(column_equations, solver)
    return rows.fitted(row_equations, row_key), columns.fitted(
        column_equations, column_key
    )
