"""Skew-resistant deduplication, joins and aggregations that avoid sending all rows of a hot key to one task."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from inkmill.operators.columns import create_literal_df, project
from inkmill.operators.materialize import save

ColumnNames = str | Sequence[str]

BLOCK_ROWS = 1000
MOST_PUSHED_KEYS = 1000


def _to_name_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, frames)


def _struct_expr(names: Iterable[str]) -> str:
    return "struct(" + ", ".join(f"`{name}`" for name in names) + ")"


def _select_row_per_key(
    rows: DataFrame, key: ColumnNames, order: ColumnNames, agg_func: str
) -> DataFrame:
    key = _to_name_list(key)
    value_cols = (name for name in rows.columns if name not in key)
    deduplicated = rows.groupBy(*key).agg(
        expr(
            f"{agg_func}({_struct_expr(value_cols)}, {_struct_expr(_to_name_list(order))}) AS _row"
        )
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in key else f"_row.`{name}`" for name in rows.columns)
    )


def get_latest_per_key(
    rows: DataFrame, key: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Return the latest row for each key, by `order`.

    Each task shuffles one candidate row per key, so select only the columns you need first.
    """
    return _select_row_per_key(rows, key, order, "max_by")


def get_earliest_per_key(
    rows: DataFrame, key: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Return the earliest row for each key, by `order`. See `get_latest_per_key`."""
    return _select_row_per_key(rows, key, order, "min_by")


def top_per_group(
    rows: DataFrame, key: ColumnNames, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows for each key, by `order`, with their 1-based `position`.

    Spark also applies the limit before the shuffle, so each task sends at most `count` rows per key.
    """
    position = row_number().over(
        Window.partitionBy(*_to_name_list(key)).orderBy(*order)
    )
    return rows.withColumn("position", position).filter(col("position") <= count)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, key: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to `lookup_df`, which must have at most one row per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed
    partitions. It only splits them when both sides come directly from a shuffle, which an aggregate on the join key
    does not. Adding the key's hash to the join key forces a separate shuffle after the aggregate.
    """
    key = _to_name_list(key)
    key_hash = expr("xxhash64(" + ", ".join(f"string(`{name}`)" for name in key) + ")")
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    joined = left.join(right, [*key, "_key_hash"], how)
    lookup_cols = (name for name in joined.columns if name not in left.columns)
    return joined.selectExpr(*(f"`{name}`" for name in (*rows.columns, *lookup_cols)))


def among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose `column` value is in the single-column DataFrame `keys`, which may be read twice.

    Up to `MOST_PUSHED_KEYS` keys are pushed down as a filter, so Parquet can skip row groups. Larger key sets use a
    semi join.
    """
    keys = keys.toDF("_wanted").distinct()
    collected_keys = [key for key, in keys.take(MOST_PUSHED_KEYS + 1)]
    if len(collected_keys) <= MOST_PUSHED_KEYS:
        return rows.filter(col(column).isin(collected_keys))
    return lookup(
        rows.withColumn("_wanted", col(column)), keys, "_wanted", "left_semi"
    ).drop("_wanted")


def join_skewed(left: DataFrame, right: DataFrame, key: ColumnNames) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys. Each input is read twice.

    AQE only sees a join's input size, not its output row count. Here the rows of a hot key are salted into blocks of
    about `BLOCK_ROWS`, and each pair of blocks becomes a separate join key.
    """
    key = _to_name_list(key)
    tagged_keys = project(left, *key, is_left=lit(True)).union(
        project(right, *key, is_left=lit(False))
    )
    block_counts = tagged_keys.groupBy(*key).agg(
        ceil(count_if("is_left") / BLOCK_ROWS).alias("_lefts"),
        ceil(count_if(~col("is_left")) / BLOCK_ROWS).alias("_rights"),
    )
    hot_keys = save(block_counts.filter("_lefts > 1 OR _rights > 1"))

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts = (
            lookup(rows, hot_keys, key)
            .fillna(1, [salt_col, other_salt_col])
            .filter(col(other_salt_col) > 0)
        )
        salted = with_counts.withColumn(
            salt_col, pmod(xxhash64(*rows.columns), col(salt_col))
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )

    # Force a sort-merge join: a broadcast would concentrate a hot key's output in the few tasks that read it.
    salted_right = add_salt(right, "_rights", "_lefts").hint("merge")
    return (
        add_salt(left, "_lefts", "_rights")
        .join(salted_right, [*key, "_lefts", "_rights"])
        .drop("_lefts", "_rights")
    )


def count_by(rows: DataFrame, category: str, values: Sequence[str]) -> dict[str, int]:
    """Count the rows for each of the given values in the column `category`."""
    counts = (count_if(col(category) == value).alias(value) for value in values)
    return rows.agg(*counts).first().asDict()


def count_by_pair(
    rows: DataFrame, **values: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Cross-tabulate two columns over their expected values, returning the row counts as a nested dict."""
    (outer_col, outer_values), (inner_col, inner_values) = values.items()
    filtered = rows.filter(
        col(outer_col).isin(*outer_values) & col(inner_col).isin(*inner_values)
    )
    counts = {
        (outer, inner): count
        for outer, inner, count in filtered.groupBy(outer_col, inner_col)
        .count()
        .collect()
    }
    return {
        outer: {inner: counts.get((outer, inner), 0) for inner in inner_values}
        for outer in outer_values
    }


def count_rows(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and row count (`rows`) of each DataFrame, using a single aggregation."""
    zero_counts = create_literal_df(
        spark, [(name, 0) for name in frames], "name string, rows bigint"
    )
    tagged_dfs = (
        project(df, name=lit(name), rows=lit(1)) for name, df in frames.items()
    )
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("name")
        .agg(F.sum("rows").alias("rows"))
    )
