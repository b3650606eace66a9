"""Helpers for aliasing and filtering on computed columns, and for building small literal DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, struct, when

from inkmill.functions.text import ColumnOrName, as_column


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` or `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*named(**fields))


def project(
    rows: DataFrame, /, *columns: ColumnOrName, **computed: ColumnOrName
) -> DataFrame:
    """Select `columns` unchanged, followed by the `computed` columns aliased to their keyword names."""
    return rows.select(*columns, *named(**computed))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter `rows` without predicate pushdown, for conditions on columns that are expensive to compute.

    The optimizer would push a plain filter below the projection and evaluate those columns twice.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the plan. Unlike `createDataFrame`, reading it starts no Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))
