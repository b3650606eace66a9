"""Data quality checks declared per table and column."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit, when

from inkmill.operators.columns import create_literal_df, project, struct_of
from inkmill.operators.keyed import union_all

log = logging.getLogger(__name__)


class Check(NamedTuple):
    """A named check. A value matching the `suspects` predicate fails if it occurs more than `tolerated` times.

    Each failing value counts as one failure, or as one failure per row if `per_row` is set.
    """

    name: str
    suspects: Callable[[Column], Column]
    per_row: bool
    tolerated: int = 0


ChecksByTable = Mapping[str, Mapping[str, Sequence[Check]]]


def not_null() -> Check:
    """Build a check that counts one failure per row with a null. Nulls pass every other check."""
    return Check("not_null", isnull, per_row=True)


def unique() -> Check:
    """Build a check that counts one failure per duplicated value."""
    return Check("unique", isnotnull, per_row=False, tolerated=1)


def accepted_range(min_value: float, max_value: float) -> Check:
    """Build a check that counts one failure per row outside the inclusive range."""
    return Check(
        "accepted_range",
        lambda value: ~value.between(min_value, max_value),
        per_row=True,
    )


def accepted_values(*accepted: str) -> Check:
    """Build a check that counts one failure per distinct value not in `accepted`."""
    return Check("accepted_values", lambda value: ~value.isin(*accepted), per_row=False)


def _build_failure_candidate(
    table: str, column: str, check: Check, value: Column
) -> Column:
    metadata = {"table_name": table, "column_name": column, "test": check.name}
    options = {"per_row": check.per_row, "tolerated": check.tolerated}
    return struct_of(
        **{k: lit(v) for k, v in (metadata | options).items()},
        value=value.cast("string")
    )


def find_failing_values(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: ChecksByTable
) -> DataFrame:
    """Run all checks and return each failing `value` with its `failures` count.

    Each table is scanned once, and all checks share one aggregation. A check that can't run, for example because its
    column is missing, counts as one failure and doesn't stop the others.
    """
    candidate_dfs, by_table = [], defaultdict(list)
    for table, column, check in _flatten_checks(checks):
        expr = when(
            check.suspects(col(column)),
            _build_failure_candidate(table, column, check, col(column)),
        )
        try:
            tables[table].select(expr)
        except AnalysisException as exc:
            log.error("Can't run %s on %s.%s: %s", check.name, table, column, exc)
            error_expr = _build_failure_candidate(
                table, column, check._replace(tolerated=0), lit(exc.getCondition())
            )
            candidate_dfs.append(project(spark.range(1), suspect=error_expr))
        else:
            by_table[table].append(expr)
    candidate_dfs += (
        project(tables[table], suspect=explode(array(*exprs)))
        for table, exprs in by_table.items()
    )
    candidates = (
        union_all(candidate_dfs).filter("suspect IS NOT NULL").select("suspect.*")
    )
    failing_values = (
        candidates.groupBy(*candidates.columns).count().filter("count > tolerated")
    )
    return failing_values.selectExpr(
        "table_name",
        "column_name",
        "test",
        "value",
        "IF(per_row, count, 1) AS failures",
    )


def summarize_checks(failing_values: DataFrame, checks: ChecksByTable) -> DataFrame:
    """Return one row per check, with its `failures` count and a `passed` flag."""
    zero_counts = create_literal_df(
        failing_values.sparkSession,
        [
            (table, column, check.name, 0)
            for table, column, check in _flatten_checks(checks)
        ],
        "table_name string, column_name string, test string, failures bigint",
    )
    return (
        failing_values.drop("value")
        .unionByName(zero_counts)
        .groupBy("table_name", "column_name", "test")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _flatten_checks(checks: ChecksByTable) -> list[tuple[str, str, Check]]:
    return [
        (table, column, check)
        for table, table_checks in checks.items()
        for column, column_checks in table_checks.items()
        for check in column_checks
    ]
