"""Test helpers for comparing results and inspecting stores and query plans."""

import contextlib
import json
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from inkmill.sources.schemas import SCHEMAS
from inkmill.sources.store import Table


def _row_sort_key(row):
    return repr(
        [round(value, 6) if isinstance(value, float) else value for value in row]
    )


def collect_sorted(frame):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, frame.collect()), key=_row_sort_key)


def assert_rows_equal(frame, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and comparing floats approximately."""
    actual = collect_sorted(frame)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual) == len(expected)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def report(store_dir, name):
    """Load the metrics from the named run report in a store."""
    return json.loads(Path(store_dir, "reports", f"{name}.json").read_text())["figures"]


def get_executed_plan(frame):
    """Collect the DataFrame and return its final physical plan as a string."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def stopping_before(table_name):
    """Simulate a crash just before a write to the named table, and assert that the block raises InterruptedError."""
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError
        return original_write(table, *args)

    with mock.patch.object(Table, "_write", write_or_fail), pytest.raises(
        InterruptedError
    ):
        yield


# Disable partition coalescing and automatic broadcast joins so small inputs are partitioned and joined like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def scanned_rows(frame):
    """Collect the DataFrame and return the number of rows output by its Parquet scans, before Spark-side filters."""

    def sum_scanned(plan):
        if plan.nodeName().startswith("Scan parquet"):
            return plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "AdaptiveSparkPlan" or "QueryStage" in plan.nodeName():
            return sum_scanned(
                plan.executedPlan()
                if plan.nodeName() == "AdaptiveSparkPlan"
                else plan.plan()
            )
        return sum(
            sum_scanned(plan.children().apply(i)) for i in range(plan.children().size())
        )

    frame.collect()
    return sum_scanned(frame._jdf.queryExecution().executedPlan())


def shuffled_rows(frame):
    """Return the total shuffle records written by a DataFrame that has already been executed."""

    def sum_shuffled(plan):
        if plan.nodeName() == "AdaptiveSparkPlan" or "QueryStage" in plan.nodeName():
            return sum_shuffled(
                plan.executedPlan()
                if plan.nodeName() == "AdaptiveSparkPlan"
                else plan.plan()
            )
        rows_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            sum_shuffled(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_shuffled(frame._jdf.queryExecution().executedPlan())
