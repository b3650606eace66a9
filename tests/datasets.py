"""Helpers for reading and writing test datasets without Spark."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from inkmill.sources.schemas import LOG_SCHEMAS, SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS

# Non-nullable log columns. For documents, only `_id` is guaranteed to be non-null.
_REQUIRED_LOG_FIELDS = {
    "_id",
    "fetched_at",
    "source",
    "status",
    "kind",
    "url",
    "query",
    "video_id",
}
_CORRUPTION_RATE = 0.02


def add_file(data_dir, collection, rows):
    """Add a Parquet file to a collection atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{collection}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[collection])),
        table_dir / "_unfinished",
    )
    return (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_collections(data_dir, rows_by_name):
    """Write every collection, leaving those missing from `rows_by_name` empty."""
    for collection in SCHEMAS:
        add_file(data_dir, collection, rows_by_name.get(collection, []))
    return str(data_dir)


def load(data_dir, collection):
    """Read a collection as dicts, deduplicating on the first column to drop redelivered log entries."""
    rows = pq.read_table(Path(data_dir, f"{collection}.parquet")).to_pylist(
        maps_as_pydicts="strict"
    )
    return list({next(iter(row.values())): row for row in rows}.values())


def _corrupt_value(value, rng):
    draw = rng.random() / _CORRUPTION_RATE
    if draw < 0.5:
        return None
    if isinstance(value, dict):
        return {key: _corrupt_value(entry, rng) for key, entry in value.items()}
    if isinstance(value, list):
        return [
            _corrupt_value(entry, rng)
            for entry in value * (0 if draw < 1 else 2 if draw < 2 else 1)
        ]
    return "" if isinstance(value, str) and draw < 1 else value


def write_dirty_sample(source_dir, data_dir, seed=0):
    """Write a multi-file sample with randomly nulled, emptied or duplicated values, plus the edge-case rows."""
    rng = random.Random(seed)
    for collection, schema in SCHEMAS.items():
        required_cols = {schema.names[0]} | (
            _REQUIRED_LOG_FIELDS if collection in LOG_SCHEMAS else set()
        )
        rows = [
            {
                column: value if column in required_cols else _corrupt_value(value, rng)
                for column, value in row.items()
            }
            for row in load(source_dir, collection)
        ] + EDGE_CASE_ROWS[collection]
        if collection in LOG_SCHEMAS:
            rows += rows[::5]
        rng.shuffle(rows)
        for part in range(2):
            add_file(data_dir, collection, rows[part::2])
    return str(data_dir)
