"""Versioned storage for job tables, exports, models and run reports.

Each write goes to a new numbered directory and becomes visible only once committed. An interrupted write therefore has
no effect on readers, and a job can read a table while writing its next version. This module never deletes data. Each
table supports only one writer at a time.
"""

import contextlib
import json
import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from inkmill.operators.keyed import lookup, union_all
from inkmill.operators.materialize import checkpoint_with_metrics
from inkmill.session import new_scratch_path
from inkmill.sources import files, writes
from inkmill.sources.writes import Write

log = logging.getLogger(__name__)

WRITES_BEFORE_COMPACTION = 16
BUCKET_BYTES = 16 * 2**20
MAX_BROADCAST_KEY_BYTES = 16 * 2**20
_BYTES_PER_KEY_ROW = 32
_KEY_MARKER_PREFIX = "_key="


def _write_next(
    spark: SparkSession, path: str, name: str, write: Callable[[str], None]
) -> str:
    """Call `write` on the next numbered directory under `path`, mark it as successful, and return its path."""
    version = (
        max(
            (existing.number for existing in writes.list_writes(spark, path)), default=0
        )
        + 1
    )
    folder = f"{path}/{version:08d}-{name}"
    write(folder)
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        files.write_text(spark, f"{folder}/_SUCCESS", "")
    return folder


def _drop_placeholder_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("_vacancy IS NULL").drop("_vacancy")
        if "_vacancy" in rows.columns
        else rows
    )


class Table:
    """A stored Parquet table. `key` lists the non-null columns used to match rows on insert and upsert.

    Write methods return the written rows, read back from storage. Writes with a `label` are idempotent: a retry,
    such as after a stream restart, returns the rows from the original write.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(writes.current(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        return _drop_placeholder_rows(self._applied(self._current()))

    def last_written(self) -> DataFrame:
        """Return only the rows from the latest committed write."""
        return _drop_placeholder_rows(self._applied(self._current()[-1:]))

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows`."""
        return self._write(rows, "replace", label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append `rows` without checking for duplicate keys."""
        return self._write(rows, "append", label)

    def insert_absent(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert the rows whose key isn't already in the table."""
        if self.exists():
            rows, existing_df = self._beside_stored(rows)
            rows = lookup(
                rows, existing_df.select(*self.key).distinct(), self.key, "left_anti"
            )
        return self.append(rows, label)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert `rows`, replacing all existing rows with matching keys. Only `rows` are written."""
        if not self._noted_key():
            files.write_text(
                self.spark, f"{self.path}/{_KEY_MARKER_PREFIX}{','.join(self.key)}", ""
            )
        return self._write(rows, "upsert", label)

    def refill(self, keys: DataFrame, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert into a child table, removing the existing rows for all `keys`, even keys absent from `rows`."""
        tombstones_df = keys.select(*self.key, lit(True).alias("_vacancy")).distinct()
        return _drop_placeholder_rows(
            self.upsert(
                rows.unionByName(tombstones_df, allowMissingColumns=True), label
            )
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> DataFrame:
        """Combine `rows` with existing rows that share their keys, then upsert. `combine` must accept its own output."""
        rows = combine(rows)
        if self.exists():
            rows = combine(union_all(self._beside_stored(rows)))
        return self.upsert(rows, label)

    def compact(self, whole: bool = True) -> None:
        """Compact the table into one directory that supersedes earlier writes, bucketed by key if it is large.

        If `whole` is False, skip older writes much larger than all later ones combined, to limit write amplification.
        """
        active_writes = self._current()
        sizes = [files.size(self.spark, write.folder) for write in active_writes]
        start_index = (
            0
            if whole
            else next(
                (i for i, size in enumerate(sizes) if size <= 4 * sum(sizes[i + 1 :])),
                0,
            )
        )
        modes = {write.mode for write in active_writes[start_index:]}
        since, mode = (
            (active_writes[start_index].since, *modes)
            if start_index and len(modes) == 1
            else (0, "replace")
        )
        df = self._applied([write for write in active_writes if write.number >= since])
        buckets = (
            math.ceil(sum(sizes[start_index if since else 0 :]) / BUCKET_BYTES)
            if self.key
            else 1
        )
        writer = df.hint("rebalance").write
        if buckets > 1:
            bucketed_df = df.withColumn("_bucket", self._bucket(buckets)).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed_df.sortWithinPartitions(
                "_bucket", *self.key
            ).write.partitionBy("_bucket")
        name = (
            f"{mode}-{writes.compaction_label(since, buckets)}"
            if since or buckets > 1
            else mode
        )
        _write_next(self.spark, self.path, name, writer.parquet)

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(concat_ws("\n", *self.key)), lit(buckets))

    def _beside_stored(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `rows`, checkpointed, and the existing rows with matching keys.

        To avoid a full table scan for a small batch, only matching buckets are read and the key range is pushed down
        to Parquet for data skipping. The keys are broadcast to avoid a shuffle if they are small enough.
        """
        active_writes = self._current()
        leading_key = col(self.key[0])
        bucketed_writes = [write for write in active_writes if write.buckets > 1]
        key_bytes = octet_length(concat_ws("", *self.key)) + _BYTES_PER_KEY_ROW
        bucket_aggs = (
            collect_set(self._bucket(write.buckets)) for write in bucketed_writes
        )
        metrics = F.sum(key_bytes), F.min(leading_key), F.max(leading_key), *bucket_aggs
        rows, total_key_bytes, min_key, max_key, *bucket_ids = checkpoint_with_metrics(
            rows, *metrics
        )
        keys_df = rows.select(*self.key)
        keys_df = (
            broadcast(keys_df)
            if (total_key_bytes or 0) <= MAX_BROADCAST_KEY_BYTES
            else keys_df.distinct()
        )
        existing_df = self._applied(
            active_writes, dict(zip(bucketed_writes, bucket_ids))
        ).filter(leading_key.between(min_key, max_key))
        return rows, lookup(existing_df, keys_df, self.key, "left_semi")

    def _applied(
        self,
        selected_writes: list[Write],
        buckets: dict[Write, list[int]] | None = None,
    ) -> DataFrame:
        """Merge `selected_writes` on read, applying upserts. For writes in `buckets`, read only the listed buckets."""
        upserts = [write for write in selected_writes[1:] if write.mode == "upsert"]
        if not upserts and all(write.buckets <= 1 for write in selected_writes):
            return self._load(*(write.folder for write in selected_writes))
        write_dfs = {
            write: self._load(write.folder).withColumn("_write", lit(write.number))
            for write in selected_writes
        }
        write_dfs |= {
            write: write_dfs[write].filter(col("_bucket").isin(bucket_ids))
            for write, bucket_ids in (buckets or {}).items()
        }
        write_dfs = {write: df.drop("_bucket") for write, df in write_dfs.items()}
        merged_df = union_all(write_dfs.values())
        if upserts:
            key = self.key or self._noted_key()
            latest_upserts_df = (
                union_all(write_dfs[write] for write in upserts)
                .groupBy(*key)
                .agg(F.max("_write").alias("_newest"))
            )
            merged_df = lookup(merged_df, latest_upserts_df, key).filter(
                "_newest IS NULL OR _write >= _newest"
            )
        return merged_df.drop("_write", "_newest")

    def _write(self, rows: DataFrame, mode: str, label: str = "") -> DataFrame:
        self._schema = rows.schema
        for write in writes.list_writes(self.spark, self.path) if label else []:
            if write.label == label and writes.counts(self.spark, write):
                return self._load(write.folder)
        if (
            mode != "replace"
            and len(writes.current(self.spark, self.path)) >= WRITES_BEFORE_COMPACTION
        ):
            self.compact(whole=False)
        return self._load(
            _write_next(
                self.spark,
                self.path,
                f"{mode}-{label}" if label else mode,
                rows.write.parquet,
            )
        )

    def _noted_key(self) -> list[str]:
        """Return the upsert key columns, recorded in a marker file's name so readers don't have to supply them."""
        marker_paths = files.glob_paths(
            self.spark, f"{self.path}/{_KEY_MARKER_PREFIX}*"
        )
        return (
            marker_paths[0].rpartition(_KEY_MARKER_PREFIX)[2].split(",")
            if marker_paths
            else []
        )

    def _load(self, *folders: str) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(folders[-1]).drop("_bucket").schema
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _current(self) -> list[Write]:
        if active_writes := writes.current(self.spark, self.path):
            return active_writes
        raise FileNotFoundError(f"No table is stored at {self.path}")


class Store:
    """A root directory for job outputs. `folder` defaults to a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "store")
        self._tables: dict[tuple[str, ...], Table] = {}

    def path(self, name: str) -> str:
        """Return the path of `name` within the store."""
        return f"{self.folder}/{name}"

    def table(self, name: str, *key: str) -> Table:
        """Return a handle to the table `name` with optional key columns. The table doesn't have to exist yet."""
        return self._tables.setdefault(
            (name, *key), Table(self.spark, self.path(name), key)
        )

    @contextlib.contextmanager
    def jointly(self, subfolder: str = ".") -> Iterator[str]:
        """Yield a label for one write per table in `subfolder`. The writes commit atomically on successful exit."""
        label = f"{writes.JOINT_WRITE_LABEL}{uuid.uuid4().hex}"
        yield label
        files.write_text(
            self.spark, writes.commit_marker_path(self.path(subfolder), label), ""
        )

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Publish a new version of `name` by calling `write` on a new directory, and return that directory."""
        return _write_next(self.spark, self.path(name), "replace", write)

    def published(self, name: str) -> str:
        """Return the directory of the latest published version of `name`."""
        if active_writes := writes.current(self.spark, self.path(name)):
            return active_writes[-1].folder
        raise FileNotFoundError(f"Nothing is published at {self.path(name)}")

    def report(self, name: str, figures: dict[str, Any]) -> None:
        """Log run metrics and save them to `reports/<name>.json` with the application ID and a timestamp."""
        log.info("%s: %s", name, figures)
        run_metadata = {
            "application": self.spark.sparkContext.applicationId,
            "at": datetime.now(UTC).isoformat(),
        }
        report_json = json.dumps(
            {**run_metadata, "figures": figures}, indent=2, sort_keys=True
        )
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), report_json + "\n"
        )
