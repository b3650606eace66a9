"""Tables registered in the session catalog and backed by files in a store.

The tables are external, and each publish writes a new directory before repointing the table name to it. Replacing a
table therefore deletes no files, and running queries can finish reading the previous version.
"""

import re
import statistics
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from inkmill.sources import files
from inkmill.sources.store import Store

# Each bucket is read by a single task. A bucket above this size and SKEW_FACTOR times the median indicates a hot key.
BUCKET_BYTES = 256 * 2**20
SKEW_FACTOR = 3

_STATEMENT_END = ";\n\n"


class Database:
    """A catalog database, created if it doesn't exist. Supports only one writer at a time."""

    def __init__(self, store: Store, name: str):
        if not re.fullmatch("[A-Za-z0-9_]+", name):
            raise ValueError(
                f"A database is named by letters, digits and underscores, not {name!r}"
            )
        self.name = name.lower()
        self._spark = store.spark
        self._store = Store(
            store.spark,
            files.qualify_path(store.spark, store.path(f"databases/{self.name}")),
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {{path}}",
            path=self._store.folder,
        )

    def _named(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def _release(self, table: str) -> None:
        """Drop an external table if it exists. Reject managed tables, as dropping one deletes files we don't own."""
        if self._spark.catalog.tableExists(self._named(table)):
            if self._spark.catalog.getTable(self._named(table)).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.name}.{table} exists and wasn't published here"
                )
            self._spark.sql(f"DROP TABLE {self._named(table)}")

    def publish(
        self,
        table: str,
        rows: DataFrame,
        bucket_by: str | None = None,
        buckets: int = 1,
    ) -> None:
        """Create or replace `table` from `rows`. Tables with equal `buckets` join on their keys without a shuffle."""
        staging_table = f"{table}__next"
        if bucket_by:
            # Rebalance by Spark's bucket ID to colocate each bucket's rows while splitting skewed buckets across tasks.
            rebalanced_df = rows.withColumn(
                "_bucket", pmod(F.hash(bucket_by), buckets)
            ).hint("rebalance", "_bucket")
            writer = (
                rebalanced_df.drop("_bucket")
                .write.bucketBy(buckets, bucket_by)
                .sortBy(bucket_by)
            )
        else:
            writer = rows.write
        self._release(staging_table)
        self._store.publish(
            table,
            lambda folder: writer.saveAsTable(
                self._named(staging_table), "parquet", path=folder
            ),
        )
        try:
            self._release(table)
            self._spark.sql(
                f"ALTER TABLE {self._named(staging_table)} RENAME TO {self._named(table)}"
            )
        finally:
            self._release(staging_table)

    def table_names(self) -> list[str]:
        """List the names of the non-temporary tables in this database."""
        return [
            table.name
            for table in self._spark.catalog.listTables(self.name)
            if not table.isTemporary
        ]

    def is_even(self, table: str) -> bool:
        """Return whether the table is free of skewed buckets that would cause straggler tasks."""
        if not self._store.table(table).exists():
            return True
        bucket_sizes: Counter[str] = Counter()
        for path, size in files.list_file_sizes(
            self._spark, self._store.published(table)
        ).items():
            if bucket_match := re.search(r"_(\d+)\.[^/]*parquet$", path):
                bucket_sizes[bucket_match[1]] += size
        *other_sizes, max_size = sorted(bucket_sizes.values()) or [0]
        return max_size <= max(
            BUCKET_BYTES, SKEW_FACTOR * statistics.median(other_sizes or [0])
        )

    def read(self, table: str) -> DataFrame:
        """Read `table`. If it is skewed, use regular file splits, which are partially aggregated before a shuffle."""
        df = self._spark.table(self._named(table))
        return (
            df
            if self.is_even(table)
            else self._spark.read.schema(df.schema).parquet(*df.inputFiles())
        )

    def save_definitions(self, tables: list[str]) -> None:
        """Write the DDL for `tables` to `tables.sql` so they can be registered in another catalog."""
        statements = (
            self._spark.sql(f"SHOW CREATE TABLE {self._named(table)}")
            .first()[0]
            .strip()
            for table in tables
        )
        files.write_text(
            self._spark,
            self._store.path("tables.sql"),
            _STATEMENT_END.join([*statements, ""]),
        )

    def attach(self) -> None:
        """Register the tables from `tables.sql` in this session's catalog, replacing existing definitions."""
        script = self._spark.read.text(
            self._store.path("tables.sql"), wholetext=True
        ).first()[0]
        for statement in filter(None, script.split(_STATEMENT_END)):
            self._release(re.match(r"CREATE TABLE \S+\.(\w+) \(", statement)[1])
            self._spark.sql(statement)
