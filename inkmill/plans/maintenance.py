"""Jobs for inspecting and compacting the tables in a store."""

from pyspark.sql import DataFrame, SparkSession

from inkmill.jobs import job
from inkmill.sources.store import Store


@job
def stored_table(spark: SparkSession, store_dir: str, *, table: str) -> DataFrame:
    """Read the current state of a stored table, with all appends and upserts applied."""
    return Store(spark, store_dir).table(table).read()


@job
def compact_table(spark: SparkSession, store_dir: str, *, table: str) -> DataFrame:
    """Compact a stored table into a single folder. Useful after many small appends."""
    target_table = Store(spark, store_dir).table(table)
    target_table.compact()
    return target_table.read()
