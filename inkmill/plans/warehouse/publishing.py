"""Publish the star schema and its mart as typed catalog tables, bucketed for joins on the work ID."""

import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from inkmill.functions.text import or_default
from inkmill.functions.values import read_integer
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, named
from inkmill.operators.keyed import union_all
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import read_valid
from inkmill.plans.warehouse import bridges, csv_tables, facts
from inkmill.plans.warehouse.mart import MART_TABLE, MART_INPUTS, build_mart
from inkmill.plans.warehouse.star_export import STAR_SCHEMA
from inkmill.sources.collections import get_size_bytes
from inkmill.sources.database import BUCKET_BYTES, Database
from inkmill.sources.store import Store

# Table name -> (source collection, transformation). Reuses the CSV export's tables, overriding those not fully typed.
TABLES = {
    name: (source, flatten)
    for source, tables in STAR_SCHEMA.items()
    for name, flatten in tables.items()
} | {
    "fact_chapters": ("chapter_docs", facts.flatten_chapters),
    "bridge_manga_related": ("related_docs", bridges.related_edges),
    "dim_tag": (
        "tag_docs",
        lambda docs: csv_tables.tags(docs).withColumn(
            "version", read_integer("version")
        ),
    ),
}

# Entity key column of each table.
KEY_COLUMNS = dict.fromkeys([*TABLES, MART_TABLE], "manga_id") | {
    "bridge_manga_related": "related_group_id",
    "bridge_chapter_group": "chapter_id",
    **dict.fromkeys(["dim_creator", "bridge_creator_biography"], "creator_id"),
    **dict.fromkeys(["dim_tag", "bridge_tag_name"], "tag_id"),
    **dict.fromkeys(
        ["dim_group", "bridge_group_altname", "bridge_group_language"], "group_id"
    ),
}
WORK_KEYS = ("manga_id", "related_group_id")

_TABLE_STATS_SCHEMA = "table_name string, key_column string, row_count bigint, distinct_keys bigint, max_rows_per_key bigint"


def compute_table_stats(spark: SparkSession, database: Database) -> DataFrame:
    """Compute the row count and key distribution of each table. Tables not in `KEY_COLUMNS` have no key column."""

    def profile_table(table: str) -> DataFrame:
        key = KEY_COLUMNS.get(table)
        key_counts = (
            database.read(table)
            .groupBy((col(key) if key else lit(None)).alias("key"))
            .count()
        )
        aggregations = named(
            table_name=lit(table),
            key_column=lit(key),
            row_count=or_default(F.sum("count"), 0),
            distinct_keys=count("key"),
            max_rows_per_key=or_default(F.max(when(isnotnull("key"), col("count"))), 0),
        )
        return key_counts.agg(*aggregations)

    return union_all(
        [
            create_literal_df(spark, [], _TABLE_STATS_SCHEMA),
            *map(profile_table, database.table_names()),
        ]
    )


@job
def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    database: str = "catalogue",
    buckets: int | None = None,
) -> DataFrame:
    """Publish the sixteen star schema tables and the mart to a database, and return its table statistics.

    Tables keyed by work are bucketed on that key, so joins and aggregations on it, like the mart's, avoid a shuffle.
    `buckets` defaults to a count that targets about 256 MB per bucket for the largest collection. A rerun overwrites
    every table. `databases/<database>/tables.sql` contains the DDL to register the tables in other catalogs.
    """
    target_db = Database(Store(spark, store_dir), database)
    documents = {name: read_valid(spark, data_dir, name) for name in STAR_SCHEMA}
    max_size_bytes = max(get_size_bytes(spark, data_dir, name) for name in documents)
    buckets = buckets or max(
        math.ceil(max_size_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )

    def publish_table(table: str, df: DataFrame) -> None:
        target_db.publish(
            table,
            df,
            KEY_COLUMNS[table] if KEY_COLUMNS[table] in WORK_KEYS else None,
            buckets,
        )

    flattened = {
        table: flatten(documents[source]) for table, (source, flatten) in TABLES.items()
    }
    run_concurrently(
        spark, *(partial(publish_table, *item) for item in flattened.items())
    )
    mart_inputs = {table: target_db.read(table) for table in MART_INPUTS}
    publish_table(
        MART_TABLE,
        build_mart(mart_inputs, evenly_bucketed=target_db.is_even("dim_manga")),
    )
    target_db.save_definitions(list(KEY_COLUMNS))
    return compute_table_stats(spark, target_db)


@job
def warehouse_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `publish_warehouse` twice against a new database to check idempotency, and return its table statistics.

    Existing databases are not modified. Any rows duplicated by the rerun would show up in the statistics.
    """
    store = Store(spark, store_dir)
    database = f"rehearsal_{uuid.uuid4().hex}"
    publish_warehouse(spark, data_dir, store.folder, database=database)
    return publish_warehouse(spark, data_dir, store.folder, database=database)


@job
def warehouse_sql(
    spark: SparkSession,
    store_dir: str,
    *,
    database: str = "catalogue",
    statement: str | None = None,
) -> DataFrame:
    """Register published tables in this session, then run `statement` or, if omitted, return table statistics.

    Without a metastore, Spark's catalog is session-scoped. This restores the tables and their bucketing metadata.
    """
    target_db = Database(Store(spark, store_dir), database)
    target_db.attach()
    return spark.sql(statement) if statement else compute_table_stats(spark, target_db)
