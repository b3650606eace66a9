"""Persist collected site records using one of three merge strategies, or archive them in the data lake."""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, isnull, lit, struct, when

from inkmill.functions.lists import entry_count
from inkmill.functions.values import utc_literal
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import (
    count_by_pair,
    get_earliest_per_key,
    get_latest_per_key,
    lookup,
    union_all,
)
from inkmill.operators.materialize import checkpoint
from inkmill.operators.merging import merge_latest_fields, with_field_versions
from inkmill.operators.ordering import with_row_position
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import REVIEW_SITES
from inkmill.plans.sites.records import RECORD_ORDER, is_successful
from inkmill.sources.collections import read
from inkmill.sources.lake import append_to_lake, filter_unarchived, read_lake
from inkmill.sources.store import Store, Table

log = logging.getLogger(__name__)

# Default `fetched_at` cutoffs for splitting the fetch log into consecutive batches.
DEFAULT_CUTS = ("2025-08-01",)


def _split_into_batches(entries: DataFrame, cuts: Sequence[str]) -> Iterator[DataFrame]:
    """Yield one batch per `fetched_at` cutoff in `cuts`, then the remaining entries. `cuts` must be ascending."""
    for cutoff in cuts:
        yield entries.filter(col("fetched_at") < utc_literal(cutoff))
        entries = entries.filter(col("fetched_at") >= utc_literal(cutoff))
    yield entries


def _list_count_columns(size_fn: Callable[[str], Column]) -> dict[str, Column]:
    """Build the review and recommendation count columns. `size_fn` determines the result for a null array."""
    return {
        f"{prefix}_count": size_fn(f"{prefix}s").cast("bigint")
        for prefix in ("review", "recommendation")
    }


def upsert_latest_records(table: Table, entries: DataFrame) -> DataFrame:
    """Upsert entries, keeping the entire latest record for each key, and return the rows written."""
    return table.merge(entries, lambda df: get_latest_per_key(df, "_id", RECORD_ORDER))


def upsert_non_null_fields(table: Table, entries: DataFrame) -> DataFrame:
    """Upsert entries, keeping the latest non-null value of each field, and return the rows written."""
    return table.merge(
        with_field_versions(entries, "_id", RECORD_ORDER),
        lambda df: merge_latest_fields(df, "_id"),
    )


@job
def source_replace_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cuts: Sequence[str] = DEFAULT_CUTS,
) -> DataFrame:
    """Upsert whole records into `latest_records` and return each key with its change type in the last batch.

    The fetch log is merged in batches, split at the cutoffs in `cuts`.
    """
    table = Store(spark, store_dir).table("latest_records", "_id")
    *earlier_batches, last_batch = _split_into_batches(
        read(spark, data_dir, "source_records"), cuts
    )
    for batch in earlier_batches:
        upsert_latest_records(table, batch)
    fields = "record_id", "source", "status", "fetched_at", "source_url"
    summary = struct(
        *fields, *named(title="main.title", **_list_count_columns(array_size))
    )
    previous = project(
        table.read() if table.exists() else last_batch.limit(0),
        record_key="_id",
        old=summary,
    )
    joined = previous.join(
        project(
            upsert_latest_records(table, last_batch), record_key="_id", new=summary
        ),
        "record_key",
        "full",
    )
    change_type = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .otherwise("replaced")
    )
    return project(
        joined.withColumn("now", coalesce("new", "old")),
        "record_key",
        "now.*",
        change=change_type,
    )


@job
def source_field_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cuts: Sequence[str] = DEFAULT_CUTS,
) -> DataFrame:
    """Upsert records into `merged_records` field by field, never overwriting stored values with nulls.

    The fetch log is merged in batches, split at the cutoffs in `cuts`.
    """
    table = Store(spark, store_dir).table("merged_records", "_id")
    for batch in _split_into_batches(read(spark, data_dir, "source_records"), cuts):
        upsert_non_null_fields(table, batch)
    return project(
        table.read().withColumnRenamed("_id", "record_key"),
        "record_key",
        "record_id",
        "source",
        "source_id",
        "source_url",
        "status",
        "fetched_at",
        "main.title",
        metadata_error="errors.metadata",
        **_list_count_columns(array_size),
    )


def _paginate_by_work(entries: DataFrame, skip: int, limit: int | None) -> DataFrame:
    """Apply `skip` and `limit` to each source's sorted work keys and return the matching entries."""
    keys = with_row_position(
        entries.select("source", "_id").distinct(), ["source"], ["_id"]
    ).filter(col("position") > skip)
    if limit is not None:
        keys = keys.filter(col("position") <= skip + limit)
    return lookup(entries, keys, ["source", "_id"], "left_semi")


def _validate_sources(sources: Sequence[str]) -> list[str]:
    for unknown_source in sorted(set(sources) - set(REVIEW_SITES)):
        log.warning(
            "Unknown source %r is skipped; the sources are %s",
            unknown_source,
            ", ".join(REVIEW_SITES),
        )
    if valid_sources := [site for site in REVIEW_SITES if site in sources]:
        return valid_sources
    raise ValueError(f"None of {list(sources)} is a source")


def _count_entries_by_outcome(
    entries: DataFrame, inserted: DataFrame, sources: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Count distinct entries by source and outcome: inserted, work already stored, or failed."""
    outcome = (
        when(col("is_new"), "inserted")
        .when(is_successful(), "already_stored")
        .otherwise("failed")
    )
    attempts = entries.select("record_id", "source", "status").distinct()
    flagged_attempts = attempts.join(
        project(inserted, "record_id", is_new=lit(True)), "record_id", "left"
    )
    outcomes = ("inserted", "already_stored", "failed")
    return count_by_pair(
        flagged_attempts.withColumn("outcome", outcome),
        source=sources,
        outcome=outcomes,
    )


@job
def multi_source_collect(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sources: Sequence[str] = REVIEW_SITES,
    skip: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Insert each new work's earliest successful record into `collected/<source>` and return all stored records.

    `skip` and `limit` paginate each source's works in key order.
    """
    valid_sources = _validate_sources(sources)
    store = Store(spark, store_dir)
    tables = {site: store.table(f"collected/{site}", "_id") for site in valid_sources}
    entries = read(spark, data_dir, "source_records").filter(
        col("source").isin(valid_sources)
    )
    if skip or limit is not None:
        entries = _paginate_by_work(entries, skip, limit)

    new_records = get_earliest_per_key(
        entries.filter(is_successful()), "_id", RECORD_ORDER
    )
    existing_dfs = [table.read() for table in tables.values() if table.exists()]
    new_records = checkpoint(
        new_records.join(union_all(existing_dfs), "_id", "left_anti")
        if existing_dfs
        else new_records
    )
    append_tasks = (
        partial(table.append, new_records.filter(col("source") == site))
        for site, table in tables.items()
    )
    outcome_counts, *_ = run_concurrently(
        spark,
        partial(_count_entries_by_outcome, entries, new_records, valid_sources),
        *append_tasks,
    )
    store.report("multi_source_collect", outcome_counts)
    return project(
        union_all(table.read() for table in tables.values()).withColumnRenamed(
            "_id", "record_key"
        ),
        "record_key",
        "record_id",
        "source",
        "source_id",
        "status",
        "fetched_at",
        "main.title",
        **_list_count_columns(entry_count),
    )


@job
def lake_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cuts: Sequence[str] = DEFAULT_CUTS,
) -> DataFrame:
    """Archive each fetch attempt once in `lake/`, partitioned by source and date, and return the lake's contents.

    The fetch log is appended in batches, split at the cutoffs in `cuts`.
    """
    lake_dir = Store(spark, store_dir).path("lake")
    for batch in _split_into_batches(read(spark, data_dir, "source_records"), cuts):
        append_to_lake(
            filter_unarchived(batch, lake_dir).dropDuplicates(["record_id"]), lake_dir
        )
    return project(
        read_lake(spark, lake_dir),
        "record_id",
        "source",
        yyyy="YYYY",
        mm="MM",
        dd="DD",
        key_sha1="key_sha1",
        status="status",
        title="main.title",
        **_list_count_columns(entry_count),
    )
