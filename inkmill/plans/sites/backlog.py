"""Compute the backlog of the review site collectors."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from inkmill.functions.text import is_digits, or_default
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.ordering import batch_number, with_row_position
from inkmill.plans.sites.records import RECORD_ORDER, is_successful, extract_site_links
from inkmill.sources.collections import read
from inkmill.sources.store import Store

SECONDS_PER_ID = 4
_MAX_ID_DIGITS = 15


def _get_numeric_work_ids(source_records: DataFrame, *sources: str) -> DataFrame:
    records = source_records.filter(
        col("source").isin(*sources) & is_digits("source_id", at_most=_MAX_ID_DIGITS)
    )
    return records.withColumn("number", col("source_id").try_cast("bigint"))


@job
def crawl_resume_point(
    spark: SparkSession, data_dir: str, *, target: int = 78_000
) -> DataFrame:
    """Return the resume point of the JSON service's sequential id crawl and its progress towards `target` works.

    The crawl resumes after the highest attempted id. A work counts as collected if its latest attempt is 'ok'
    or 'partial_error'.
    """
    records = _get_numeric_work_ids(read(spark, data_dir, "source_records"), "mal_api")
    start_id = or_default(F.max("number"), 0) + 1
    collected_count = count_if(col("status").isin("ok", "partial_error"))
    remaining_count = greatest(target - collected_count, lit(0))
    aggregates = named(
        stored=count("*"),
        start_id=start_id,
        collected=collected_count,
        remaining=remaining_count,
        last_planned_id=when(remaining_count > 0, start_id + remaining_count - 1),
    )
    return get_latest_per_key(
        records.select("number", "status", *RECORD_ORDER), "number", RECORD_ORDER
    ).agg(*aggregates)


def find_missing_ranges(ids: DataFrame, up_to: int, batch_size: int) -> DataFrame:
    """Find ranges of positive ids missing from the `number` column, up to the greater of its maximum and `up_to`.

    Gaps are derived from the existing ids, so a single very large id costs no more than a small one.
    """
    end_sentinel = ids.agg((greatest(F.max("number"), lit(up_to)) + 1).alias("number"))
    ranked_ids = with_row_position(
        ids.select("number").distinct().union(end_sentinel),
        [],
        ["number"],
        previous=["number"],
    )
    gap_start = or_default("previous.number", 0) + 1
    gap_end = col("number") - 1
    preceding_id_count = col("position") - 1
    return project(
        ranked_ids.filter(gap_start <= gap_end),
        first_id=gap_start,
        last_id=gap_end,
        missing=gap_end - gap_start + 1,
        first_batch=batch_number(gap_start - preceding_id_count, batch_size),
        last_batch=batch_number(gap_end - preceding_id_count, batch_size),
    )


@job
def id_range_backlog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    up_to: int = 150_000,
    batch_size: int = 100,
) -> DataFrame:
    """Write the ranges of `mal` ids that have no record to `id_backlog`, with their fetch batch numbers.

    The backlog extends to `up_to`, or further if a higher id has been collected. The run report estimates the
    remaining hours.
    """
    store = Store(spark, store_dir)
    records = _get_numeric_work_ids(
        read(spark, data_dir, "source_records"), "mal", "mal_api"
    )
    collected_ids = records.filter(~col("source_id").startswith("0"))
    backlog = store.table("id_backlog").replace(
        find_missing_ranges(collected_ids, up_to, batch_size)
    )
    remaining_count = backlog.agg(F.sum("missing")).first()[0] or 0
    store.report(
        "id_range_backlog",
        {
            "remaining_ids": remaining_count,
            "total_batches": math.ceil(remaining_count / batch_size),
            "estimated_hours": remaining_count * SECONDS_PER_ID / 3600,
        },
    )
    return backlog


@job
def site_collection_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    batch_size: int = 100,
    limit: int | None = None,
) -> DataFrame:
    """Write the linked site ids that have no successful record yet, grouped into request batches per site.

    Ids are ordered by failed attempts, so untried ids come first. For a trial run, `limit` restricts the plan to
    the first `limit` works that have links.
    """
    links = extract_site_links(read(spark, data_dir, "manga_docs"), limit)
    attempts = read(spark, data_dir, "source_records").withColumnRenamed(
        "_id", "record_key"
    )
    attempt_summary = attempts.groupBy("record_key").agg(
        *named(
            failed_attempts=count_distinct("record_id"),
            collected=bool_or(is_successful()),
        )
    )
    pending_ids = (
        links.groupBy("record_key", "site", "site_id")
        .agg(count("*").alias("works"))
        .join(attempt_summary, "record_key", "left")
        .filter("collected IS NOT TRUE")
        .drop("record_key", "collected")
        .fillna({"failed_attempts": 0})
    )
    ranked_ids = with_row_position(
        pending_ids, ["site"], ["failed_attempts", "site_id"]
    )
    plan = ranked_ids.withColumn("batch", batch_number("position", batch_size))
    return Store(spark, store_dir).table("site_collection_plan").replace(plan)
