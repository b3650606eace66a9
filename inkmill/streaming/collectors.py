"""Streaming jobs over collector logs: request outcomes, the crawl queue, comments and videos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from inkmill.functions.links import record_key, source_to_site
from inkmill.functions.text import null_if_empty
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import get_earliest_per_key
from inkmill.plans.responses import FETCH_ORDER, has_content, is_blocked
from inkmill.plans.sites.mu import parse_comment_pages, extract_non_empty_comments
from inkmill.plans.videos.cards import parse_search_results, sightings
from inkmill.plans.videos.collect import (
    SET_COLUMNS,
    sightings_to_videos,
    format_video_listing,
    merge_videos,
    set_union_aggregates,
)
from inkmill.sources.collections import read_stream
from inkmill.sources.store import Store
from inkmill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

REQUEST_OUTCOMES = ("succeeded", "blocked", "not_found", "throttled", "failed")


def classify_request_outcome() -> Column:
    """Classify a log entry as one of `REQUEST_OUTCOMES`. A challenge page counts as blocked even with HTTP 200."""
    http_code = col("http_code")
    return (
        when(is_blocked(), "blocked")
        .when(http_code == 404, "not_found")
        .when(http_code == 429, "throttled")
        .when(has_content(), "succeeded")
        .otherwise("failed")
    )


@job
def stream_fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily counts of successful, blocked, not-found, throttled and failed requests per source.

    A rise in blocked or throttled requests signals that a collector should back off. Late entries count toward the
    day they were fetched, and duplicates are counted only once.
    """
    store = Store(spark, store_dir)
    counts_table = store.table("fetch_outcomes", "source", "day")
    seen_table = store.table("fetches_seen", "fetch_id")

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*counts_table.key).agg(
            *(F.sum(name).alias(name) for name in ("requests", *REQUEST_OUTCOMES))
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        inserted_df = seen_table.insert_absent(batch_df.distinct(), batch_label)
        indicators = {
            name: (col("outcome") == name).cast("bigint") for name in REQUEST_OUTCOMES
        }
        counts_table.merge(
            project(inserted_df, *counts_table.key, requests=lit(1), **indicators),
            sum_counts,
            batch_label,
        )

    log_df = read_stream(spark, data_dir, "fetch_log", pace.files_per_batch)
    requests_df = project(
        log_df,
        "fetch_id",
        "source",
        day=col("fetched_at").cast("date"),
        outcome=classify_request_outcome(),
    )
    return run_stream(requests_df, process_batch, counts_table, pace)


@job
def stream_seen_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append each recommended work to `crawl_queue` the first time any record references it.

    The queue is append-only, so a collector can consume its `append-batch` directories in order. The other
    directories hold compacted copies of those batches.
    """
    queue_table = Store(spark, store_dir).table("crawl_queue", "site", "target_id")
    records_df = read_stream(spark, data_dir, "source_records", pace.files_per_batch)
    targets_df = project(
        project(
            records_df, site=source_to_site("source"), entry=explode("recommendations")
        ),
        "site",
        target_id=coalesce(null_if_empty("entry.id"), null_if_empty("entry.slug")),
    ).filter("target_id IS NOT NULL")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        queue_table.insert_absent(
            batch_df.distinct().withColumn(
                "record_key", record_key(col("site"), "target_id")
            ),
            batch_label,
        )

    return run_stream(targets_df, process_batch, queue_table, pace)


@job
def stream_comment_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Merge comments from incoming pages into `mu_comments`, keeping the earliest fetch of each.

    Comments are deduplicated by content within each work. A late-arriving page can still replace a stored comment
    if it was fetched earlier.
    """
    table = Store(spark, store_dir).table("mu_comments", "source_id", "content")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.merge(
            batch_df,
            lambda df: get_earliest_per_key(df, table.key, [*FETCH_ORDER, "place"]),
            batch_label,
        )

    pages_df = parse_comment_pages(
        read_stream(spark, data_dir, "fetch_log", pace.files_per_batch)
    )
    comments_df = run_stream(
        extract_non_empty_comments(pages_df).drop("page"), process_batch, table, pace
    )
    return project(
        comments_df,
        *table.key,
        "author",
        "posted",
        "fetch_id",
        first_seen_at="fetched_at"
    )


@job
def stream_video_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert video sightings from incoming search pages into `live_videos`, counting each search once.

    A video's works and queries are stored as rows of `video_sightings` and aggregated on read, so batches don't have
    to rewrite the ever-growing arrays of a video that appears on most pages.
    """
    store = Store(spark, store_dir)
    videos_table = store.table("live_videos", "video_id")
    seen_table = store.table("video_sightings", "search_id")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        updates_df = (
            sightings_to_videos(
                seen_table.insert_absent(batch_df.distinct(), batch_label)
            )
            .drop(*SET_COLUMNS)
            .withColumn("sightings", lit(1))
        )
        videos_table.merge(
            updates_df,
            lambda df: merge_videos(df, F.sum("sightings").alias("sightings")),
            batch_label,
        )

    searches_df = read_stream(spark, data_dir, "video_searches", pace.files_per_batch)
    videos_df = run_stream(
        sightings(parse_search_results(searches_df)), process_batch, videos_table, pace
    )
    enriched_df = videos_df.join(
        sightings_to_videos(seen_table.read())
        .groupBy("video_id")
        .agg(*set_union_aggregates()),
        "video_id",
    )
    return format_video_listing(
        enriched_df,
        "channel_id",
        "title",
        "view_count",
        "first_seen_at",
        "last_seen_at",
        "sightings",
    )
