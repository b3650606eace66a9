"""Merge each video's sightings into the video table and aggregate video reach metrics per work."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    min_by,
    sort_array,
    struct,
)

from inkmill.functions.links import channel_url, video_url
from inkmill.functions.lists import join_non_null
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup
from inkmill.operators.materialize import checkpoint, save_with_metrics
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import get_current_works, get_latest_stats
from inkmill.plans.videos.cards import (
    MIN_VIEWS,
    OUTCOMES,
    parse_search_results,
    sightings,
)
from inkmill.sources.collections import read
from inkmill.sources.store import Store, Table

# Columns taken from a video's earliest and latest sightings. Each tuple must start with its sort keys.
_FIRST_SEEN_COLUMNS = (
    "first_seen_at",
    "first_search_id",
    "video_url",
    "channel_title",
    "channel_id",
    "channel_url",
)
_LAST_SEEN_COLUMNS = (
    "last_seen_at",
    "last_search_id",
    "title",
    "view_count",
    "raw_view_text",
    "language",
)
SET_COLUMNS = ("manga_ids", "queries")


def sightings_to_videos(video_sightings: DataFrame) -> DataFrame:
    """Map each sighting to the video table schema, using it for both the first-seen and last-seen fields."""
    return project(
        video_sightings,
        "video_id",
        "channel_title",
        "channel_id",
        "title",
        "view_count",
        "language",
        video_url=video_url("video_id"),
        channel_url=channel_url("channel_id"),
        raw_view_text="view_text",
        first_seen_at="fetched_at",
        first_search_id="search_id",
        last_seen_at="fetched_at",
        last_search_id="search_id",
        manga_ids=array("manga_id"),
        queries=array("query"),
    )


def set_union_aggregates() -> list[Column]:
    """Build aggregates that union each of `SET_COLUMNS` into a sorted array of distinct non-null values."""
    unions = {
        name: array_compact(array_distinct(flatten(collect_set(name))))
        for name in SET_COLUMNS
    }
    return [sort_array(values).alias(name) for name, values in unions.items()]


def merge_videos(videos: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per video with its first-seen fields, last-seen fields and any extra `aggregates`.

    The merge is unaffected by row order or duplicates, and uses partial aggregation before the shuffle.
    """
    first_last_aggs = named(
        first=F.min(struct(*_FIRST_SEEN_COLUMNS)),
        last=F.max(struct(*_LAST_SEEN_COLUMNS)),
    )
    return (
        videos.groupBy("video_id")
        .agg(*first_last_aggs, *aggregates)
        .select("*", "first.*", "last.*")
        .drop("first", "last")
    )


def format_video_listing(videos: DataFrame, *columns: str) -> DataFrame:
    """Select `video_id` and the given columns, plus the work ids and queries as newline-delimited strings."""
    return project(
        videos,
        "video_id",
        *columns,
        **{name: join_non_null(name, "\n") for name in SET_COLUMNS}
    )


def _count_new_page_outcomes(
    results: DataFrame, pages_table: Table, counts_table: Table, min_views: int
) -> DataFrame:
    """Count the pages not yet included in `counts_table`, by outcome. Reprocessed pages are counted only once."""
    new_outcomes = results.select("search_id", "outcome")
    if counts_table.exists():
        new_outcomes = new_outcomes.join(
            pages_table.read().filter(col("min_views") > min_views),
            "search_id",
            "left_anti",
        )
    elif pages_table.exists():
        new_outcomes = new_outcomes.union(
            pages_table.read().select(*new_outcomes.columns)
        )
    return new_outcomes.distinct().groupBy("outcome").count()


@job
def video_collect(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_views: int = MIN_VIEWS
) -> DataFrame:
    """Upsert popular English and Vietnamese videos from the search pages into the `videos` table.

    A video's channel comes from its earliest sighting, and its title and views from its latest. Works and queries are
    merged by set union, so out-of-order and duplicate pages are safe. `video_searches_read` tracks processed pages,
    so each run parses only new pages and rewrites only the affected videos.
    """
    store = Store(spark, store_dir)
    videos_table = store.table("videos", "video_id")
    pages_table = store.table("video_searches_read", "search_id")
    counts_table = store.table("video_search_outcomes")
    searches = read(spark, data_dir, "video_searches")
    # Pages processed with a higher `min_views` threshold may yield more videos, so they are reprocessed.
    is_fully_processed = col("min_views") <= min_views
    if pages_table.exists():
        pending_ids = searches.select("search_id").subtract(
            pages_table.read().filter(is_fully_processed).select("search_id")
        )
        pending_ids, min_search_id = save_with_metrics(pending_ids, F.min("search_id"))
        searches = searches.filter(col("search_id") >= min_search_id).join(
            pending_ids, "search_id", "left_semi"
        )
    results = checkpoint(parse_search_results(searches))
    videos = sightings_to_videos(sightings(results, min_views))
    with store.jointly() as label:
        run_concurrently(
            spark,
            partial(
                videos_table.merge,
                videos,
                lambda df: merge_videos(df, *set_union_aggregates()),
                label,
            ),
            partial(
                pages_table.append,
                project(results, "search_id", "outcome", min_views=lit(min_views)),
                label,
            ),
            partial(
                counts_table.append,
                _count_new_page_outcomes(results, pages_table, counts_table, min_views),
                label,
            ),
        )
    outcome_counts = dict.fromkeys(OUTCOMES, 0) | dict(
        counts_table.read().groupBy("outcome").sum("count").collect()
    )
    store.report("video_collect", {"pages": outcome_counts})
    output_columns = (
        "video_url",
        "channel_title",
        "channel_id",
        "title",
        "view_count",
        "raw_view_text",
        "language",
    )
    return format_video_listing(
        videos_table.read(), *output_columns, "first_seen_at", "last_seen_at"
    )


@job
def bridge_video_search(
    spark: SparkSession, data_dir: str, *, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return one row per video, work and query, with first-seen and last-seen timestamps and a sighting count.

    This normalizes the video table's two set columns into rows, so it scales to any number of works per video.
    """
    aggregates = named(
        first_seen_at=F.min("fetched_at"),
        last_seen_at=F.max("fetched_at"),
        sightings=count_distinct("search_id"),
    )
    video_sightings = sightings(
        parse_search_results(read(spark, data_dir, "video_searches")), min_views
    )
    return video_sightings.groupBy("video_id", "manga_id", "query").agg(*aggregates)


def aggregate_video_reach(video_sightings: DataFrame) -> DataFrame:
    """Compute video and channel counts, total views and the most viewed video for each work with sightings.

    Joining through distinct (work, video) pairs avoids collecting an array of works for each video.
    """
    videos = merge_videos(sightings_to_videos(video_sightings)).select(
        "video_id", "channel_id", "view_count", "language"
    )
    aggregates = named(
        videos=count("*"),
        vi_videos=count_if(col("language") == "vi"),
        channels=count_distinct("channel_id"),
        total_views=F.sum("view_count"),
        top_video_id=min_by("video_id", struct(-col("view_count"), "video_id")),
    )
    work_video_pairs = video_sightings.select("manga_id", "video_id").distinct()
    return (
        lookup(work_video_pairs, videos, "video_id")
        .groupBy("manga_id")
        .agg(*aggregates)
    )


@job
def manga_video_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's video, channel and view counts alongside its catalogue follow count.

    A video found for several works counts in full for each. View counts come from its latest sighting.
    """
    video_sightings = checkpoint(
        sightings(parse_search_results(read(spark, data_dir, "video_searches")))
    )
    return (
        get_current_works(
            read(spark, data_dir, "manga_docs"), title_en="attributes.title.en"
        )
        .drop("doc_id")
        .join(
            get_latest_stats(read(spark, data_dir, "stat_docs"), "follows"),
            "manga_id",
            "left",
        )
        .join(aggregate_video_reach(video_sightings), "manga_id", "left")
        .fillna(0, ["videos", "vi_videos", "channels", "total_views"])
    )
