"""Plan the video site crawl: generate search tasks per work, track their progress and select videos to visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    ifnull,
    lit,
    transform,
)

from inkmill.functions.lists import entry_count, join_non_null
from inkmill.functions.text import collapsed, null_if_empty, present
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.nested import unnest
from inkmill.plans.documents import get_current_works
from inkmill.plans.videos.cards import SEARCH_ORDER, parse_search_results, sightings
from inkmill.plans.videos.details import select_caption_track
from inkmill.sources.collections import read
from inkmill.sources.store import Store

SEARCH_LANGUAGES = ("en", "vi")
QUERY_SUFFIX = " manga"


def _search_titles() -> Column:
    """Return a work document's distinct titles in `SEARCH_LANGUAGES`, with main titles before alternatives."""
    title_maps = concat(
        array("attributes.title"), ifnull("attributes.altTitles", array())
    )
    titles = flatten(
        transform(
            title_maps,
            lambda title_map: array(*(title_map[code] for code in SEARCH_LANGUAGES)),
        )
    )
    return array_distinct(F.filter(transform(titles, collapsed), present))


def _build_query(title: Column | str) -> Column:
    return concat(title, lit(QUERY_SUFFIX))


@job
def video_search_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    queries_per_work: int | None = None,
) -> DataFrame:
    """Store a search task for each distinct English and Vietnamese title of each work."""
    works = get_current_works(
        read(spark, data_dir, "manga_docs"), titles=_search_titles()
    )
    titles = unnest(works, "titles", "title")
    if queries_per_work is not None:
        titles = titles.filter(col("position") <= queries_per_work)
    tasks = project(
        titles, "manga_id", "position", "title", query=_build_query("title")
    )
    return Store(spark, store_dir).table("video_search_tasks").replace(tasks)


@job
def canonical_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's canonical title (English, falling back to Vietnamese, then its id) and its other titles."""
    titles = (
        null_if_empty(collapsed(f"attributes.title.{language}"))
        for language in SEARCH_LANGUAGES
    )
    works = get_current_works(
        read(spark, data_dir, "manga_docs"),
        title=coalesce(*titles, "id"),
        titles=_search_titles(),
    )
    return project(
        works,
        "manga_id",
        "title",
        other_titles=join_non_null(array_remove("titles", col("title")), "\n"),
    )


@job
def video_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each work's completed search tasks and the videos found on their latest result pages.

    A task is complete once attempted, regardless of outcome. A video found by two searches is counted twice.
    """
    task_keys = ["manga_id", "query"]
    searches = read(spark, data_dir, "video_searches")
    works = get_current_works(
        read(spark, data_dir, "manga_docs"), titles=_search_titles()
    )
    titles = project(works, "manga_id", title=explode_outer("titles"))
    video_counts = (
        sightings(parse_search_results(searches))
        .groupBy("search_id")
        .agg(count_distinct("video_id").alias("videos"))
    )
    completed = get_latest_per_key(
        searches.select(*task_keys, *SEARCH_ORDER), task_keys, SEARCH_ORDER
    ).join(video_counts, "search_id", "left")
    task_count = count("query")
    completed_count = count("search_id")
    aggregates = named(
        tasks=task_count,
        done=completed_count,
        pending=task_count - completed_count,
        complete=(task_count > 0) & (task_count == completed_count),
        upserted=expr("coalesce(sum(videos), 0)"),
    )
    return (
        project(titles, "manga_id", query=_build_query("title"))
        .join(completed, task_keys, "left")
        .groupBy("manga_id")
        .agg(*aggregates)
    )


@job
def video_visit_plan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the videos with sightings that still need comments or a transcript fetched, with their view counts."""
    video_sightings = sightings(
        parse_search_results(read(spark, data_dir, "video_searches"))
    )
    videos = get_latest_per_key(
        video_sightings.select("video_id", "view_count", *SEARCH_ORDER),
        "video_id",
        SEARCH_ORDER,
    )
    aggregates = named(
        visits=count_distinct("detail_id"),
        needs_comments=bool_and(entry_count("comments.likeCount") == 0),
        needs_transcript=bool_and(select_caption_track(col("captions")).isNull()),
    )
    plan = (
        videos.drop(*SEARCH_ORDER)
        .join(
            read(spark, data_dir, "video_details").groupBy("video_id").agg(*aggregates),
            "video_id",
            "left",
        )
        .fillna({"visits": 0, "needs_comments": True, "needs_transcript": True})
        .filter("needs_comments OR needs_transcript")
    )
    return Store(spark, store_dir).table("video_visit_plan").replace(plan)
