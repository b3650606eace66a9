"""Popularity and activity metrics: trending works, tags, translation groups, follows and review authors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    percentile_approx,
    when,
    year,
)

from inkmill.functions.text import null_if_empty, or_default
from inkmill.functions.values import utc_literal, week_start
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import get_latest_per_key, lookup, top_per_group
from inkmill.plans.documents import (
    SNAPSHOT_ORDER,
    chapter_id,
    get_current_entities,
    get_current_works,
    get_latest_stats,
    read_valid,
    related_ids,
    snapshots,
)
from inkmill.plans.warehouse.facts import flatten_chapters
from inkmill.sources.collections import read
from inkmill.sources.store import Store

# Percentiles have a rank error of at most 1/2000, and distinct counts have a standard error of 0.8%.
PERCENTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 14


def _get_weekly_follows(stat_docs: DataFrame) -> DataFrame:
    valid_snapshots = snapshots(stat_docs).filter("follows IS NOT NULL")
    return project(
        valid_snapshots,
        "manga_id",
        "follows",
        *SNAPSHOT_ORDER,
        week_start=week_start("snapshot_time")
    )


def compute_weekly_gains(stat_docs: DataFrame) -> DataFrame:
    """Return each work's end-of-week `follows` and week-over-week `gain`, which is null if the prior week is missing."""
    latest_per_week = get_latest_per_key(
        _get_weekly_follows(stat_docs), ["manga_id", "week_start"], SNAPSHOT_ORDER
    )
    # Each work now has one row per week, so window partition size is bounded by the number of weeks.
    window = Window.partitionBy("manga_id").orderBy("week_start")
    follows = col("follows")
    is_consecutive_week = datediff("week_start", lag("week_start").over(window)) == 7
    gain = when(is_consecutive_week, follows - lag(follows).over(window))
    return project(latest_per_week, "manga_id", "week_start", "follows", gain=gain)


@job
def trending_manga(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Overwrite the `trending_manga` table with the works that gained the most follows in each week.

    A gain is the difference in end-of-week follows between two consecutive weeks. Weeks start on Monday.
    """
    gains = compute_weekly_gains(read(spark, data_dir, "stat_docs")).filter("gain > 0")
    top_gains = top_per_group(gains, "week_start", [desc("gain"), "manga_id"], count)
    titles = get_current_works(
        read(spark, data_dir, "manga_docs"), title_en="attributes.title.en"
    )
    gains_with_titles = top_gains.join(titles, "manga_id", "left")
    trending = gains_with_titles.select(
        "week_start", "position", "manga_id", "title_en", "follows", "gain"
    )
    return Store(spark, store_dir).table("trending_manga").replace(trending)


@job
def follows_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of follows per original language and week.

    These serve as popularity benchmarks for comparable works. Every snapshot with a valid follow count is included,
    and each percentile is an observed value, without interpolation.
    """
    languages = get_current_works(
        read(spark, data_dir, "manga_docs"),
        language=null_if_empty("attributes.originalLanguage"),
    )
    percentiles = percentile_approx("follows", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        lookup(
            _get_weekly_follows(read(spark, data_dir, "stat_docs")),
            languages,
            "manga_id",
        )
        .groupBy(
            or_default("language", "unknown").alias("original_language"), "week_start"
        )
        .agg(
            *named(
                snapshots=F.count("*"),
                p50=percentiles[0],
                p90=percentiles[1],
                p99=percentiles[2],
            )
        )
    )


@job
def reviewer_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct review authors per source and week, with totals under 'all'.

    One HyperLogLog sketch is built per source and week, and the totals are unions of those sketches.
    """
    records = project(
        read(spark, data_dir, "source_records"),
        "source",
        "reviews.user",
        week=week_start("fetched_at"),
    )
    sketches = (
        records.withColumn("user", explode("user"))
        .filter("user != ''")
        .groupBy("source", "week")
        .agg(hll_sketch_agg("user", DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    estimates = sketches.cube("source", "week").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewers")
    )
    return estimates.withColumn("week", col("week").cast("string")).fillna("all")


@job
def latest_statistics(
    spark: SparkSession, data_dir: str, *, work_ids: Sequence[str] = ()
) -> DataFrame:
    """Return the follows and ratings from each work's latest snapshot, optionally filtered to `work_ids`."""
    stat_docs = read(spark, data_dir, "stat_docs")
    snapshots_df = snapshots(
        stat_docs.filter(col("mangaId").isin(*work_ids)) if work_ids else stat_docs
    )
    return get_latest_per_key(snapshots_df, "manga_id", SNAPSHOT_ORDER)


@job
def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate work counts, follows, ratings and chapters per tag.

    Each work contributes its current document and latest snapshot. The mean rating isn't weighted by follows.
    """
    read_collection = partial(read_valid, spark, data_dir)
    chapters_by_work = read_collection("chapter_docs").groupBy(
        col("mangaId").alias("manga_id")
    )
    works = (
        get_current_works(
            read_collection("manga_docs"),
            "attributes.status",
            tags=array_distinct("attributes.tags.id"),
        )
        .join(
            get_latest_stats(read_collection("stat_docs"), "follows", "rating_avg"),
            "manga_id",
            "left",
        )
        .join(
            chapters_by_work.agg(count_distinct(chapter_id()).alias("chapters")),
            "manga_id",
            "left",
        )
    )
    metrics = named(
        works=F.count("*"),
        completed_works=count_if(col("status") == "completed"),
        total_follows=F.sum("follows"),
        # A tag's works span many tasks. Sum as decimals so the result doesn't depend on task completion order.
        avg_rating=expr(
            "try_divide(double(sum(cast(rating_avg AS decimal(28, 12)))), count(rating_avg))"
        ),
        total_chapters=F.sum("chapters"),
    )
    return (
        project(
            read_collection("tag_docs"),
            tag_id="_id",
            name_en="attributes.name.en",
            tag_group="attributes.group",
        )
        .join(
            works.withColumn("tag_id", explode("tags")).groupBy("tag_id").agg(*metrics),
            "tag_id",
            "left",
        )
        .fillna(0, ["works", "completed_works", "total_follows", "total_chapters"])
    )


def aggregate_group_releases(chapter_docs: DataFrame, before: str) -> DataFrame:
    """Count the distinct `chapters` published before a cutoff, and their `pages`, per group, year, work and language."""
    group_ids = array_distinct(related_ids("relationships", "scanlation_group"))
    published_chapters = project(
        flatten_chapters(chapter_docs.withColumn("groups", group_ids), "groups").filter(
            col("publish_at") < utc_literal(before)
        ),
        "chapter_id",
        "doc_id",
        "manga_id",
        "pages",
        "groups",
        year=year("publish_at"),
        language="translated_language",
    )
    return (
        get_latest_per_key(published_chapters, "chapter_id", "doc_id")
        .withColumn("group_id", explode("groups"))
        .groupBy("group_id", "year", "manga_id", "language")
        .agg(*named(chapters=F.count("*"), pages=F.sum("pages")))
    )


@job
def group_release_activity(
    spark: SparkSession, data_dir: str, *, before: str = "2025-09-01"
) -> DataFrame:
    """Return published chapter, work and page counts and the main language per translation group and year.

    The `before` cutoff excludes chapters that are announced but not yet published. Chapters are deduplicated, and a
    chapter shared by several groups counts for each of them.
    """
    key = ["group_id", "year"]
    # Subtotals by language and by work come from one aggregation, so the chapters are read once.
    subtotals = (
        aggregate_group_releases(read_valid(spark, data_dir, "chapter_docs"), before)
        .groupingSets(
            [[*key, "language"], [*key, "manga_id"]], *key, "language", "manga_id"
        )
        .agg(*named(chapters=F.sum("chapters"), pages=F.sum("pages")))
    )
    activity = subtotals.groupBy(*key).agg(
        expr("sum(chapters) FILTER (WHERE manga_id IS NULL) AS chapters"),
        expr("count(manga_id) AS works"),
        expr("coalesce(sum(pages) FILTER (WHERE manga_id IS NULL), 0) AS pages"),
        expr(
            "min_by(language, (-chapters, language)) FILTER (WHERE language != '') AS main_language"
        ),
    )
    group_names = get_current_entities(
        read(spark, data_dir, "group_docs"),
        "group_id",
        group_name="data.attributes.name",
    )
    return activity.join(group_names, "group_id", "left").select(
        *key, "group_name", *activity.drop(*key).columns
    )
