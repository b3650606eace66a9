"""Popularity mart pipeline: build dimension, bridge and fact tables from raw documents, aggregate and validate."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count_distinct,
    datediff,
    expr,
    sort_array,
    struct,
    try_divide,
)

from inkmill.functions.text import null_if_empty, or_default
from inkmill.jobs import job
from inkmill.operators.checks import summarize_checks, find_failing_values
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import read_valid
from inkmill.plans.quality.quarantine import quarantine
from inkmill.plans.warehouse.bridges import (
    creator_biographies,
    related_edges,
    work_tags,
)
from inkmill.plans.warehouse.dimensions import flatten_tags, flatten_works
from inkmill.plans.warehouse.expectations import EXPECTATIONS
from inkmill.plans.warehouse.facts import flatten_chapters, flatten_statistics
from inkmill.sources.store import Store

MART_TABLE = "fact_manga_popularity"

# Persisted warehouse tables: table name -> (source collection, transformation).
TABLES = {
    "fact_chapters": ("chapter_docs", flatten_chapters),
    "fact_statistics": ("stat_docs", flatten_statistics),
    "dim_manga": ("manga_docs", flatten_works),
    "dim_tag": ("tag_docs", flatten_tags),
    "bridge_manga_tag": ("manga_docs", work_tags),
    "bridge_manga_related": ("related_docs", related_edges),
    "bridge_creator_biography": ("creator_docs", creator_biographies),
}
MART_INPUTS = (
    "fact_chapters",
    "fact_statistics",
    "dim_manga",
    "dim_tag",
    "bridge_manga_tag",
    "bridge_manga_related",
)


def aggregate_popularity(fact_statistics: DataFrame) -> DataFrame:
    """Aggregate all statistics rows of each work into average ratings, average replies and total follows."""
    return fact_statistics.groupBy("manga_id").agg(
        *named(
            avg_rating=avg("rating_avg"),
            avg_bayesian_rating=avg("rating_bayesian"),
            total_follows=F.sum("follows"),
            avg_comments_replies=avg("comments_replies_count"),
        )
    )


def days_per_chapter(
    first_published: Column, last_published: Column, chapter_count: Column
) -> Column:
    """Divide the days between first and last publication by the chapter count. Return 0 if the dates are missing."""
    return or_default(
        try_divide(datediff(last_published, first_published), chapter_count), 0.0
    )


def aggregate_chapters(fact_chapters: DataFrame) -> DataFrame:
    """Compute each work's distinct chapter count, publication date range and release cadence."""
    chapter_count = count_distinct("chapter_id")
    first_published = F.min("publish_at")
    last_published = F.max("publish_at")
    return fact_chapters.groupBy("manga_id").agg(
        *named(
            num_chapters=chapter_count,
            first_chapter_publish_date=first_published,
            last_chapter_publish_date=last_published,
            avg_days_between_chapters=days_per_chapter(
                first_published, last_published, chapter_count
            ),
        )
    )


def _concat_sorted_words(words: DataFrame, name: str) -> DataFrame:
    """Sort and concatenate each work's non-empty `word` values, preserving duplicates.

    Duplicates are pre-aggregated into counts, so each collected list is bounded by the vocabulary size.
    """
    return (
        words.filter("word != ''")
        .groupBy("manga_id", "word")
        .agg(expr("int(count(*))").alias("times"))
        .groupBy("manga_id")
        .agg(sort_array(collect_list(struct("word", "times"))).alias("words"))
        .selectExpr(
            "manga_id",
            f"array_join(flatten(transform(words, w -> array_repeat(w.word, w.times))), ', ') AS {name}",
        )
    )


def aggregate_tags(bridge_manga_tag: DataFrame, dim_tag: DataFrame) -> DataFrame:
    """Concatenate the English tag names of each work."""
    tag_names = project(dim_tag, "tag_id", word="name_en").distinct()
    return _concat_sorted_words(
        lookup(bridge_manga_tag, tag_names, "tag_id", "inner"), "tags_list"
    )


def aggregate_related(bridge_manga_related: DataFrame) -> DataFrame:
    """Count each work's distinct related entities and list its relation types."""
    edges = project(
        bridge_manga_related,
        "entity_id",
        manga_id="related_group_id",
        word="relation_type",
    )
    counts = edges.groupBy("manga_id").agg(
        count_distinct(null_if_empty("entity_id")).alias("num_related_manga")
    )
    return counts.join(_concat_sorted_words(edges, "related_types"), "manga_id", "left")


def join_work_measures(
    dim_manga: DataFrame, measures: DataFrame, evenly_bucketed: bool = False
) -> DataFrame:
    """Left join work documents to `measures` on `manga_id`, filling null numeric measures with 0."""
    works = project(
        dim_manga,
        "doc_id",
        "manga_id",
        "title_en",
        "year",
        "status",
        "demographic",
        "content_rating",
        "original_language",
        manga_created_at="created_at",
        manga_updated_at="updated_at",
    )
    joined = (
        works.join(measures, "manga_id", "left")
        if evenly_bucketed
        else lookup(works, measures, "manga_id")
    )
    return joined.select(*works.columns, *measures.columns[1:]).fillna(
        0, measures.columns
    )


def build_mart(
    tables: Mapping[str, DataFrame],
    only_related_works: bool = False,
    evenly_bucketed: bool = False,
) -> DataFrame:
    """Build the mart from `MART_INPUTS`. Related entities include people and covers unless `only_related_works` is set.

    The measures have one row per work and are already partitioned by `manga_id`, so they are joined together first.
    The documents can be heavily skewed by work, so they are joined only once. That join shuffles so that skewed
    partitions can be split, unless `evenly_bucketed` indicates that the documents are bucketed by work without skew.
    """
    related = tables["bridge_manga_related"].filter(
        "entity_type = 'manga'" if only_related_works else "true"
    )
    measures = (
        tables["dim_manga"]
        .select("manga_id")
        .distinct()
        .join(aggregate_popularity(tables["fact_statistics"]), "manga_id", "left")
        .join(aggregate_chapters(tables["fact_chapters"]), "manga_id", "left")
        .join(
            aggregate_tags(tables["bridge_manga_tag"], tables["dim_tag"]),
            "manga_id",
            "left",
        )
        .join(aggregate_related(related), "manga_id", "left")
    )
    return join_work_measures(tables["dim_manga"], measures, evenly_bucketed)


def _rebuild_table(store: Store, data_dir: str, name: str) -> DataFrame:
    collection, flatten = TABLES[name]
    return store.table(name).replace(
        flatten(read_valid(store.spark, data_dir, collection))
    )


def _run_quality_checks(
    store: Store, tables: Mapping[str, DataFrame], failures_table: str
) -> DataFrame:
    expectations = {name: EXPECTATIONS[name] for name in tables}
    failures = store.table(failures_table).replace(
        find_failing_values(store.spark, tables, expectations)
    )
    return summarize_checks(failures, expectations)


def _rebuild_mart(store: Store, data_dir: str, only_related_works: bool) -> DataFrame:
    run_concurrently(
        store.spark,
        *(partial(_rebuild_table, store, data_dir, name) for name in MART_INPUTS),
    )
    tables = {name: store.table(name).read() for name in MART_INPUTS}
    mart = store.table(MART_TABLE).replace(build_mart(tables, only_related_works))
    check_results = _run_quality_checks(
        store, {MART_TABLE: mart}, "mart_test_failures"
    ).collect()
    store.report(
        "mart_tests",
        {f"{row.column_name}.{row.test}": row.failures for row in check_results},
    )
    return mart


@job
def popularity_mart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    only_related_works: bool = False,
) -> DataFrame:
    """Rebuild the popularity mart: ratings, follows, release cadence, tags and relations per work document.

    Ratings are averaged and follows are summed over all of a work's statistics, not just the latest. Persists
    the six input tables, the rejected documents, the mart, and the values that fail the mart's data quality checks.
    """
    store = Store(spark, store_dir)
    mart, _ = run_concurrently(
        spark,
        partial(_rebuild_mart, store, data_dir, only_related_works),
        partial(
            quarantine,
            store,
            data_dir,
            ["manga_docs", "chapter_docs", "stat_docs"],
            "mart_rejects",
        ),
    )
    return mart


@job
def warehouse_tests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the warehouse tables and write the failing values to `test_failures`.

    Existing tables are checked as is, and missing tables are built first. If the mart has not been
    persisted, a partial mart covering the checked columns is derived instead.
    """
    store = Store(spark, store_dir)
    missing_tables = [
        name
        for name in EXPECTATIONS
        if name in TABLES and not store.table(name).exists()
    ]
    run_concurrently(
        spark,
        *(partial(_rebuild_table, store, data_dir, name) for name in missing_tables),
    )
    tables = {
        name: store.table(name).read()
        for name in EXPECTATIONS
        if store.table(name).exists()
    }
    if MART_TABLE not in tables:
        tables[MART_TABLE] = join_work_measures(
            tables["dim_manga"], aggregate_popularity(tables["fact_statistics"])
        )
    return _run_quality_checks(store, tables, "test_failures")
