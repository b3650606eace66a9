"""Ingest the catalogue responses fetched by the backfill into the stored collections.

Jobs insert only documents missing from both the store and the raw collection, so they are safe to rerun as both grow.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when
from pyspark.sql.types import ArrayType, MapType

from inkmill.functions.lists import entry_count
from inkmill.functions.shapes import TEXT, select_fields, record
from inkmill.functions.text import or_default
from inkmill.functions.values import epoch_seconds, iso_text
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import (
    count_by,
    get_earliest_per_key,
    get_latest_per_key,
    lookup,
)
from inkmill.operators.materialize import checkpoint
from inkmill.operators.nested import unnest, unnest_map
from inkmill.operators.paging import pages_read
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.responses import (
    FETCH_ORDER,
    count_outcomes,
    parse_good_json,
    json_outcome,
    of_kind,
    filter_requests_with_ids,
    with_json,
)
from inkmill.plans.warehouse.facts import flatten_chapters, flatten_statistics
from inkmill.sources import schemas
from inkmill.sources.collections import Collection, read
from inkmill.sources.store import Store

NOT_FOUND = "404 - Manga not found"

STATISTICS_RESPONSE = record(statistics=MapType(TEXT, schemas.STATISTICS_METRICS))
CHAPTER_FEED_RESPONSE = record(
    data=ArrayType(
        select_fields(schemas.CHAPTER, "id", "type", "attributes", "relationships")
    )
)
WORK_RESPONSE = record(data=select_fields(schemas.RELATED, "relationships"))


def build_snapshot_documents(responses: DataFrame) -> DataFrame:
    """Build one document per work and epoch second from parsed statistics responses, keeping the earliest."""
    snapshot_time = epoch_seconds("fetched_at").cast("string")
    entries = project(
        unnest_map(responses, "json.statistics", "mangaId", "statistics"),
        *FETCH_ORDER,
        "mangaId",
        "source",
        "statistics",
        _id=concat("mangaId", lit("_"), snapshot_time),
        snapshotTime=snapshot_time,
    )
    documents = get_earliest_per_key(entries, "_id", FETCH_ORDER).withColumn(
        "fetched_at", iso_text("fetched_at")
    )
    return documents.select(*schemas.STATISTICS.names)


@job
def statistics_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append a snapshot for each work in the batched statistics responses; return the new snapshots.

    Snapshots are keyed by work id and fetch time in seconds, so every new fetch extends the work's time series.
    """
    store = Store(spark, store_dir)
    parsed = with_json(
        of_kind(read(spark, data_dir, "fetch_log"), "statistics"), STATISTICS_RESPONSE
    )
    parsed = project(
        parsed, *FETCH_ORDER, "source", "json", outcome=json_outcome(isnotnull("json"))
    )
    collection = Collection(store, data_dir, "stat_docs")
    responses = checkpoint(parsed)
    inserted, outcome_counts = run_concurrently(
        spark,
        partial(collection.insert_absent, build_snapshot_documents(responses)),
        partial(count_outcomes, responses),
    )
    store.report("statistics_ingest", {"responses": outcome_counts})
    return project(
        flatten_statistics(inserted),
        "stat_id",
        "manga_id",
        "snapshot_time",
        "follows",
        "rating_avg",
        "rating_bayesian",
        replies_count="comments_replies_count",
    )


def get_latest_feed_pages(fetch_log: DataFrame) -> DataFrame:
    """Return the latest successful response per work and chapter feed page, dropping it if it has no chapters."""
    responses = parse_good_json(
        filter_requests_with_ids(fetch_log, "chapter_feed"), CHAPTER_FEED_RESPONSE
    )
    pages = project(
        responses, *FETCH_ORDER, "page", mangaId="source_id", chapters="json.data"
    )
    return get_latest_per_key(pages, ["mangaId", "page"], FETCH_ORDER).filter(
        entry_count("chapters") > 0
    )


def build_chapter_documents(pages: DataFrame) -> DataFrame:
    """Build one document per chapter, with its `feed_page`, from each feed's consecutive pages starting at page 1."""
    exploded = unnest(pages_read(pages, ["mangaId"]), "chapters").filter(
        "entry.id != ''"
    )
    chapters = project(
        exploded,
        "entry.*",
        "mangaId",
        "position",
        _id="entry.id",
        feed_page="page",
        fetched_at=iso_text("fetched_at"),
    )
    return get_earliest_per_key(
        chapters, "_id", ["mangaId", "feed_page", "position"]
    ).select(*schemas.CHAPTER.names, "feed_page")


@job
def chapter_feed_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert feed chapters for works with no stored chapters; return the inserted chapters.

    Each feed is read from page 1 until a page is missing or empty, since pages after a gap are unreliable. A
    chapter that appears in several feeds is assigned to the work with the smallest id.
    """
    collection = Collection(Store(spark, store_dir), data_dir, "chapter_docs")
    pages = checkpoint(get_latest_feed_pages(read(spark, data_dir, "fetch_log")))
    pending_pages = lookup(
        pages, collection.read().select("mangaId").distinct(), "mangaId", "left_anti"
    )
    inserted = flatten_chapters(
        collection.insert_absent(build_chapter_documents(pending_pages)), "feed_page"
    )
    return inserted.selectExpr(
        "chapter_id",
        "manga_id",
        "feed_page AS page",
        "volume",
        "chapter",
        "title",
        "translated_language",
        "publish_at",
        "fetched_at",
    )


def build_related_documents(fetch_log: DataFrame) -> DataFrame:
    """Build a document per requested work from its first successful or 404 response; `fetch_id` is null if none."""
    responses = with_json(filter_requests_with_ids(fetch_log, "manga"), WORK_RESPONSE)
    is_not_found = col("http_code") == 404
    is_terminal = or_default(isnotnull("json") | is_not_found, False)
    attempts = project(
        responses,
        "fetched_at",
        "json.data.relationships",
        _id="source_id",
        failed=~is_terminal,
        fetch_id=when(is_terminal, col("fetch_id")),
        error=when(is_not_found, NOT_FOUND),
    )
    documents = get_earliest_per_key(
        attempts, "_id", ["failed", *FETCH_ORDER]
    ).withColumn("fetched_at", iso_text("fetched_at"))
    return documents.select(*schemas.RELATED.names, "fetch_id")


@job
def related_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert relationships for newly fetched works and tombstones for 404s; return a row per work in the collection.

    A tombstone (origin 'marker') counts as fetched, so the backfill doesn't request that work again.
    """
    store = Store(spark, store_dir)
    collection = Collection(store, data_dir, "related_docs")
    stored_ids = project(collection.read(), "_id", is_stored=lit(True))
    outcome = (
        when(col("is_stored"), "skipped")
        .when(isnull("fetch_id"), "failed")
        .otherwise("processed")
    )
    requested = build_related_documents(read(spark, data_dir, "fetch_log")).join(
        stored_ids, "_id", "left"
    )
    requested = checkpoint(requested.withColumn("outcome", outcome))
    _, outcome_counts = run_concurrently(
        spark,
        partial(
            collection.insert_absent,
            requested.filter("outcome = 'processed'").drop("is_stored", "outcome"),
        ),
        partial(count_by, requested, "outcome", ("processed", "skipped", "failed")),
    )
    store.report("related_ingest", outcome_counts)
    return project(
        collection.read(),
        manga_id="_id",
        origin=when(isnull("fetch_id"), "stored")
        .when(isnull("error"), "fetched")
        .otherwise("marker"),
        fetch_id="fetch_id",
        error="error",
        relationship_count=entry_count("relationships"),
        manga_links=entry_count(
            F.filter("relationships.type", lambda kind: kind == "manga")
        ),
    )
