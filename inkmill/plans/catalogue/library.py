"""The reading library: relational tables of works and their titles, tags, languages, creators, chapters and pages.

A load inserts only new keys. Writes to all tables are committed atomically, so readers never see
a partially loaded work or chapter.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
)

from inkmill.functions.links import cover_url
from inkmill.functions.text import or_default, preferred_text
from inkmill.functions.values import read_integer, read_time, format_timestamp
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import get_latest_per_key, lookup, union_all
from inkmill.operators.materialize import checkpoint
from inkmill.operators.nested import unnest_maps
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.catalogue.chapters import (
    get_first_manifests,
    build_page_images,
    filter_readable_chapters,
)
from inkmill.plans.catalogue.creators import (
    UNKNOWN_NAME,
    social_links,
    extract_work_credits,
)
from inkmill.plans.documents import (
    get_current_works,
    first_related_id,
    get_latest_stats,
    read_valid,
)
from inkmill.plans.warehouse.facts import flatten_chapters
from inkmill.sources.collections import read, read_or_empty
from inkmill.sources.store import Store, Table

LIBRARIAN = "librarian"

TABLE_KEYS = {
    "works": ("manga_id",),
    "alt_titles": ("manga_id", "language", "title"),
    "tags": ("manga_id", "tag_id"),
    "languages": ("manga_id", "language"),
    "creators": ("creator_id",),
    "social_links": ("creator_id",),
    "credits": ("manga_id", "creator_id"),
    "chapters": ("manga_id", "chapter_id"),
    "pages": ("chapter_id",),
    "downloads": ("user_id", "manga_id"),
}

# Maps each count column in the work overview to its source table.
_COUNTED_TABLES = {
    "alt_titles": "alt_titles",
    "tags": "tags",
    "languages": "languages",
    "creators": "credits",
    "chapters": "chapters",
}


def _get_table(store: Store, name: str) -> Table:
    return store.table(f"library/{name}", *TABLE_KEYS[name])


def _build_work_rows(
    works: DataFrame, cover_docs: DataFrame, stat_docs: DataFrame
) -> DataFrame:
    covers = project(cover_docs, cover_id="_id", file_name="data.attributes.fileName")
    work_rows = project(
        works,
        "manga_id",
        "type",
        title=preferred_text("attributes.title"),
        description=preferred_text("attributes.description"),
        cover_id=first_related_id("relationships", "cover_art"),
        original_language="attributes.originalLanguage",
        last_chapter="attributes.lastChapter",
        demographic="attributes.publicationDemographic",
        status="attributes.status",
        year=read_integer("attributes.year"),
        content_rating="attributes.contentRating",
        created_at=format_timestamp(read_time("attributes.createdAt")),
        updated_at=format_timestamp(read_time("attributes.updatedAt")),
    )
    return (
        work_rows.join(covers, "cover_id", "left")
        .withColumn("cover_url", cover_url("manga_id", "file_name"))
        .join(
            get_latest_stats(stat_docs, "rating_avg").withColumnRenamed(
                "rating_avg", "score"
            ),
            "manga_id",
            "left",
        )
        .drop("cover_id", "file_name")
    )


def _load_chapters(
    store: Store,
    works: DataFrame,
    chapter_docs: DataFrame,
    fetch_log: DataFrame,
    label: str,
) -> int:
    """Insert the works' new chapters and their pages, and return the number of new chapters without images."""
    chapter_rows = project(
        filter_readable_chapters(flatten_chapters(chapter_docs)).join(
            works, "manga_id", "left_semi"
        ),
        "manga_id",
        "chapter_id",
        "doc_id",
        chapter=or_default("chapter", ""),
        title=or_default("title", ""),
        language="translated_language",
        published_at=format_timestamp("publish_at"),
    )
    manifests = checkpoint(get_first_manifests(fetch_log))
    page_counts = project(
        manifests, "chapter_id", total_pages=nullif(array_size("files"), lit(0))
    )
    chapters = lookup(
        get_latest_per_key(chapter_rows, TABLE_KEYS["chapters"], "doc_id"),
        page_counts,
        "chapter_id",
    )
    new_chapters = _get_table(store, "chapters").insert_absent(chapters, label)
    _get_table(store, "pages").insert_absent(
        build_page_images(new_chapters, manifests), label
    )
    return new_chapters.filter("total_pages IS NULL").count()


def _build_creator_tables(
    works: DataFrame, creator_docs: DataFrame
) -> dict[str, DataFrame]:
    fetched_creators = creator_docs.filter("result = 'ok'").selectExpr(
        "_id AS creator_id", "data.attributes.*"
    )
    credits = extract_work_credits(works)
    credited_creators = fetched_creators.join(
        credits.select("creator_id").distinct(), "creator_id", "left_semi"
    )
    return {
        "creators": project(
            credited_creators,
            "creator_id",
            name=or_default("name", UNKNOWN_NAME),
            biography=or_default("biography.en", ""),
        ),
        "social_links": social_links(credited_creators),
        "credits": credits.join(fetched_creators, "creator_id", "left_semi"),
    }


def _explode_distinct(works: DataFrame, array_column: str, alias: str) -> DataFrame:
    return works.select(
        "manga_id", explode(array_distinct(array_column)).alias(alias)
    ).filter(isnotnull(alias))


def overview(store: Store) -> DataFrame:
    """Return each stored work with its row counts in the child tables."""
    child_rows = union_all(
        project(_get_table(store, table).read(), "manga_id", counted=lit(name))
        for name, table in _COUNTED_TABLES.items()
    )
    counts = child_rows.groupBy("manga_id").agg(
        *(count_if(col("counted") == name).alias(name) for name in _COUNTED_TABLES)
    )
    works = _get_table(store, "works").read()
    summaries = works.select(
        "manga_id",
        "title",
        "description",
        "cover_url",
        "score",
        "status",
        "year",
        "created_at",
    )
    return summaries.join(counts, "manga_id", "left").fillna(0, list(_COUNTED_TABLES))


def load_works(
    store: Store, data_dir: str, user_id: str, work_ids: Sequence[str]
) -> None:
    """Insert the given works (all if `work_ids` is empty) and their related rows, and record the user's downloads."""
    spark = store.spark
    read_collection = partial(read, spark, data_dir)
    documents = read_collection("manga_docs").filter(
        col("id").isin(*work_ids) if work_ids else "true"
    )
    works = checkpoint(
        get_current_works(documents, "type", "attributes", "relationships")
    )

    tags = _explode_distinct(works, "attributes.tags.id", "tag_id")
    known_tags = project(read_collection("tag_docs"), tag_id="_id")
    unknown_tags = tags.join(known_tags, "tag_id", "left_anti")
    alt_titles = unnest_maps(works, "attributes.altTitles", "language", "title").filter(
        "title IS NOT NULL"
    )
    tables = {
        "works": _build_work_rows(
            works, read_collection("cover_docs"), read_collection("stat_docs")
        ),
        "alt_titles": alt_titles.select(*TABLE_KEYS["alt_titles"]).distinct(),
        "tags": tags.join(known_tags, "tag_id", "left_semi"),
        "languages": _explode_distinct(
            works, "attributes.availableTranslatedLanguages", "language"
        ),
        **_build_creator_tables(works, read_collection("creator_docs")),
        "downloads": project(works, "manga_id", user_id=lit(user_id)),
    }
    chapter_inputs = read_valid(spark, data_dir, "chapter_docs"), read_or_empty(
        spark, data_dir, "fetch_log"
    )
    with store.jointly("library") as label:
        num_chapters_without_images, num_skipped_tags, *_ = run_concurrently(
            spark,
            partial(_load_chapters, store, works, *chapter_inputs, label),
            lambda: store.table("library/unknown_tags")
            .replace(unknown_tags, label)
            .count(),
            *(
                partial(_get_table(store, name).insert_absent, df, label)
                for name, df in tables.items()
            ),
        )
    store.report(
        "library_load",
        {
            "unknown_tags_skipped": num_skipped_tags,
            "chapters_without_images": num_chapters_without_images,
        },
    )


@job
def library_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user_id: str = LIBRARIAN,
    work_ids: Sequence[str] = (),
) -> DataFrame:
    """Load works into the reading library for a user, and return an overview of every stored work.

    All works are loaded unless `work_ids` is given. Tags missing from the tag collection are skipped
    and recorded in `library/unknown_tags`.
    """
    store = Store(spark, store_dir)
    load_works(store, data_dir, user_id, work_ids)
    return overview(store)


@job
def library_chapters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    work_ids: Sequence[str] = (),
) -> DataFrame:
    """Load works into the reading library, and return its chapters with page counts and first and last page URLs.

    Pages are written only when their chapter is first inserted. Chapters whose images weren't fetched have no pages.
    """
    store = Store(spark, store_dir)
    load_works(store, data_dir, LIBRARIAN, work_ids)
    first_and_last_pages = (
        _get_table(store, "pages").read().filter("page_number IN (1, total_pages)")
    )
    page_urls = first_and_last_pages.groupBy("chapter_id", "total_pages").agg(
        *named(
            first_page_url=min_by("page_url", "page_number"),
            last_page_url=max_by("page_url", "page_number"),
        )
    )
    return lookup(
        _get_table(store, "chapters").read().drop("doc_id"),
        page_urls,
        ["chapter_id", "total_pages"],
    )
