"""Reader-facing chapter data: tables of contents, preferred translations and page images.

Jobs process all works unless `work_ids` is given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from inkmill.functions.lists import join_non_null
from inkmill.functions.shapes import TEXT, record
from inkmill.functions.text import null_if_empty, or_default
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import get_earliest_per_key, get_latest_per_key, lookup
from inkmill.operators.nested import unnest
from inkmill.plans.documents import read_valid
from inkmill.plans.responses import (
    FETCH_ORDER,
    parse_good_json,
    filter_requests_with_ids,
)
from inkmill.plans.warehouse.facts import flatten_chapters
from inkmill.sources.collections import read
from inkmill.sources.store import Store

# Supported reading languages and their display labels, in order of preference.
READING_LANGUAGES = {"vi": "Vietnamese Translation", "en": "English Translation"}

MANIFEST_SCHEMA = record(
    result=TEXT,
    baseUrl=TEXT,
    chapter=record(hash=TEXT, data=ArrayType(TEXT), dataSaver=ArrayType(TEXT)),
)


def filter_readable_chapters(chapters: DataFrame) -> DataFrame:
    """Filter chapter facts to the supported reading languages."""
    return chapters.filter(col("translated_language").isin(*READING_LANGUAGES))


def select_preferred_translations(chapters: DataFrame) -> DataFrame:
    """Select the smallest chapter id in the most preferred available language for each work and chapter label."""
    languages = lit(list(READING_LANGUAGES))
    candidates = project(
        filter_readable_chapters(chapters),
        "manga_id",
        "chapter_id",
        chapter=or_default("chapter", "Unknown"),
        preference=array_position(languages, col("translated_language")).cast("int"),
    )
    preferred = candidates.groupBy("manga_id", "chapter").agg(
        *named(
            best=F.min(struct("preference", "chapter_id")),
            candidates=count_distinct("chapter_id"),
        )
    )
    return project(
        preferred,
        "manga_id",
        "chapter",
        language=element_at(languages, col("best.preference")),
        label=element_at(lit(list(READING_LANGUAGES.values())), col("best.preference")),
        chapter_id="best.chapter_id",
        candidates="candidates",
    )


def build_table_of_contents(chapters: DataFrame) -> DataFrame:
    """Aggregate uploads by work, language, volume and chapter label, and add each volume's total upload count."""
    volume_keys = ["manga_id", "language", "volume"]
    uploads = project(
        chapters,
        "manga_id",
        "chapter_id",
        language=or_default(null_if_empty("translated_language"), "none"),
        volume=or_default(null_if_empty("volume"), "none"),
        chapter=or_default(null_if_empty("chapter"), "none"),
    ).distinct()
    chapter_ids = collect_list("chapter_id")
    entries = uploads.groupBy(*volume_keys, "chapter").agg(
        *named(
            uploads=count("*"), chapter_ids=join_non_null(sort_array(chapter_ids), ",")
        )
    )
    return lookup(
        entries,
        uploads.groupBy(*volume_keys).agg(count("*").alias("volume_uploads")),
        volume_keys,
    )


def get_first_manifests(fetch_log: DataFrame, quality: str = "data") -> DataFrame:
    """Return the image `folder` and `files` from each chapter's first manifest. `quality` is 'data' or 'dataSaver'."""
    manifests = project(
        parse_good_json(
            filter_requests_with_ids(fetch_log, "images"), MANIFEST_SCHEMA
        ).filter("json.result = 'ok'"),
        *FETCH_ORDER,
        chapter_id="source_id",
        folder=concat(
            "json.baseUrl", lit(f"/{quality}/"), "json.chapter.hash", lit("/")
        ),
        files=col("json.chapter")[quality],
    )
    return get_earliest_per_key(manifests, "chapter_id", FETCH_ORDER)


def build_page_images(chapters: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build numbered page rows from the output of `get_first_manifests`. `chapters` must have a `language` column."""
    latest_chapters = get_latest_per_key(
        chapters.select("chapter_id", "doc_id", "manga_id", "language"),
        "chapter_id",
        "doc_id",
    )
    chapter_manifests = manifests.join(latest_chapters, "chapter_id")
    return project(
        unnest(
            chapter_manifests.withColumn("total_pages", array_size("files")), "files"
        ),
        "chapter_id",
        page_number="position",
        manga_id="manga_id",
        language="language",
        total_pages="total_pages",
        page_url=concat("folder", "entry"),
    )


def _read_chapter_facts(
    spark: SparkSession, data_dir: str, work_ids: Sequence[str]
) -> DataFrame:
    chapters = flatten_chapters(read_valid(spark, data_dir, "chapter_docs"))
    return chapters.filter(col("manga_id").isin(*work_ids)) if work_ids else chapters


@job
def preferred_chapters(
    spark: SparkSession, data_dir: str, *, work_ids: Sequence[str] = ()
) -> DataFrame:
    """Return one translation per work and chapter, preferring Vietnamese over English.

    Labels are compared as strings, so '7' and '07' are different chapters. `candidates` is the number of eligible
    uploads.
    """
    return select_preferred_translations(_read_chapter_facts(spark, data_dir, work_ids))


@job
def volume_chapter_index(
    spark: SparkSession,
    data_dir: str,
    *,
    work_ids: Sequence[str] = (),
    languages: Sequence[str] = (),
) -> DataFrame:
    """Build each work's table of contents by language, volume and chapter.

    A missing language, volume or chapter label defaults to 'none'.
    """
    chapters = _read_chapter_facts(spark, data_dir, work_ids)
    return build_table_of_contents(
        chapters.filter(col("translated_language").isin(*languages))
        if languages
        else chapters
    )


@job
def chapter_page_images(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    work_ids: Sequence[str] = (),
    quality: str = "data",
) -> DataFrame:
    """Insert page images for Vietnamese and English chapters that have none yet, and return all stored pages."""
    pages_table = Store(spark, store_dir).table("library/pages", "chapter_id")
    chapters = filter_readable_chapters(_read_chapter_facts(spark, data_dir, work_ids))
    manifests = get_first_manifests(read(spark, data_dir, "fetch_log"), quality)
    pages_table.insert_absent(
        build_page_images(
            chapters.withColumnRenamed("translated_language", "language"), manifests
        )
    )
    return pages_table.read()
