"""Dimension tables: one typed row per work, creator, group, cover and tag document.

Duplicate entities are retained and distinguished by `doc_id`. None of these transformations requires a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    ifnull,
    lit,
    map_keys,
)

from inkmill.functions.lists import if_filled
from inkmill.functions.values import read_integer, read_time
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.plans.documents import first_related_id, read_valid
from inkmill.sources.schemas import SOCIAL_FIELDS


def column_name(field: str) -> str:
    """Convert a camelCase field name to a snake_case column name, e.g. `nicoVideo` to `nico_video`."""
    return re.sub("([A-Z])", r"_\1", field).lower()


def _entity_fields(*fields: str) -> dict[str, str | Column]:
    """Build the column mapping for a creator, cover or group: `fields` unchanged, then timestamps and version."""
    return {column_name(field): f"data.attributes.{field}" for field in fields} | {
        "created_at": read_time("data.attributes.createdAt"),
        "updated_at": read_time("data.attributes.updatedAt"),
        "version": read_integer("data.attributes.version"),
    }


def flatten_works(manga_docs: DataFrame, *kept: str) -> DataFrame:
    """Flatten manga documents into the work dimension, with the `kept` passthrough columns first."""
    return project(
        manga_docs,
        *kept,
        doc_id="_id",
        manga_id="id",
        type="type",
        title_en="attributes.title.en",
        title_ja="attributes.title.ja",
        year=read_integer("attributes.year"),
        status="attributes.status",
        demographic="attributes.publicationDemographic",
        content_rating="attributes.contentRating",
        original_language="attributes.originalLanguage",
        created_at=read_time("attributes.createdAt"),
        updated_at=read_time("attributes.updatedAt"),
        is_locked="attributes.isLocked",
        last_chapter="attributes.lastChapter",
        last_volume="attributes.lastVolume",
        latest_uploaded_chapter="attributes.latestUploadedChapter",
        version=read_integer("attributes.version"),
        state="attributes.state",
        chapter_numbers_reset_on_new_volume="attributes.chapterNumbersResetOnNewVolume",
    )


def flatten_creators(creator_docs: DataFrame) -> DataFrame:
    """Flatten creator documents into the creator dimension."""
    fields = _entity_fields("name", "imageUrl", *SOCIAL_FIELDS)
    return project(
        creator_docs, doc_id="_id", creator_id="data.id", type="data.type", **fields
    )


def flatten_groups(group_docs: DataFrame) -> DataFrame:
    """Flatten group documents into the translation group dimension."""
    fields = _entity_fields(
        "name",
        "locked",
        "website",
        "ircServer",
        "ircChannel",
        "discord",
        "contactEmail",
        "description",
        "twitter",
        "mangaUpdates",
        "official",
        "verified",
        "inactive",
        "publishDelay",
    )
    return project(
        group_docs, doc_id="_id", group_id="data.id", type="data.type", **fields
    )


def flatten_covers(cover_docs: DataFrame) -> DataFrame:
    """Flatten cover documents into the cover dimension."""
    return project(
        cover_docs,
        doc_id="_id",
        cover_id="data.id",
        type="data.type",
        manga_id=first_related_id("data.relationships", "manga"),
        uploader_id=first_related_id("data.relationships", "user"),
        **_entity_fields("description", "fileName", "locale", "volume"),
    )


def flatten_tags(tag_docs: DataFrame) -> DataFrame:
    """Flatten tags to one row per tag and language. A tag with no localized text gets one row with language ''."""
    names = col("attributes.name")
    descriptions = col("attributes.description")
    languages = array_union(
        *(ifnull(map_keys(text_map), array()) for text_map in (names, descriptions))
    )
    language = col("lang_code")
    return project(
        tag_docs.withColumn(
            "lang_code", explode(ifnull(if_filled(languages), array(lit(""))))
        ),
        tag_id="_id",
        lang_code=language,
        tag_group="attributes.group",
        version=read_integer("attributes.version"),
        name_en=names["en"],
        tag_name=names[language],
        description=descriptions[language],
    )


@job
def dim_manga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per work document that has an ID."""
    return flatten_works(read_valid(spark, data_dir, "manga_docs"))


@job
def dim_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per creator document, with a column for each social platform."""
    return flatten_creators(read_valid(spark, data_dir, "creator_docs"))


@job
def dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per translation group document."""
    return flatten_groups(read_valid(spark, data_dir, "group_docs"))


@job
def dim_cover_art(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per cover document, with its work and uploader IDs."""
    return flatten_covers(read_valid(spark, data_dir, "cover_docs"))


@job
def dim_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag and language, with the localized name and description."""
    return flatten_tags(read_valid(spark, data_dir, "tag_docs"))
