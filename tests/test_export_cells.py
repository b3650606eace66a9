"""Tests that every cell of every exported table maps to the correct source field.

Each collection holds one document in which every text field is set to its own name, prefixed with 'link.' inside a
relationship or tag. IDs, numbers, timestamps and booleans have dedicated values.
"""

import csv
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructType

from inkmill.plans.warehouse.star_export import star_schema_export
from inkmill.plans.warehouse.wide_export import wide_csv_export
from inkmill.sources.schemas import DOCUMENT_SCHEMAS, SOCIAL_FIELDS
from tests.support import report

FIELD_VALUES = dict(
    pair.split("=")
    for pair in """year=1999 version=2 pages=3 follows=4 average=5.5 bayesian=6.5 unavailableChaptersCount=7 threadId=8
    repliesCount=9 snapshotTime=10 link.version=11 createdAt=2001-01-01 updatedAt=2002-01-01 publishAt=2003-01-01
    readableAt=2004-01-01 fetched_at=2005-01-01 link.createdAt=2006-01-01 link.updatedAt=2007-01-01""".split()
)
TRUE_FLAGS = {"isLocked", "isUnavailable", "locked", "verified"}
LINK_TYPES = {
    "manga_docs": ["author", "cover_art"],
    "chapter_docs": ["scanlation_group"],
}

CREATED, UPDATED, PUBLISHED, READABLE, FETCHED, *LINK_TIMES = (
    f"200{year}-01-01T00:00:00" for year in range(1, 8)
)
TIMES = f"{CREATED} {UPDATED}"
LINKED = " ".join(LINK_TIMES)
TAKEN = "1970-01-01T00:00:10"

WORK_CELLS = f"""title.en title.ja 1999 status publicationDemographic contentRating originalLanguage {TIMES} true lastChapter
    lastVolume latestUploadedChapter 2 state false"""
CHAPTER_CELLS = f"mangaId volume chapter title translatedLanguage externalUrl true {PUBLISHED} {READABLE} {TIMES} 3 2"
GROUP_CELLS = f"""name true website ircServer ircChannel discord contactEmail description twitter mangaUpdates false true
    false publishDelay {TIMES} 2"""
RELATED_CELLS = "_id 2005-01-01 link.id link.type link.related"


def localized_cells(key, field):
    return f"{key} en {field}.en | {key} ja {field}.ja"


COMMON_CELLS = {
    "dim_tag": "_id group 2 name.en",
    "bridge_manga_tag": "id link.id link.name.en link.group",
    "bridge_creator_biography": localized_cells("id", "biography"),
    "bridge_tag_name": localized_cells("_id", "name"),
    "bridge_group_altname": localized_cells("id", "altNames"),
    "bridge_group_language": "id focusedLanguages",
}
STAR_CELLS = COMMON_CELLS | {
    "dim_manga": f"id {WORK_CELLS}",
    "dim_creator": f"id name {' '.join(SOCIAL_FIELDS)} {TIMES} 2",
    "dim_group": f"id {GROUP_CELLS}",
    "fact_chapters": f"id {CHAPTER_CELLS} 2005-01-01",
    "fact_statistics": f"_id mangaId {TAKEN} {FETCHED} source 4 5.5 6.5 7 8 9",
    "fact_manga_trends": f"mangaId {TAKEN} {FETCHED} 4 5.5 6.5",
    "bridge_manga_creator": f"id link.id author {LINKED}",
    "bridge_manga_cover": f"id link.id {LINKED}",
    "bridge_chapter_group": f"id link.id {LINKED}",
    "bridge_manga_related": RELATED_CELLS,
}
WIDE_CELLS = COMMON_CELLS | {
    "dim_manga": f"id type {WORK_CELLS}",
    "dim_creator": f"id type name {TIMES} 2 imageUrl {' '.join(sorted(SOCIAL_FIELDS))}",
    "dim_group": f"id type {GROUP_CELLS}",
    "dim_cover_art": f"id type description fileName locale volume {TIMES} 2",
    "dim_chapter": f"id type {CHAPTER_CELLS} 2005-01-01",
    "fact_statistics": "_id mangaId 10 2005-01-01 source 4 5.5 6.5 7",
    "fact_statistics_comments": "_id 8 9",
    "bridge_manga_alttitle": localized_cells("id", "altTitles"),
    "bridge_manga_description": localized_cells("id", "description"),
    "bridge_manga_links": localized_cells("id", "links"),
    "bridge_manga_relationship": " | ".join(
        f"id link.id {link_type} link.related {LINKED} 11 link.volume link.name link.fileName"
        for link_type in LINK_TYPES["manga_docs"]
    ),
    "bridge_creator_relationship": "id link.id link.type",
    "bridge_cover_relationship": "id link.id link.type",
    "bridge_chapter_relationship": "id link.id scanlation_group",
    "bridge_group_relationship": "id link.id link.type",
    "bridge_tag_description": localized_cells("_id", "description"),
    "bridge_related": RELATED_CELLS,
}


def make_field_value(data_type, name="", prefix=""):
    if isinstance(data_type, StructType):
        return {
            field.name: make_field_value(field.dataType, field.name, prefix)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            make_field_value(
                data_type.elementType,
                name,
                "link." if name in ("relationships", "tags") else prefix,
            )
        ]
    if isinstance(data_type, MapType):
        return {language: f"{prefix}{name}.{language}" for language in ("en", "ja")}
    return (
        name in TRUE_FLAGS
        if isinstance(data_type, BooleanType)
        else FIELD_VALUES.get(prefix + name, prefix + name)
    )


@pytest.mark.parametrize(
    ("job", "cells"), [(star_schema_export, STAR_CELLS), (wide_csv_export, WIDE_CELLS)]
)
def test_exported_cells_match_source_fields(spark, data, store_dir, job, cells):
    documents = {
        name: make_field_value(schema) for name, schema in DOCUMENT_SCHEMAS.items()
    }
    for name, link_types in LINK_TYPES.items():
        documents[name]["relationships"] = [
            documents[name]["relationships"][0] | {"type": link_type}
            for link_type in link_types
        ]
    job(
        spark,
        data(**{name: [document] for name, document in documents.items()}),
        store_dir,
    )

    tables = report(store_dir, job.__name__)["tables"]
    assert tables.keys() == cells.keys()
    for table, entry in tables.items():
        [csv_file] = Path(entry["folder"]).glob("*.csv")
        _, *rows = csv.reader(csv_file.read_text("utf-8").splitlines())
        assert (table, rows) == (
            table,
            [row.split() for row in cells[table].split("|")],
        )
