"""Export all eight collections as 23 Unicode CSV tables, dropping rows with nulls in their leading columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from inkmill.functions.text import ColumnOrName, without_controls
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, named, project
from inkmill.operators.nested import unnest, unnest_map, unnest_maps
from inkmill.plans.documents import chapter_id
from inkmill.plans.warehouse import bridges, csv_tables, dimensions
from inkmill.plans.warehouse.exporting import (
    ExportLayout,
    format_for_export,
    export_tables,
    write_manifest,
)
from inkmill.sources.csv_files import write_csv
from inkmill.sources.schemas import SOCIAL_FIELDS
from inkmill.sources.store import Store

LEADING_COLUMNS = 3


def _flatten_map_entries(
    docs: DataFrame, field: str, key: str, value: str, **parent: str
) -> DataFrame:
    return unnest_map(docs, field, key, value).select(*named(**parent), key, value)


def _flatten_relationships(
    docs: DataFrame, field: str = "data.relationships", **parent: ColumnOrName
) -> DataFrame:
    return project(
        unnest(docs, field), **parent, related_id="entry.id", related_type="entry.type"
    )


def _flatten_alt_titles(docs: DataFrame) -> DataFrame:
    titles = unnest_maps(docs, "attributes.altTitles", "lang_code", "alt_title")
    return titles.selectExpr("id AS manga_id", "lang_code", "alt_title")


def _flatten_creators(docs: DataFrame) -> DataFrame:
    return csv_tables.creators(docs).select(
        "creator_id",
        "type",
        "name",
        "created_at",
        "updated_at",
        "version",
        "image_url",
        *sorted(SOCIAL_FIELDS),
    )


def _flatten_statistics(docs: DataFrame) -> DataFrame:
    return project(
        docs,
        stat_id="_id",
        manga_id="mangaId",
        snapshot_time="snapshotTime",
        fetched_at="fetched_at",
        source="source",
        follows="statistics.follows",
        rating_avg="statistics.rating.average",
        rating_bayesian="statistics.rating.bayesian",
        unavailable_chapters_count="statistics.unavailableChaptersCount",
    )


def _flatten_comment_statistics(docs: DataFrame) -> DataFrame:
    threads = docs.select("_id", "statistics.comments").filter("comments IS NOT NULL")
    return project(
        threads,
        stat_id="_id",
        thread_id="comments.threadId",
        replies_count="comments.repliesCount",
    )


WIDE_SCHEMA: ExportLayout = {
    "chapter_docs": {
        "dim_chapter": csv_tables.chapters,
        "bridge_chapter_relationship": lambda docs: _flatten_relationships(
            docs, "relationships", chapter_id=chapter_id()
        ),
    },
    "stat_docs": {
        "fact_statistics": _flatten_statistics,
        "fact_statistics_comments": _flatten_comment_statistics,
    },
    "manga_docs": {
        "dim_manga": dimensions.flatten_works,
        "bridge_manga_alttitle": _flatten_alt_titles,
        "bridge_manga_description": partial(
            _flatten_map_entries,
            manga_id="id",
            field="attributes.description",
            key="lang_code",
            value="description",
        ),
        "bridge_manga_links": partial(
            _flatten_map_entries,
            manga_id="id",
            field="attributes.links",
            key="link_type",
            value="url",
        ),
        "bridge_manga_tag": bridges.work_tag_entries,
        "bridge_manga_relationship": bridges.work_relationships,
    },
    "related_docs": {"bridge_related": bridges.related_entries},
    "cover_docs": {
        "dim_cover_art": lambda docs: dimensions.flatten_covers(docs).drop(
            "manga_id", "uploader_id"
        ),
        "bridge_cover_relationship": partial(
            _flatten_relationships, cover_id="data.id"
        ),
    },
    "creator_docs": {
        "dim_creator": _flatten_creators,
        "bridge_creator_biography": bridges.creator_biographies,
        "bridge_creator_relationship": partial(
            _flatten_relationships, creator_id="data.id"
        ),
    },
    "group_docs": {
        "dim_group": dimensions.flatten_groups,
        "bridge_group_altname": csv_tables.group_alt_names,
        "bridge_group_language": csv_tables.group_languages,
        "bridge_group_relationship": partial(
            _flatten_relationships, group_id="data.id"
        ),
    },
    "tag_docs": {
        "dim_tag": csv_tables.tags,
        "bridge_tag_name": csv_tables.tag_names,
        "bridge_tag_description": partial(
            _flatten_map_entries,
            tag_id="_id",
            field="attributes.description",
            key="lang_code",
            value="description",
        ),
    },
}


@job
def wide_csv_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Write the wide CSV tables under `wide_schema/` and count the rows written and dropped per table.

    A row is dropped if any of its first three columns is null. `skip` lists collections to exclude.
    `wide_schema/manifest.json` lists the current files.
    """
    store = Store(spark, store_dir)

    def export_table(collection: str, documents: DataFrame, table: str) -> dict:
        df = WIDE_SCHEMA[collection][table](documents).drop("doc_id", "position")
        observation = Observation()
        is_complete = expr(
            " AND ".join(
                f"`{name}` IS NOT NULL" for name in df.columns[:LEADING_COLUMNS]
            )
        )
        observed_df = df.observe(
            observation,
            *named(written=count_if(is_complete), dropped=count_if(~is_complete)),
        )
        formatted_df = format_for_export(
            observed_df.filter(is_complete), without_controls
        )
        output_dir = store.publish(
            f"wide_schema/{table}", partial(write_csv, formatted_df)
        )
        return {**observation.get, "folder": output_dir}

    exported, errors = export_tables(spark, data_dir, WIDE_SCHEMA, skip, export_table)
    write_manifest(store, "wide_schema", WIDE_SCHEMA, exported)
    store.report("wide_csv_export", {"tables": exported, "problems": errors})
    summary = [
        (table, metrics["written"], metrics["dropped"])
        for table, metrics in exported.items()
    ]
    return create_literal_df(
        spark, summary, "table_name string, rows_written bigint, rows_dropped bigint"
    )
