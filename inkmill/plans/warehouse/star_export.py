"""Export the star schema as sixteen ASCII-only CSV tables, for loaders that require one line per row."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from inkmill.functions.text import ascii_only
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import count_rows
from inkmill.plans.documents import CREDIT_TYPES, is_valid, snapshots
from inkmill.plans.quality.quarantine import count_documents
from inkmill.plans.warehouse import bridges, csv_tables, dimensions, facts
from inkmill.plans.warehouse.exporting import (
    ExportLayout,
    format_for_export,
    export_tables,
    write_manifest,
)
from inkmill.sources.csv_files import read_csv, write_csv
from inkmill.sources.store import Store

# Columns that trace a warehouse row to its source document; excluded from the export.
_PROVENANCE_COLUMNS = ("doc_id", "position", "type")


def _flatten_work_creators(docs: DataFrame) -> DataFrame:
    return project(
        bridges.work_relationships(docs).filter(
            col("related_type").isin(*CREDIT_TYPES)
        ),
        "manga_id",
        creator_id="related_id",
        role="related_type",
        created_at="rel_created_at",
        updated_at="rel_updated_at",
    )


def _flatten_work_covers(docs: DataFrame) -> DataFrame:
    covers = bridges.work_relationships(docs).filter("related_type = 'cover_art'")
    return project(
        covers,
        "manga_id",
        cover_id="related_id",
        created_at="rel_created_at",
        updated_at="rel_updated_at",
    )


STAR_SCHEMA: ExportLayout = {
    "chapter_docs": {
        "fact_chapters": csv_tables.chapters,
        "bridge_chapter_group": bridges.chapter_groups,
    },
    "stat_docs": {
        "fact_statistics": facts.flatten_statistics,
        "fact_manga_trends": lambda docs: snapshots(docs).drop("stat_id"),
    },
    "manga_docs": {
        "dim_manga": dimensions.flatten_works,
        "bridge_manga_creator": _flatten_work_creators,
        "bridge_manga_cover": _flatten_work_covers,
        "bridge_manga_tag": bridges.work_tags,
    },
    "related_docs": {"bridge_manga_related": bridges.related_entries},
    "creator_docs": {
        "dim_creator": lambda docs: csv_tables.creators(docs).drop("image_url"),
        "bridge_creator_biography": bridges.creator_biographies,
    },
    "group_docs": {
        "dim_group": dimensions.flatten_groups,
        "bridge_group_altname": csv_tables.group_alt_names,
        "bridge_group_language": csv_tables.group_languages,
    },
    "tag_docs": {"dim_tag": csv_tables.tags, "bridge_tag_name": csv_tables.tag_names},
}


@job
def star_schema_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Write the star schema as CSV under `star_schema/` and return row counts read back from the output files.

    Loaders use `star_schema/manifest.json`, where each table's files replace the previous run's. `skip` lists
    collections to exclude. The run report counts documents read and rejected per collection, and rows written.
    """
    store = Store(spark, store_dir)
    input_metrics, output_metrics = {}, {}

    def export_table(collection: str, documents: DataFrame, table: str) -> DataFrame:
        input_observation = Observation()
        output_observation = Observation()
        # Counting prevents nested column pruning, so do it on the first table, which reads most fields anyway.
        is_first_table = table == next(iter(STAR_SCHEMA[collection]))
        if is_first_table:
            documents = count_documents(documents, collection, input_observation)
        df = STAR_SCHEMA[collection][table](
            documents.filter(is_valid(collection))
        ).drop(*_PROVENANCE_COLUMNS)
        formatted_df = format_for_export(
            df.observe(output_observation, count("*").alias("rows_written")), ascii_only
        )
        output_dir = store.publish(
            f"star_schema/{table}", partial(write_csv, formatted_df)
        )
        output_metrics[table] = {**output_observation.get, "folder": output_dir}
        if is_first_table:
            input_metrics[collection] = input_observation.get
        return read_csv(spark, output_dir, formatted_df.columns, multi_line=False)

    exported, errors = export_tables(spark, data_dir, STAR_SCHEMA, skip, export_table)
    write_manifest(store, "star_schema", STAR_SCHEMA, exported)
    store.report(
        "star_schema_export",
        {"documents": input_metrics, "tables": output_metrics, "problems": errors},
    )
    return count_rows(spark, exported).toDF("table_name", "row_count")
