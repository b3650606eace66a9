"""Incremental loads, dump imports and exports, and site id enrichment for the stored catalogue."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    count,
    date_sub,
    format_string,
    from_json,
    ifnull,
    lit,
    map_keys,
    md5,
    struct,
    try_parse_json,
)

from inkmill.functions.lists import entry_count
from inkmill.functions.text import or_default
from inkmill.functions.values import iso_text, read_time, utc_literal
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.ordering import batch_number, with_row_position
from inkmill.operators.parallel import run_concurrently
from inkmill.sources.collections import read
from inkmill.sources.json_dumps import read_dump, write_dump
from inkmill.sources.json_lines import RAW_DOCUMENT_COLUMNS, raw_text_if_lossy
from inkmill.sources.schemas import MANGA
from inkmill.sources.store import Store

PAGE_SIZE = 100

# Maps the output field for a work's id on each review site to that site's key in `links`.
SITE_ID_FIELDS = {"al_id": "al", "ap_slug": "ap", "mu_id": "mu", "mal_id": "mal"}


class Watermark(NamedTuple):
    """The last run and last document loaded. `doc_id` breaks ties between documents created in the same second."""

    run: int = 0
    created_at: str = "1900-01-01"
    doc_id: str | None = None


def _filter_after_watermark(source: DataFrame, mark: Watermark) -> DataFrame:
    """Return the documents after the watermark, with `created_at` parsed as a timestamp."""
    created_at = col("created_at")
    watermark_time = utc_literal(mark.created_at)
    is_later_key = lit(True) if mark.doc_id is None else col("_id") > mark.doc_id
    # UTC offsets never exceed one day, so it is safe to prefilter on the raw string, letting Parquet skip older files.
    previous_day = date_sub(watermark_time, 1).cast("string")
    return (
        source.filter(col("attributes.createdAt") >= previous_day)
        .withColumn("created_at", read_time("attributes.createdAt"))
        .filter(
            (created_at > watermark_time)
            | ((created_at == watermark_time) & is_later_key)
        )
    )


def _append_run(store: Store, source: DataFrame, mark: Watermark) -> None:
    run = mark.run + 1
    new_documents = _filter_after_watermark(source, mark)
    numbered = with_row_position(
        new_documents.select("created_at", "_id"), [], ["created_at", "_id"]
    )
    pages = project(
        numbered, "_id", run=lit(run), page=batch_number("position", PAGE_SIZE)
    )
    # The label makes the append idempotent: if a run stops before saving the watermark, the retry reuses its rows.
    loaded = store.table("catalogue").append(
        new_documents.join(pages, "_id"), label=f"run{run}"
    )
    last_document = F.max(struct("created_at", "_id"))
    watermark_columns = named(
        run=lit(run),
        created_at=or_default(iso_text(last_document["created_at"]), mark.created_at),
        doc_id=ifnull(last_document["_id"], lit(mark.doc_id)),
    )
    store.table("catalogue_mark").replace(loaded.agg(*watermark_columns))


def load_increment(store: Store, source: DataFrame) -> DataFrame:
    """Append documents after the saved watermark to `catalogue`, advance the watermark, and return the table."""
    watermark_table = store.table("catalogue_mark")
    mark = (
        Watermark(*watermark_table.read().first())
        if watermark_table.exists()
        else Watermark()
    )
    undated_documents = source.filter(read_time("attributes.createdAt").isNull())
    _, num_undated = run_concurrently(
        store.spark, partial(_append_run, store, source, mark), undated_documents.count
    )
    store.report(
        "catalogue_load",
        {"run": mark.run + 1, "unreadable_creation_times": num_undated},
    )
    return store.table("catalogue").read()


@job
def catalogue_incremental_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stages: Sequence[str] = ("2020-01-01", "2023-01-01"),
) -> DataFrame:
    """Load the catalogue by creation time from the saved watermark, and list which run loaded each document.

    There is one run per cutoff in `stages` and a final run for the remainder, so long loads save progress as they go.
    """
    store = Store(spark, store_dir)
    source = read(spark, data_dir, "manga_docs")
    for cutoff in stages:
        load_increment(
            store,
            source.filter(read_time("attributes.createdAt") < utc_literal(cutoff)),
        )
    return load_increment(store, source).selectExpr(
        "_id AS doc_id", "id AS manga_id", "created_at", "run", "page"
    )


def _summarize_documents(documents: DataFrame) -> DataFrame:
    return project(
        documents,
        doc_id="_id",
        manga_id="id",
        title_en="attributes.title.en",
        title_ja="attributes.title.ja",
        description_en="attributes.description.en",
        year="attributes.year",
        alt_titles=entry_count("attributes.altTitles"),
        tags=entry_count("attributes.tags"),
        relationships=entry_count("relationships"),
    )


@job
def import_dumps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import works from a folder of JSON array files into the stored `manga_docs`, and summarise each.

    Files that aren't a JSON array, including empty files, are rejected entirely and recorded in `refused_dumps`.
    Documents are stored in full, including undeclared fields. Each key is generated from the file's timestamp and name
    and the document's position in it, so keys increase over time and imports are idempotent.
    """
    store = Store(spark, store_dir)
    elements, malformed_files = read_dump(spark, data_dir)
    key = format_string("%08x%s%08x", "second", md5("file"), "position")
    raw_columns = {
        "_document": try_parse_json("element"),
        "_verbatim": raw_text_if_lossy(col("element")),
        "_file": "file",
    }
    parsed = project(
        elements, _id=key, document=from_json("element", MANGA), **raw_columns
    )
    documents = parsed.select(
        "_id",
        *(f"document.{name}" for name in MANGA.names if name != "_id"),
        *RAW_DOCUMENT_COLUMNS,
    )
    imported, num_rejected_files = run_concurrently(
        spark,
        lambda: store.table("manga_docs", "_id").insert_absent(documents),
        lambda: store.table("refused_dumps").replace(malformed_files).count(),
    )
    store.report("import_dumps", {"refused_files": num_rejected_files})
    return _summarize_documents(imported)


@job
def export_dumps(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    collection: str = "manga_docs",
    per_file: int = 5000,
) -> DataFrame:
    """Export a collection without its keys to JSON array files under `dumps/`, and read back per-file counts."""
    dump_writer = partial(
        write_dump, read(spark, data_dir, collection), documents_per_file=per_file
    )
    folder = Store(spark, store_dir).publish(f"dumps/{collection}", dump_writer)
    return (
        read_dump(spark, folder)[0]
        .groupBy("file")
        .agg(count("element").alias("documents"))
    )


@job
def catalogue_copy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    origin: str = "copy",
) -> DataFrame:
    """Copy another catalogue's work documents into the stored `manga_docs` under new keys, and summarise each.

    Keys are suffixed with `origin`, which avoids collisions between catalogues and keeps the copy idempotent. Fields
    not declared in the schema are preserved in the full `_document`.
    """
    documents = read(spark, data_dir, "manga_docs", whole=True).withColumn(
        "_id", concat("_id", lit(f"-{origin}"))
    )
    return _summarize_documents(
        Store(spark, store_dir).table("manga_docs", "_id").insert_absent(documents)
    )


@job
def enrich_external_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract each work's review-site ids from its links into columns of the stored `enriched_manga_docs`.

    Documents are upserted by key, and only if they are new or their stored site ids differ from their links, so a
    rerun on the same input writes nothing.
    """
    table = Store(spark, store_dir).table("enriched_manga_docs", "_id")
    links = col("attributes.links")
    site_ids = {field: links[site] for field, site in SITE_ID_FIELDS.items()}
    enriched = read(spark, data_dir, "manga_docs").withColumns(site_ids)
    if table.exists():
        stored = project(
            table.read(), stored_id="_id", stored_site_ids=array(*site_ids)
        )
        is_unchanged = (col("_id") == col("stored_id")) & (
            array(*site_ids) == col("stored_site_ids")
        )
        enriched = enriched.join(stored, is_unchanged, "left_anti")
    table.upsert(enriched)

    has_site_link = arrays_overlap(map_keys(links), lit(list(SITE_ID_FIELDS.values())))
    return table.read().select(
        *named(doc_id="_id", manga_id="id"),
        *SITE_ID_FIELDS,
        or_default(has_site_link, False).alias("updated"),
    )
