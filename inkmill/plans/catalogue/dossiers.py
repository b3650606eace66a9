"""Point lookups by id that avoid full collection scans.

The lookup copy is a regular data folder optimised for Parquet data skipping. Each collection is sorted by its
most frequently queried id and written in small row groups. Every id column has a Bloom filter, so row groups can
also be pruned on unsorted columns, such as the chapter id.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, struct, to_json

from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import among, count_rows, union_all
from inkmill.operators.materialize import save
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import CREDIT_TYPES, get_latest_stats, related_ids
from inkmill.sources.collections import read, read_or_empty
from inkmill.sources.store import Store

# Lookup columns for each collection. The first is the sort key.
LOOKUP_IDS = {
    "manga_docs": ("id",),
    "chapter_docs": ("mangaId", "id", "_id"),
    "stat_docs": ("mangaId",),
    "related_docs": ("_id",),
    "creator_docs": ("data.id",),
    "cover_docs": ("data.id",),
    "group_docs": ("data.id",),
}

# Collections without a work id, mapped to the source collection and link types that connect them to a work.
LINKED_COLLECTIONS = {
    "creator_docs": ("manga_docs", CREDIT_TYPES),
    "cover_docs": ("manga_docs", ("cover_art",)),
    "group_docs": ("chapter_docs", ("scanlation_group",)),
}

ROWS_PER_GROUP = 20_000
_LOOKUP_DIR = "lookup"


def write_for_lookup(
    documents: DataFrame, path: str, id_columns: Sequence[str], rows_per_group: int
) -> None:
    """Write documents sorted by the first of `id_columns`, with a Bloom filter on each. Hot keys span many files."""
    options = {"parquet.block.row.count.limit": rows_per_group}
    for column_name in id_columns:
        options[f"parquet.bloom.filter.enabled#{column_name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column_name}"] = rows_per_group
        options[f"parquet.bloom.filter.fpp#{column_name}"] = 0.001
    sorted_documents = documents.repartitionByRange(
        id_columns[0], "_id"
    ).sortWithinPartitions(id_columns[0], "_id")
    sorted_documents.write.options(**options).parquet(path)


@job
def lookup_copy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Copy the document collections into a layout where point lookups read only a few row groups.

    Pass the returned `folder` as `data_dir` to `work_details` and the other lookup jobs. The copy is a snapshot of the
    collections, and a rerun replaces it.
    """

    def write_collection(folder: str, name: str) -> None:
        documents = read_or_empty(spark, data_dir, name)
        write_for_lookup(
            documents, f"{folder}/{name}.parquet", LOOKUP_IDS[name], rows_per_group
        )

    def write_all_collections(folder: str) -> None:
        run_concurrently(
            spark, *(partial(write_collection, folder, name) for name in LOOKUP_IDS)
        )

    folder = Store(spark, store_dir).publish(_LOOKUP_DIR, write_all_collections)
    row_counts = count_rows(
        spark, {name: read(spark, folder, name) for name in LOOKUP_IDS}
    )
    return project(row_counts, collection="name", documents="rows", folder=lit(folder))


def get_work_documents(
    spark: SparkSession, data_dir: str, ids: Sequence[str]
) -> DataFrame:
    """Return every `document` related to the given works as JSON, with its `manga_id`, `collection` and `doc_id`."""

    def read_for_works(name: str) -> DataFrame:
        return read(spark, data_dir, name).filter(
            col(LOOKUP_IDS[name][0]).isin(list(ids))
        )

    def build_document_rows(name: str) -> DataFrame:
        key = LOOKUP_IDS[name][0]
        output_columns = {
            "collection": lit(name),
            "doc_id": "_id",
            "document": to_json(struct("*")),
        }
        if name not in LINKED_COLLECTIONS:
            return project(read_for_works(name), manga_id=key, **output_columns)
        source_name, link_types = LINKED_COLLECTIONS[name]
        target_id = explode(related_ids("relationships", *link_types))
        links = save(
            project(
                read_for_works(source_name),
                manga_id=LOOKUP_IDS[source_name][0],
                target=target_id,
            ).distinct()
        )
        targets = among(read(spark, data_dir, name), key, links.select("target"))
        return links.join(
            project(targets, target=key, **output_columns), "target"
        ).drop("target")

    return union_all(
        run_concurrently(
            spark, *(partial(build_document_rows, name) for name in LOOKUP_IDS)
        )
    )


@job
def work_dossiers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    ids: Sequence[str] = (),
    most_followed: int = 10,
    whole: bool = False,
) -> DataFrame:
    """List all documents for the given works: versions, chapters, statistics, relations, creators, covers and groups.

    If `ids` is empty, the top `most_followed` works by follow count are used. Lookups read the store's `lookup_copy`,
    which is created if missing. With `whole`, the output includes each full document as JSON.
    """
    store = Store(spark, store_dir)
    if not store.table(_LOOKUP_DIR).exists():
        lookup_copy(spark, data_dir, store.folder)
    folder = store.published(_LOOKUP_DIR)
    if not ids:
        ranked_works = get_latest_stats(
            read(spark, folder, "stat_docs"), "follows"
        ).orderBy(desc("follows"), "manga_id")
        ids = [work.manga_id for work in ranked_works.take(most_followed)]
    documents = get_work_documents(spark, folder, ids)
    return documents if whole else documents.drop("document")
