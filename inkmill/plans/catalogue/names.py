"""Substring search over work titles and creator names, using a persisted index to avoid a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_remove,
    col,
    flatten,
    ifnull,
    lit,
    map_values,
    transform,
)

from inkmill.functions.lists import entry_count
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.materialize import save
from inkmill.operators.substrings import SubstringIndex
from inkmill.plans.documents import read_valid
from inkmill.session import apply_job_settings
from inkmill.sources.store import Store

IDENTITY_COLUMNS = ("entity", "entity_id")
_INDEX_NAME = "name_index"


def extract_document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `_id`, `IDENTITY_COLUMNS` and `texts` (all titles, or the name) for each work or creator document."""
    titles = array_compact(
        array_prepend(ifnull("attributes.altTitles", array()), col("attributes.title"))
    )
    work_cols = {
        "entity": lit("work"),
        "entity_id": "id",
        "texts": flatten(transform(titles, map_values)),
    }
    creator_cols = {
        "entity": lit("creator"),
        "entity_id": "data.id",
        "texts": array("data.attributes.name"),
    }
    names = project(read_valid(spark, data_dir, "manga_docs"), "_id", **work_cols)
    names = names.union(
        project(read_valid(spark, data_dir, "creator_docs"), "_id", **creator_cols)
    )
    return names.withColumn("texts", array_remove("texts", ""))


def index_names(store: Store, names: DataFrame, rebuild: bool = False) -> DataFrame:
    """Sync the store's name index with each entity's `texts` and return the changed entities.

    An initial build or rebuild is written to a new folder and becomes visible to searches only once complete.
    """
    if store.table(_INDEX_NAME).exists() and not rebuild:
        return SubstringIndex(
            store.spark, store.published(_INDEX_NAME), IDENTITY_COLUMNS
        ).update(names)
    results = []
    store.publish(
        _INDEX_NAME,
        lambda folder: results.append(
            SubstringIndex(store.spark, folder, IDENTITY_COLUMNS).update(names)
        ),
    )
    return results[0]


@job
def name_index_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rebuild: bool = False
) -> DataFrame:
    """Incrementally update the index of titles and creator names from the latest documents and return the changes.

    Only inserted, updated and deleted works and creators are written, so a run without changes appends nothing.
    `rebuild` creates a new index, dropping the stale rows left by earlier updates.
    """
    latest_names = get_latest_per_key(
        extract_document_names(spark, data_dir), IDENTITY_COLUMNS, "_id"
    )
    changes = index_names(Store(spark, store_dir), latest_names, rebuild)
    return project(changes, *IDENTITY_COLUMNS, "version", texts=entry_count("texts"))


@job
def name_search(
    spark: SparkSession, store_dir: str, *, terms: Sequence[str]
) -> DataFrame:
    """Find all works and creators whose title or name contains a term, reading only the relevant part of the index.

    Terms can be any length and are matched literally, ignoring ASCII case. `matches` is the number of distinct
    matching texts, and `best_text` is the shortest one.
    """
    apply_job_settings(spark)
    return SubstringIndex(
        spark, Store(spark, store_dir).published(_INDEX_NAME), IDENTITY_COLUMNS
    ).search(terms)


def find_ids_by_name(
    spark: SparkSession, store_dir: str, entity_type: str, term: str
) -> DataFrame:
    """Return the `entity_id` of each indexed 'work' or 'creator' matching `term`, materialized for reuse."""
    return save(
        name_search(spark, store_dir, terms=[term])
        .filter(col("entity") == entity_type)
        .select("entity_id")
    )
