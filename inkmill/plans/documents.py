"""Shared logic for raw documents: validation, latest-version selection and statistics snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, expr, lit, when, zip_with

from inkmill.functions.lists import find_first
from inkmill.functions.text import ColumnOrName, null_if_empty
from inkmill.functions.values import read_epoch, read_integer, read_number, read_time
from inkmill.operators.columns import project
from inkmill.operators.keyed import get_latest_per_key
from inkmill.sources.collections import read

CREDIT_TYPES = ("author", "artist")
REVIEW_SITES = ("mal", "al", "mu", "ap")

# SQL predicates a document must satisfy to be flattened, keyed by collection and rejection reason.
VALIDATION_RULES = {
    "manga_docs": {"missing_id": "id != ''"},
    "chapter_docs": {"missing_manga_id": "mangaId != ''"},
    "stat_docs": {
        "missing_manga_id": "mangaId != ''",
        "missing_statistics": "statistics IS NOT NULL",
    },
    "creator_docs": {"missing_id": "data.id != ''"},
    "cover_docs": {"missing_id": "data.id != ''"},
    "group_docs": {"missing_id": "data.id != ''"},
}


def is_valid(collection: str) -> Column:
    """Return true for documents that pass all validation rules of `collection`; false or null otherwise."""
    return expr(" AND ".join(VALIDATION_RULES.get(collection, {}).values()) or "true")


def is_rejected(collection: str) -> Column:
    """Negate `is_valid` in a form that supports predicate pushdown, so Parquet files without rejects are skipped."""
    violations = (
        f"{rule.split()[0]} IS NULL OR NOT {rule}"
        for rule in VALIDATION_RULES.get(collection, {}).values()
    )
    return expr(" OR ".join(violations) or "false")


def rejection_reason(collection: str) -> Column:
    """Return the reason for the first validation rule a document fails, or null if it is valid."""
    reasons = (
        when(expr(f"({rule}) IS NOT TRUE"), reason)
        for reason, rule in VALIDATION_RULES.get(collection, {}).items()
    )
    return coalesce(*reasons, lit(None).cast("string"))


def read_valid(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    """Read the documents of a collection that pass validation."""
    return read(spark, data_dir, collection).filter(is_valid(collection))


def chapter_id() -> Column:
    """Return a chapter document's `id`, falling back to `_id` if it is null or empty."""
    return coalesce(null_if_empty("id"), "_id")


def first_related_id(relationships: ColumnOrName, relationship_type: str) -> Column:
    """Return the id of the first relationship of the given type."""
    return find_first(relationships, lambda entry: entry["type"] == relationship_type)[
        "id"
    ]


def related_ids(relationships: str, *relationship_types: str) -> Column:
    """Return the non-empty ids of relationships of the given types, in order. Reads only the id and type fields."""

    def id_if_type_matches(relationship_type: Column, target_id: Column) -> Column:
        return when(
            relationship_type.isin(*relationship_types), null_if_empty(target_id)
        )

    return array_compact(
        zip_with(f"{relationships}.type", f"{relationships}.id", id_if_type_matches)
    )


def get_current_works(
    manga_docs: DataFrame, /, *cols: ColumnOrName, **named_cols: ColumnOrName
) -> DataFrame:
    """Return `manga_id`, `doc_id` and the given columns from the latest document of each work."""
    valid = manga_docs.filter(is_valid("manga_docs"))
    return get_latest_per_key(
        project(valid, *cols, manga_id="id", doc_id="_id", **named_cols),
        "manga_id",
        "doc_id",
    )


def get_current_entities(
    docs: DataFrame, id_column: str, /, **named_cols: ColumnOrName
) -> DataFrame:
    """Return the id and the given columns from the latest document of each creator, cover or group."""
    versions = project(
        docs.filter("data.id != ''"), "_id", **{id_column: "data.id"}, **named_cols
    )
    return get_latest_per_key(versions, id_column, "_id").drop("_id")


def is_snapshot() -> Column:
    """Return whether a statistics document is a snapshot: valid, with a parseable `snapshotTime`."""
    return (is_valid("stat_docs") & read_epoch("snapshotTime").isNotNull()).eqNullSafe(
        True
    )


SNAPSHOT_ORDER = ("snapshot_time", "stat_id")


def snapshots(stat_docs: DataFrame) -> DataFrame:
    """Return every snapshot with its metrics parsed into typed columns."""
    return project(
        stat_docs.filter(is_valid("stat_docs")),
        stat_id="_id",
        manga_id="mangaId",
        snapshot_time=read_epoch("snapshotTime"),
        fetched_at=read_time("fetched_at"),
        follows=read_integer("statistics.follows"),
        rating_avg=read_number("statistics.rating.average"),
        rating_bayesian=read_number("statistics.rating.bayesian"),
    ).filter("snapshot_time IS NOT NULL")


def get_latest_stats(stat_docs: DataFrame, *metrics: str) -> DataFrame:
    """Return `manga_id` and the given metrics from the latest snapshot of each work that has one."""
    history = snapshots(stat_docs).select("manga_id", *SNAPSHOT_ORDER, *metrics)
    return get_latest_per_key(history, "manga_id", SNAPSHOT_ORDER).drop(*SNAPSHOT_ORDER)
