"""Data profiling for raw documents: row counts, type violations, completeness and referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, inline, lit, when
from pyspark.sql.types import AtomicType, StructType

from inkmill.functions.text import null_if_empty, or_default
from inkmill.functions.values import read_epoch, read_integer, read_number, read_time
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import count_rows, union_all
from inkmill.plans.documents import CREDIT_TYPES, read_valid, related_ids
from inkmill.sources import schemas
from inkmill.sources.collections import read

_INTEGER = ("integer", read_integer)
_FLOAT = ("float", read_number)
_TIME = ("time", read_time)
_EPOCH = ("time", read_epoch)

# Source fields of the typed warehouse columns, each with its expected type and parser.
TYPED_FIELDS = {
    "manga_docs": {
        "attributes.year": _INTEGER,
        "attributes.createdAt": _TIME,
        "attributes.updatedAt": _TIME,
    },
    "chapter_docs": {"attributes.pages": _INTEGER, "attributes.publishAt": _TIME},
    "stat_docs": {
        "statistics.follows": _INTEGER,
        "statistics.unavailableChaptersCount": _INTEGER,
        "statistics.comments.threadId": _INTEGER,
        "statistics.comments.repliesCount": _INTEGER,
        "statistics.rating.average": _FLOAT,
        "statistics.rating.bayesian": _FLOAT,
        "snapshotTime": _EPOCH,
    },
}


def _scalar_field_paths(schema: StructType, path: str) -> list[str]:
    """Return the paths of the scalar fields under `path`, skipping maps and arrays."""
    data_type = schema[path.rpartition(".")[2]].dataType
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _scalar_field_paths(data_type, f"{path}.{field.name}")
        ]
    return [path] if isinstance(data_type, AtomicType) else []


# The source collection and source fields of each main warehouse table.
TABLE_SOURCE_FIELDS = {
    "dim_manga": (
        "manga_docs",
        [
            "id",
            "attributes.title.en",
            "attributes.title.ja",
            *_scalar_field_paths(schemas.MANGA, "attributes"),
        ],
    ),
    "fact_chapters": (
        "chapter_docs",
        [
            "_id",
            "mangaId",
            "fetched_at",
            *_scalar_field_paths(schemas.CHAPTER, "attributes"),
        ],
    ),
    "fact_statistics": (
        "stat_docs",
        [
            "_id",
            "mangaId",
            "fetched_at",
            "snapshotTime",
            "source",
            *_scalar_field_paths(schemas.STATISTICS, "statistics"),
        ],
    ),
}

# The referenced collection and id field for each link type.
LINK_TARGETS = {
    "manga_tag": ("tag_docs", "_id"),
    "manga_creator": ("creator_docs", "data.id"),
    "manga_cover": ("cover_docs", "data.id"),
    "chapter_group": ("group_docs", "data.id"),
    "chapter_manga": ("manga_docs", "id"),
    "statistics_manga": ("manga_docs", "id"),
    "related_manga": ("manga_docs", "id"),
}


def _linked_ids() -> dict[str, dict[str, Column]]:
    """Return a document's foreign keys as array columns, keyed by collection and link type."""
    return {
        "manga_docs": {
            "manga_tag": col("attributes.tags.id"),
            "manga_creator": related_ids("relationships", *CREDIT_TYPES),
            "manga_cover": related_ids("relationships", "cover_art"),
        },
        "chapter_docs": {
            "chapter_group": related_ids("relationships", "scanlation_group"),
            "chapter_manga": array("mangaId"),
        },
        "stat_docs": {"statistics_manga": array("mangaId")},
        "related_docs": {"related_manga": related_ids("relationships", "manga")},
    }


def profile_typed_fields(documents: DataFrame, collection: str) -> DataFrame:
    """Profile a collection's typed fields in a single pass, returning one row per field."""
    fields = {
        path.rpartition(".")[2]: (path, *type_spec)
        for path, type_spec in TYPED_FIELDS[collection].items()
    }
    # Map parseable values to null and missing ones to '', so nearly all documents collapse into a few groups.
    failures = {
        name: when(parser(path).isNull(), or_default(path, ""))
        for name, (path, _, parser) in fields.items()
    }
    pattern_counts = documents.groupBy(*named(**failures)).count()

    def count_where(condition: Column) -> Column:
        return or_default(F.sum(when(condition, col("count"))), 0)

    def profile_field(name: str, expected_type: str) -> Column:
        failed_value = col(name)
        return struct_of(
            collection=lit(collection),
            field=lit(name),
            expected=lit(expected_type),
            missing=count_where(failed_value == ""),
            readable=count_where(failed_value.isNull()),
            unreadable=count_where(failed_value != ""),
            example=F.min(null_if_empty(failed_value)),
        )

    profiles = array(
        *(
            profile_field(name, expected_type)
            for name, (_, expected_type, _) in fields.items()
        )
    )
    return pattern_counts.agg(profiles.alias("profiles")).select(inline("profiles"))


@job
def collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each collection and log, including duplicates."""
    collections = {name: read(spark, data_dir, name) for name in schemas.SCHEMAS}
    return count_rows(spark, collections).toDF("collection", "row_count")


@job
def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, parseable and unparseable raw values for each typed column, with an example violation.

    Flattening silently converts unparseable values to null; this shows how many are affected.
    """
    return union_all(
        profile_typed_fields(read(spark, data_dir, name), name) for name in TYPED_FIELDS
    )


@job
def row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of non-null fields per row for the main warehouse tables.

    Fields are counted in the raw documents, so empty and unparseable strings count as populated. A shift in this
    distribution indicates an upstream change in a source.
    """
    completeness = union_all(
        project(
            read_valid(spark, data_dir, collection),
            table_name=lit(table),
            filled_cells=expr(
                " + ".join(f"int({field} IS NOT NULL)" for field in fields)
            ),
            expected_cells=lit(len(fields)),
        )
        for table, (collection, fields) in TABLE_SOURCE_FIELDS.items()
    )
    return completeness.groupBy(*completeness.columns).agg(
        count("*").alias("row_count")
    )


@job
def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are referenced but not stored, with their reference count and first referencing document.

    Checks seven link types across both valid and rejected documents. Missing creators, covers and groups
    are those the backfill has yet to fetch.
    """
    references = []
    for collection, links in _linked_ids().items():
        link_structs = array(
            *(struct_of(link=lit(link), ids=ids) for link, ids in links.items())
        )
        doc_links = read(spark, data_dir, collection).select(
            "_id", inline(link_structs)
        )
        references.append(project(doc_links, "_id", "link", missing_id=explode("ids")))
    existing_ids = union_all(
        project(read(spark, data_dir, collection), link=lit(link), missing_id=field)
        for link, (collection, field) in LINK_TARGETS.items()
    )
    return (
        union_all(references)
        .filter("missing_id != ''")
        .groupBy("link", "missing_id")
        .agg(*named(mentions=count("*"), first_doc_id=F.min("_id")))
        .join(existing_ids.distinct(), ["link", "missing_id"], "left_anti")
    )
