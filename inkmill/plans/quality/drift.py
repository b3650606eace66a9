"""Schema drift detection for JSON API responses: when their structure changed, and what the ingest schemas miss.

A path starts with '$', followed by '.key' for each object member and '[]' for each array element leading to a value.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from inkmill.functions.json_text import parse_json_object
from inkmill.functions.json_tree import descendants, variant_type
from inkmill.functions.lists import optimization_barrier, value_counts
from inkmill.functions.shapes import select_fields
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.materialize import save_with_metrics
from inkmill.operators.parallel import ensure_parallelism
from inkmill.plans.backfill import entities, ingest
from inkmill.plans.catalogue.chapters import MANIFEST_SCHEMA
from inkmill.plans.responses import FETCH_ORDER, has_content, of_kind
from inkmill.plans.sites import al, mal_api
from inkmill.sources.collections import read
from inkmill.sources.schemas import SCHEMAS
from inkmill.sources.store import Store

# The ingest schema for each request kind that returns JSON.
RESPONSE_SCHEMAS = {
    "statistics": ingest.STATISTICS_RESPONSE,
    "manga": ingest.WORK_RESPONSE,
    "chapter_feed": ingest.CHAPTER_FEED_RESPONSE,
    **{
        phase.request_kind: select_fields(
            SCHEMAS[phase.collection], *entities.RESPONSE_FIELDS
        )
        for phase in entities.PHASES.values()
    },
    "images": MANIFEST_SCHEMA,
    "al_batch": al.BATCH_RESPONSE,
    "api_full": mal_api.METADATA_RESPONSE,
    "api_recs": mal_api.RECOMMENDATIONS_RESPONSE,
    "api_reviews": mal_api.REVIEWS_RESPONSE,
}


def _extract_typed_paths(response: Column) -> Column:
    """The path and type of each value. The keys under the statistics' `$.statistics` are work ids, and read as '*'."""

    def member_path(parent: Column, key: Column) -> Column:
        is_work_id = (parent == "$.statistics") & (col("kind") == "statistics")
        return concat(parent, lit("."), when(is_work_id, "*").otherwise(key))

    nodes = descendants(
        response, "$", member_path, lambda parent, _: concat(parent, lit("[]"))
    )
    return transform(
        nodes,
        lambda node: struct_of(
            path=node["path"], json_type=variant_type(node["value"])
        ),
    )


def infer_response_shapes(fetch_log: DataFrame) -> DataFrame:
    """Return each distinct JSON response with its `shape`: a `count` per path and type, or null if malformed.

    Bodies are reduced to their shape map-side, so shuffle size doesn't grow with array length.
    """
    responses = ensure_parallelism(
        of_kind(fetch_log, *RESPONSE_SCHEMAS).filter(has_content())
    )
    parsed = responses.withColumn(
        "json", optimization_barrier(parse_json_object("body"))
    )
    shapes = project(
        parsed,
        "kind",
        *FETCH_ORDER,
        shape=when(isnotnull("json"), value_counts(_extract_typed_paths(col("json")))),
    )
    return shapes.dropDuplicates(["fetch_id"])


def build_path_history(shapes: DataFrame) -> DataFrame:
    """Return counts, first/last seen times and `drift` from the kind's earliest response, per kind, path and type."""
    first_fetch = F.min(struct(*FETCH_ORDER))
    path_counts = shapes.select("kind", *FETCH_ORDER, inline("shape"))
    aggregates = named(
        occurrences=F.sum("count"),
        responses=count("*"),
        first_seen_at=F.min("fetched_at"),
        last_seen_at=F.max("fetched_at"),
        first=first_fetch,
    )
    # Safe to broadcast: at most one row per entry in `RESPONSE_SCHEMAS`.
    baselines = broadcast(
        shapes.filter("shape IS NOT NULL")
        .groupBy("kind")
        .agg(first_fetch.alias("origin"))
    )
    history = (
        path_counts.groupBy("kind", "entry.path", "entry.json_type")
        .agg(*aggregates)
        .join(baselines, "kind")
    )
    in_baseline = col("first") == col("origin")
    path_in_baseline = bool_or(in_baseline).over(Window.partitionBy("kind", "path"))
    drift = (
        when(in_baseline, "none")
        .when(path_in_baseline, "new_type")
        .otherwise("new_path")
    )
    return history.withColumn("drift", drift).drop("first", "origin")


def _iter_schema_patterns(
    data_type: DataType, path: str = r"\$"
) -> Iterator[tuple[str, str]]:
    """Yield a pair of regexes for each path in a schema: one for the path and one for its compatible JSON types."""
    if isinstance(data_type, StructType):
        yield path, "object"
        for field in data_type:
            yield from _iter_schema_patterns(
                field.dataType, rf"{path}\.{re.escape(field.name)}"
            )
    elif isinstance(data_type, MapType):
        yield path, "object"
        yield from _iter_schema_patterns(data_type.valueType, rf"{path}\.[^.\[]*")
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _iter_schema_patterns(data_type.elementType, rf"{path}\[\]")
    else:
        yield path, (
            "boolean" if isinstance(data_type, BooleanType) else "string|number|boolean"
        )


def find_undeclared_paths(history: DataFrame) -> DataFrame:
    """Return the `build_path_history` rows not covered by the ingest schemas, with `lacks` set to 'path' or 'type'."""

    def classify_mismatch(schema: StructType) -> Column:
        patterns = list(_iter_schema_patterns(schema))
        path_regex = "|".join(path for path, _ in patterns)
        typed_path_regex = "|".join(
            f"{path} (?:{types}|null)" for path, types in patterns
        )
        is_compatible = concat_ws(" ", "path", "json_type").rlike(
            rf"^(?:{typed_path_regex})\z"
        )
        return when(~col("path").rlike(rf"^(?:{path_regex})\z"), "path").when(
            ~is_compatible, "type"
        )

    mismatches = (
        when(col("kind") == kind, classify_mismatch(schema))
        for kind, schema in RESPONSE_SCHEMAS.items()
    )
    return (
        history.drop("drift")
        .withColumn("lacks", coalesce(*mismatches))
        .filter("lacks IS NOT NULL")
    )


@job
def schema_drift(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every path and type in each kind's valid JSON responses, flagging drift from the kind's earliest response.

    'new_type' means the earliest response had the path, but only with other types; 'new_path' means it lacked the
    path. Results are written to `response_paths`, and rows not covered by the ingest schemas to `undeclared_paths`.
    The run report counts malformed bodies per kind.
    """
    store = Store(spark, store_dir)
    metrics = (
        count_if((col("kind") == kind) & isnull("shape")) for kind in RESPONSE_SCHEMAS
    )
    shapes, *malformed_counts = save_with_metrics(
        infer_response_shapes(read(spark, data_dir, "fetch_log")), *metrics
    )
    history = store.table("response_paths").replace(build_path_history(shapes))
    store.table("undeclared_paths").replace(find_undeclared_paths(history))
    store.report(
        "schema_drift", {"malformed": dict(zip(RESPONSE_SCHEMAS, malformed_counts))}
    )
    return history


@job
def undeclared_fields(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List, per kind of JSON response, the paths and types missing from the ingest schema and therefore read as null.

    This reveals fields that are fetched but never stored, and type mismatches between an API and its declared schema.
    """
    store = Store(spark, store_dir)
    schema_drift(spark, data_dir, store.folder)
    return store.table("undeclared_paths").read()
