"""Backfill planning and ingestion for the covers, creators and translation groups that other documents reference."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from inkmill.functions.json_text import parse_json_struct
from inkmill.functions.shapes import TEXT, select_fields, record
from inkmill.functions.values import iso_text
from inkmill.jobs import job
from inkmill.operators.columns import project, struct_of
from inkmill.operators.keyed import count_by_pair, get_earliest_per_key, union_all
from inkmill.operators.materialize import checkpoint
from inkmill.operators.ordering import batch_number, with_row_position
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.backfill.progress import Progress, load_progress, save_progress
from inkmill.plans.documents import CREDIT_TYPES
from inkmill.plans.responses import (
    FETCH_ORDER,
    parse_good_json,
    filter_requests_with_ids,
)
from inkmill.sources.collections import Collection, read
from inkmill.sources.schemas import SCHEMAS
from inkmill.sources.store import Store


class EntityPhase(NamedTuple):
    """An entity type's target collection, request kind, relationship types and display label field."""

    collection: str
    request_kind: str
    relationship_types: tuple[str, ...]
    label_field: str


PHASES = {
    "cover_arts": EntityPhase("cover_docs", "cover", ("cover_art",), "fileName"),
    "creators": EntityPhase("creator_docs", "author", CREDIT_TYPES, "name"),
    "groups": EntityPhase("group_docs", "group", ("scanlation_group",), "name"),
}
OUTCOMES = ("processed", "skipped", "error")
RESPONSE_FIELDS = ("result", "response", "data")

_KEY_COLUMNS = ["phase", "entity_id"]
_LABEL_SCHEMA = record(data=record(attributes=record(name=TEXT, fileName=TEXT)))


def mentioned_entities(
    related_docs: DataFrame,
    chapter_docs: DataFrame,
    phases: Sequence[str] = tuple(PHASES),
) -> DataFrame:
    """Return the distinct (`phase`, `entity_id`) pairs that the documents reference, limited to `phases`."""
    work_links, chapter_links = (
        docs.select("relationships.id", "relationships.type").select(
            inline(arrays_zip("id", "type"))
        )
        for docs in (related_docs, chapter_docs)
    )
    phase = coalesce(
        *(
            when(col("type").isin(*PHASES[name].relationship_types), name)
            for name in phases
        )
    )
    links = (
        work_links.union(chapter_links.filter("type = 'scanlation_group'"))
        if "groups" in phases
        else work_links
    )
    return (
        project(links.filter("id != ''"), phase=phase, entity_id="id")
        .filter("phase IS NOT NULL")
        .distinct()
    )


def get_mentions_with_stored_flag(
    store: Store, data_dir: str, phases: Sequence[str]
) -> DataFrame:
    """Return `mentioned_entities` for `phases`, with an `is_stored` flag for ids already in their collection."""
    if not phases or set(phases) - set(PHASES):
        raise ValueError(f"Choose phases from {list(PHASES)}, not {list(phases)}")

    def read_collection(name: str) -> DataFrame:
        return Collection(store, data_dir, name).read()

    stored = union_all(
        project(
            read_collection(PHASES[phase].collection),
            phase=lit(phase),
            entity_id="_id",
            is_stored=lit(True),
        )
        for phase in phases
    )
    mentions = mentioned_entities(
        read_collection("related_docs"), read_collection("chapter_docs"), phases
    )
    return mentions.join(stored, _KEY_COLUMNS, "left").fillna({"is_stored": False})


def get_entity_responses(fetch_log: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Return the earliest successful response per `phase` and `entity_id`, with its `body` and the entity's `label`."""
    responses = parse_good_json(
        filter_requests_with_ids(
            fetch_log, *(PHASES[phase].request_kind for phase in phases)
        ),
        _LABEL_SCHEMA,
    )
    attributes = col("json.data.attributes")
    phase_cases = (
        when(
            col("kind") == phase.request_kind,
            struct_of(phase=lit(name), label=attributes[phase.label_field]),
        )
        for name, phase in PHASES.items()
    )
    labelled = responses.withColumn("meaning", coalesce(*phase_cases))
    return get_earliest_per_key(
        project(labelled, *FETCH_ORDER, "body", "meaning.*", entity_id="source_id"),
        _KEY_COLUMNS,
        FETCH_ORDER,
    )


def classify_entity_outcomes(mentions: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign an `outcome` to each referenced entity, populating `response` only for those to be inserted."""
    outcome = (
        when(col("is_stored"), "skipped")
        .when(isnull("fetch_id"), "error")
        .otherwise("processed")
    )
    return project(
        mentions.join(responses, _KEY_COLUMNS, "left"),
        *_KEY_COLUMNS,
        outcome=outcome,
        response=when(outcome == "processed", struct(*FETCH_ORDER, "body", "label")),
    )


def build_entity_documents(processed: DataFrame, collection: str) -> DataFrame:
    """Parse the responses of processed entities into documents for `collection`, keyed by entity id."""
    schema = SCHEMAS[collection]
    parsed = processed.withColumn(
        "json",
        parse_json_struct("response.body", select_fields(schema, *RESPONSE_FIELDS)),
    )
    return project(
        parsed, "json.*", _id="entity_id", fetched_at=iso_text("response.fetched_at")
    ).to(schema)


@job
def entity_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    phases: Sequence[str] = tuple(PHASES),
) -> DataFrame:
    """Insert the fetched covers, creators and groups that documents reference, and return each id's outcome.

    Documents previously added to the store are included, both when finding references and when checking for stored ids.
    """
    store = Store(spark, store_dir)
    mentions = get_mentions_with_stored_flag(store, data_dir, phases)
    entities = checkpoint(
        classify_entity_outcomes(
            mentions, get_entity_responses(read(spark, data_dir, "fetch_log"), phases)
        )
    )

    def insert(phase: str) -> None:
        name = PHASES[phase].collection
        processed = entities.filter(
            (col("phase") == phase) & (col("outcome") == "processed")
        )
        Collection(store, data_dir, name).insert_absent(
            build_entity_documents(processed, name)
        )

    count_outcomes = partial(count_by_pair, entities, phase=phases, outcome=OUTCOMES)
    counts, *_ = run_concurrently(
        spark, count_outcomes, *(partial(insert, phase) for phase in phases)
    )
    store.report("entity_ingest", counts)
    return entities.select(
        *_KEY_COLUMNS, "outcome", "response.fetch_id", "response.label"
    )


@job
def entity_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    batch_size: int = 100,
    start_over: bool = False,
) -> DataFrame:
    """Plan request batches for the covers, creators and groups that are referenced but not stored.

    Progress is derived from the collections, so a restart plans only the missing entities. A phase with none pending
    is marked completed and isn't planned again, unless its collection is empty or `start_over` is set.
    """
    store = Store(spark, store_dir)
    progress = load_progress(store, PHASES)
    mentions = checkpoint(get_mentions_with_stored_flag(store, data_dir, list(PHASES)))
    counts = count_by_pair(mentions, phase=list(PHASES), is_stored=[True, False])

    def should_plan(phase: str) -> bool:
        collection = Collection(store, data_dir, PHASES[phase].collection)
        return (
            start_over or not progress[phase].completed or collection.read().isEmpty()
        )

    batch_counts = {
        phase: math.ceil(counts[phase][False] / batch_size) if should_plan(phase) else 0
        for phase in PHASES
    }
    total_batches = coalesce(
        *(when(col("phase") == phase, total) for phase, total in batch_counts.items())
    )
    numbered = with_row_position(
        mentions.filter(total_batches > 0).filter("NOT is_stored"),
        ["phase"],
        ["entity_id"],
    )
    batch_columns = {
        "batch": batch_number("position", batch_size),
        "total_batches": total_batches.cast("bigint"),
    }
    plan = store.table("entity_backfill_plan").replace(
        project(numbered, *_KEY_COLUMNS, "position", **batch_columns)
    )
    save_progress(
        store,
        {phase: Progress(completed=not total) for phase, total in batch_counts.items()},
    )
    metrics = {
        phase: {"found": sum(by_flag.values()), "stored": by_flag[True]}
        for phase, by_flag in counts.items()
    }
    store.report("entity_backfill_plan", metrics)
    return plan
