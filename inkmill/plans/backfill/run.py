"""Run all seven backfill phases in order, so each phase can read the output of earlier ones."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from inkmill.functions.shapes import TEXT, record
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, project
from inkmill.operators.keyed import count_by, count_by_pair
from inkmill.operators.materialize import checkpoint_with_metrics
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.backfill import entities, ingest, planning
from inkmill.plans.backfill.progress import Progress, load_progress, save_progress
from inkmill.plans.backfill.tags import seed_tags
from inkmill.plans.responses import JSON_OUTCOMES, json_outcome, of_kind, with_json
from inkmill.sources.collections import Collection, read
from inkmill.sources.store import Store


class Phase(NamedTuple):
    """A phase's target collection and its request kind in the fetch log."""

    collection: str
    request_kind: str | None


PHASES = {
    "tags": Phase("tag_docs", None),
    "statistics": Phase("stat_docs", "statistics"),
    "chapters": Phase("chapter_docs", "chapter_feed"),
    "related": Phase("related_docs", "manga"),
    **{
        name: Phase(phase.collection, phase.request_kind)
        for name, phase in entities.PHASES.items()
    },
}

_INGESTS = {
    "statistics": ingest.statistics_ingest,
    "chapters": ingest.chapter_feed_ingest,
    "related": ingest.related_ingest,
    **{
        name: partial(entities.entity_ingest, phases=[name]) for name in entities.PHASES
    },
}
_RESULT_SCHEMA = """phase string, position int, documents_before bigint, inserted bigint, documents_after bigint,
    pending_before bigint, pending_after bigint"""


def _find_missing(store: Store, data_dir: str, phase: str) -> DataFrame:
    """Return the works or entities with no document in the phase's collection."""
    if phase in planning.PHASES:
        documents = Collection(store, data_dir, PHASES[phase].collection).read()
        return planning.unfetched_works(
            read(store.spark, data_dir, "manga_docs"), phase, documents
        )
    return entities.get_mentions_with_stored_flag(store, data_dir, [phase]).filter(
        "NOT is_stored"
    )


def _ingest_phase(store: Store, data_dir: str, phase: str) -> tuple[int, int, int]:
    """Ingest a phase's responses and return the counts `(inserted, pending_before, pending_after)`.

    Stored documents are immutable, so the counts are derived from the ingest output without rereading the collection.
    """
    run_ingest = partial(_INGESTS[phase], store.spark, data_dir, store.folder)
    if phase in entities.PHASES:
        counts = count_by(run_ingest(), "outcome", entities.OUTCOMES)
        return (
            counts["processed"],
            counts["processed"] + counts["error"],
            counts["error"],
        )
    unfetched, pending_before = checkpoint_with_metrics(
        _find_missing(store, data_dir, phase), F.count("*")
    )
    run_ingest()
    collection, work_id_field = planning.PHASES[phase]
    new_docs = store.table(collection).last_written()
    remaining = unfetched.join(
        project(new_docs, manga_id=work_id_field).distinct(), "manga_id", "left_anti"
    )
    inserted, pending_after = run_concurrently(
        store.spark, new_docs.count, remaining.count
    )
    return inserted, pending_before, pending_after


def _compute_log_digests(fetch_log: DataFrame, kinds: Sequence[str]) -> dict[str, str]:
    """Return a row count and checksum digest per request kind, to detect new entries, including late arrivals."""
    aggregates = (
        of_kind(fetch_log, *kinds)
        .groupBy("kind")
        .agg(F.count("*"), F.sum(F.hash("fetch_id")))
    )
    stats_by_kind = {
        kind: (count, checksum) for kind, count, checksum in aggregates.collect()
    }
    return {kind: str(stats_by_kind.get(kind, (0, None))) for kind in kinds}


def _count_response_outcomes(
    fetch_log: DataFrame, phases: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Count distinct fetch log entries by phase and outcome."""
    kinds = [PHASES[phase].request_kind for phase in phases]
    responses = with_json(of_kind(fetch_log, *kinds), record(result=TEXT))
    entries = project(
        responses, "kind", "fetch_id", outcome=json_outcome(isnotnull("json"))
    ).distinct()
    counts = count_by_pair(entries, kind=kinds, outcome=JSON_OUTCOMES)
    return {phase: counts[kind] for phase, kind in zip(phases, kinds)}


@job
def backfill_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    phases: Sequence[str] = tuple(PHASES),
    reset: bool = False,
) -> DataFrame:
    """Ingest the fetched responses for each phase in order, and return document and pending counts per phase.

    A phase is marked completed once nothing is pending; until then the planning jobs list its pending items. It is
    skipped if its requests and collection are unchanged since its last run, unless the collection is empty or
    `reset` is set. An interrupted run resumes at the phase where it stopped. Stored documents are never modified.
    """
    if unknown := set(phases) - set(PHASES):
        raise ValueError(f"Choose phases from {list(PHASES)}, not {sorted(unknown)}")
    store = Store(spark, store_dir)
    progress = load_progress(store, PHASES) | dict.fromkeys(
        phases if reset else (), Progress()
    )
    save_progress(store, progress)

    state_table = store.table("backfill_ingested")
    ingest_state = dict(state_table.read().collect()) if state_table.exists() else {}
    kinds = [kind for phase in phases if (kind := PHASES[phase].request_kind)]
    rows, digests, ingested_phases = [], {}, []
    for position, phase in (
        (position, phase) for position, phase in enumerate(PHASES, 1) if phase in phases
    ):
        documents = Collection(store, data_dir, PHASES[phase].collection).read()
        initial_count = documents.count()
        inserted = 0
        pending_before = 0
        pending_after = 0
        if phase == "tags" and not initial_count:
            inserted = seed_tags(store, read(spark, data_dir, "tag_listings")).count()
            pending_before = 1
            pending_after = int(not inserted)
        elif kind := PHASES[phase].request_kind:
            fetch_log = read(spark, data_dir, "fetch_log")
            digests = digests or _compute_log_digests(fetch_log, kinds)
            saved_fingerprint, _, saved_pending = ingest_state.get(
                phase, ""
            ).rpartition(" ")
            can_skip = (
                not reset
                and initial_count
                and saved_fingerprint == f"{digests[kind]} {initial_count}"
            )
            if can_skip and _find_missing(store, data_dir, phase).count() == int(
                saved_pending
            ):
                pending_before = pending_after = int(saved_pending)
            else:
                inserted, pending_before, pending_after = _ingest_phase(
                    store, data_dir, phase
                )
                ingested_phases.append(phase)
                ingest_state[phase] = (
                    f"{digests[kind]} {initial_count + inserted} {pending_after}"
                )
                state_table.replace(
                    create_literal_df(
                        spark, list(ingest_state.items()), "phase string, state string"
                    )
                )
        save_progress(
            store, {phase: progress[phase]._replace(completed=not pending_after)}
        )
        rows.append(
            (
                phase,
                position,
                initial_count,
                inserted,
                initial_count + inserted,
                pending_before,
                pending_after,
            )
        )
    store.report(
        "backfill_run",
        {
            "responses": (
                _count_response_outcomes(fetch_log, ingested_phases)
                if ingested_phases
                else {}
            )
        },
    )
    return create_literal_df(spark, rows, _RESULT_SCHEMA)
