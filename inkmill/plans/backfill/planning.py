"""Plan the backfill: find the pending works and the resume point of each collection phase.

Phases process works in insertion order. A phase's progress consists of the id of the last work it
processed and a completion flag.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    when,
)

from inkmill.functions.text import present, trimmed
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, named, project, struct_of
from inkmill.operators.keyed import union_all
from inkmill.operators.ordering import batch_number, with_row_position
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.backfill.progress import Progress, load_progress, save_progress
from inkmill.sources.collections import read
from inkmill.sources.store import Store

# Maps each phase to its target collection and that collection's work id field.
PHASES = {
    "statistics": ("stat_docs", "mangaId"),
    "chapters": ("chapter_docs", "mangaId"),
    "related": ("related_docs", "_id"),
}


def _has_usable_id() -> Column:
    return present(trimmed("id"))


def _get_first_doc_ids(candidates: DataFrame, work_ids: list[str]) -> dict[str, str]:
    """Collect the first document id, which determines processing order, for each of a small list of works."""
    matching = candidates.filter(col("manga_id").isin(work_ids))
    return (
        dict(matching.groupBy("manga_id").agg(F.min("doc_id")).collect())
        if work_ids
        else {}
    )


def _get_work_status(
    manga_docs: DataFrame,
    fetched: Mapping[str, DataFrame],
    progress: Mapping[str, Progress],
) -> DataFrame:
    """Return `first_doc_id`, `done` and `ahead` (not yet reached by the phase) for each work and phase in `fetched`.

    Unions the work documents with each phase's fetched ids and aggregates once, avoiding a join per phase.
    """
    candidates = project(
        manga_docs.filter(_has_usable_id()),
        manga_id="id",
        doc_id="_id",
        phase=lit(None),
    )
    first_doc_ids = _get_first_doc_ids(
        candidates,
        [progress[phase].last_id for phase in fetched if progress[phase].last_id],
    )

    def build_status(phase: str) -> Column:
        cursor = first_doc_ids.get(progress[phase].last_id)
        is_after_cursor = lit(True) if cursor is None else F.min("doc_id") > cursor
        return struct_of(
            phase=lit(phase),
            done=count_if(col("phase") == phase) > 0,
            ahead=is_after_cursor,
        )

    fetched_ids = (
        project(
            documents, manga_id=PHASES[phase][1], doc_id=lit(None), phase=lit(phase)
        ).distinct()
        for phase, documents in fetched.items()
    )
    return (
        union_all([candidates, *fetched_ids])
        .groupBy("manga_id")
        .agg(
            *named(
                first_doc_id=F.min("doc_id"), states=array(*map(build_status, fetched))
            )
        )
        .filter("first_doc_id IS NOT NULL")
        .select("manga_id", "first_doc_id", inline("states"))
    )


def unfetched_works(manga_docs: DataFrame, phase: str, fetched: DataFrame) -> DataFrame:
    """Return the ids of works with no document in `fetched`, the phase's collection."""
    return (
        _get_work_status(manga_docs, {phase: fetched}, {phase: Progress()})
        .filter("NOT done")
        .select("manga_id")
    )


def find_resume_points(
    store: Store, manga_docs: DataFrame, fetched: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the resume point of each phase in `fetched`, with counts of unfetched works before and after it.

    A phase whose last processed work is unknown restarts from the beginning.
    """
    progress = load_progress(store, PHASES)
    last_ids = [(phase, progress[phase].last_id) for phase in fetched]
    phase_stats = (
        _get_work_status(manga_docs, fetched, progress)
        .groupBy("phase")
        .agg(
            expr("count_if(NOT ahead) + 1 AS resume_position"),
            expr("min_by(manga_id, first_doc_id) FILTER (WHERE ahead) AS next_id"),
            expr("count_if(ahead AND NOT done) AS remaining"),
            expr("count_if(NOT ahead AND NOT done) AS passed_over"),
        )
    )
    return (
        create_literal_df(store.spark, last_ids, "phase string, last_id string")
        .join(phase_stats, "phase", "left")
        .fillna({"resume_position": 1, "remaining": 0, "passed_over": 0})
    )


def _read_fetched_docs(
    spark: SparkSession, data_dir: str, phases: Sequence[str]
) -> dict[str, DataFrame]:
    if not phases or set(phases) - set(PHASES):
        raise ValueError(f"Choose phases from {list(PHASES)}, not {list(phases)}")
    return {phase: read(spark, data_dir, PHASES[phase][0]) for phase in phases}


def _store_plan(
    store: Store, pending: DataFrame, phases: Sequence[str], batch_size: int
) -> DataFrame:
    """Overwrite the stored plan for `phases` with batches of the `pending` works, leaving other phases unchanged."""
    table = store.table("backfill_plan")
    is_replanned = col("phase").isin(*phases)
    numbered = with_row_position(
        pending.select("phase", "manga_id", "first_doc_id"), ["phase"], ["first_doc_id"]
    )
    batches = project(
        numbered,
        "phase",
        "manga_id",
        "position",
        batch=batch_number("position", batch_size),
    )
    if table.exists():
        batches = batches.unionByName(table.read().filter(~is_replanned))
    return table.replace(batches).filter(is_replanned)


@job
def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    phases: Sequence[str] = tuple(PHASES),
    batch_size: int = 100,
    start_over: bool = False,
) -> DataFrame:
    """Plan request batches for each phase's unfetched works, resuming from its saved progress.

    A phase with no pending works is marked completed and isn't planned again, unless its collection
    is empty or `start_over` is set.
    """
    store = Store(spark, store_dir)
    manga_docs = read(spark, data_dir, "manga_docs")
    fetched = _read_fetched_docs(spark, data_dir, phases)
    progress = load_progress(store, PHASES)
    for phase in phases:
        if start_over or (progress[phase].completed and fetched[phase].isEmpty()):
            progress[phase] = Progress()

    is_incomplete = col("phase").isin(
        [phase for phase in phases if not progress[phase].completed]
    )
    pending = (
        _get_work_status(manga_docs, fetched, progress)
        .filter(is_incomplete)
        .filter("ahead AND NOT done")
    )
    plan, invalid_id_count = run_concurrently(
        spark,
        partial(_store_plan, store, pending, phases, batch_size),
        manga_docs.filter(~_has_usable_id()).count,
    )
    batch_counts = dict(plan.groupBy("phase").max("batch").collect())
    save_progress(
        store,
        {
            phase: progress[phase]._replace(completed=phase not in batch_counts)
            for phase in phases
        },
    )
    store.report(
        "backfill_plan", {"invalid_ids": invalid_id_count, "batches": batch_counts}
    )
    total_batches = coalesce(
        *(when(col("phase") == phase, batch_counts.get(phase)) for phase in phases)
    )
    return plan.withColumn("total_batches", total_batches.cast("bigint"))


@job
def backfill_advance(
    spark: SparkSession, store_dir: str, *, phase: str, batch: int
) -> DataFrame:
    """Record that a phase has processed the stored plan up to and including `batch`; return all saved progress."""
    store = Store(spark, store_dir)
    is_processed = col("batch") <= batch
    phase_plan = store.table("backfill_plan").read().filter(col("phase") == phase)
    last_processed = max_by("manga_id", when(is_processed, col("position")))
    completed, last_id = phase_plan.agg(bool_and(is_processed), last_processed).first()
    if last_id is None:
        raise ValueError(
            f"The stored plan has no batch up to {batch} for phase {phase!r}"
        )
    return save_progress(store, {phase: Progress(completed, last_id)})


@job
def backfill_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    phases: Sequence[str] = tuple(PHASES),
) -> DataFrame:
    """Return each phase's resume point and its counts of `remaining` and `passed_over` works.

    A work counts as `passed_over` if it precedes the resume point but has no document: its request failed, and only
    `backfill_plan --start-over` will plan it again.
    """
    manga_docs = read(spark, data_dir, "manga_docs")
    return find_resume_points(
        Store(spark, store_dir), manga_docs, _read_fetched_docs(spark, data_dir, phases)
    )
