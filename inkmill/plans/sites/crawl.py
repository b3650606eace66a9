"""Crawl the JSON service in id order until the target number of works has been collected.

The fetch log is read in place of the service: an id is available if the log has any response for it. A run processes
available ids in batches. It parses only the current batch's responses and writes them before starting the next, so
cost scales with the target and an interruption loses little progress.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from inkmill.functions.text import or_default
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df
from inkmill.operators.materialize import checkpoint, checkpoint_with_metrics
from inkmill.operators.nested import unnest
from inkmill.operators.ordering import with_row_position
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.responses import of_kind
from inkmill.plans.sites.mal_api import (
    PARTS,
    select_list_pages,
    parse_responses,
    build_work_documents,
)
from inkmill.sources.collections import read
from inkmill.sources.store import Store

TARGET_WORK_COUNT = 78_000
COLLECTED_STATUSES = ("ok", "partial_error")

# All ids in a batch are ranked in a single task.
MAX_IDS_PER_BATCH = 1_000_000

_RUNS_SCHEMA = "run int, target bigint, first_id bigint, stored bigint, collected bigint, next_id bigint, met_target boolean"


class CrawlProgress(NamedTuple):
    """The highest id stored by the crawl and the number of works collected up to that id."""

    last_id: int = 0
    collected: int = 0


def _mal_id() -> Column:
    return when(
        col("source_id").rlike(r"^[1-9][0-9]{0,14}\z"),
        col("source_id").try_cast("bigint"),
    )


def _is_collected() -> Column:
    return col("status").isin(*COLLECTED_STATUSES)


def _load_crawl_progress(store: Store) -> CrawlProgress:
    works_table = store.table("crawled_works", "mal_id")
    aggregates = or_default(F.max("mal_id"), 0), count_if(_is_collected())
    return (
        CrawlProgress(*works_table.read().agg(*aggregates).first())
        if works_table.exists()
        else CrawlProgress()
    )


def _filter_responses_after(fetch_log: DataFrame, last_id: int) -> DataFrame:
    return of_kind(fetch_log, *PARTS.values()).filter(_mal_id() > last_id)


def _assemble_documents(raw_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the work documents built from the responses, with their `mal_id`, and the list pages they used."""
    responses = checkpoint(parse_responses(raw_responses))
    pages = checkpoint(select_list_pages(responses))
    return build_work_documents(responses, pages).withColumn("mal_id", _mal_id()), pages


def _store_batch(
    store: Store,
    responses: DataFrame,
    progress: CrawlProgress,
    target: int,
    run_id: int,
) -> tuple[CrawlProgress, int]:
    """Upsert works in id order until `target` are collected. Return the updated progress and the number stored."""
    documents, pages = _assemble_documents(responses)
    flagged = documents.withColumn("counts", _is_collected().cast("int"))
    progress_columns = {
        "run": lit(run_id),
        "collected": col("running_total") + progress.collected,
        "passed_over": col("mal_id")
        - or_default("previous.mal_id", progress.last_id)
        - 1,
    }
    ranked = with_row_position(
        flagged, [], ["mal_id"], ["mal_id"], running="counts"
    ).withColumns(progress_columns)
    works = ranked.filter(col("collected") - col("counts") < target).select(
        *documents.columns, *progress_columns
    )
    works, stored_count, *new_progress = checkpoint_with_metrics(
        works, count("*"), F.max("mal_id"), F.max("collected")
    )
    reviews = unnest(pages.filter(_mal_id() <= new_progress[0]), "reviews").select(
        "source_id", "page", "position", "entry.*"
    )
    with store.jointly() as label:
        run_concurrently(
            store.spark,
            partial(store.table("crawled_works", "mal_id").upsert, works, label),
            partial(
                store.table("crawled_reviews", "source_id").refill,
                works,
                reviews,
                label,
            ),
        )
    return CrawlProgress(*new_progress), stored_count


@job
def crawl_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    target: int = TARGET_WORK_COUNT,
    start_over: bool = False,
) -> DataFrame:
    """Store the JSON service's works in id order until `target` are collected, and write a run report.

    A run resumes after the highest id in `crawled_works`, using that table's collected count. With `start_over`, it
    starts at id 1, resets the count and overwrites the works it processes. Each work is stored with its reviews
    regardless of status, but only 'ok' and 'partial_error' count. A run also ends when no ids with responses remain.
    """
    store = Store(spark, store_dir)
    fetch_log = read(spark, data_dir, "fetch_log")
    runs_table = store.table("crawl_runs")
    run_id = runs_table.read().count() + 1 if runs_table.exists() else 1
    initial_progress = progress = (
        CrawlProgress() if start_over else _load_crawl_progress(store)
    )
    stored_count = batch_size = id_count = 0
    while progress.collected < target and id_count == batch_size:
        # Not every work counts towards the target, so read extra ids and double the batch size if that falls short.
        batch_size = min(
            2 * max(batch_size, target - progress.collected), MAX_IDS_PER_BATCH
        )
        responses = _filter_responses_after(fetch_log, progress.last_id)
        next_ids = (
            responses.select(_mal_id().alias("id"))
            .distinct()
            .orderBy("id")
            .limit(batch_size)
        )
        id_count, max_id = next_ids.agg(count("*"), F.max("id")).first()
        if id_count:
            progress, upserted_count = _store_batch(
                store, responses.filter(_mal_id() <= max_id), progress, target, run_id
            )
            stored_count += upserted_count

    run_metrics = (
        run_id,
        target,
        initial_progress.last_id + 1,
        stored_count,
        progress.collected,
        progress.last_id + 1,
    )
    summary = create_literal_df(
        spark, [(*run_metrics, progress.collected >= target)], _RUNS_SCHEMA
    )
    store.report("crawl_run", summary.first().asDict())
    return runs_table.append(summary)


@job
def crawl_to_target(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    targets: Sequence[int] = (20, 200, TARGET_WORK_COUNT),
) -> DataFrame:
    """Run the crawl for each of `targets` in turn, and list every id that has a response with the run that stored it.

    Small initial targets act as a smoke test. `collected` is the running count after storing a work, and `passed_over`
    is the number of ids without a response just before it. Like `run`, both are null for ids that no run processed.
    """
    store = Store(spark, store_dir)
    for target in targets:
        crawl_run(spark, data_dir, store.folder, target=target)
    work_columns = "mal_id", "metadata.data.title", "status"
    pending_documents, _ = _assemble_documents(
        _filter_responses_after(
            read(spark, data_dir, "fetch_log"), _load_crawl_progress(store).last_id
        )
    )
    null_progress_columns = (
        "int(NULL) AS run",
        "bigint(NULL) AS collected",
        "bigint(NULL) AS passed_over",
    )
    pending = pending_documents.selectExpr(*work_columns, *null_progress_columns)
    works_table = store.table("crawled_works", "mal_id")
    return (
        pending.union(works_table.read().select(*work_columns, *pending.columns[3:]))
        if works_table.exists()
        else pending
    )
