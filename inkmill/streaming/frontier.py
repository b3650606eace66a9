"""Track the crawl frontier: the next page to request for each listing, even when pages arrive out of order.

Spark's state store holds the latest successful response for every page as a few integers. State is keyed by listing
and page range (the `stretch` column), so each entry stays small however long the listing is. State is never evicted,
because a late or newer response may change any listing. Timeouts only mark listings as idle (`is_quiet`).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from inkmill.functions.json_text import parse_json_struct
from inkmill.functions.lists import optimization_barrier, entry_count, bind_once
from inkmill.functions.pages import Page
from inkmill.functions.shapes import BOOLEAN, record
from inkmill.functions.text import or_default
from inkmill.functions.values import seconds_between, utc_literal
from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.materialize import checkpoint
from inkmill.plans.responses import has_content, filter_requests_with_ids, with_outline
from inkmill.plans.sites.mal_api import ENTRIES_PER_PAGE, RECOMMENDATION_PAGES
from inkmill.plans.sites.mu import COMMENT_SELECTOR, COMMENTS_PER_PAGE
from inkmill.sources.collections import read_stream
from inkmill.sources.store import Store
from inkmill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Minimum number of items on a non-final page, by listing kind.
FULL_PAGE_SIZES = {
    "chapter_feed": 1,
    "api_recs": ENTRIES_PER_PAGE,
    "api_reviews": ENTRIES_PER_PAGE,
    "mu_comments": COMMENTS_PER_PAGE,
}
LISTING_KEY = ("kind", "source_id")
STRETCH_PAGES = 1000

_PAGE_RANGE_KEY = [*LISTING_KEY, "stretch"]
_RESPONSE_COLUMNS = ["page", "fetched", "fetch_id", "items", "is_final"]
# A null timestamp or ID sorts as the latest.
_MISSING_SENTINEL = str(2**63 - 1)
_STATE_SCHEMA = "pages array<array<bigint>>, is_quiet boolean, revision bigint"
_SUMMARY_SCHEMA = """kind string, source_id string, stretch bigint, pages_read bigint, items bigint, has_ended boolean,
    pages_known bigint, is_quiet boolean, revision bigint"""


def extract_page_responses(fetch_log: DataFrame) -> DataFrame:
    """Extract each listing request's page range key and `_RESPONSE_COLUMNS`. Requests with no valid page get page 0."""
    is_thread = col("kind") == "mu_comments"
    page = col("page")
    items = col("items")
    parsed_body = parse_json_struct("body", record(data=ArrayType(BOOLEAN)))
    json_item_count = bind_once(
        parsed_body, lambda body: when(body.isNotNull(), entry_count(body["data"]))
    )
    item_count = when(
        is_thread, entry_count(Page().select(COMMENT_SELECTOR))
    ).otherwise(json_item_count)
    requests_df = with_outline(
        filter_requests_with_ids(fetch_log, *FULL_PAGE_SIZES), is_thread
    )
    full_page_size = coalesce(
        *(when(col("kind") == kind, size) for kind, size in FULL_PAGE_SIZES.items())
    )
    is_final = (items < full_page_size) | (col("kind") == "api_recs") & (
        page == RECOMMENDATION_PAGES
    )
    fetched_page = when(items.isNotNull(), page).otherwise(0).cast("bigint")
    return project(
        requests_df.withColumn(
            "items", optimization_barrier(when(has_content() & (page >= 1), item_count))
        ),
        *LISTING_KEY,
        stretch=floor(greatest(fetched_page - 1, lit(0)) / STRETCH_PAGES),
        page=fetched_page,
        fetched=(
            seconds_between(utc_literal("1970-01-01"), "fetched_at") * 10**6
        ).cast("bigint"),
        fetch_id="fetch_id",
        items=or_default(items, 0),
        is_final=or_default(is_final, False).cast("bigint"),
    )


def track_page_ranges(responses: DataFrame, quiet_seconds: float) -> DataFrame:
    """Emit a `_SUMMARY_SCHEMA` row whenever a page range's summary changes. Each range is read from its first page."""
    pages_per_range = STRETCH_PAGES
    idle_timeout_ms = max(round(quiet_seconds * 1000), 1)
    summary_columns = pd.Index(StructType.fromDDL(_SUMMARY_SCHEMA).names)

    def deduplicate_responses(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values(_RESPONSE_COLUMNS).drop_duplicates(
                [*_PAGE_RANGE_KEY, "page"], keep="last"
            )
            for pdf in pdfs
        )

    def summarize_range(
        range_index: int, pages: dict[int, list[int]]
    ) -> tuple[int, int, bool, int]:
        pages_read, item_count, has_ended = 0, 0, False
        while not has_ended and (
            response := pages.get(range_index * pages_per_range + pages_read + 1)
        ):
            pages_read = pages_read + 1
            item_count = item_count + response[-2]
            has_ended = bool(response[-1])
        return pages_read, item_count, has_ended, len(pages)

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_responses, was_quiet, revision = state.getOption or ([], None, 0)
        pages = {response[0]: list(response) for response in stored_responses}
        old_summary = summarize_range(key[-1], pages)
        if not state.hasTimedOut:
            new_responses = (
                [*map(int, text.split(","))] for pdf in pdfs for text in pdf["response"]
            )
            for response in (row for row in new_responses if row[0]):
                pages[response[0]] = max(response, pages.get(response[0], response))
            state.setTimeoutDuration(idle_timeout_ms)
        # Use processing time as a lower bound so new revisions supersede stored ones even after state is lost.
        revision = max(revision + 1, state.getCurrentProcessingTimeMs())
        state.update((list(pages.values()), state.hasTimedOut, revision))
        new_summary = summarize_range(key[-1], pages)
        if (new_summary, state.hasTimedOut) != (old_summary, was_quiet):
            # Spark applies `_SUMMARY_SCHEMA` to the whole batch, so skip per-row type inference in pandas.
            output_row = np.array(
                [(*key, *new_summary, state.hasTimedOut, revision)], dtype=object
            )
            yield pd.DataFrame(output_row, columns=summary_columns, dtype=object)

    # Deduplicate before the shuffle, since a page can be retried any number of times.
    deduplicated_df = responses.mapInPandas(deduplicate_responses, responses.schema)
    # Spark converts each column of each group to pandas separately, which costs far more than `update_state` itself,
    # so pack each response into one column. A string gives a narrower row to sort than an array.
    grouped_ranges = project(
        deduplicated_df,
        *_PAGE_RANGE_KEY,
        response=array_join(array(*_RESPONSE_COLUMNS), ",", _MISSING_SENTINEL),
    ).groupBy(*_PAGE_RANGE_KEY)
    return grouped_ranges.applyInPandasWithState(
        update_state,
        _SUMMARY_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def compute_frontiers(ranges_df: DataFrame) -> DataFrame:
    """Aggregate page range summaries into one row per listing. A range counts once all earlier ones are fully read."""
    preceding_window = (
        Window.partitionBy(*LISTING_KEY)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_pages = or_default(
        F.sum(when(~col("has_ended"), col("pages_read"))).over(preceding_window), 0
    )
    flagged_df = ranges_df.withColumn(
        "is_reached", preceding_pages == col("stretch") * STRETCH_PAGES
    )
    pages_read, item_count = (
        F.sum(when(col("is_reached"), col(name)).otherwise(0))
        for name in ("pages_read", "items")
    )
    has_ended = expr("bool_or(is_reached AND has_ended)")
    return flagged_df.groupBy(*LISTING_KEY).agg(
        *named(
            state=when(has_ended, "ended").otherwise("open"),
            next_page=when(~has_ended, pages_read + 1).cast("int"),
            pages_read=pages_read.cast("int"),
            items=item_count,
            pages_ahead=(F.sum("pages_known") - pages_read).cast("int"),
            is_quiet=~has_ended & bool_and("is_quiet"),
        )
    )


@job
def stream_page_frontier(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    quiet_seconds: float = 1800,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the next page to request for each paginated listing, or mark the listing as ended.

    A listing is read from page 1 until a page isn't full or has no successful response. Pages after a gap are read once
    it is filled, and a newer response may reopen a listing. Each batch appends the listings it changed to
    `page_requests` for collectors to consume. An open listing that receives nothing for `quiet_seconds` is appended
    again with `is_quiet` set; with an available-now trigger, the timeout is only detected in the next batch.
    """
    store = Store(spark, store_dir)
    frontier_table = store.table("page_frontier", *LISTING_KEY)
    ranges_table = store.table("listing_stretches", *LISTING_KEY)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # A replayed batch skips its committed writes, but must still be computed so that Spark saves the state.
        affected_df = ranges_table.merge(
            checkpoint(batch_df),
            lambda df: get_latest_per_key(df, _PAGE_RANGE_KEY, "revision"),
            batch_label,
        )
        frontier_table.upsert(
            store.table("page_requests").append(
                compute_frontiers(affected_df), batch_label
            ),
            batch_label,
        )

    responses_df = extract_page_responses(
        read_stream(spark, data_dir, "fetch_log", pace.files_per_batch)
    )
    listings_df = run_stream(
        track_page_ranges(responses_df, quiet_seconds),
        process_batch,
        frontier_table,
        pace,
    )
    counts = named(
        listings=count("*"), open=count("next_page"), quiet=count_if("is_quiet")
    )
    store.report("stream_page_frontier", listings_df.agg(*counts).first().asDict())
    return listings_df.drop("is_quiet")


@job
def quiet_listings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the open listings that `stream_page_frontier` marked as idle, with the next page each one needs."""
    return (
        Store(spark, store_dir)
        .table("page_frontier")
        .read()
        .where("is_quiet")
        .drop("is_quiet", "state")
    )
