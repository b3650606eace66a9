"""Tests for collector run sessionization, crawling to a target count, and the streaming page frontier."""

import time
from pathlib import Path

from inkmill.plans.sites.crawl import crawl_run, crawl_to_target
from inkmill.plans.sites.runs import collector_runs
from inkmill.sources.collections import read_stream
from inkmill.sources.store import Store
from inkmill.streaming import frontier
from inkmill.streaming.frontier import quiet_listings, stream_page_frontier
from inkmill.streaming.runner import TriggerConfig
from tests.brute_force import expected_rows
from tests.datasets import add_file
from tests.rows import at, comment_page, fetch_entry
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    report,
    settings,
    stopping_before,
)


def page(fetch_id, kind, source_id, page_number, item_count, **fields):
    return fetch_entry(
        fetch_id, kind, source_id, {"data": [{}] * item_count}, page_number, **fields
    )


def test_run_ends_only_when_gap_exceeds_idle_timeout(spark, data, store_dir):
    times = [
        "2025-07-10T23:59:00",
        "2025-07-11T00:00:00",
        "2025-07-11T00:00:20.0009",
        "2025-07-11T00:01:20.000901",
    ]
    log = [
        fetch_entry(4, "mal_main", "1", "", code=500, when=times[0]),
        *[fetch_entry(1, "mal_main", "1", "", when=times[1])] * 2,
        fetch_entry(2, "mal_recs", "1", None, code=None, when=times[2]),
        fetch_entry(3, "mal_main", "1", "", when=times[3]),
        fetch_entry(5, "ap_main", "x", "", code=403, when=times[1]),
    ]
    runs_df = collector_runs(spark, data(fetch_log=log), store_dir, idle_seconds=60)
    assert_rows_equal(
        runs_df.drop("trace_id"),
        [
            ("mal", 1, at(times[0]), at(times[2]), 80_000, 3, 1, 1, 1 / 80.0009),
            ("mal", 2, at(times[3]), at(times[3]), 0, 1, 1, 0, 0.0),
            ("ap", 1, at(times[1]), at(times[1]), 0, 1, 0, 1, 0.0),
        ],
    )
    traces_df = (
        Store(spark, store_dir).table("fetch_traces").read().join(runs_df, "trace_id")
    )
    assert_rows_equal(
        traces_df.select("fetch_id", "run"), [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1)]
    )


def test_runs_match_reference_when_source_spans_partitions(spark, rough_data):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(
            collector_runs(spark, rough_data),
            expected_rows("collector_runs", rough_data),
        )


def test_crawl_stops_at_target_and_resumes_after_last_id(spark, data, store_dir):
    # IDs 2 to 7 have no data and don't count toward the target; '09' and 'x' are invalid IDs.
    log = [fetch_entry(i, "api_full", str(i), {}) for i in range(2, 8)]
    ids_with_data = enumerate(["9", "100", "200", "09", "x"], 10)
    log += [
        fetch_entry(i, "api_full", source_id, {"data": {"title": source_id}})
        for i, source_id in ids_with_data
    ]
    log += [page(20, "api_reviews", "10", 1, 3), page(21, "api_reviews", "200", 1, 5)]
    data_dir = data(fetch_log=log)
    store = Store(spark, store_dir)
    with stopping_before("crawled_reviews"):
        crawl_run(spark, data_dir, store_dir, target=2)
    assert_rows_equal(
        crawl_to_target(spark, data_dir, store_dir, targets=[2, 1, 3]),
        [(i, None, "no_data", 1, 0, int(i == 2)) for i in range(2, 8)]
        + [
            (9, "9", "ok", 1, 1, 1),
            (10, None, "partial_error", 1, 2, 0),
            (100, "100", "ok", 3, 3, 89),
        ]
        + [(200, "200", "ok", None, None, None)],
    )
    expected_runs = [
        (1, 2, 1, 8, 2, 11, True),
        (2, 1, 11, 0, 2, 11, True),
        (3, 3, 11, 1, 3, 101, True),
    ]
    assert_rows_equal(store.table("crawl_runs").read(), expected_runs)
    assert_rows_equal(
        store.table("crawled_reviews").read().select("source_id"), zip(["10"] * 3)
    )

    assert_rows_equal(
        crawl_run(spark, data_dir, store_dir, target=9, start_over=True),
        [(4, 9, 1, 10, 4, 201, False)],
    )
    assert (
        store.table("crawled_works").read().count(),
        store.table("crawled_reviews").read().count(),
    ) == (10, 8)


def test_frontier_retains_out_of_order_pages_across_timeouts_and_restarts(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(frontier, "STRETCH_PAGES", 2)
    data_dir = str(tmp_path)
    requests_table = Store(spark, store_dir).table("page_requests")

    def ingest_and_verify(*entries):
        add_file(data_dir, "fetch_log", list(entries))
        listings_df = stream_page_frontier(
            spark, data_dir, store_dir, quiet_seconds=0.001
        )
        assert_rows_equal(listings_df, expected_rows("stream_page_frontier", data_dir))
        return {row.source_id: row[2:] for row in listings_df.collect()}

    first_batch = [page(i, "api_recs", "r", i, 20) for i in (1, 3, 4, 5, 6)]
    first_batch += [page(7, "api_reviews", "v", 1, 2)]
    first_batch += [
        fetch_entry(8, "mu_comments", "m", comment_page(*[""] * 100), 1),
        fetch_entry(9, "chapter_feed", "f", "{cut", 1),
    ]
    assert ingest_and_verify(*first_batch) == {
        "r": ("open", 2, 1, 20, 4),
        "v": ("ended", None, 1, 2, 0),
        "m": ("open", 2, 1, 100, 0),
        "f": ("open", 1, 0, 0, 0),
    }
    # A newer response reopens one listing, a stale response is ignored, and the other listings become idle.
    time.sleep(0.01)
    states = ingest_and_verify(
        page(10, "api_reviews", "v", 1, 20),
        fetch_entry(11, "mu_comments", "m", "<p>", 1, when="2025-07-01"),
    )
    assert (
        states["v"] == ("open", 2, 1, 20, 0) and requests_table.read().count() == 4 + 3
    )
    assert_rows_equal(
        quiet_listings(spark, store_dir).select("source_id", "next_page"),
        [("r", 2), ("f", 1)],
    )
    assert report(store_dir, "stream_page_frontier") == {
        "listings": 4,
        "open": 4,
        "quiet": 2,
    }

    # Replay the last micro-batch to simulate a failure just before its checkpoint commit.
    for commit_file in Path(store_dir, "page_frontier/progress/commits").glob("*1*"):
        commit_file.unlink()
    assert ingest_and_verify(
        page(12, "api_recs", "r", 2, 21, when="2025-07-01"), first_batch[0]
    )["r"] == ("ended", None, 5, 101, 1)
    assert requests_table.read().filter("source_id = 'r'").count() == 3


def test_frontier_matches_reference_with_one_file_per_batch(spark, rough_data):
    listings_df = stream_page_frontier(
        spark, rough_data, pace=TriggerConfig(files_per_batch=1)
    )
    assert_rows_equal(listings_df, expected_rows("stream_page_frontier", rough_data))


def test_frontier_stateful_operator_receives_one_non_key_column(spark, data):
    responses_df = frontier.extract_page_responses(
        read_stream(spark, data(), "fetch_log", 1)
    )
    analyzed_plan = (
        frontier.track_page_ranges(responses_df, 1)._jdf.queryExecution().analyzed()
    )
    assert list(analyzed_plan.child().schema().fieldNames()) == [
        "kind",
        "source_id",
        "stretch",
        "response",
    ]


def test_frontier_handles_nulls_duplicates_and_extreme_values(spark, data):
    log = [
        page(2**62 + 1, "api_reviews", "1,2", 1, 20),
        page(2**62, "api_reviews", "1,2", 1, 3),
        page(-1, "api_reviews", "1,2", 2, 4, when="1960-01-01"),
        page(2, "api_reviews", "007", None, 20),
        page(3, "api_reviews", None, 1, 20),
        page(4, "api_reviews", "", 1, 20),
        fetch_entry(5, "mu_comments", "m", None, 1),
    ]
    assert_rows_equal(
        stream_page_frontier(spark, data(fetch_log=log * 2)).drop("kind"),
        [
            ("1,2", "ended", None, 2, 24, 0),
            ("007", "open", 1, 0, 0, 0),
            ("m", "open", 1, 0, 0, 0),
        ],
    )
    null_timestamp_log = [
        page(1, "api_recs", "r", 1, 2) | {"fetched_at": None},
        page(2, "api_recs", "r", 1, 20),
    ]
    assert_rows_equal(
        stream_page_frontier(spark, data(fetch_log=null_timestamp_log)),
        [("api_recs", "r", "ended", None, 1, 2, 0)],
    )
