"""Tests for review-site job outputs and reports across incremental loads and reruns. All responses are synthetic."""

import pytest

from inkmill.plans.sites import al, ap, envelopes, mal, mal_api, mu
from inkmill.plans.sites.backlog import (
    crawl_resume_point,
    id_range_backlog,
    site_collection_plan,
)
from inkmill.plans.sites.envelopes import source_record_ingest
from inkmill.plans.sites.ranking import ranking_crawl
from inkmill.plans.sites.records import catalogue_recommendations, source_reviews
from inkmill.plans.sites.reports import source_run_report, throughput_comparison
from inkmill.plans.sites.stores import (
    lake_archive,
    multi_source_collect,
    source_field_upsert,
    source_replace_upsert,
)
from inkmill.sources.store import Store
from tests.datasets import add_file
from tests.rows import source_record, comment_page, fetch_entry, work
from tests.support import assert_rows_equal, report


def series_page(fetch_id, series_id, text, **options):
    return fetch_entry(
        fetch_id, "mu_main", series_id, f'<p class="commentText">{text}</p>', **options
    )


def test_upsert_replaces_only_records_with_matching_keys(spark, data, store_dir):
    mu.mu_collect(
        spark,
        data(fetch_log=[series_page(1, "1", "old"), series_page(2, "2", "kept")]),
        store_dir,
    )
    records_df = mu.mu_collect(
        spark, data(fetch_log=[series_page(3, "1", "new")]), store_dir
    )
    assert_rows_equal(
        records_df.select("record_key", "review_texts"),
        [("mu_1", "new"), ("mu_2", "kept")],
    )


def test_rerun_rebuilds_only_works_with_new_requests(spark, data, store_dir):
    data_dir = data(
        fetch_log=[series_page(1, "1", "newest"), series_page(2, "2", "kept")]
    )
    mu.mu_collect(spark, data_dir, store_dir)
    add_file(
        data_dir,
        "fetch_log",
        [series_page(3, "1", "late but older", when="2025-07-01")],
    )

    records_df = mu.mu_collect(spark, data_dir, store_dir)
    assert_rows_equal(
        records_df.select("record_key", "review_texts"),
        [("mu_1", "newest"), ("mu_2", "kept")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/mu_records/00000002-upsert").select(
            "record_key"
        ),
        [("mu_1",)],
    )


def test_late_arriving_file_with_lower_fetch_id_matches_full_refresh(
    spark, data, store_dir
):
    data_dir = data(
        fetch_log=[
            series_page(3, "1", "old"),
            fetch_entry(5, "mu_main", "1", "", code=500, when="2025-07-20"),
        ]
    )
    mu.mu_collect(spark, data_dir, store_dir)
    add_file(data_dir, "fetch_log", [series_page(4, "1", "newer", when="2025-07-15")])
    assert_rows_equal(
        mu.mu_collect(spark, data_dir, store_dir).select("review_texts"), [("newer",)]
    )


def stored(spark, store_dir, table_name):
    return Store(spark, store_dir).table(table_name).read()


def test_stores_one_record_per_thread_and_one_row_per_comment(spark, data, store_dir):
    fetch_log = [
        fetch_entry(1, "mu_comments", "long", comment_page(*range(100)), 1),
        fetch_entry(2, "mu_comments", "long", comment_page(99, 100), 2),
        fetch_entry(3, "mu_comments", "shut", "", 1, code=403),
        fetch_entry(4, "mu_comments", "quiet", "", 1, code=403),
        fetch_entry(5, "mu_comments", "quiet", comment_page("soon withdrawn"), 1),
    ]
    data_dir = data(fetch_log=fetch_log)
    assert mu.mu_comment_threads(spark, data_dir, store_dir).count() == 102
    add_file(
        data_dir,
        "fetch_log",
        [fetch_entry(6, "mu_comments", "quiet", comment_page(), 1)],
    )
    assert_rows_equal(
        mu.mu_comment_threads(spark, data_dir, store_dir).groupBy("source_id").count(),
        [("long", 101)],
    )
    assert_rows_equal(
        stored(spark, store_dir, "mu_threads").select(
            "record_key", "status", "last_page", "comment_count"
        ),
        [
            ("mu_long", "ok", 2, 101),
            ("mu_shut", "forbidden", None, 0),
            ("mu_quiet", "no_comments", 1, 0),
        ],
    )


def test_api_documents_preserve_page_order_http_codes_and_errors(
    spark, data, store_dir
):
    fetch_log = [
        fetch_entry(1, "api_full", "1", "{}", code=404),
        fetch_entry(2, "api_recs", "1", {"data": [{"url": "/manga/8"}]}, 1),
        fetch_entry(3, "api_reviews", "1", {"data": [{"user": "third"}]}, 3),
        fetch_entry(4, "api_reviews", "1", {"data": [{"user": "second"}] * 20}, 2),
        fetch_entry(5, "api_reviews", "1", {"data": [{"user": "first"}] * 20}, 1),
    ]
    mal_api.api_crawl(spark, data(fetch_log=fetch_log), store_dir)
    [document], reviews = (
        sorted(stored(spark, store_dir, name).collect())
        for name in ("api_documents", "api_reviews")
    )
    assert [review.user for review in reviews] == ["first"] * 20 + ["second"] * 20 + [
        "third"
    ]
    assert document.recommendations == [("8", "link", '{"url":"/manga/8"}')]
    assert (document.status, document.metadata_error, document.http) == (
        "partial_error",
        "failed 404",
        (404, 200, 200),
    )


def test_api_crawl_stores_one_document_per_work_and_counts_malformed_responses(
    spark, data, store_dir
):
    data_dir = data(
        fetch_log=[
            fetch_entry(1, "api_full", "1", {"data": {"title": "T"}}),
            fetch_entry(2, "api_full", "1", '{"da'),
        ]
    )
    for expected in (1, 0):
        mal_api.api_crawl(spark, data_dir, store_dir)
        assert report(store_dir, "api_crawl") == {
            "responses": {"good": expected, "malformed": expected, "failed": 0}
        }
    assert (
        Store(spark, store_dir).table("api_documents", "record_key").read().count() == 1
    )


def test_ingest_is_idempotent_and_output_is_readable_downstream(spark, data, store_dir):
    review_html = '<div class="borderDark"><div class="score">7</div><div class="text">on mal</div><a href="/reviews/1">'
    json_ld = '{"review": [{"author": "a", "reviewBody": "on ap", "reviewRating": {"ratingValue": 8}}]}'
    fetch_log = [
        fetch_entry(1, "mal_reviews", "1", review_html, 1),
        fetch_entry(2, "ap_main", "s", "<h1>Title</h1>"),
        fetch_entry(
            3,
            "ap_reviews",
            "s",
            f'<script type="application/ld+json">{json_ld}</script>',
        ),
        fetch_entry(4, "mu_main", "2", '<p class="commentText">on mu</p>'),
    ]
    data_dir = data(fetch_log=fetch_log)
    assert [
        source_record_ingest(spark, data_dir, store_dir).count() for _ in range(2)
    ] == [3, 0]
    assert_rows_equal(
        source_reviews(spark, store_dir).select("record_key", "score", "text"),
        [("mal_1", 7, "on mal"), ("ap_s", 8, "on ap"), ("mu_2", None, "on mu")],
    )


def test_rerun_parses_only_works_with_new_requests(spark, data, store_dir, monkeypatch):
    data_dir = data(
        fetch_log=[
            fetch_entry(1, "mu_main", "1", "<p>"),
            fetch_entry(2, "mu_main", "2", "<p>"),
        ]
    )
    parsed_fetch_ids = []
    original_envelopes = envelopes.envelopes

    def envelopes_spy(fetch_log, source):
        parsed_fetch_ids.append(sorted(row.fetch_id for row in fetch_log.collect()))
        return original_envelopes(fetch_log, source)

    monkeypatch.setattr(envelopes, "envelopes", envelopes_spy)
    assert [
        source_record_ingest(spark, data_dir, store_dir).count() for _ in range(2)
    ] == [2, 0]
    add_file(
        data_dir,
        "fetch_log",
        [
            fetch_entry(
                3, "mu_comments", "2", comment_page("late"), 1, when="2025-07-01"
            )
        ],
    )
    assert_rows_equal(
        source_record_ingest(spark, data_dir, store_dir), [("mu_2", "mu", "ok", 1, 0)]
    )
    assert parsed_fetch_ids == [[1, 2], [2, 3]]


def review_block(review_id):
    return f'<div class="borderDark"><div class="text">review {review_id}</div><a href="/reviews/{review_id}"></a></div>'


def al_batch(fetch_id):
    recommendations = {
        "edges": [
            {"node": {"mediaRecommendation": {"id": 9, "title": {"romaji": "Nine"}}}}
        ]
    }
    media = {
        "id": 8,
        "title": {"english": "Eight"},
        "reviews": {"nodes": [{"body": "b"}]},
    }
    return fetch_entry(
        fetch_id,
        "al_batch",
        "8",
        {"data": {"Page": {"media": [media | {"recommendations": recommendations}]}}},
    )


def test_ingests_all_request_kinds_and_pages_in_arrival_order_with_http_codes_and_errors(
    spark, data, store_dir
):
    fetch_log = [
        fetch_entry(1, "mal_reviews", "1", review_block(1), 1),
        fetch_entry(2, "mal_reviews", "1", review_block(1) + review_block(2), 3),
        fetch_entry(3, "mal_main", "1", "", code=429),
        fetch_entry(4, "mu_comments", "2", comment_page("in the thread"), 2),
        fetch_entry(5, "api_full", "7", {"data": {"title": "Seven"}}),
        fetch_entry(
            6, "api_reviews", "7", {"data": [{"content": "by the service"}]}, 1
        ),
        fetch_entry(7, "api_full", "41", "{cut"),
        al_batch(8),
    ]
    source_record_ingest(spark, data(fetch_log=fetch_log), store_dir)
    records_df = stored(spark, store_dir, "source_records").orderBy("record_id")
    assert records_df.select(
        "_id", "status", "reviews.text", "http", "errors"
    ).collect() == [
        (
            "mal_1",
            "ok",
            ["review 1", "review 2"],
            {"mal_main": "429", "mal_reviews": "200"},
            {"mal_main": "failed 429"},
        ),
        ("mu_2", "ok", ["in the thread"], {"mu_comments": "200"}, {}),
        (
            "mal_7",
            "ok",
            ["by the service"],
            {"api_full": "200", "api_reviews": "200"},
            {},
        ),
        (
            "mal_41",
            "partial_error",
            None,
            {"api_full": "200"},
            {"api_full": "malformed 200"},
        ),
        ("al_8", "ok", ["b"], {"al_batch": "200"}, {}),
    ]
    assert records_df.tail(1)[0].recommendations[0].title == "Nine"
    assert_rows_equal(
        crawl_resume_point(spark, store_dir, target=10), [(2, 42, 2, 8, 49)]
    )


@pytest.mark.parametrize(
    ("job", "table", "shown", "expected"),
    [
        (
            al.al_collect,
            "al_records",
            ["title.english", "reviews", "recommendations.id"],
            ("Eight", ["b"], ["9"]),
        ),
        (
            mal.mal_collect,
            "mal_records",
            ["facts.eng_name", "reviews.review_id"],
            ("One", ["5"]),
        ),
        (
            ap.ap_collect,
            "ap_records",
            ["overview.title", "recommendations.slug", "blocked"],
            ("S", ["t"], 1),
        ),
    ],
)
def test_collector_is_idempotent(spark, data, store_dir, job, table, shown, expected):
    fetch_log = [
        al_batch(1),
        fetch_entry(2, "mal_main", "1", "<div><span>English:</span> One</div>"),
        fetch_entry(3, "mal_reviews", "1", review_block(5), 1),
        fetch_entry(4, "ap_main", "s", '<h1>S</h1><a href="/manga/t">t</a>'),
        fetch_entry(5, "ap_main", "s", "Just a moment"),
    ]
    data_dir = data(fetch_log=fetch_log)
    for _ in range(2):
        job(spark, data_dir, store_dir)
    assert_rows_equal(stored(spark, store_dir, table).select(*shown), [expected])


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_data_with_default_config(
    spark, data
):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    fetch_log = [
        fetch_entry(1, "api_full", "1", '{"data": {"title": "X", "title": "X"}}'),
        fetch_entry(2, "api_full", "2", '{"data":{"title":"X"}},"end"]junk'),
    ]
    crawled_df = mal_api.api_crawl(default_session, data(fetch_log=fetch_log))
    assert_rows_equal(
        crawled_df.select("source_id", "status"), [("1", "ok"), ("2", "partial_error")]
    )


def test_finds_recommendation_block_in_deeply_nested_unclosed_divs(spark, data):
    page = (
        '<a href="/manga/menu">m</a>'
        + "<div>some words " * 20_000
        + '<div>Similar <a href="/manga/deep">d</a>'
    )
    recommendations_df = ap.ap_recommendations(
        spark, data(fetch_log=[fetch_entry(1, "ap_recs", "s", page)])
    )
    assert_rows_equal(recommendations_df.select("slug", "origin"), [("deep", "block")])


def test_ranking_crawl_queues_uncollected_works(spark, data, store_dir):
    page = '<a href="/manga/1">a</a><a href="/manga/2">b</a><a href="/manga/3">c</a>'
    records = [source_record(1, "mal_1"), source_record(2, "mal_2", status="error")]
    ranking_crawl(
        spark,
        data(
            fetch_log=[fetch_entry(1, "mal_ranking", "run", page, 1)],
            source_records=records,
        ),
        store_dir,
    )
    assert_rows_equal(
        Store(spark, store_dir).table("ranking_work_list").read(), [("2", 2), ("3", 3)]
    )


@pytest.mark.parametrize(
    ("job", "title"), [(source_replace_upsert, None), (source_field_upsert, "late")]
)
def test_upserting_late_record_twice_matches_in_order_upsert(
    spark, data, store_dir, job, title
):
    oldest = source_record(1, "mal_1", "2025-07-01", main={"title": "oldest"})
    late = source_record(3, "mal_1", "2025-07-02", main={"title": "late"})
    newest = source_record(2, "mal_1", "2025-07-03", "error")
    for batch in ([oldest, newest], [late], [late, oldest]):
        merged_df = job(spark, data(source_records=batch), store_dir, cuts=())
    assert_rows_equal(
        merged_df.select("record_id", "status", "title"), [(2, "error", title)]
    )


def test_partial_then_full_collection_keeps_first_successful_record_per_key(
    spark, data, store_dir, caplog
):
    keys = ["mal_1", "mal_2", "mal_2", "mal_3", "al_1"]
    data_dir = data(
        source_records=[
            source_record(0, "mal_2", status="error"),
            *(source_record(n, key) for n, key in enumerate(keys, 1)),
        ]
    )
    partial_df = multi_source_collect(
        spark, data_dir, store_dir, sources=["mal", "nowhere"], skip=1, limit=1
    )
    assert_rows_equal(partial_df.select("record_id"), [(2,)])
    assert "nowhere" in caplog.text

    assert_rows_equal(
        multi_source_collect(spark, data_dir, store_dir).select("record_id"),
        [(1,), (2,), (4,), (5,)],
    )
    assert report(store_dir, "multi_source_collect")["mal"] == {
        "inserted": 2,
        "already_stored": 2,
        "failed": 1,
    }
    assert Store(spark, store_dir).table("collected/al").read().count() == 1


def test_lake_archive_deduplicates_records_across_runs(spark, data, store_dir):
    initial_records = [
        source_record(1, "mal_1"),
        source_record(2, "al_1", "2025-08-01"),
    ]
    for batch in (
        [],
        initial_records * 2,
        [*initial_records, source_record(3, "mal_1")],
        [],
    ):
        archived_df = lake_archive(
            spark, data(source_records=batch), store_dir, cuts=()
        )
    assert_rows_equal(archived_df.select("record_id"), [(1,), (2,), (3,)])


def test_backlog_handles_large_id_and_reports_remaining_work(spark, data, store_dir):
    backlog_df = id_range_backlog(
        spark,
        data(
            source_records=[
                source_record(1, "mal_2"),
                source_record(2, f"mal_{9 * 10**14 + 2}"),
            ]
        ),
        store_dir,
    )
    assert_rows_equal(
        backlog_df,
        [(1, 1, 1, 1, 1), (3, 9 * 10**14 + 1, 9 * 10**14 - 1, 1, 9 * 10**12)],
    )
    assert report(store_dir, "id_range_backlog") == {
        "remaining_ids": 9 * 10**14,
        "total_batches": 9 * 10**12,
        "estimated_hours": 10**12,
    }


def test_collection_plan_limit_selects_first_works_with_links(spark, data):
    works = [
        work("1", "a"),
        work("2", "c", links={"al": "2", "mu": "3"}),
        work("3", "b", links={"al": "1"}),
    ]
    assert_rows_equal(
        site_collection_plan(spark, data(manga_docs=works), limit=1).select("site_id"),
        zip("23"),
    )


def test_recommendations_match_all_other_works_sharing_join_key(spark, data):
    works = [
        work("1", "a", links={"mal": "1", "al": " 5 "}),
        work("2", "b", links={"mal": "2", "al": "6"}, title={"en": "B"}),
        work("3", "twin", links={"mal": "2"}),
    ]
    records = [
        source_record(
            1, "mal_1", recommendations=[{"id": "2"}, {"id": "1"}, {"id": "unknown"}]
        ),
        source_record(2, "al_5", recommendations=[{"url": "/manga/6/b"}]),
    ]
    recommendations_df = catalogue_recommendations(
        spark, data(manga_docs=works, source_records=records)
    )
    assert_rows_equal(
        recommendations_df,
        [("a", "b", "B", "al,mal", 2), ("a", "twin", None, "mal", 1)],
    )


def test_throughput_is_compared_with_previous_available_week(spark, data):
    times = [
        "07-01T00:00:00",
        "07-01T00:00:04",
        "07-15T00:00:00",
        "07-15T00:00:01",
        "07-21T00:00:00",
    ]
    fetch_log = [
        fetch_entry(i, "mu_main", str(i % 2), "", when=f"2025-{time}")
        for i, time in enumerate(times)
    ]
    weekly_df = throughput_comparison(spark, data(fetch_log=fetch_log))
    assert_rows_equal(
        weekly_df.selectExpr(
            "day(week_start)",
            "seconds_per_target",
            "meets_goal",
            "day(previous_week)",
            "percent_faster",
        ),
        [
            (30, 2.0, False, None, None),
            (14, 0.5, True, 30, 75.0),
            (21, None, None, 14, None),
        ],
    )


def test_run_report_stores_record_count_per_status(spark, data, store_dir):
    source_run_report(
        spark,
        data(
            source_records=[source_record(1, "al_1")] * 2
            + [source_record(2, "al_1", status="error")]
        ),
        store_dir,
    )
    statuses_df = Store(spark, store_dir).table("source_statuses").read()
    assert_rows_equal(
        statuses_df.select("source", "status", "records"),
        [("al", "ok", 1), ("al", "error", 1)],
    )
