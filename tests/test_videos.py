"""Tests for video job outputs and reports across incremental loads and reruns. Pages and comments are synthetic."""

from inkmill.plans.videos.collect import video_collect
from inkmill.plans.videos.details import (
    video_comments,
    video_id_collect,
    video_transcripts,
)
from inkmill.plans.videos.tasks import video_search_tasks
from inkmill.sources.store import Store
from tests.rows import card, search, video_detail, work
from tests.support import assert_rows_equal, report


def test_video_upsert_keeps_earliest_channel_and_latest_title_and_unions_arrays(
    spark, data, store_dir
):
    middle_search = search(
        1, "b", [card("v", "Middle", channel="c2")], "b manga", "2025-07-02"
    )
    video_collect(spark, data(video_searches=[middle_search]), store_dir)
    second_batch = [
        middle_search,
        search(2, "c", [card("v", "Last", channel="c3")], "b manga", "2025-07-03"),
        search(3, "a", [card("v", "First", channel="c1")], "a manga", "2025-07-01"),
        search(4, "a", [card("x")], code=429),
        search(5, "a", "Please verify you are human"),
        search(6, "a", "ytInitialData = {"),
    ]
    video_collect(spark, data(video_searches=second_batch), store_dir)

    videos_df = Store(spark, store_dir).table("videos", "video_id").read()
    assert_rows_equal(
        videos_df.select("channel_url", "title", "manga_ids", "queries"),
        [
            (
                "https://video.example/channel/c1",
                "Last",
                ["a", "b", "c"],
                ["a manga", "b manga"],
            )
        ],
    )
    assert report(store_dir, "video_collect") == {
        "pages": {"parsed": 3, "failed": 1, "captcha": 1, "unparsable": 1}
    }


def test_page_is_reparsed_only_when_min_views_is_lowered(spark, data, store_dir):
    video_collect(spark, data(video_searches=[search(1, "a", [card("v")])]), store_dir)
    # Reuse the search ID with different page content to detect whether the page is reparsed.
    modified_dir = data(video_searches=[search(1, "a", [card("w")])])
    assert_rows_equal(
        video_collect(spark, modified_dir, store_dir).select("video_id"), zip("v")
    )
    assert_rows_equal(
        video_collect(spark, modified_dir, store_dir, min_views=1).select("video_id"),
        zip("vw"),
    )
    assert report(store_dir, "video_collect") == {
        "pages": {"parsed": 1, "failed": 0, "captcha": 0, "unparsable": 0}
    }


def test_videos_found_by_id_are_inserted_once(spark, data, store_dir):
    def make_dataset(row_id, video_id, views):
        details = [video_detail(row_id, video_id, fallback_views=views)]
        return data(
            video_searches=[search(row_id, "a", [card(video_id)])],
            video_details=details,
        )

    for data_dir in (
        make_dataset(1, "aaaaaaaaaaa", 5000),
        make_dataset(2, "aaaaaaaaaaa", 6000),
        make_dataset(3, "bbbbbbbbbbb", 7000),
    ):
        videos_df = video_id_collect(spark, data_dir, store_dir)
    assert_rows_equal(
        videos_df.select("video_id", "view_count"),
        [("aaaaaaaaaaa", 5000), ("bbbbbbbbbbb", 7000)],
    )


def test_existing_comments_and_transcripts_are_not_overwritten(spark, data, store_dir):
    def make_detail(row_id, video_id, text):
        track = {"method": "api", "language": "en", "segments": [{"text": text}]}
        return video_detail(
            row_id, video_id, comments=[{"text": text}], captions=[track]
        )

    for batch in (
        [make_detail(2, "a", "first")],
        [
            make_detail(1, "a", "ignored"),
            make_detail(3, "b", "new"),
            video_detail(4, "silent"),
        ],
    ):
        data_dir = data(video_details=batch)
        comments_df = video_comments(spark, data_dir, store_dir)
        transcripts_df = video_transcripts(spark, data_dir, store_dir)
    assert_rows_equal(
        comments_df.select("video_id", "text"), [("a", "first"), ("b", "new")]
    )
    assert_rows_equal(
        transcripts_df.select("video_id", "transcript"), [("a", "first"), ("b", "new")]
    )
    assert report(store_dir, "video_transcripts") == {"videos_without_transcript": 1}


def test_search_tasks_can_be_limited_per_work(spark, data):
    data_dir = data(
        manga_docs=[
            work(
                "1", "a", title={"vi": "Hai", "en": "One"}, altTitles=[{"en": "Three"}]
            )
        ]
    )
    assert_rows_equal(
        video_search_tasks(spark, data_dir, queries_per_work=2).select("query"),
        [("One manga",), ("Hai manga",)],
    )
