"""Tests for backfill progress across runs and ingest job outputs and reports. Malformed bodies are synthetic."""

from unittest import mock

import pytest

from inkmill.plans.backfill import entities, planning, run
from inkmill.plans.backfill.entities import entity_backfill_plan, entity_ingest
from inkmill.plans.backfill.ingest import (
    chapter_feed_ingest,
    related_ingest,
    statistics_ingest,
)
from inkmill.plans.backfill.planning import (
    backfill_advance,
    backfill_plan,
    backfill_status,
)
from inkmill.plans.backfill.progress import Progress, load_progress, save_progress
from inkmill.plans.backfill.run import PHASES, backfill_run
from inkmill.plans.backfill.tags import tag_ingest
from inkmill.sources.collections import read
from inkmill.sources.store import Store
from tests.datasets import add_file
from tests.rows import (
    chapter,
    entity,
    fetch_entry,
    link,
    tag_listing,
    related,
    snapshot,
    work,
)
from tests.support import assert_rows_equal, report, scanned_rows, stopping_before

WORKS = [
    work("1", "c"),
    work("2", "a"),
    work("3", "b"),
    work("4", "c"),
    work("5", " "),
    work("6", None),
]


def test_phase_resumes_after_last_batch(spark, data, store_dir):
    data_dir = data(
        manga_docs=WORKS, related_docs=[related("a"), related("b"), related("c")]
    )
    backfill_plan(spark, data_dir, store_dir, batch_size=2)
    backfill_advance(spark, store_dir, phase="chapters", batch=1)

    assert report(store_dir, "backfill_plan")["invalid_ids"] == 2
    assert load_progress(Store(spark, store_dir)) == {
        "statistics": Progress(),
        "chapters": Progress(last_id="a"),
        "related": Progress(completed=True),
    }
    assert_rows_equal(
        backfill_status(spark, data_dir, store_dir, phases=["chapters"]),
        [("chapters", "a", 3, "b", 1, 2)],
    )
    assert_rows_equal(
        backfill_plan(spark, data_dir, store_dir, phases=["chapters"]),
        [("chapters", "b", 1, 1, 1)],
    )

    # Replanning one phase leaves the batches of the other phases unchanged.
    backfill_advance(spark, store_dir, phase="statistics", batch=2)
    assert load_progress(Store(spark, store_dir))["statistics"] == Progress(
        completed=True, last_id="b"
    )


def test_progress_is_ignored_for_unknown_work_or_empty_collection(
    spark, data, store_dir
):
    completed = Progress(completed=True, last_id="c")
    save_progress(
        Store(spark, store_dir),
        {
            "statistics": completed,
            "chapters": completed,
            "related": Progress(last_id="?"),
        },
    )
    plan_df = backfill_plan(
        spark, data(manga_docs=WORKS, stat_docs=[snapshot("1", "c", "1")]), store_dir
    )
    assert_rows_equal(
        plan_df.groupBy("phase").count(), [("chapters", 3), ("related", 3)]
    )


def test_unknown_phase_raises_value_error(spark, data):
    with pytest.raises(ValueError, match="phases"):
        backfill_plan(spark, data(), phases=["covers"])


def stored(spark, store_dir, data_dir, collection):
    return read(spark, f"{store_dir},{data_dir}", collection)


def test_tag_ingest_completes_after_first_non_empty_load(spark, data, store_dir):
    store = Store(spark, store_dir)
    save_progress(store, {"tags": Progress(completed=True)})
    data_dir = data(
        tag_listings=[
            tag_listing(1, "{cut"),
            tag_listing(2, {"data": []}),
            tag_listing(3, "", code=500),
        ]
    )
    assert (
        tag_ingest(spark, data_dir, store_dir).isEmpty()
        and not load_progress(store)["tags"].completed
    )
    assert report(store_dir, "tag_ingest") == {
        "responses": {"good": 1, "malformed": 1, "failed": 1}
    }

    for fetch_id, fetched_at in ((4, "2025-07-10"), (5, "2025-07-01")):
        add_file(
            data_dir,
            "tag_listings",
            [
                tag_listing(
                    fetch_id, {"data": [{"id": f"of-{fetch_id}"}]}, when=fetched_at
                )
            ],
        )
        assert_rows_equal(
            tag_ingest(spark, data_dir, store_dir).select("tag_id"), [("of-4",)]
        )
    assert load_progress(store)["tags"].completed


def test_statistics_ingest_is_idempotent_and_counts_bad_responses(
    spark, data, store_dir
):
    valid_entry = fetch_entry(
        1,
        "statistics",
        None,
        {"statistics": {"a": {"follows": 3}}},
        when="1970-01-01T00:00:09.7",
    )
    log = [
        valid_entry,
        valid_entry,
        fetch_entry(2, "statistics", None, "{cut"),
        fetch_entry(3, "statistics", None, "{}", code=429),
    ]
    data_dir = data(fetch_log=log, stat_docs=[snapshot("a_1", "a", "1")])
    assert [
        statistics_ingest(spark, data_dir, store_dir).count() for _ in range(2)
    ] == [1, 0]
    snapshots_df = stored(spark, store_dir, data_dir, "stat_docs").select(
        "_id", "statistics.follows"
    )
    assert_rows_equal(snapshots_df, [("a_1", None), ("a_9", "3")])
    assert report(store_dir, "statistics_ingest") == {
        "responses": {"good": 1, "malformed": 1, "failed": 1}
    }


def test_plan_skips_ingested_statistics_when_store_is_listed_first(
    spark, data, store_dir
):
    data_dir = data(
        manga_docs=WORKS,
        fetch_log=[
            fetch_entry(1, "statistics", None, {"statistics": {"a": {}, "c": {}}})
        ],
    )
    statistics_ingest(spark, data_dir, store_dir)
    assert_rows_equal(
        backfill_plan(spark, f"{store_dir},{data_dir}", phases=["statistics"]).select(
            "manga_id"
        ),
        [("b",)],
    )


def test_chapter_ingest_is_idempotent_and_sets_manga_id_and_fetched_at(
    spark, data, store_dir
):
    log = [
        fetch_entry(
            i, "chapter_feed", manga_id, {"data": [{"id": f"of-{manga_id}"}]}, 1
        )
        for i, manga_id in enumerate("ab")
    ]
    data_dir = data(fetch_log=log, chapter_docs=[chapter("old", "a")])
    assert [
        chapter_feed_ingest(spark, data_dir, store_dir).count() for _ in range(2)
    ] == [1, 0]
    chapters_df = stored(spark, store_dir, data_dir, "chapter_docs").select(
        "_id", "mangaId", "fetched_at"
    )
    assert_rows_equal(
        chapters_df, [("old", "a", None), ("of-b", "b", "2025-07-10T00:00:00")]
    )


def test_related_ingest_is_idempotent_for_documents_and_markers(spark, data, store_dir):
    log = [
        fetch_entry(status_code, "manga", manga_id, {}, code=status_code)
        for manga_id, status_code in [
            ("new", 200),
            ("gone", 404),
            ("busy", 429),
            ("old", 500),
        ]
    ]
    data_dir = data(fetch_log=log, related_docs=[related("old")])
    first_run_rows = related_ingest(spark, data_dir, store_dir).collect()
    assert report(store_dir, "related_ingest") == {
        "processed": 2,
        "skipped": 1,
        "failed": 1,
    }
    assert_rows_equal(related_ingest(spark, data_dir, store_dir), first_run_rows)
    assert report(store_dir, "related_ingest") == {
        "processed": 0,
        "skipped": 3,
        "failed": 1,
    }


def test_entity_ingest_is_idempotent_and_preserves_existing_entities(
    spark, data, store_dir
):
    data_dir = data(
        related_docs=[
            related(
                "a",
                link("author", "old"),
                link("artist", "new"),
                link("cover_art", "lost"),
            )
        ],
        creator_docs=[entity("old", "old", name="Stored")],
        fetch_log=[
            fetch_entry(
                i,
                "author",
                author_id,
                {"data": {"id": author_id, "attributes": {"name": "Fetched"}}},
            )
            for i, author_id in enumerate(["old", "new", "unmentioned"])
        ],
    )
    for processed in (1, 0):
        entity_ingest(spark, data_dir, store_dir)
        assert report(store_dir, "entity_ingest")["creators"] == {
            "processed": processed,
            "skipped": 2 - processed,
            "error": 0,
        }
    creators_df = stored(spark, store_dir, data_dir, "creator_docs").select(
        "_id", "data.attributes.name"
    )
    assert_rows_equal(creators_df, [("old", "Stored"), ("new", "Fetched")])


@pytest.mark.parametrize(
    ("job", "name", "document", "response"),
    [
        (
            related_ingest,
            "related_docs",
            related("b"),
            fetch_entry(1, "manga", "b", "", code=404),
        ),
        (
            entity_ingest,
            "creator_docs",
            entity("c", "c"),
            fetch_entry(1, "author", "c", {}),
        ),
        (
            chapter_feed_ingest,
            "chapter_docs",
            chapter("c", "b"),
            fetch_entry(1, "chapter_feed", "a", {"data": [{"id": "c"}]}, 1),
        ),
        (
            statistics_ingest,
            "stat_docs",
            snapshot("a_9", "a", "9"),
            fetch_entry(
                1,
                "statistics",
                None,
                {"statistics": {"a": {}}},
                when="1970-01-01T00:00:09",
            ),
        ),
    ],
)
def test_late_arriving_raw_document_is_not_lost_or_overridden(
    spark, data, store_dir, job, name, document, response
):
    data_dir = data(related_docs=[related("a", link("author", "c"))])
    job(spark, data_dir, store_dir)
    add_file(data_dir, name, [document])
    add_file(data_dir, "fetch_log", [response])
    job(spark, data_dir, store_dir)
    assert Store(spark, store_dir).table(name).read().isEmpty()
    assert_rows_equal(
        stored(spark, store_dir, data_dir, name), read(spark, data_dir, name).collect()
    )


def test_raw_document_supersedes_stored_marker(spark, data, store_dir):
    data_dir = data(fetch_log=[fetch_entry(1, "manga", "a", "", code=404)])
    assert related_ingest(spark, data_dir, store_dir).first().origin == "marker"
    add_file(data_dir, "related_docs", [related("a")])
    assert_rows_equal(
        related_ingest(spark, data_dir, store_dir).select("origin"), [("stored",)]
    )


def test_entities_remain_in_plan_until_stored(spark, data, store_dir):
    data_dir = data(
        related_docs=[
            related(
                "a", link("author", "x"), link("artist", "y"), link("cover_art", "v")
            )
        ],
        cover_docs=[entity("v", "v")],
        fetch_log=[fetch_entry(1, "author", "x", {})],
    )
    plan_df = entity_backfill_plan(spark, data_dir, store_dir, batch_size=1)
    assert_rows_equal(plan_df, [("creators", "x", 1, 1, 2), ("creators", "y", 2, 2, 2)])
    entity_ingest(spark, data_dir, store_dir)
    add_file(
        data_dir,
        "related_docs",
        [related("b", link("cover_art", "w"), link("scanlation_group", "g"))],
    )

    # Covers and groups are both marked completed, but groups are replanned because their collection is empty.
    assert_rows_equal(
        entity_backfill_plan(spark, data_dir, store_dir).select("entity_id"), zip("gy")
    )
    assert report(store_dir, "entity_backfill_plan")["creators"] == {
        "found": 2,
        "stored": 1,
    }
    assert_rows_equal(
        entity_backfill_plan(spark, data_dir, store_dir, start_over=True).select(
            "entity_id"
        ),
        zip("gwy"),
    )


def test_full_backfill_uses_upstream_phase_outputs_and_resumes_after_failure(
    spark, tmp_path, store_dir
):
    data_dir = str(tmp_path)
    add_file(data_dir, "manga_docs", WORKS)
    add_file(data_dir, "creator_docs", [entity("known", "known")])
    add_file(
        data_dir, "tag_listings", [tag_listing(1, {"data": [{"id": "t"}, {"id": "u"}]})]
    )
    links = [
        link("author", "known"),
        link("artist", "new"),
        link("cover_art", "unfetched"),
    ]
    log = [
        fetch_entry(1, "statistics", None, {"statistics": {"a": {}, "b": {}}}),
        fetch_entry(
            2,
            "chapter_feed",
            "a",
            {"data": [{"id": "c", "relationships": [link("scanlation_group", "g")]}]},
            1,
        ),
        fetch_entry(3, "manga", "a", {"data": {"relationships": links}}),
        fetch_entry(4, "manga", "b", "", code=404),
        fetch_entry(5, "manga", "c", "{cut"),
        fetch_entry(6, "author", "new", {}),
        fetch_entry(7, "group", "g", {}),
    ]
    add_file(data_dir, "fetch_log", log)

    first_run_df = backfill_run(
        spark, data_dir, store_dir, phases=["tags", "statistics"]
    )
    assert_rows_equal(
        first_run_df, [("tags", 1, 0, 2, 2, 1, 0), ("statistics", 2, 0, 2, 2, 3, 1)]
    )
    with stopping_before("related_docs"):
        backfill_run(spark, data_dir, store_dir)
    progress = load_progress(Store(spark, store_dir))
    assert [progress[phase].completed for phase in PHASES] == [True] + [False] * 6

    assert_rows_equal(
        backfill_run(spark, data_dir, store_dir),
        [
            ("tags", 1, 2, 0, 2, 0, 0),
            ("statistics", 2, 2, 0, 2, 1, 1),
            ("chapters", 3, 1, 0, 1, 2, 2),
            ("related", 4, 0, 2, 2, 3, 1),
            ("cover_arts", 5, 0, 0, 0, 1, 1),
            ("creators", 6, 1, 1, 2, 1, 0),
            ("groups", 7, 0, 1, 1, 1, 0),
        ],
    )
    response_counts = report(store_dir, "backfill_run")["responses"]
    assert "chapters" not in response_counts and response_counts["related"] == {
        "good": 1,
        "malformed": 1,
        "failed": 1,
    }
    assert (
        backfill_run(spark, data_dir, store_dir, phases=["chapters"], reset=True)
        .first()
        .inserted
        == 0
    )
    assert list(report(store_dir, "backfill_run")["responses"]) == ["chapters"]


def test_unfetched_works_remain_in_plan_and_are_ingested_later(spark, data, store_dir):
    data_dir = data(manga_docs=WORKS, fetch_log=[fetch_entry(1, "manga", "a", {})])

    def get_planned_ids():
        return sorted(
            row.manga_id
            for row in backfill_plan(
                spark, input_dirs, store_dir, phases=["related"]
            ).collect()
        )

    input_dirs = f"{store_dir},{data_dir}"
    assert get_planned_ids() == ["a", "b", "c"]
    assert (
        backfill_run(spark, data_dir, store_dir, phases=["related"])
        .first()
        .pending_after
        == 2
    )
    assert get_planned_ids() == ["b", "c"]
    add_file(
        data_dir,
        "fetch_log",
        [fetch_entry(2, "manga", "b", {}), fetch_entry(3, "manga", "c", {})],
    )
    assert_rows_equal(
        backfill_run(spark, data_dir, store_dir, phases=["related"]),
        [("related", 4, 1, 2, 3, 2, 0)],
    )
    assert load_progress(Store(spark, store_dir))["related"].completed


def test_cover_and_creator_ids_are_extracted_without_scanning_chapters(
    spark, data, store_dir
):
    chapters = [
        chapter(str(i), "a", relationships=[link("scanlation_group", "g")])
        for i in range(50)
    ]
    data_dir = data(
        related_docs=[related("a", link("author", "x"), link("cover_art", "y"))],
        chapter_docs=chapters,
    )
    mentions_df = entities.get_mentions_with_stored_flag(
        Store(spark, store_dir), data_dir, ["cover_arts", "creators"]
    )
    assert scanned_rows(mentions_df) == 1
    assert_rows_equal(
        mentions_df, [("cover_arts", "y", False), ("creators", "x", False)]
    )


def test_run_computes_pending_ids_once_and_handles_null_and_duplicate_ids(
    spark, data, store_dir
):
    feed_items = [
        {"id": "taken"},
        {"id": "c", "relationships": [link("scanlation_group", "g")]},
        {"id": "d"},
        {},
    ]
    log = [
        fetch_entry(1, "chapter_feed", "b", {"data": feed_items}, 1),
        fetch_entry(2, "chapter_feed", "c", {"data": [{"id": "taken"}]}, 1),
        fetch_entry(3, "chapter_feed", None, "{cut", 1),
        fetch_entry(4, "group", "g", {}),
        fetch_entry(5, "group", "h", None),
    ]
    group_links = [
        link("scanlation_group", group_id) for group_id in ("known", "h", "h", "", None)
    ]
    data_dir = data(
        manga_docs=[*WORKS, *WORKS, work("9", None)],
        chapter_docs=[
            chapter("taken", None),
            chapter("own", "a", relationships=group_links),
        ]
        * 2,
        group_docs=[entity("known", "known")] * 2,
        fetch_log=log * 2,
    )
    with (
        mock.patch.object(
            planning, "unfetched_works", wraps=planning.unfetched_works
        ) as unfetched_spy,
        mock.patch.object(
            entities, "mentioned_entities", wraps=entities.mentioned_entities
        ) as mentions_spy,
        mock.patch.object(run, "of_kind", wraps=run.of_kind) as of_kind_spy,
    ):
        summary_df = backfill_run(
            spark, data_dir, store_dir, phases=["chapters", "groups"]
        )
    assert_rows_equal(
        summary_df, [("chapters", 3, 4, 2, 6, 2, 1), ("groups", 7, 2, 1, 3, 2, 1)]
    )
    assert report(store_dir, "backfill_run")["responses"] == {
        "chapters": {"good": 2, "malformed": 1, "failed": 0},
        "groups": {"good": 1, "malformed": 0, "failed": 1},
    }
    assert (
        unfetched_spy.call_count,
        mentions_spy.call_count,
        of_kind_spy.call_count,
    ) == (1, 1, 2)


def test_phase_reruns_when_only_pending_ids_change(spark, data, store_dir):
    log = [fetch_entry(1, "author", "x", {}), fetch_entry(2, "author", "y", {})]
    data_dir = data(related_docs=[related("a", link("author", "x"))], fetch_log=log)
    assert_rows_equal(
        backfill_run(spark, data_dir, store_dir, phases=["creators"]),
        [("creators", 6, 0, 1, 1, 1, 0)],
    )
    add_file(data_dir, "related_docs", [related("b", link("artist", "y"))])
    assert_rows_equal(
        backfill_run(spark, data_dir, store_dir, phases=["creators"]),
        [("creators", 6, 1, 1, 2, 1, 0)],
    )
