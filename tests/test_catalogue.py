"""Tests for catalogue and library loads across failures and reruns, and for every search filter."""

import json
from pathlib import Path

import pytest

from inkmill.plans.catalogue.chapters import chapter_page_images, volume_chapter_index
from inkmill.plans.catalogue.details import (
    chapter_details,
    creator_details,
    work_details,
)
from inkmill.plans.catalogue.library import TABLE_KEYS, library_chapters, library_load
from inkmill.plans.catalogue.loads import (
    SITE_ID_FIELDS,
    catalogue_copy,
    enrich_external_ids,
    export_dumps,
    import_dumps,
    load_increment,
)
from inkmill.plans.catalogue.search import (
    ChapterSearch,
    CoverSearch,
    CreatorSearch,
    WorkSearch,
    catalogue_search,
    chapter_search,
    cover_search,
    creator_search,
)
from inkmill.plans.maintenance import stored_table
from inkmill.sources import json_dumps
from inkmill.sources.collections import read
from inkmill.sources.json_lines import RAW_DOCUMENT_COLUMNS
from inkmill.sources.store import Store
from tests.datasets import add_file, write_collections
from tests.odd_rows import WORKS
from tests.rows import chapter, entity, fetch_entry, link, work
from tests.support import (
    assert_rows_equal,
    report,
    collect_sorted,
    settings,
    stopping_before,
)


def test_incremental_load_recovers_from_failure_between_append_and_watermark_update(
    spark, data, store_dir
):
    documents = [work(f"{i:03d}", "a", createdAt="2020-01-01") for i in range(103)]
    documents.append(work("x", "b", createdAt="?"))
    initial_df, full_df = (
        read(spark, data(manga_docs=rows), "manga_docs")
        for rows in (documents[:101], documents)
    )
    with stopping_before("catalogue_mark"):
        load_increment(Store(spark, store_dir), initial_df)
    for _ in range(3):
        loaded_df = load_increment(Store(spark, store_dir), full_df)

    assert_rows_equal(
        loaded_df.groupBy("run", "page").count(), [(1, 1, 100), (1, 2, 1), (2, 1, 2)]
    )
    assert_rows_equal(
        loaded_df.select(*full_df.columns), full_df.filter("id = 'a'").collect()
    )
    assert report(store_dir, "catalogue_load")["unreadable_creation_times"] == 1


def test_dump_round_trip_is_lossless_and_idempotent_and_rejects_invalid_files(
    spark, data, store_dir
):
    data_dir = data(manga_docs=[*WORKS, WORKS[-1] | {"_id": "copy"}])
    original_df = read(spark, data_dir, "manga_docs")
    exported_files = export_dumps(spark, data_dir, store_dir, per_file=4).collect()
    assert sum(file.documents for file in exported_files) == len(WORKS) + 1
    dump_dir = Path(store_dir, "dumps/manga_docs/00000001-replace")
    assert (
        sum(
            isinstance(json.loads(file.read_text()), list)
            for file in dump_dir.glob("part-*")
        )
        > 1
    )
    # Synthetic invalid files: an empty file, a top-level object, and a truncated array.
    (dump_dir / "no bytes.json").touch()
    (dump_dir / "object.json").write_text('{"id": "stray"}')
    (dump_dir / "cut.json").write_text('[{"id": "whole"}, {"id": ')

    assert (
        import_dumps(spark, str(dump_dir), store_dir)
        .select("doc_id")
        .distinct()
        .count()
        == len(WORKS) + 1
    )
    assert import_dumps(spark, str(dump_dir), store_dir).isEmpty()
    stored_df = Store(spark, store_dir).table("manga_docs").read()
    assert_rows_equal(
        stored_df.drop("_id", *RAW_DOCUMENT_COLUMNS), original_df.drop("_id").collect()
    )
    assert report(store_dir, "import_dumps") == {"refused_files": 3}


def test_read_dump_splits_only_well_formed_arrays_across_blocks(
    spark, tmp_path, monkeypatch
):
    valid = [
        " [ ] ",
        "[1]",
        '[{"a": "{x,]", "b": [{}, {"c": "\\"{", "d": "\\\\"}]} , 1,"{",null, [[{}], {}]]\n',
    ]
    invalid = ["[{},]", "[{} {}]", "[{}] x", "[,{}]", "{}", '[{"a":{']
    invalid += ["[{}]{", "[{}][]", "x[]", "[{}}", "[,]", "]", " ", "{"]
    for i, text in enumerate(valid + invalid):
        (tmp_path / f"{i:02d}").write_text(text)
    monkeypatch.setattr(json_dumps, "FRAGMENTS_PER_BLOCK", 1)
    elements_df, rejected_df = json_dumps.read_dump(spark, str(tmp_path))
    actual = [
        (int(row.file[-2:]), row.position, json.loads(row.element))
        for row in sorted(elements_df.collect())
    ]
    assert actual == [
        (i, *element)
        for i, text in enumerate(valid)
        for element in enumerate(json.loads(text), 1)
    ]
    assert sorted(
        (valid + invalid)[int(row.file[-2:])] for row in rejected_df.collect()
    ) == sorted(invalid)


def test_dump_import_preserves_order_across_partitions(spark, tmp_path):
    documents = [
        {"id": f"{i:05d}", "attributes": {"title": {"en": "{星}"}}} for i in range(5000)
    ]
    (tmp_path / "all.json").write_text(
        "\ufeff" + json.dumps(documents, ensure_ascii=False), "utf-8"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        imported = sorted(import_dumps(spark, str(tmp_path)).collect())
    assert [(row.manga_id, row.title_en) for row in imported] == [
        (document["id"], "{星}") for document in documents
    ]


def test_catalogue_copy_is_idempotent_and_preserves_raw_works(spark, data, store_dir):
    source_dir = data(manga_docs=[work("1", "copied")])
    assert [catalogue_copy(spark, source_dir, store_dir).count() for _ in range(2)] == [
        1,
        0,
    ]
    combined_df = read(
        spark,
        f"{store_dir},{data(manga_docs=[work('1', 'a'), work('2', 'b')])}",
        "manga_docs",
    )
    assert_rows_equal(combined_df.select("id"), [("a",), ("b",), ("copied",)])


def test_enrichment_is_idempotent_and_preserves_other_fields(spark, data, store_dir):
    data_dir = data(manga_docs=WORKS)
    first_run_rows = enrich_external_ids(spark, data_dir, store_dir).collect()
    assert_rows_equal(enrich_external_ids(spark, data_dir, store_dir), first_run_rows)
    stored_df = Store(spark, store_dir).table("enriched_manga_docs", "_id").read()
    assert_rows_equal(
        stored_df.drop(*SITE_ID_FIELDS), read(spark, data_dir, "manga_docs").collect()
    )


def test_enrichment_rerun_upserts_only_new_and_relinked_documents(
    spark, data, store_dir
):
    unchanged_doc = work("1", "a", links={"al": "1"})
    enrich_external_ids(
        spark,
        data(manga_docs=[unchanged_doc, work("2", "b", links={"al": "2"})]),
        store_dir,
    )
    rerun_df = enrich_external_ids(
        spark,
        data(manga_docs=[unchanged_doc, work("2", "b"), work("3", "c")]),
        store_dir,
    )
    assert_rows_equal(
        rerun_df.select("doc_id", "al_id"), [("1", "1"), ("2", None), ("3", None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/enriched_manga_docs/00000002-upsert").select(
            "_id"
        ),
        zip("23"),
    )


def manifest(fetch_id, chapter_id, *images):
    body = {"result": "ok", "baseUrl": "u", "chapter": {"hash": "h", "data": images}}
    return fetch_entry(fetch_id, "images", chapter_id, body)


def shelf(data, alt_title):
    return data(
        manga_docs=[
            work(
                "1",
                "a",
                [link("author", "c")],
                tags=[{"id": "t"}, {"id": "?"}],
                altTitles=[{"en": alt_title}],
                availableTranslatedLanguages=["en"],
            ),
            work("2", "b"),
        ],
        tag_docs=[{"_id": "t"}],
        creator_docs=[entity("c", "c", skeb="url")],
        chapter_docs=[
            chapter("1", "a", translatedLanguage="vi"),
            chapter("2", "b", translatedLanguage="vi"),
        ],
        fetch_log=[manifest(1, "1", "only.png"), manifest(2, "2", "other.png")],
    )


@pytest.mark.parametrize("last_table", ["works", "pages", "downloads"])
def test_library_load_is_atomic_and_writes_each_row_once(
    spark, data, store_dir, last_table
):
    with stopping_before(f"library/{last_table}"):
        library_load(spark, shelf(data, "Before"), store_dir, work_ids=["a"])
    assert not any(
        Store(spark, store_dir).table(f"library/{name}").exists() for name in TABLE_KEYS
    )

    library_load(
        spark, shelf(data, "After"), store_dir, user_id="reader", work_ids=["a"]
    )
    rows_by_table = {
        name: stored_table(spark, store_dir, table=f"library/{name}").collect()
        for name in TABLE_KEYS
    }
    assert {len(rows) for rows in rows_by_table.values()} == {1} and rows_by_table[
        "alt_titles"
    ][0].title == "After"
    assert (rows_by_table["creators"], rows_by_table["downloads"]) == (
        [("c", "Unknown", "")],
        [("a", "reader")],
    )
    assert report(store_dir, "library_load") == {
        "unknown_tags_skipped": 1,
        "chapters_without_images": 0,
    }


def test_library_loads_pages_only_for_new_chapters(spark, data, store_dir):
    data_dir = data(
        manga_docs=[work("1", "a")],
        chapter_docs=[chapter("old", "a", translatedLanguage="en")],
    )
    library_chapters(spark, data_dir, store_dir)
    assert report(store_dir, "library_load")["chapters_without_images"] == 1
    add_file(data_dir, "chapter_docs", [chapter("new", "a", translatedLanguage="en")])
    add_file(
        data_dir,
        "fetch_log",
        [manifest(1, "old", "x"), manifest(2, "new", "1", "2", "3")],
    )
    chapters_df = library_chapters(spark, data_dir, store_dir).select(
        "chapter_id", "total_pages", "last_page_url"
    )
    assert_rows_equal(chapters_df, [("old", None, None), ("new", 3, "u/data/h/3")])
    assert stored_table(spark, store_dir, table="library/pages").count() == 3


def test_page_images_are_stored_once_per_chapter(spark, data, store_dir):
    first_run_rows = collect_sorted(
        chapter_page_images(spark, shelf(data, ""), store_dir, work_ids=["a"])
    )
    all_rows = collect_sorted(chapter_page_images(spark, shelf(data, ""), store_dir))
    assert len(all_rows) == 2 and all_rows[:1] == first_run_rows


def test_details_resolve_included_relationships_and_support_full_records(spark, data):
    data_dir = data(
        manga_docs=[
            work(
                "1",
                "a",
                [link("artist", "p"), link("cover_art", "v"), link("author", "gone")],
                year="2001",
            )
        ],
        creator_docs=[
            entity("1", "p", name="Old"),
            entity("2", "p", [link("manga", "a")], name="P", skeb="url"),
        ],
        chapter_docs=[
            chapter(
                "c", None, None, [link("scanlation_group", "g"), link("manga", "a")]
            )
        ],
        group_docs=[entity("g", "g", website="site")],
    )
    artists_only_df = work_details(
        spark, data_dir, ids=["a", "unknown"], include=["artist"]
    )
    assert_rows_equal(
        artists_only_df.select("artists", "author_ids", "cover_id", "unresolved"),
        [("P", "", None, 0)],
    )
    assert work_details(spark, data_dir, include=[]).first().artist_ids == ""

    columns = "attributes.year", "linked.resolved", "linked.creator.skeb"
    full_work_df = work_details(spark, data_dir, whole=True).select(*columns)
    assert_rows_equal(
        full_work_df, [("2001", [True, False, False], ["url", None, None])]
    )
    full_chapter_df = chapter_details(spark, data_dir, whole=True).select(
        "linked.work.year", "linked.group.website"
    )
    assert_rows_equal(full_chapter_df, [(["2001", None], [None, "site"])])
    assert_rows_equal(
        creator_details(spark, data_dir, whole=True).select("id", "linked.work.year"),
        [("p", ["2001"])],
    )


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    rows_by_collection = {
        "manga_docs": [
            work(
                "1",
                "a",
                [link("author", "p")],
                year="2001.0",
                tags=[{"id": "t"}, {"id": "u"}],
                originalLanguage="ja",
            ),
            work(
                "2",
                "b",
                [link("author", "p")],
                updatedAt="2030-01-01",
                tags=[{"id": "u"}],
            ),
            work(
                "3",
                "b",
                [link("artist", "p")],
                publicationDemographic="josei",
                tags=[{"id": "t"}],
                year="1999",
            ),
            work("4", "c", updatedAt="2024-01-01", altTitles=[{"vi": "Ánh TRĂNG"}]),
        ],
        "tag_docs": [{"_id": "t", "attributes": {"name": {"en": "Tea"}}}, {"_id": "u"}],
        "chapter_docs": [
            chapter(
                "plain",
                "a",
                None,
                [link("scanlation_group", "g")],
                createdAt="2020-01-01",
                updatedAt="2999-01-01",
            ),
            chapter("other", "c"),
            chapter("future", "c", publishAt="2999-01-01"),
            chapter("empty", "c", pages="0"),
            chapter("external", "c", externalUrl="u"),
            chapter("unavailable", "b", isUnavailable=True),
        ],
        "creator_docs": [entity(f"p{i}", f"p{i}", name="N") for i in range(120)],
        "cover_docs": [
            entity("v", "v", [link("manga", "a"), link("user", "me")]),
            entity("w", "w", [link("manga", "b")]),
        ],
    }
    return write_collections(tmp_path_factory.mktemp("catalogue"), rows_by_collection)


@pytest.mark.parametrize(
    ("job", "search", "expected"),
    [
        (catalogue_search, WorkSearch(order=["year"]), "b a c"),
        (
            catalogue_search,
            WorkSearch(authors=["p"], years=[2001, 1999], group="g"),
            "a",
        ),
        (
            catalogue_search,
            WorkSearch(
                artists=["p"], demographics=["josei"], has_unavailable_chapters=True
            ),
            "b",
        ),
        (catalogue_search, WorkSearch(included_tags=["Tea", "u"]), "a"),
        (
            catalogue_search,
            WorkSearch(excluded_tags=["u"], has_available_chapters=False),
            "b",
        ),
        (catalogue_search, WorkSearch(updated_since="2024-01-01", title="nh tr"), "c"),
        (catalogue_search, WorkSearch(ids=["a", "c"], offset=1), "c"),
        (chapter_search, ChapterSearch(), "plain other"),
        (
            chapter_search,
            ChapterSearch(include_future_updates=False, include_future=True),
            "future other",
        ),
        (
            chapter_search,
            ChapterSearch(works=["c"], include_empty=True, include_external=True),
            "empty external other",
        ),
        (
            chapter_search,
            ChapterSearch(ids=["unavailable"], include_unavailable=True),
            "unavailable",
        ),
        (
            chapter_search,
            ChapterSearch(
                groups=["g"], original_languages=["ja"], created_since="2020-01-01"
            ),
            "plain",
        ),
        (creator_search, CreatorSearch(ids=["p7", "p11"]), "p11 p7"),
        (cover_search, CoverSearch(uploaders=["me"]), "v"),
        (cover_search, CoverSearch(works=["b"]), "w"),
    ],
)
def test_search_filters(spark, catalogue, job, search, expected):
    assert [
        hit[1] for hit in sorted(job(spark, catalogue, search=search).collect())
    ] == expected.split()


def test_page_size_is_capped_at_100(spark, catalogue):
    assert (
        len(creator_search(spark, catalogue, search=CreatorSearch(limit=500)).collect())
        == 100
    )


def test_chapters_are_filtered_by_work_and_language_and_sorted_numerically(spark, data):
    uploads = [
        ("a", "en", "10"),
        ("a", "en", "9.5"),
        ("a", "en", "extra"),
        ("a", "fr", "1"),
        ("b", "en", "2"),
    ]
    data_dir = data(
        chapter_docs=[
            chapter(label, manga_id, translatedLanguage=lang, chapter=label)
            for manga_id, lang, label in uploads
        ]
    )
    search = ChapterSearch(works=["a"], languages=["en"], order=["chapter_number"])
    hits = sorted(chapter_search(spark, data_dir, search=search).collect())
    assert [hit.chapter for hit in hits] == ["9.5", "10", "extra"]
    assert (
        volume_chapter_index(spark, data_dir, work_ids=["a"], languages=["en"]).count()
        == 3
    )
