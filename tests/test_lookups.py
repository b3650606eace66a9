"""Tests for searches and lookups that use indexes and data skipping to avoid full scans."""

import hashlib
import random
from pathlib import Path

from inkmill.operators import keyed
from inkmill.operators.substrings import SubstringIndex
from inkmill.plans.catalogue import details
from inkmill.plans.catalogue.dossiers import lookup_copy, work_dossiers
from inkmill.plans.catalogue.names import name_index_update, name_search
from inkmill.plans.catalogue.search import (
    CreatorSearch,
    WorkSearch,
    catalogue_search,
    creator_search,
)
from tests.datasets import add_file
from tests.rows import chapter, entity, link, snapshot, work
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted,
    scanned_rows,
)


def hashed_key(number):
    return hashlib.md5(str(number).encode()).hexdigest()


def test_name_index_stays_in_sync_with_current_documents(spark, data, store_dir):
    unchanged_work = work(
        "1",
        "a",
        title={"en": "Ox", "vi": "Đèn OX"},
        altTitles=[None, {"ja": "星"}, {"en": "Ox", "fr": ""}],
    )
    initial_dir = data(
        manga_docs=[
            unchanged_work,
            work("2", "b", title={"en": "Old Fox"}),
            work("3", "gone", title={"en": "Box"}),
        ]
    )
    updated_dir = data(
        manga_docs=[
            unchanged_work,
            work("2", "b", title={"en": "Old Fox"}),
            work("4", "b", title={"en": "100% New"}),
        ],
        creator_docs=[entity("5", "a", name="Roxy")],
    )
    assert name_index_update(spark, initial_dir, store_dir).count() == 3
    expected_changes = [
        ("work", "b", 2, 1),
        ("work", "gone", 2, 0),
        ("creator", "a", 1, 1),
    ]
    assert_rows_equal(
        name_index_update(spark, updated_dir, store_dir), expected_changes
    )
    stored_paths = set(Path(store_dir).rglob("*"))
    assert (
        name_index_update(spark, updated_dir, store_dir).isEmpty()
        and set(Path(store_dir).rglob("*")) == stored_paths
    )

    expected = [
        ("oX", "work", "a", 2, "Ox"),
        ("oX", "creator", "a", 1, "Roxy"),
        ("星", "work", "a", 1, "星"),
    ]
    expected += [("0% n", "work", "b", 1, "100% New")]
    terms = ["oX", "oX", "星", "đèn", "old", "0% n", "_"]
    assert_rows_equal(name_search(spark, store_dir, terms=terms), expected)
    assert name_index_update(spark, updated_dir, store_dir, rebuild=True).count() == 3
    assert_rows_equal(name_search(spark, store_dir, terms=terms), expected)
    assert_rows_equal(name_search(spark, store_dir, terms=["absent"]), [])


def test_substring_index_matches_full_scan_and_skips_most_postings(spark, tmp_path):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnoAB \néÉ😀"
    entries = {
        str(i): ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in "12"]
        for i in range(1500)
    }
    entries["long"] = ["".join(rng.choices(alphabet, k=5000))]
    index = SubstringIndex(spark, str(tmp_path), ["name"])
    index.update(
        spark.createDataFrame(entries.items(), "name string, texts array<string>")
    )

    long_text = entries["long"][0]
    terms = ["", "a", "😀", "É", "b\n", "Ab", "abc", "aaaa", "é😀"]
    terms += [
        long_text[7:4000],
        long_text[:900] + "z" + long_text[901:],
        long_text[-2:],
    ]
    expected = []
    for term in set(terms):
        for name, texts in entries.items():
            if matches := {
                text for text in texts if term.encode().lower() in text.encode().lower()
            }:
                expected.append(
                    (
                        term,
                        name,
                        len(matches),
                        min(matches, key=lambda text: (len(text), text)),
                    )
                )
    assert_rows_equal(index.search(terms), expected)
    posting_count = spark.read.parquet(str(tmp_path / "postings")).count()
    assert 0 < scanned_rows(index.candidates(["cde"])) < posting_count / 8


def test_point_lookups_skip_most_row_groups_of_lookup_copy(
    spark, data, store_dir, monkeypatch
):
    groups = [entity(f"key{i}", hashed_key(-i), name=f"Group {i}") for i in range(3000)]
    chapter_ids = [hashed_key(i + 0.5) if i % 3 else None for i in range(6000)]
    chapters = [
        chapter(
            hashed_key(i),
            f"w{i % 50}",
            chapter_id,
            [link("scanlation_group", hashed_key(-i))],
        )
        for i, chapter_id in enumerate(chapter_ids)
    ]
    works = [
        work(
            "m", "w7", [link("author", "p"), link("artist", "p")], title={"en": "Seven"}
        )
    ]
    data_dir = data(
        manga_docs=works,
        chapter_docs=chapters,
        group_docs=groups,
        creator_docs=[entity("c", "p")],
        stat_docs=[snapshot("s", "w8", "1")],
    )
    lookup_dir = (
        lookup_copy(spark, data_dir, store_dir, rows_per_group=100).first().folder
    )

    # Chapter ids are unsorted, so only the Bloom filters can prune row groups.
    ids = [hashed_key(7.5), hashed_key(57), "unknown"]
    assert (
        0
        < scanned_rows(details._read_documents(spark, lookup_dir, "chapter_docs", ids))
        <= 400
    )
    actual_df = details.chapter_details(spark, lookup_dir, ids=ids).select(
        "chapter_id", "work_title", "group_names"
    )
    expected = [(ids[0], "Seven", "Group 7"), (ids[1], "Seven", "Group 57")]
    assert_rows_equal(actual_df, expected)
    assert scanned_rows(actual_df) <= 300 and "Scan parquet" in get_executed_plan(
        actual_df
    )
    monkeypatch.setattr(keyed, "MOST_PUSHED_KEYS", 1)
    assert_rows_equal(
        details.chapter_details(spark, data_dir, ids=ids).select(*actual_df.columns),
        expected,
    )

    counts_df = (
        work_dossiers(spark, data_dir, store_dir, ids=["w7"], whole=True)
        .groupBy("collection")
        .count()
    )
    assert_rows_equal(
        counts_df,
        [
            ("manga_docs", 1),
            ("chapter_docs", 120),
            ("group_docs", 60),
            ("creator_docs", 1),
        ],
    )


def test_indexed_searches_match_full_scans(spark, rough_data, store_dir, monkeypatch):
    name_index_update(spark, rough_data, store_dir)
    monkeypatch.setattr(keyed, "MOST_PUSHED_KEYS", 100)
    searches = [
        (
            catalogue_search,
            WorkSearch(title="E", has_available_chapters=True, offset=3, limit=100),
        ),
        (
            catalogue_search,
            WorkSearch(title="the ", has_unavailable_chapters=False, limit=100),
        ),
        (creator_search, CreatorSearch(name="ox")),
    ]
    for run_search, search in searches:
        expected = collect_sorted(run_search(spark, rough_data, search=search))
        assert (
            expected
            and collect_sorted(run_search(spark, rough_data, store_dir, search=search))
            == expected
        )


def test_indexed_search_skips_unrelated_files_and_drops_stale_hits(
    spark, data, store_dir
):
    data_dir = data(
        manga_docs=[
            work("1", "a", title={"en": "Red Fox"}),
            work("2", "b", title={"en": "Old Fox"}),
        ]
    )
    add_file(
        data_dir,
        "manga_docs",
        [work(f"3{n}", f"other{n}", title={"en": "Hound"}) for n in range(500)],
    )
    name_index_update(spark, data_dir, store_dir)
    add_file(data_dir, "manga_docs", [work("4", "b", title={"en": "Renamed"})])
    matches_df = catalogue_search(
        spark, data_dir, store_dir, search=WorkSearch(title="fox")
    )
    assert scanned_rows(matches_df) == 3
    assert_rows_equal(matches_df.select("position", "manga_id"), [(1, "a")])
