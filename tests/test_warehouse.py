"""Tests for the outputs, reports and rerun behavior of the warehouse and data quality jobs."""

import csv
import json
from pathlib import Path

import pytest

from inkmill.plans.quality.quarantine import rejected_documents
from inkmill.plans.quality.repair import legacy_document_repair
from inkmill.plans.warehouse.facts import fact_statistics
from inkmill.plans.warehouse.history import manga_history
from inkmill.plans.warehouse.mart import (
    MART_TABLE,
    MART_INPUTS,
    popularity_mart,
    warehouse_tests,
)
from inkmill.plans.warehouse.star_export import STAR_SCHEMA, star_schema_export
from inkmill.plans.warehouse.typed_load import load_csv_table
from inkmill.plans.warehouse.wide_export import wide_csv_export
from inkmill.sources.collections import read
from inkmill.sources.store import Store
from tests.datasets import add_file
from tests.export_headers import STAR_HEADERS, WIDE_HEADERS
from tests.rows import at, chapter, entity, link, related, snapshot, work
from tests.support import assert_rows_equal, report


def read_csv_rows(csv_dir):
    [file] = Path(csv_dir).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as handle:
        return list(csv.reader(handle))


def test_mart_overwrites_table_and_stores_inputs_rejects_and_test_results(
    spark, data, store_dir
):
    store = Store(spark, store_dir)
    store.table(MART_TABLE).replace(spark.range(3))
    data_dir = data(
        manga_docs=[work("1", "a", status="paused"), work("2", "a"), work("3", "")],
        stat_docs=[snapshot("1", "a", None, "5", "10.5")],
        related_docs=[related("a", link("manga", "b", "sequel"), link("author", "c"))],
    )
    mart_df = popularity_mart(spark, data_dir, store_dir, only_related_works=True)

    assert_rows_equal(
        mart_df.select("doc_id", "total_follows", "num_chapters", "num_related_manga"),
        [("1", 5, 0, 1), ("2", 5, 0, 1)],
    )
    assert all(store.table(name).exists() for name in MART_INPUTS)
    assert report(store_dir, "mart_rejects")["manga_docs"] == {
        "read": 3,
        "valid": 2,
        "rejected": 1,
    }
    assert report(store_dir, "mart_tests") == {
        "manga_id.unique": 1,
        "manga_id.not_null": 0,
        "avg_rating.accepted_range": 2,
        "status.accepted_values": 1,
    }

    assert warehouse_tests(spark, data(), store_dir).filter("NOT passed").count() == 3
    assert_rows_equal(
        store.table("test_failures").read().select("value"),
        [("a",), ("10.5",), ("paused",)],
    )


def test_star_export_continues_after_missing_and_corrupt_collections(
    spark, tmp_path, store_dir
):
    add_file(
        tmp_path,
        "manga_docs",
        [
            work(
                "1",
                "a",
                title={"en": ' "Chào"\r\nbạn '},
                year="2010.0",
                createdAt="2020-01-01",
            )
        ],
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "tag_docs.parquet").write_text("broken")
    star_schema_export(spark, str(tmp_path), store_dir, skip=["tag_docs"])
    counts_df = star_schema_export(spark, str(tmp_path), store_dir, skip=["stat_docs"])

    assert_rows_equal(
        counts_df,
        [
            ("dim_manga", 1),
            ("bridge_manga_creator", 0),
            ("bridge_manga_cover", 0),
            ("bridge_manga_tag", 0),
        ],
    )
    document_counts, errors, tables = report(store_dir, "star_schema_export").values()
    assert document_counts == {"manga_docs": {"read": 1, "valid": 1, "rejected": 0}}
    assert (errors["dim_tag"], errors["chapter_docs"], errors.get("stat_docs")) == (
        "failed",
        "missing",
        None,
    )
    export_dir = (
        Store(spark, store_dir).published("star_schema/dim_manga").removeprefix("file:")
    )
    assert tables["dim_manga"] == {"rows_written": 1, "folder": export_dir}
    [file] = Path(export_dir).glob("*.csv")
    _, line = file.read_text().splitlines()
    assert (
        line
        == '"a","""Ch o"" b n","","2010","","","","","2020-01-01T00:00:00"' + ',""' * 8
    )
    assert read_csv_rows(tables["bridge_manga_tag"]["folder"]) == [
        ["manga_id", "tag_id", "tag_name_en", "tag_group"]
    ]


def test_manifest_lists_latest_files_and_marks_failed_tables_stale(
    spark, tmp_path, store_dir
):
    add_file(tmp_path, "related_docs", [related("a", link("manga", "b"))])
    tags_file = add_file(tmp_path, "tag_docs", [{"_id": "t"}])
    star_schema_export(spark, str(tmp_path), store_dir)
    # Simulate a corrupt Parquet file.
    tags_file.write_text("broken")
    star_schema_export(spark, str(tmp_path), store_dir)

    manifest = json.loads(Path(store_dir, "star_schema", "manifest.json").read_text())
    states = {
        table: (entry["stale"], [Path(file).parent.name for file in entry["files"]])
        for table, entry in manifest.items()
    }
    assert states["bridge_manga_related"] == (False, ["00000002-replace"])
    assert (states["dim_tag"], states["dim_manga"]) == (
        (True, ["00000001-replace"]),
        (True, []),
    )


def test_wide_export_preserves_unicode_and_drops_incomplete_rows(
    spark, tmp_path, store_dir
):
    add_file(
        tmp_path,
        "manga_docs",
        [
            work("1", "a", title={"en": " Chào\r\n\x01星\t"}, year="2010.0"),
            work("2", "b"),
        ],
    )
    counts_df = wide_csv_export(spark, str(tmp_path), store_dir)

    assert_rows_equal(
        counts_df.filter("rows_written + rows_dropped > 0"), [("dim_manga", 1, 1)]
    )
    header, row = read_csv_rows(
        report(store_dir, "wide_csv_export")["tables"]["dim_manga"]["folder"]
    )
    assert (
        header[:5] == ["manga_id", "type", "title_en", "title_ja", "year"]
        and len(header) == 18
    )
    assert row[:5] == ["a", "manga", " Chào\n 星\t", "", "2010"]


@pytest.mark.parametrize(
    ("job", "headers"),
    [(star_schema_export, STAR_HEADERS), (wide_csv_export, WIDE_HEADERS)],
)
def test_empty_exports_include_expected_headers(spark, data, store_dir, job, headers):
    job(spark, data(), store_dir)
    written = {
        table: read_csv_rows(entry["folder"])
        for table, entry in report(store_dir, job.__name__)["tables"].items()
    }
    assert written == {table: [header.split()] for table, header in headers.items()}


def test_csv_load_maps_columns_by_header_and_rejects_null_keys(
    spark, tmp_path, store_dir
):
    (tmp_path / "works").mkdir()
    (tmp_path / "works" / "a.csv").write_text(
        'year,extra,locked,id\n2010.0,x,True,"a\n""b"""\nNaN,,,c\n1999,,,\n'
    )
    schema_ddl = "id string, year bigint, locked boolean"
    loaded_df = load_csv_table(
        spark,
        str(tmp_path / "works"),
        store_dir,
        table="works",
        columns=schema_ddl,
        key="id",
    )
    assert_rows_equal(loaded_df, [('a\n"b"', 2010, True), ("c", None, None)])
    assert_rows_equal(
        Store(spark, store_dir).table("works_rejects").read().select("year"),
        [("1999",)],
    )


def test_export_and_load_round_trip_preserves_rows(spark, rough_data, store_dir):
    star_schema_export(
        spark,
        rough_data,
        store_dir,
        skip=[name for name in STAR_SCHEMA if name != "stat_docs"],
    )
    facts_df = fact_statistics(spark, rough_data).drop("source")
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in facts_df.dtypes)
    export_dir = Store(spark, store_dir).published("star_schema/fact_statistics")
    loaded_df = load_csv_table(
        spark, export_dir, store_dir, table="loaded", columns=schema_ddl, key="stat_id"
    )
    assert_rows_equal(loaded_df, facts_df.collect())


def test_history_merges_late_arriving_documents_idempotently(spark, data, store_dir):
    def make_doc(doc_id, work_id, year, status):
        return work(doc_id, work_id, updatedAt=f"{year}-01-01", status=status)

    initial_dir = data(
        manga_docs=[
            make_doc("1", "a", 2020, "x"),
            make_doc("2", "a", 2022, "x"),
            make_doc("3", "b", 2020, None),
        ]
    )
    manga_history(spark, initial_dir, store_dir)
    late_dir = data(
        manga_docs=[make_doc("4", "a", 2021, "y"), make_doc("5", "b", 2021, None)]
    )
    for _ in range(2):
        assert_rows_equal(
            manga_history(spark, late_dir, store_dir).select(
                "manga_id", "version_number", "status", "valid_to"
            ),
            [
                ("a", 1, "x", at("2021-01-01")),
                ("a", 2, "y", at("2022-01-01")),
                ("a", 3, "x", None),
                ("b", 1, None, None),
            ],
        )


def test_history_closes_previous_version_on_in_place_update(spark, data, store_dir):
    for year, status in ((2020, "ongoing"), (2022, "mistyped"), (2022, "completed")):
        document = work("1", "a", updatedAt=f"{year}-01-01", status=status)
        history_df = manga_history(spark, data(manga_docs=[document]), store_dir)
    assert_rows_equal(
        history_df.select("status", "valid_to"),
        [("ongoing", at("2022-01-01")), ("completed", None)],
    )


def test_quarantine_stores_full_documents(spark, data, store_dir):
    rejected_documents(
        spark,
        data(manga_docs=[work("1", None, title={"en": "Kept"}), work("2", " ")]),
        store_dir,
    )
    [row] = Store(spark, store_dir).table("quarantine").read().collect()
    assert json.loads(row.document) == {
        "_id": "1",
        "type": "manga",
        "attributes": {"title": {"en": "Kept"}},
    }
    assert report(store_dir, "quarantine")["group_docs"] == {
        "read": 0,
        "valid": 0,
        "rejected": 0,
    }


def test_repair_migrates_collections_to_current_schema(spark, data, store_dir):
    legacy_doc = {
        "_id": "flat",
        "attributes": {"name": "Old"},
        "relationships": [link("manga", "a")],
    }
    data_dir = data(
        creator_docs=[entity("1", "c", name="New"), legacy_doc, {"_id": "error"}],
        chapter_docs=[chapter("1", None)],
    )
    legacy_document_repair(spark, data_dir, store_dir)

    stored_df = Store(spark, store_dir).table("repaired/creator_docs").read()
    assert_rows_equal(
        stored_df.filter("NOT repaired").drop("repaired"),
        read(spark, data_dir, "creator_docs").filter("_id != 'flat'").collect(),
    )
    assert_rows_equal(
        stored_df.filter("repaired").select(
            "data.id", "data.relationships.id", "attributes"
        ),
        [("flat", ["a"], None)],
    )
    counts = report(store_dir, "legacy_document_repair")
    assert counts["creator_docs"] == {"recovered": 1, "unrecoverable": 1}
    assert counts["chapter_docs"] == {"recovered": 0, "unrecoverable": 1}
