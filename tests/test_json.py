"""Tests for lossless JSON Lines loading, schema drift detection and nested key search. Malformed input is synthetic."""

import html
import json
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from inkmill.functions.entities import unescape_html
from inkmill.plans.catalogue.line_loads import copy_collection, load_json_lines
from inkmill.plans.catalogue.loads import catalogue_copy, import_dumps
from inkmill.plans.quality.drift import schema_drift, undeclared_fields
from inkmill.plans.quality.quarantine import quarantine
from inkmill.plans.videos.layout import (
    embedded_key_search,
    extract_embedded_results,
    find_members_by_key,
)
from inkmill.sources.collections import read
from inkmill.sources.json_lines import document_text
from inkmill.sources.store import Store
from inkmill.streaming.collectors import stream_fetch_outcomes
from tests.rows import at, fetch_entry, search
from tests.support import assert_rows_equal, get_executed_plan, report, stopping_before

VALID_LINES = [
    '{"n": 1, "extra": {"": [1.50, null, {"A": true, "a": "é\\n"}], "a.b": {}}}',
    ' {"n": "no number", "n2": 1, "n2": 2}\t',
    '{"n": 3, "huge": 123456789012345678901234567890123456789012, "tiny": 1e-400}',
    '{"half": "\\ud83d"}',
    "{}",
]
MALFORMED_LINES = [
    '{"n": 5, "cut": "of',
    '{"n": 6} {"n": 7}',
    '{"n": 8},',
    '[{"n": 9}]',
    "null",
    "{'n': 1}",
    '{"n": NaN}',
]


def parse_json_exact(texts):
    return sorted((json.loads(text, parse_float=Decimal) for text in texts), key=sorted)


def collect_documents(df):
    return parse_json_exact(text for text, in df.select(document_text()).collect())


def test_load_stores_or_quarantines_every_line_and_is_idempotent(
    spark, tmp_path, store_dir
):
    input_dir = tmp_path / "lines"
    (input_dir / "more of them").mkdir(parents=True)
    (input_dir / "a.jsonl").write_text(
        "\r\n".join(VALID_LINES + MALFORMED_LINES), "utf-8"
    )
    (input_dir / "empty.jsonl").touch()

    def load():
        counts_df = load_json_lines(
            spark, str(input_dir), store_dir, collection="things", schema="n bigint"
        )
        return counts_df.selectExpr(
            "substring_index(file, '/', -1)", "read", "stored", "quarantined"
        )

    with stopping_before("things_files"):
        load()
    assert_rows_equal(load(), [("a.jsonl", 12, 5, 7), ("empty.jsonl", 0, 0, 0)])
    (input_dir / "more of them" / "b.jsonl").write_bytes(b'{"n": "\xff"}\n\n{}\n')
    assert_rows_equal(load(), [("b.jsonl", 3, 1, 2)])
    assert_rows_equal(load(), [])
    assert report(store_dir, "things_load") == {
        "files": 0,
        "read": 0,
        "stored": 0,
        "quarantined": 0,
    }

    copied_df = copy_collection(
        spark, store_dir, collection="things", to_store_dir=str(tmp_path / "other")
    )
    assert_rows_equal(copied_df.select("n"), zip([1, 3, None, None, None, None]))
    assert collect_documents(copied_df) == parse_json_exact([*VALID_LINES, "{}"])
    quarantined_df = Store(spark, store_dir).table("things_quarantine").read()
    assert_rows_equal(
        quarantined_df.selectExpr("right(file, 7)", "reason", "binary(raw_line)"),
        [("a.jsonl", "not_an_object", line.encode()) for line in MALFORMED_LINES]
        + [("b.jsonl", "not_utf8", b'{"n": "\xff"}'), ("b.jsonl", "blank", b"")],
    )
    (input_dir / "empty.jsonl").write_text("{}")
    with pytest.raises(ValueError, match="changed since"):
        load()


def test_invalid_collection_lines_are_rejected_and_counted(spark, tmp_path, store_dir):
    lines = [
        '{"_id": "1", "id": "a"}',
        '{"_id": "2"}',
        '{"_id": "3", "id": "c',
        "",
        '{"id": "keyless"}',
    ]
    (tmp_path / "manga_docs.jsonl").write_text("\n".join(lines))
    rejected_df = quarantine(
        Store(spark, store_dir), str(tmp_path), ["manga_docs"], "quarantine"
    )
    assert_rows_equal(
        rejected_df.selectExpr(
            "reason", "document", "contains(doc_id, 'manga_docs.jsonl')"
        ),
        [
            ("missing_id", '{"_id":"2"}', False),
            ("not_an_object", lines[2], True),
            ("missing_key", lines[4], True),
        ],
    )
    assert report(store_dir, "quarantine") == {
        "manga_docs": {"read": 4, "valid": 1, "rejected": 3}
    }


def test_partition_columns_are_discovered_in_batch_and_streaming_reads(spark, tmp_path):
    (partition_dir := tmp_path / "fetch_log.jsonl" / "source=mal").mkdir(parents=True)
    lines = (
        '{"fetch_id": 1, "fetched_at": "2025-07-10T08:00:00", "http_code": 404}',
        '{"fetch_id": 2',
    )
    (partition_dir / "part").write_text("\n".join(lines))
    assert_rows_equal(
        read(spark, str(tmp_path), "fetch_log").select("fetch_id", "source"),
        [(1, "mal")],
    )
    assert_rows_equal(
        stream_fetch_outcomes(spark, str(tmp_path)).select(
            "source", "requests", "not_found"
        ),
        [("mal", 1, 1)],
    )


def test_copies_and_imports_preserve_undeclared_fields(spark, tmp_path, store_dir):
    document = {
        "_id": "1",
        "id": "a",
        "attributes": {"year": "2001", "awards": [{"name": "Best Ink"}]},
    }
    for name in ("lines", "dumps"):
        (tmp_path / name).mkdir()
    Path(tmp_path, "lines", "manga_docs.jsonl").write_text(
        json.dumps(document) + '\n{"_id": "cut'
    )
    Path(tmp_path, "dumps", "all.json").write_text(json.dumps([document]))
    spark.read.json(str(tmp_path / "dumps")).write.parquet(
        str(tmp_path / "columns" / "manga_docs.parquet")
    )
    for name in ("lines", "columns"):
        assert_rows_equal(
            catalogue_copy(spark, str(tmp_path / name), store_dir, origin=name).select(
                "year"
            ),
            [("2001",)],
        )
    import_dumps(spark, str(tmp_path / "dumps"), store_dir)
    catalogue_copy(spark, store_dir, second_store_dir := str(tmp_path / "second"))
    assert (
        collect_documents(read(spark, second_store_dir, "manga_docs", whole=True))
        == [document] * 3
    )


def test_drift_baseline_is_earliest_response_regardless_of_arrival_order(
    spark, data, store_dir
):
    later_response = '{"statistics": {"w1": {"follows": "7", "new": [[], [null]]}, "w2": {"follows": 1, "follows": {}}}}'
    log = [
        *[fetch_entry(1, "statistics", None, later_response, when="2025-07-11")] * 2,
        fetch_entry(2, "statistics", None, {"statistics": {"w3": {"follows": 5}}}),
        fetch_entry(3, "statistics", None, '{"cut": ', when="2025-07-01"),
        fetch_entry(4, "statistics", None, {"refused": 1}, code=500, when="2025-07-01"),
        fetch_entry(5, "images", "c", {}),
        fetch_entry(6, "images", "c", {"result": False}),
    ]
    first_day = at("2025-07-10")
    second_day = at("2025-07-11")
    data_dir = data(fetch_log=log)
    assert_rows_equal(
        schema_drift(spark, data_dir, store_dir).drop("kind"),
        [
            ("$.statistics", "object", 2, 2, first_day, second_day, "none"),
            ("$.statistics.*", "object", 3, 2, first_day, second_day, "none"),
            ("$.statistics.*.follows", "number", 1, 1, first_day, first_day, "none"),
            (
                "$.statistics.*.follows",
                "string",
                1,
                1,
                second_day,
                second_day,
                "new_type",
            ),
            (
                "$.statistics.*.follows",
                "object",
                1,
                1,
                second_day,
                second_day,
                "new_type",
            ),
            ("$.statistics.*.new", "array", 1, 1, second_day, second_day, "new_path"),
            ("$.statistics.*.new[]", "array", 2, 1, second_day, second_day, "new_path"),
            (
                "$.statistics.*.new[][]",
                "null",
                1,
                1,
                second_day,
                second_day,
                "new_path",
            ),
            ("$.result", "boolean", 1, 1, first_day, first_day, "new_path"),
        ],
    )
    assert {
        kind: n
        for kind, n in report(store_dir, "schema_drift")["malformed"].items()
        if n
    } == {"statistics": 1}
    assert_rows_equal(
        undeclared_fields(spark, data_dir).select("path", "lacks"),
        [
            ("$.statistics.*.follows", "type"),
            *((f"$.statistics.*.new{'[]' * depth}", "path") for depth in range(3)),
        ],
    )


def test_key_search_finds_keys_at_any_depth_and_counts_skipped_pages(
    spark, data, store_dir
):
    deep = {"k": None}
    for _ in range(400):
        deep = [{"x": deep}]
    shallow = [
        {"k": {"k": 1, "j": "a &amp; b }"}},
        {"~/": {"k": [{"k": 2.5}, True]}, "K": 0},
    ]
    searches = [search(1, "w", shallow), search(1, "w", shallow), search(2, "w", deep)]
    searches += [
        search(3, "w", shallow, code=429),
        search(4, "w", "verify you are human"),
    ]
    searches += [search(5, "w", 'ytInitialData = {"k": '), search(6, "w", '{"k":1}')]
    matches_df = embedded_key_search(
        spark, data(video_searches=searches), store_dir, keys=["k", "j"]
    )
    assert_rows_equal(
        Store(spark, store_dir).table("embedded_keys").read(),
        [
            (1, "/contents/0/k", "k", 3, "object", None, 2, '{"j":"a & b }","k":1}'),
            (1, "/contents/0/k/j", "j", 4, "string", "a & b }", None, '"a & b }"'),
            (1, "/contents/1/~0~1/k", "k", 4, "array", None, 2, '[{"k":2.5},true]'),
            (1, "/contents/1/~0~1/k/0/k", "k", 6, "number", None, None, "2.5"),
            (2, f"/contents{'/0/x' * 400}/k", "k", 802, "null", None, None, "null"),
        ],
    )
    assert matches_df.count() == 5
    page_counts = report(store_dir, "embedded_key_search")["pages"]
    assert page_counts == {"parsed": 2, "failed": 1, "captcha": 1, "unparsable": 2}


def test_key_search_uses_no_python_udf_or_shuffle(spark, data):
    pages_df = read(spark, data(video_searches=[search(1, "w", [])]), "video_searches")
    plan = get_executed_plan(
        pages_df.select(
            find_members_by_key(extract_embedded_results(col("html")), ["contents"])
        )
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_unescape_html_matches_python_stdlib(spark):
    rng = random.Random(0)
    parts = [
        "&",
        "&",
        "&#",
        "&#x",
        ";",
        "amp",
        "lt",
        "not",
        "in",
        "NotEqualTilde",
        "é",
        " ",
    ]
    parts += ["0", "1", "39", "D8", "FE", "FF"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(3000)]
    texts += ["&#99999999999999999999;", "&#x10FFFF;&#x110000"]
    texts += [
        f"&#{code_point};" for code_point in (*range(200), 0xFDD0, 0xFEFF, 0x1F600)
    ]
    decoded_df = spark.createDataFrame(zip(texts), "text string").select(
        "text", unescape_html(col("text"))
    )
    assert dict(decoded_df.collect()) == {text: html.unescape(text) for text in texts}
