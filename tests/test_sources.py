"""Tests for stored tables and file format round trips. Edge-case strings are synthetic."""

import gzip
import json
import random
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from inkmill.plans.maintenance import compact_table, stored_table
from inkmill.session import get_shared_dir
from inkmill.sources import store as store_module
from inkmill.sources import writes
from inkmill.sources.collections import read
from inkmill.sources.csv_files import read_csv, write_csv
from inkmill.sources.lake import append_to_lake, read_lake
from inkmill.sources.store import Store
from tests.odd_rows import SOURCE_RECORDS
from tests.rows import source_record, work
from tests.support import assert_rows_equal, get_executed_plan


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value long")


def totals(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_table_applies_writes_in_order(spark, store_dir):
    table = Store(spark, store_dir).table("t", "key")
    table.append(make_key_value_df(spark, ("gone", 0)))
    snapshot_df = table.replace(make_key_value_df(spark, ("a", 1), ("b", 1), ("b", 2)))
    table.upsert(make_key_value_df(spark, ("b", 3), ("c", 3)))
    inserted_df = table.insert_absent(make_key_value_df(spark, ("c", 4), ("d", 4)))
    table.merge(make_key_value_df(spark, ("d", 1), ("d", 1), ("e", 1)), totals)

    assert_rows_equal(inserted_df, [("d", 4)])
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 1), ("b", 2)])
    assert_rows_equal(
        Store(spark, store_dir).table("t", "key").read(),
        [("a", 1), ("b", 3), ("c", 3), ("d", 6), ("e", 1)],
    )


def test_merge_is_idempotent_with_compaction_and_keys_too_large_to_broadcast(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "WRITES_BEFORE_COMPACTION", 2)
    monkeypatch.setattr(store_module, "MAX_BROADCAST_KEY_BYTES", 0)
    table = Store(spark, store_dir).table("t", "key")
    for label in ("x", "y", "z", "x"):
        table.merge(make_key_value_df(spark, ("all", 1), (label, 1)), totals, label)
    assert list(Path(store_dir, "t").glob("*-replace"))
    assert_rows_equal(table.read(), [("all", 3), ("x", 1), ("y", 1), ("z", 1)])


def test_compacted_table_is_readable_as_single_parquet_directory(spark, store_dir):
    table = Store(spark, store_dir).table("t", "key")
    table.append(make_key_value_df(spark, ("a", 1), ("b", 1)))
    table.upsert(make_key_value_df(spark, ("a", 2)))
    assert_rows_equal(stored_table(spark, store_dir, table="t"), [("a", 2), ("b", 1)])
    compact_table(spark, store_dir, table="t")
    assert_rows_equal(
        spark.read.parquet(f"{table.path}/00000003-replace"), [("a", 2), ("b", 1)]
    )


def test_appends_auto_compact_without_rewriting_large_older_directory(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "WRITES_BEFORE_COMPACTION", 3)
    table = Store(spark, store_dir).table("t", "key")
    table.append(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "id AS value")
    )
    for key in "abcde":
        table.insert_absent(
            make_key_value_df(spark, (key, -1), ("a", -2)).filter(
                "key != 'a' OR value = -2"
            )
        )
    active_writes = writes.current(spark, table.path)
    assert len(active_writes) <= 3 and active_writes[0].number == 1
    assert table.read().count() == 20_005


def test_small_batch_prunes_buckets_by_key(spark, store_dir, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 2000)
    table = Store(spark, store_dir).table("t", "key")
    table.append(spark.range(3000).selectExpr("string(id) AS key", "1L AS value"))
    table.compact()
    assert len(list(Path(table.path).glob("*/_bucket=*"))) > 8

    _, stored_df = table._beside_stored(make_key_value_df(spark, ("77", 5)))
    assert re.search(
        r"PartitionFilters: \[[^]]*_bucket#\d+ = \d+", get_executed_plan(stored_df)
    )
    table.merge(make_key_value_df(spark, ("77", 5), ("new", 1)), totals)
    table.insert_absent(make_key_value_df(spark))
    reloaded_df = stored_table(spark, store_dir, table="t")
    assert reloaded_df.columns == ["key", "value"]
    assert_rows_equal(
        reloaded_df.selectExpr("count(*)", "sum(value)", "max_by(key, value)"),
        [(3001, 3006, "77")],
    )


def test_multi_table_writes_commit_atomically(spark, store_dir):
    store = Store(spark, store_dir)
    first_table = store.table("set/one")
    second_table = store.table("set/other")
    with pytest.raises(InterruptedError), store.jointly("set") as label:
        first_table.append(make_key_value_df(spark, ("lost", 1)), label)
        raise InterruptedError
    with store.jointly("set") as label:
        second_table.append(
            first_table.append(make_key_value_df(spark, ("kept", 1)), label), label
        )
        assert not first_table.exists()
    assert_rows_equal(first_table.read().union(second_table.read()), [("kept", 1)] * 2)


def test_multi_directory_read_prioritizes_raw_data_and_earlier_directories(
    spark, data, store_dir
):
    first_dir = data(manga_docs=[work("1", "first")])
    second_dir = data(manga_docs=[work("1", "second"), work("2", "second")])
    added_df = read(
        spark, data(manga_docs=[work("2", "added"), work("3", "added")]), "manga_docs"
    )
    Store(spark, store_dir).table("manga_docs").append(added_df)
    documents_df = read(spark, f"{store_dir},{first_dir},{second_dir}", "manga_docs")
    assert_rows_equal(
        documents_df.select("_id", "id"),
        [("1", "first"), ("2", "second"), ("3", "added")],
    )


def test_interrupted_write_leaves_table_unchanged(spark, store_dir):
    table = Store(spark, store_dir).table("t", "key")
    table.replace(make_key_value_df(spark, ("a", 1)))
    no_marker_writer = make_key_value_df(spark, ("a", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/00000002-replace")
    assert_rows_equal(table.read(), [("a", 1)])

    table.append(make_key_value_df(spark, ("b", 3)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 3)])


def test_reading_missing_table_raises(spark, store_dir):
    with pytest.raises(FileNotFoundError):
        Store(spark, store_dir).table("t").read()


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_store_defaults_to_path_under_shared_dir(spark):
    assert Store(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "星",
        "😀",
        "null",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 5))) or None for _ in "abc")
        for _ in range(2000)
    ]
    write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"), str(tmp_path / "t")
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "t")), rows)


def test_lake_round_trip_preserves_records_in_date_partitioned_gzip_files(
    spark, data, tmp_path
):
    records_df = read(spark, data(source_records=SOURCE_RECORDS), "source_records")
    append_to_lake(records_df, str(tmp_path))
    assert_rows_equal(
        read_lake(spark, str(tmp_path)).select(*records_df.columns),
        records_df.collect(),
    )
    [file] = tmp_path.glob("source=mal/YYYY=2025/MM=07/DD=31/*.json.gz")
    assert json.loads(gzip.decompress(file.read_bytes()))["_id"] == "mal_900001"


def test_only_large_lake_partitions_are_split_across_tasks(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr("inkmill.sources.lake.RECORDS_PER_FILE", 10)
    records = [
        source_record(record_id, "al_1" if record_id < 10 else "mal_1")
        for record_id in range(100)
    ]
    append_to_lake(
        read(spark, data(source_records=records), "source_records"), str(tmp_path)
    )
    al_files, mal_files = (
        list(tmp_path.glob(f"source={source}/**/*.json.gz")) for source in ("al", "mal")
    )
    assert len(al_files) == 1 < len(mal_files)
    assert read_lake(spark, str(tmp_path)).count() == 100


def test_reads_collections_from_json_lines(spark, tmp_path):
    (tmp_path / "manga_docs.jsonl").write_text(
        '{"_id": "1", "attributes": {"links": [], "year": 2010.0}}\n'
    )
    assert_rows_equal(
        read(spark, str(tmp_path), "manga_docs").select(
            "_id", "attributes.links", "attributes.year"
        ),
        [("1", None, "2010.0")],
    )
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path), "tag_docs")
