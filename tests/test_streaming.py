"""Tests that streaming jobs match batch results despite out-of-order data, restarts and micro-batch replays."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from inkmill.jobs import all_jobs
from inkmill.sources import store
from inkmill.sources.collections import read
from inkmill.streaming.catalogue import stream_snapshot_log
from inkmill.streaming.collectors import stream_seen_ids
from inkmill.streaming.runner import TriggerConfig
from tests.brute_force import expected_rows
from tests.datasets import add_file, load
from tests.rows import source_record, snapshot
from tests.support import assert_rows_equal

WRITES_PER_BATCH = 3
SOURCES = {
    "stream_snapshot_log": "stat_docs",
    "stream_chapter_patterns": "chapter_docs",
    "stream_fetch_outcomes": "fetch_log",
    "stream_seen_ids": "source_records",
    "stream_comment_append": "fetch_log",
    "stream_video_upsert": "video_searches",
}


def write_and_stop(*arguments, write=store._write_next):
    write(*arguments)
    raise InterruptedError


def runs_to_completion(run_stream):
    try:
        run_stream()
    except StreamingQueryException as error:
        assert "InterruptedError" in str(error)
        return False
    return True


@pytest.mark.parametrize(("name", "source"), SOURCES.items())
def test_stream_handles_out_of_order_data_restart_and_replay(
    spark, rough_data, data, store_dir, name, source
):
    job = all_jobs()[name]
    rows = load(rough_data, source)
    random.Random(0).shuffle(rows)
    data_dir = data(**{source: rows[::2]})
    trigger = TriggerConfig(files_per_batch=1)

    # Interrupt the stream after every write so the first micro-batch is replayed at each failure point.
    with mock.patch.object(store, "_write_next", write_and_stop):
        restarts = 0
        while restarts <= WRITES_PER_BATCH and not runs_to_completion(
            lambda: job(spark, data_dir, store_dir, pace=trigger)
        ):
            restarts += 1
    assert 1 <= restarts <= WRITES_PER_BATCH
    duplicate_rows = [] if source.endswith("_docs") else rows[::6]
    add_file(data_dir, source, rows[1::2] + duplicate_rows)

    assert_rows_equal(
        job(spark, data_dir, store_dir, pace=trigger), expected_rows(name, data_dir)
    )


def test_stream_reads_single_file_source(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.001")
    assert_rows_equal(
        stream_seen_ids(spark, data_dir), expected_rows("stream_seen_ids", data_dir)
    )


def test_stream_reads_partitioned_source(spark, sample_dir, tmp_path):
    data_dir = str(sample_dir / "sf0.001")
    read(spark, data_dir, "source_records").write.partitionBy("source").parquet(
        f"{tmp_path}/source_records.parquet"
    )
    assert_rows_equal(
        stream_seen_ids(spark, str(tmp_path)),
        expected_rows("stream_seen_ids", data_dir),
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, data, store_dir
):
    data_dir = data(
        source_records=[source_record(1, "mal_1", recommendations=[{"id": "2"}])]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_seen_ids,
            spark,
            data_dir,
            store_dir,
            pace=TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(
                data_dir,
                "source_records",
                [source_record(2, "mal_1", recommendations=[{"id": "2"}, {"id": "3"}])],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result().select("record_key"), [("mal_2",), ("mal_3",)])


def test_stream_processes_late_file_with_old_modification_time(spark, data, store_dir):
    data_dir = data(
        source_records=[source_record(1, "mal_1", recommendations=[{"id": "2"}])]
    )
    stream_seen_ids(spark, data_dir, store_dir)
    os.utime(
        add_file(
            data_dir,
            "source_records",
            [source_record(2, "mal_1", recommendations=[{"id": "3"}])],
        ),
        (0, 0),
    )
    assert_rows_equal(
        stream_seen_ids(spark, data_dir, store_dir).select("record_key"),
        [("mal_2",), ("mal_3",)],
    )


def test_stream_recovers_from_lost_checkpoint_without_data_loss_or_duplicates(
    spark, data, store_dir, tmp_path
):
    data_dir = data(stat_docs=[snapshot("a_1", "a", "1")])
    stream_snapshot_log(spark, data_dir, store_dir)
    restored_dir = shutil.copytree(
        store_dir, tmp_path / "restored", ignore=shutil.ignore_patterns("progress")
    )
    add_file(data_dir, "stat_docs", [snapshot("a_2", "a", "2")])
    assert_rows_equal(
        stream_snapshot_log(spark, data_dir, str(restored_dir)).select(
            "manga_id", "snapshots"
        ),
        [("a", 2)],
    )


def test_stream_with_empty_source_returns_no_rows(spark, tmp_path):
    (tmp_path / "source_records.parquet").mkdir()
    assert stream_seen_ids(spark, str(tmp_path)).isEmpty()
