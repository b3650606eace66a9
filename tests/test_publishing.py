"""Tests for publishing the warehouse as catalog tables."""

from pathlib import Path

import pytest

from inkmill.plans.warehouse.mart import MART_TABLE, MART_INPUTS, build_mart
from inkmill.plans.warehouse.publishing import publish_warehouse, warehouse_sql
from inkmill.sources import database
from inkmill.sources.database import Database
from inkmill.sources.store import Store
from inkmill.statements import load_equivalent_statements
from tests.rows import chapter, link, related, snapshot, work
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    get_executed_plan,
    run_sql,
    settings,
)


def test_published_tables_resolve_by_name_and_join_without_shuffle(
    spark, data, store_dir
):
    tags = [{"id": "t"}, *({"id": f"unknown{number}"} for number in range(2000))]
    data_dir = data(
        manga_docs=[
            work("1", "a", title={"en": 'Đèn\n"x"'}, year="2010.0", tags=tags),
            work("2", "a"),
            work("3", "b"),
        ],
        chapter_docs=[
            chapter(str(key), "a", publishAt=f"2020-01-0{key}") for key in (1, 2, 7)
        ]
        + [chapter("9", "")],
        stat_docs=[snapshot("s", "b", "5", follows="4", rating="x")],
        related_docs=[related("a", link("manga", "b", "sequel"))],
        tag_docs=[
            {"_id": "t", "attributes": {"name": {"en": "Sea"}, "version": "2.0"}}
        ],
    )
    published_df = publish_warehouse(
        spark, data_dir, store_dir, database="Shelf", buckets=3
    )
    table_stats = {row[0]: row[1:] for row in published_df.collect()}
    assert len(table_stats) == 17 and table_stats["dim_group"] == ("group_id", 0, 0, 0)
    assert table_stats["dim_manga"] == table_stats[MART_TABLE] == ("manga_id", 3, 2, 2)
    assert table_stats["fact_chapters"] == ("manga_id", 3, 1, 3)
    assert_rows_equal(
        spark.sql("SELECT title_en, year FROM shelf.dim_manga WHERE doc_id = '1'"),
        [('Đèn\n"x"', 2010)],
    )
    assert_rows_equal(
        spark.table(f"shelf.{MART_TABLE}"),
        run_sql(data_dir, load_equivalent_statements()["popularity_mart"])[1],
    )
    columns = [
        column
        for table in table_stats
        for column in spark.table(f"shelf.{table}").dtypes
    ]
    assert {
        dtype for name, dtype in columns if name.endswith("_at") or name == "version"
    } == {"timestamp_ntz", "bigint"}

    # Simulate a new session without a metastore: the tables must be re-registered from the store.
    for table in table_stats:
        spark.sql(f"DROP TABLE shelf.{table}")
    statement = "SELECT manga_id, count(*) FROM shelf.dim_manga JOIN shelf.fact_chapters USING (manga_id) GROUP BY 1"
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = warehouse_sql(
            spark, store_dir, database="shelf", statement=statement
        )
        assert "Exchange" not in get_executed_plan(joined_df) and joined_df.first() == (
            "a",
            6,
        )
    plan = get_executed_plan(
        build_mart(
            {table: spark.table(f"shelf.{table}") for table in MART_INPUTS},
            evenly_bucketed=True,
        )
    )
    assert (
        "hashpartitioning(manga_id" not in plan
        and "hashpartitioning(related_group_id" not in plan
    )


def test_publish_replaces_table_without_deleting_files_and_rejects_unowned_tables(
    spark, store_dir
):
    target_db = Database(Store(spark, store_dir), "replaced")
    target_db.publish("numbers", spark.range(5), "id", 2)
    original_files = set(Path(store_dir).rglob("*.parquet"))
    target_db.publish("numbers", spark.range(7, 9), "id", 2)
    assert_rows_equal(spark.table("replaced.numbers"), [(7,), (8,)])
    assert original_files < set(Path(store_dir).rglob("*.parquet"))

    spark.range(3).write.saveAsTable("replaced.theirs")
    with pytest.raises(ValueError, match="wasn't published here"):
        target_db.publish("theirs", spark.range(1))
    assert spark.table("replaced.theirs").count() == 3 and target_db.table_names() == [
        "numbers",
        "theirs",
    ]
    with pytest.raises(ValueError, match="named by"):
        Database(Store(spark, store_dir), "x; DROP")


def test_table_with_skewed_bucket_is_read_without_bucketing(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(database, "BUCKET_BYTES", 1000)
    target_db = Database(Store(spark, store_dir), "skewed")
    for table, key_expr in {"even": "id", "hot": "IF(id % 2 = 0, 0, id)"}.items():
        target_db.publish(
            table,
            spark.range(9000).selectExpr(
                f"{key_expr} AS key", "md5(string(id)) AS payload"
            ),
            "key",
            8,
        )
        assert (
            "Exchange"
            in get_executed_plan(target_db.read(table).groupBy("key").count())
        ) == (table == "hot")
        assert target_db.read(table).count() == 9000
