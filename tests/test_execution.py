"""Tests for job execution: column pruning, predicate pushdown, UDF evaluation, top-k plans, and task retries."""

import re

import pytest
from pyspark import TaskContext

from inkmill.jobs import all_jobs
from inkmill.plans.quality import quarantine
from inkmill.sources.collections import read
from inkmill.sources.store import Store
from tests.rows import work
from tests.support import assert_rows_equal, report, settings


def get_job_plan(spark, data_dir, job_name):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        return (
            all_jobs()[job_name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("dim_manga", "description"),
        ("type_violations", "title"),
        ("creator_work_roles", "fileName"),
        ("group_release_activity", "externalUrl"),
        ("fetch_throughput", "body"),
        ("source_run_report", "text"),
    ],
)
def test_job_prunes_unused_columns(spark, rough_data, name, unneeded):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_job_plan(spark, rough_data, name)
    )
    assert read_schemas and not any(
        re.search(rf"\b{unneeded}:", schema) for schema in read_schemas
    )


@pytest.mark.parametrize(
    "name", ["mal_reviews", "ap_recommendations", "bridge_video_search"]
)
def test_pages_are_parsed_in_single_arrow_udf_pass(spark, rough_data, name):
    assert re.findall(r"\w+EvalPython", get_job_plan(spark, rough_data, name)) == [
        "ArrowEvalPython"
    ]


def test_kind_filter_is_pushed_down_to_scan(spark, rough_data):
    assert "EqualTo(kind,mal_main)" in get_job_plan(spark, rough_data, "mal_work_facts")


@pytest.mark.parametrize("name", ["catalogue_search", "chapter_search"])
def test_search_uses_top_k_instead_of_global_sort(spark, rough_data, name):
    plan = get_job_plan(spark, rough_data, name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_task_retry_does_not_duplicate_counts_or_writes(
    spark, data, store_dir, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("an executor loss, made up for the test")

    def read_with_task_failure(*args):
        documents_df = read(*args)
        return documents_df.mapInArrow(fail_first_attempt, documents_df.schema)

    monkeypatch.setattr(quarantine, "read", read_with_task_failure)
    data_dir = data(manga_docs=[work("1", "a"), work("2", None)])
    rejected_df = quarantine.quarantine(
        Store(spark, store_dir), data_dir, ["manga_docs"], "rejects"
    )
    assert_rows_equal(rejected_df.select("doc_id"), [("2",)])
    assert report(store_dir, "rejects") == {
        "manga_docs": {"read": 2, "valid": 1, "rejected": 1}
    }
