"""Every job with an exact result matches an independent SQL or brute-force reference on dirty data."""

import pytest

from inkmill.jobs import all_jobs
from inkmill.statements import load_equivalent_statements
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, expected_rows
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, run_sql, settings

JOBS = all_jobs()
STATEMENTS = load_equivalent_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(spark, rough_data, name):
    columns, expected = run_sql(rough_data, STATEMENTS[name])
    actual_df = JOBS[name](spark, rough_data)
    assert expected
    assert actual_df.columns == columns
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force_reference(spark, rough_data, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](rough_data))
    assert expected
    assert_rows_equal(JOBS[name](spark, rough_data), expected)


@pytest.mark.parametrize(
    "name", ["manga_history", "id_range_backlog", "ranking_crawl", "mu_comment_threads"]
)
def test_row_numbering_job_matches_reference_across_partitions(spark, rough_data, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(
            JOBS[name](spark, rough_data), expected_rows(name, rough_data)
        )


@pytest.mark.parametrize(
    "name",
    [
        "collector_runs",
        "crawl_to_target",
        "embedded_key_search",
        "name_index_update",
        "stream_page_frontier",
        "undeclared_fields",
        "work_dossiers",
    ],
)
def test_job_using_input_statistics_returns_no_rows_for_empty_input(spark, data, name):
    assert_rows_equal(JOBS[name](spark, data()), [])
