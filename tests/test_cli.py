"""Tests that the CLI exposes every job and its parameters."""

import pytest

from inkmill.cli import build_parser, main
from inkmill.jobs import all_jobs
from tests.rows import work
from tests.support import assert_rows_equal


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    options = build_parser().parse_args(
        "multi_source_collect --data-dir d --sources al mu --limit 3".split()
    )
    assert (options.sources, options.skip, options.limit, options.store_dir) == (
        ["al", "mu"],
        0,
        3,
        None,
    )


def test_job_writes_result_to_output_dir(spark, data, tmp_path):
    data_dir = data(manga_docs=[work("1", "a", status="hiatus"), work("2", "b")])
    output_dir = str(tmp_path / "hits")
    main(
        [
            "catalogue_search",
            "--data-dir",
            data_dir,
            "--search",
            '{"statuses": ["hiatus"]}',
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir).select("manga_id"), [("a",)])
