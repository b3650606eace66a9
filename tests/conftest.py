"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from inkmill.session import build_session
from tests.datasets import write_collections, write_dirty_sample

# Tests run many small jobs, so the JVM is tuned for fast startup rather than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with one task retry and cross joins disabled.

    The session time zone observes daylight saving time; results must not depend on it.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_data(sample_dir, tmp_path_factory):
    """Write a sample with corrupted values at every nesting level, plus handwritten edge-case rows."""
    return write_dirty_sample(sample_dir / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory: `data(manga_docs=[...], ...)` writes a new data directory; omitted collections are empty."""
    return lambda **rows_by_name: write_collections(
        tmp_path_factory.mktemp("data"), rows_by_name
    )


@pytest.fixture
def store_dir(tmp_path):
    """Return the path for an empty store."""
    return str(tmp_path / "store")
