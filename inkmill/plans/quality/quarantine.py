"""Quarantine for documents that fail validation and can't be flattened."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    struct,
    to_json,
)

from inkmill.jobs import job
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import count_rows, union_all
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.documents import (
    VALIDATION_RULES,
    is_rejected,
    is_valid,
    rejection_reason,
)
from inkmill.sources.collections import read, read_corrupt_lines
from inkmill.sources.store import Store


def count_documents(
    documents: DataFrame, collection: str, observation: Observation
) -> DataFrame:
    """Return `documents` with an observation attached that records `read`, `valid` and `rejected` counts."""
    total = count("*")
    valid = count_if(is_valid(collection))
    return documents.observe(
        observation, *named(read=total, valid=valid, rejected=total - valid)
    )


def rejects(documents: DataFrame, collection: str) -> DataFrame:
    """Return a collection's rejected documents, each serialized in full as JSON, with the rejection reason."""
    return project(
        documents.filter(is_rejected(collection)),
        collection=lit(collection),
        doc_id="_id",
        reason=rejection_reason(collection),
        document=to_json(struct("*")),
    )


def _build_line_rejects(corrupt_lines: DataFrame, collection: str) -> DataFrame:
    """Convert corrupt lines to quarantine records. They have no key, so `doc_id` combines the file and line hash."""
    doc_id = concat_ws("#", "file", md5("raw_line"))
    return project(
        corrupt_lines,
        collection=lit(collection),
        doc_id=doc_id,
        reason="reason",
        document="raw_line",
    )


def quarantine(
    store: Store, data_dir: str, collections: Iterable[str], table: str
) -> DataFrame:
    """Overwrite `table` with the collections' rejected records and report the counts under the same name."""
    documents = {name: read(store.spark, data_dir, name) for name in collections}
    corrupt_lines = {
        name: read_corrupt_lines(store.spark, data_dir, name) for name in documents
    }
    reject_metrics = (
        count_if(col("collection") == name).alias(name) for name in documents
    )
    line_rejects = (
        _build_line_rejects(lines, name)
        for name, lines in corrupt_lines.items()
        if lines is not None
    )
    rejected = union_all(
        [*(rejects(documents[name], name) for name in documents), *line_rejects]
    )
    write_rejects = partial(
        store.table(table).replace,
        rejected.observe(observation := Observation(), *reject_metrics),
    )
    valid_counts_df = count_rows(
        store.spark, {name: df.filter(is_valid(name)) for name, df in documents.items()}
    )
    quarantined, valid_counts = run_concurrently(
        store.spark, write_rejects, valid_counts_df.collect
    )
    reject_counts = observation.get
    store.report(
        table,
        {
            name: {
                "read": n + reject_counts[name],
                "valid": n,
                "rejected": reject_counts[name],
            }
            for name, n in valid_counts
        },
    )
    return quarantined


@job
def rejected_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write documents missing an id, work id or statistics to the `quarantine` table and list the rejection reasons.

    For JSON Lines collections, corrupt lines are also quarantined, with their raw text and source file.
    """
    return quarantine(
        Store(spark, store_dir), data_dir, VALIDATION_RULES, "quarantine"
    ).drop("document")
