"""Shared CSV export helpers for iterating over collections and formatting typed rows as text."""

import contextlib
import json
import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from inkmill.functions.values import iso_text
from inkmill.operators.parallel import run_concurrently
from inkmill.sources import files
from inkmill.sources.collections import read
from inkmill.sources.store import Store

log = logging.getLogger(__name__)

Flatten = Callable[[DataFrame], DataFrame]
ExportLayout = Mapping[str, Mapping[str, Flatten]]


def format_for_export(df: DataFrame, sanitize: Callable[[str], Column]) -> DataFrame:
    """Sanitize string columns and format timestamp columns as ISO 8601."""
    formatters = {"string": sanitize, "timestamp_ntz": iso_text}
    return df.withColumns(
        {
            name: formatters[dtype](name)
            for name, dtype in df.dtypes
            if dtype in formatters
        }
    )


def export_tables(
    spark: SparkSession,
    data_dir: str,
    layout: ExportLayout,
    skip: Collection[str],
    export_table: Callable[[str, DataFrame, str], Any],
) -> tuple[dict[str, Any], dict[str, str]]:
    """Call `export_table(collection, documents, table)` concurrently for the tables in `layout`.

    Returns the results keyed by table and the failure reasons keyed by collection or table. A missing or
    unreadable collection doesn't abort the other exports.
    """
    if unknown := set(skip) - set(layout):
        raise ValueError(
            f"Can't skip {sorted(unknown)}; the collections are {sorted(layout)}"
        )
    results, errors, tasks = {}, {}, []

    def try_export(collection: str, documents: DataFrame, table: str) -> None:
        try:
            results[table] = export_table(collection, documents, table)
        except (PySparkException, Py4JJavaError):
            log.exception("Exporting %s from %s failed", table, collection)
            errors[table] = "failed"

    for collection in (name for name in layout if name not in skip):
        try:
            documents = read(spark, data_dir, collection)
        except FileNotFoundError:
            log.warning("Collection %s is missing and is left out", collection)
            errors[collection] = "missing"
        else:
            tasks += [
                partial(try_export, collection, documents, table)
                for table in layout[collection]
            ]
    run_concurrently(spark, *tasks)
    return dict(sorted(results.items())), errors


def write_manifest(
    store: Store,
    export_name: str,
    layout: ExportLayout,
    written_tables: Collection[str],
) -> None:
    """Name each table's current `files` in `<export>/manifest.json`, the one path that a loader needs to know.

    A table that this run didn't write is `stale`, and has the files of the last run that did.
    """
    manifest = {}
    for table in sorted(table for tables in layout.values() for table in tables):
        manifest[table] = {"stale": table not in written_tables, "files": []}
        with contextlib.suppress(FileNotFoundError):
            manifest[table]["files"] = files.glob_paths(
                store.spark, store.published(f"{export_name}/{table}") + "/*.csv"
            )
    files.write_text(
        store.spark,
        store.path(f"{export_name}/manifest.json"),
        json.dumps(manifest, indent=2) + "\n",
    )
