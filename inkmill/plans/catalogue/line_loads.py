"""Ingestion of JSON Lines folders into the store, with line count reconciliation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import union_all
from inkmill.operators.parallel import run_concurrently
from inkmill.session import apply_job_settings
from inkmill.sources import files, json_lines
from inkmill.sources.schemas import SCHEMAS
from inkmill.sources.store import Store, Table

_COUNT_COLUMNS = ("read", "stored", "quarantined")


def _find_unloaded_files(
    file_sizes: dict[str, int], audit_table: Table
) -> dict[str, int]:
    """Return the entries of `file_sizes` missing from the audit table, which also has just one row per file."""
    loaded_sizes = (
        dict(audit_table.read().select("file", "bytes").collect())
        if audit_table.exists()
        else {}
    )
    if changed_files := sorted(
        file
        for file, size in file_sizes.items()
        if loaded_sizes.get(file, size) != size
    ):
        raise ValueError(
            f"{len(changed_files)} files have changed since they were loaded, such as {changed_files[0]}"
        )
    return {file: size for file, size in file_sizes.items() if file not in loaded_sizes}


def _count_lines_per_file(
    spark: SparkSession, file_sizes: dict[str, int], *line_dfs: DataFrame
) -> DataFrame:
    """Return each `file`, even if empty, with its `bytes` and counts in the read, stored and quarantined `line_dfs`."""
    lines = union_all(
        project(df.toDF("file"), "file", fate=lit(status))
        for status, df in zip(_COUNT_COLUMNS, line_dfs)
    )
    counts = lines.groupBy("file").agg(
        *(count_if(col("fate") == status).alias(status) for status in _COUNT_COLUMNS)
    )
    return (
        files.file_sizes_to_df(spark, file_sizes).join(counts, "file", "left").fillna(0)
    )


@job
def load_json_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    collection: str,
    schema: str | None = None,
) -> DataFrame:
    """Load new JSON Lines files under a folder into a stored collection, and return line counts per file.

    Each line containing a single well-formed object is stored in full as VARIANT, alongside the columns declared by
    the DDL string `schema`. Without `schema`, the collection must be a built-in one and each document must have its
    key. All other lines are written unchanged to `<collection>_quarantine`. `<collection>_files` records the counts
    for all files; each file is loaded once and must not change afterwards. The load commits only if every line read
    was either stored or quarantined.
    """
    if not schema and collection not in SCHEMAS:
        raise ValueError(
            f"Declare a schema for {collection!r}, or choose one of {sorted(SCHEMAS)}"
        )
    apply_job_settings(spark)
    document_schema = StructType.fromDDL(schema) if schema else SCHEMAS[collection]
    store = Store(spark, store_dir)
    audit_table = store.table(f"{collection}_files")
    lines = json_lines.with_source_file(
        spark.read.text(data_dir, recursiveFileLookup=True)
    )
    new_file_sizes = _find_unloaded_files(
        files.list_file_sizes(spark, data_dir, lines.inputFiles()), audit_table
    )
    lines = (
        lines.filter(col("_file").isin(list(new_file_sizes)))
        if audit_table.exists()
        else lines
    )
    parsed = json_lines.parse_lines(
        lines, document_schema, None if schema else document_schema.names[0]
    )
    with store.jointly() as label:
        stored, quarantined = run_concurrently(
            spark,
            partial(
                store.table(collection).append,
                json_lines.documents(parsed, document_schema),
                label,
            ),
            partial(
                store.table(f"{collection}_quarantine").append,
                json_lines.broken_lines(parsed),
                label,
            ),
        )
        line_dfs = (
            lines.select("_file"),
            stored.select("_file"),
            quarantined.select("file"),
        )
        counts = audit_table.append(
            _count_lines_per_file(spark, new_file_sizes, *line_dfs), label
        )
        if mismatch := counts.filter("read != stored + quarantined").first():
            raise RuntimeError(
                f"{mismatch.file} changed while it was being loaded, so nothing was loaded"
            )
    totals = counts.agg(
        count("*").alias("files"), *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    ).fillna(0)
    store.report(f"{collection}_load", totals.first().asDict())
    return counts


@job
def copy_collection(
    spark: SparkSession, store_dir: str, *, collection: str, to_store_dir: str
) -> DataFrame:
    """Copy a stored collection to another store, overwriting the target and preserving all document fields."""
    return (
        Store(spark, to_store_dir)
        .table(collection)
        .replace(Store(spark, store_dir).table(collection).read())
    )
