"""Read raw collections and logs with their declared schemas, and insert new documents.

A data directory stores each dataset as `<name>.parquet` or `<name>.jsonl`, either a single file or a directory of
files. A store can also act as a data directory for documents inserted by jobs. `data_dir` accepts a comma-separated
list of directories, which are combined: with `<store>,<raw>`, jobs read both inserted and raw rows. When a key appears
in several directories, raw files take precedence over a store; otherwise the first directory listed takes precedence.

Lines that aren't a single JSON object with a key are excluded. `read_corrupt_lines` returns them for quarantine.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from inkmill.operators.columns import create_literal_df
from inkmill.operators.keyed import union_all
from inkmill.session import apply_job_settings
from inkmill.sources import files, json_lines
from inkmill.sources.schemas import SCHEMAS
from inkmill.sources.store import Store

_SUFFIXES = ("parquet", "jsonl")

# By default a stream ignores a file that is moved into place over a week after it was written.
_MAX_FILE_AGE = "36500d"


def _detect_suffix(spark: SparkSession, folder: str, name: str) -> str | None:
    return next(
        (
            suffix
            for suffix in _SUFFIXES
            if files.exists(spark, f"{folder}/{name}.{suffix}")
        ),
        None,
    )


def _append_missing_keys(rows: DataFrame, further: DataFrame) -> DataFrame:
    """Union `rows` with the rows of `further` whose key (the first column) isn't already present."""
    key = rows.columns[0]
    return rows.unionByName(
        further.join(rows.select(key), key, "left_anti"), allowMissingColumns=True
    )


def _split_data_dirs(data_dir: str) -> list[str]:
    return list(dict.fromkeys(str(data_dir).split(",")))


def _parse_json_lines(lines_df: DataFrame, name: str) -> DataFrame:
    return json_lines.parse_lines(
        json_lines.with_source_file(lines_df), SCHEMAS[name], SCHEMAS[name].names[0]
    )


def _raw(spark: SparkSession, path: str, name: str, whole: bool) -> DataFrame:
    schema = SCHEMAS[name]
    if path.endswith(".jsonl"):
        return json_lines.documents(
            _parse_json_lines(spark.read.text(path), name), schema
        )
    if (
        whole
        and (
            merged_df := spark.read.parquet(path, mergeSchema=True)
        ).schema.simpleString()
        != schema.simpleString()
    ):
        lines_df = json_lines.with_source_file(merged_df).select(
            to_json(struct(merged_df["*"])).alias("value"), "_file"
        )
        return json_lines.documents(json_lines.parse_lines(lines_df, schema), schema)
    return spark.read.schema(schema).parquet(path)


def read(
    spark: SparkSession, data_dir: str, name: str, whole: bool = False
) -> DataFrame:
    """Read the collection or log `name`. Raise FileNotFoundError if no directory contains it.

    If `whole` is set, append `json_lines.RAW_DOCUMENT_COLUMNS`. These are null where the declared columns already
    capture all the data.
    """
    apply_job_settings(spark)
    raw_dfs, stored_dfs = [], []

    def conform_to_schema(rows: DataFrame) -> DataFrame:
        raw_columns = json_lines.RAW_DOCUMENT_COLUMNS if whole else {}
        missing = {
            column: lit(None).cast(dtype)
            for column, dtype in raw_columns.items()
            if column not in rows.columns
        }
        return (rows.withColumns(missing) if missing else rows).select(
            *SCHEMAS[name].names, *raw_columns
        )

    for folder in _split_data_dirs(data_dir):
        if suffix := _detect_suffix(spark, folder, name):
            raw_dfs.append(
                conform_to_schema(_raw(spark, f"{folder}/{name}.{suffix}", name, whole))
            )
        elif (table := Store(spark, folder).table(name)).exists():
            stored_dfs.append(conform_to_schema(table.read()))
    if not raw_dfs + stored_dfs:
        raise FileNotFoundError(f"{data_dir} holds no collection {name}")
    return functools.reduce(_append_missing_keys, raw_dfs + stored_dfs)


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read`, but return an empty DataFrame if the collection or log doesn't exist."""
    try:
        return read(spark, data_dir, name)
    except FileNotFoundError:
        return create_literal_df(spark, [], SCHEMAS[name].toDDL())


def read_corrupt_lines(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Return `file`, `reason` and `raw_line` for each non-blank corrupt line, or None if there is no JSONL input."""
    folders = [
        folder
        for folder in _split_data_dirs(data_dir)
        if _detect_suffix(spark, folder, name) == "jsonl"
    ]
    parsed_dfs = [
        _parse_json_lines(spark.read.text(f"{folder}/{name}.jsonl"), name)
        for folder in folders
    ]
    return (
        union_all(map(json_lines.broken_lines, parsed_dfs)).filter("reason != 'blank'")
        if parsed_dfs
        else None
    )


def get_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size in bytes of the collection or log `name` across all data directories."""
    paths = (
        f"{folder}/{name}{suffix}"
        for folder in _split_data_dirs(data_dir)
        for suffix in ("", ".parquet", ".jsonl")
    )
    return sum(files.size(spark, path) for path in paths if files.exists(spark, path))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the collection or log `name` as a stream, oldest files first."""
    apply_job_settings(spark)
    for folder in _split_data_dirs(data_dir):
        if suffix := _detect_suffix(spark, folder, name):
            path = f"{folder}/{name}.{suffix}"
            if not files.is_directory(spark, path):
                # The streaming file source rejects a single file path, but accepts a glob that matches one file.
                path = f"{folder}/{name}.{{{suffix}}}"
            reader = spark.readStream.options(
                maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
            )
            if suffix == "parquet":
                return reader.load(path, "parquet", SCHEMAS[name])
            return json_lines.documents(
                _parse_json_lines(reader.text(path), name), SCHEMAS[name]
            ).drop(*json_lines.RAW_DOCUMENT_COLUMNS)
    raise FileNotFoundError(f"{data_dir} holds no files of {name}")


class Collection:
    """A collection that supports inserts. New documents go to the store; any raw files are left unchanged."""

    def __init__(self, store: Store, data_dir: str, name: str):
        self._raw = read_or_empty(store.spark, data_dir, name)
        self._added = store.table(name, "_id")

    def read(self) -> DataFrame:
        """Return all documents. Columns that exist only in inserted documents are null for raw documents."""
        return (
            _append_missing_keys(self._raw, self._added.read())
            if self._added.exists()
            else self._raw
        )

    def insert_absent(self, documents_df: DataFrame) -> DataFrame:
        """Insert and return the documents whose `_id` isn't already in the collection."""
        return self._added.insert_absent(
            documents_df.join(self._raw.select("_id"), "_id", "left_anti")
        )
