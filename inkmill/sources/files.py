"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_file_sizes(
    spark: SparkSession, path: str, include_paths: Iterable[str] | None = None
) -> dict[str, int]:
    """Recursively list file sizes in bytes under `path`, optionally restricted to `include_paths`.

    Keys use the `_metadata.file_path` format. Empty files are included, whereas a scan produces no rows for them.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_sizes = {}
    for root in fs.globStatus(hadoop_path) or []:
        file_iterator = fs.listFiles(root.getPath(), True)
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_sizes[status.getPath().toUri().toString().replace(":///", ":/", 1)] = (
                status.getLen()
            )
    names = (
        file_sizes
        if include_paths is None
        else (name.replace(":///", ":/", 1) for name in include_paths)
    )
    return {name: file_sizes[name] for name in names}


def file_sizes_to_df(spark: SparkSession, file_sizes: dict[str, int]) -> DataFrame:
    """Convert the result of `list_file_sizes` to a DataFrame with `file` and `bytes` columns."""
    columns = {
        "file": pa.array(list(file_sizes), pa.string()),
        "bytes": pa.array(list(file_sizes.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
