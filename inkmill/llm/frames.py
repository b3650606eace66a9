"""DataFrame helpers shared by the corpus operators."""

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, crc32

from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.materialize import save_with_metrics
from inkmill.session import apply_job_settings, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table at `<data_dir>/<name>.parquet`."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a zero-based fold from the CRC-32 of its id as a string, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % num_folds


@contextlib.contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    apply_job_settings(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Write `df` to shared storage and return the reloaded DataFrame, its row count and any aggregate `metrics`.

    Spark removes this step's shuffle files immediately, since nothing reads them again.
    """
    with _shuffle_cleanup(df.sparkSession):
        return save_with_metrics(df, count("*"), *metrics)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back; see `materialize_with_metrics`."""
    return materialize_with_metrics(df)[0]


class Spool:
    """A large intermediate table stored in its own scratch directory and exposed as `rows`.

    The `parts` are written sequentially, so only one has shuffle files at a time.
    """

    def __init__(self, parts: Sequence[DataFrame]):
        spark = parts[0].sparkSession
        self._folder = new_scratch_path(spark, "spool")
        with _shuffle_cleanup(spark):
            for part in parts:
                part.write.option("parquet.writer.version", "v2").parquet(
                    self._folder, "append", compression="zstd"
                )
        self.rows = spark.read.schema(parts[0].schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete this spool's scratch directory. Any DataFrame derived from `rows` must be materialized first."""
        spark = self.rows.sparkSession
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop null keys and keep the last row per `key` by `order_by`. Full rows are shuffled only for duplicate keys."""
    df = df.filter(col(key).isNotNull())
    duplicate_keys, num_duplicate_keys = materialize_with_metrics(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not num_duplicate_keys:
        return df
    latest_rows = get_latest_per_key(
        df.join(duplicate_keys, key, "left_semi"), key, order_by
    )
    return (
        df.join(duplicate_keys, key, "left_anti")
        .unionByName(latest_rows)
        .select(*(f"`{name}`" for name in df.columns))
    )
