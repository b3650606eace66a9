"""The data lake: site records stored as gzipped JSON Lines, partitioned by `source=<source>/YYYY=/MM=/DD=`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    sha1,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from inkmill.functions.shapes import TEXT, select_fields, record
from inkmill.sources import files
from inkmill.sources.schemas import SOURCE_RECORD

PARTITION_COLUMNS = ("source", "YYYY", "MM", "DD")
SCHEMA = StructType(
    [*SOURCE_RECORD, *record(key_sha1=TEXT, YYYY=TEXT, MM=TEXT, DD=TEXT)]
)
RECORDS_PER_FILE = 200_000
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def append_to_lake(records_df: DataFrame, lake_dir: str) -> None:
    """Append records to the lake. The records must already be complete and deduplicated.

    A small partition gets one file, and a large one is spread across tasks in proportion to its record count.
    """
    date_parts = split(col("fetched_at").cast("date").cast("string"), "-")
    output_df = records_df.withColumns(
        {
            "key_sha1": sha1("_id"),
            "YYYY": date_parts[0],
            "MM": date_parts[1],
            "DD": date_parts[2],
        }
    )
    # Safe to broadcast: there is less than one row per RECORDS_PER_FILE records.
    large_partitions_df = (
        output_df.groupBy(*PARTITION_COLUMNS)
        .agg(ceil(count("*") / RECORDS_PER_FILE).alias("files"))
        .filter("files > 1")
    )
    # An explicit count stops AQE from coalescing small partitions, whose cost is opening files rather than data volume.
    num_partitions = int(
        records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    (
        output_df.join(broadcast(large_partitions_df), list(PARTITION_COLUMNS), "left")
        .repartition(
            num_partitions, *PARTITION_COLUMNS, pmod(xxhash64("record_id"), "files")
        )
        .drop("files")
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("timestampNTZFormat", _TIME_FORMAT)
        .json(lake_dir, mode="append", compression="gzip")
    )


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the archived records. Filters on the partition columns enable partition pruning."""
    records_df = spark.read.option("timestampNTZFormat", _TIME_FORMAT).json(
        lake_dir, schema=SCHEMA
    )
    # Partition paths don't distinguish empty strings from nulls. `source` is never null, so restore the empty string.
    return records_df.fillna({"source": ""})


def filter_unarchived(records_df: DataFrame, lake_dir: str) -> DataFrame:
    """Return the records not yet in the lake. Only the partitions for their fetch dates are listed and read."""
    spark = records_df.sparkSession
    days = records_df.select(col("fetched_at").cast("date")).distinct().collect()
    patterns = (
        f"{lake_dir}/source=*/YYYY={day.year:04d}/MM={day:%m}/DD={day:%d}"
        for (day,) in days
    )
    partition_paths = [
        path for pattern in patterns for path in files.glob_paths(spark, pattern)
    ]
    if not partition_paths:
        return records_df
    return records_df.join(
        spark.read.json(partition_paths, schema=select_fields(SCHEMA, "record_id")),
        "record_id",
        "left_anti",
    )
