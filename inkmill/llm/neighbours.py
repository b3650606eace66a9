"""Pair each document with its predecessor in id order, without sorting the corpus in a single partition."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    from_json,
    get,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from inkmill.llm.batches import to_valid_utf8
from inkmill.operators.columns import project

SLICE_DOCUMENTS = 2000

# Capped because one id per slice is collected to the driver. Larger slices still stream through the window functions.
MAX_SLICES = 100_000


def _find_slice_index(doc_id: Column, upper_bounds: Column, num_slices: int) -> Column:
    """Count the values in the ascending `upper_bounds` array that are less than `doc_id`, using binary search."""

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get(upper_bounds, index + step - 1) < doc_id, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(num_slices.bit_length()))]),
        lit(0),
        search_step,
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the next smaller id's text as `next_text`; the smallest id wraps around to the largest.

    Texts are shuffled once into id range slices, and each slice's last document is replicated to the following slice
    (`is_guest`). Null text is treated as empty. Rows that share an id are all kept and get the same `next_text`; their
    successor gets their greatest text. Rows with a null id get an empty `next_text` and are never used as a
    predecessor. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    null_id_docs = documents.filter("doc_id IS NULL")
    documents = documents.filter("doc_id IS NOT NULL")
    target_slices = max(
        math.ceil(documents.count() / SLICE_DOCUMENTS),
        spark.sparkContext.defaultParallelism,
    )
    partitioned_ids = documents.select("doc_id").repartitionByRange(
        min(target_slices, MAX_SLICES), "doc_id"
    )
    max_ids = sorted(
        max_id
        for _, max_id in partitioned_ids.groupBy(spark_partition_id())
        .max("doc_id")
        .collect()
    ) or [0]
    upper_bounds = from_json(lit(str(max_ids)), "array<bigint>")

    sliced = project(
        documents,
        "doc_id",
        text=to_valid_utf8(),
        home=_find_slice_index(col("doc_id"), upper_bounds, len(max_ids)),
    )
    replica_flags = when(
        get(upper_bounds, "home") == col("doc_id"), lit([False, True])
    ).otherwise(lit([False]))
    replicated = sliced.withColumn("is_guest", explode(replica_flags))
    replicated = replicated.withColumn(
        "slice", (col("home") + col("is_guest").cast("int")) % len(max_ids)
    )
    window = Window.partitionBy("slice").orderBy(desc("is_guest"), "doc_id", "text")
    row_key = struct("is_guest", "doc_id")
    previous_text = when(lag(row_key).over(window) != row_key, lag("text").over(window))
    lagged = replicated.repartitionById(len(max_ids), "slice").withColumn(
        "before_id", previous_text
    )
    next_text = last("before_id", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    paired = (
        lagged.withColumn("next_text", next_text)
        .filter("NOT is_guest")
        .select("doc_id", "text", "next_text")
    )
    return paired.union(
        project(null_id_docs, "doc_id", text=to_valid_utf8(), next_text=lit(""))
    )
