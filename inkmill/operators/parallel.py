"""Increase parallelism when an input or action is too small to use all cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_ACTIONS = 8
TASKS_PER_SPLIT = 4


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch `df` across all cores before expensive parsing, if at least half would otherwise be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores)
    )


def deduplicate_and_rebalance(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate `df` by `key` and repartition it evenly, before work that costs far more than the shuffle.

    Files are split by compressed size into about one task per core, so a single extra task doubles the runtime.
    Using several tasks per core and per input split keeps tasks short and avoids stragglers.
    """
    num_splits = max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return df.dropDuplicates([key]).repartition(TASKS_PER_SPLIT * num_splits)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones use the cores that large ones leave idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
