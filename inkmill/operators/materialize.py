"""Materialize DataFrames in the shared directory to truncate lineage and survive executor loss."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation

from inkmill.session import new_scratch_path, get_shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_with_metrics(
    rows: DataFrame,
    metrics: Sequence[Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple:
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(str(i)) for i, metric in enumerate(metrics))
        )
    )
    return materialized, *(observation.get[str(i)] for i in range(len(metrics)))


def checkpoint_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Checkpoint `rows` and return the result, followed by the aggregate `metrics` computed in the same pass."""
    return _materialize_with_metrics(rows, metrics, checkpoint)


def save(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write `rows` to Parquet in the shared directory and read them back.

    A checkpoint inherits its plan's size estimate, which each self-join in a loop squares. A Parquet table reports its
    actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Save `rows` and return the result, followed by the aggregate `metrics` computed in the same pass."""
    return _materialize_with_metrics(rows, metrics, save)
