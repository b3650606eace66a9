"""Skew-resistant row numbers, lag values and running totals for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    ifnull,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from inkmill.functions.text import ColumnOrName, as_column, or_default
from inkmill.operators.columns import named, project
from inkmill.operators.materialize import checkpoint_with_metrics


def with_row_position(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    running: str | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` in its group, sorted by `order_by`, which must be unique within the group.

    If `previous` lists columns, their values from the group's preceding row are added as the struct
    `previous`, which is null for the first row. If `running` names a numeric column, its cumulative sum including
    the current row is added as `running_total`. Keys must not be null; an empty `key` treats all rows as one group.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned, windows
    run within each partition, and groups that span partitions are adjusted with offsets from the earlier ones.
    """
    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned_df, max_partition_id = checkpoint_with_metrics(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        F.max("_slice"),
    )
    partition_window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    values = struct(*(previous or order_by))
    position = row_number().over(partition_window).cast("bigint")
    previous_values = lag(values).over(partition_window)
    amount = col(running) if running else lit(0)
    total = F.sum(amount).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if max_partition_id:
        # At most one group continues into each partition, so the broadcast has fewer rows than there are partitions.
        offsets = broadcast(
            _compute_slice_offsets(partitioned_df, key, order_by, values, amount)
        )
        # Repartition by ID to get one task per range partition; hash partitioning would distribute them unevenly.
        partitioned_df = partitioned_df.repartitionById(
            max_partition_id + 1, "_slice"
        ).join(offsets, [*key, "_slice"], "left")
        position = position + or_default("_rows_before", 0)
        previous_values = ifnull(previous_values, "_row_before")
        total = total + or_default("_total_before", 0)
    extra_columns = ({"previous": previous_values} if previous else {}) | (
        {"running_total": total} if running else {}
    )
    return project(partitioned_df, *df.columns, position=position, **extra_columns)


def _compute_slice_offsets(
    partitioned_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    values: Column,
    amount: Column,
) -> DataFrame:
    """Return the row count, total `amount` and last `values` preceding each partition of a group, except its first."""
    group_window = Window.partitionBy(*key).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        partitioned_df.groupBy(*key, "_slice")
        .agg(
            *named(
                _rows=count("*"),
                _total=F.sum(amount),
                _last=max_by(values, struct(*order_by)),
            )
        )
        .select(
            *key,
            "_slice",
            F.sum("_rows").over(preceding_window).alias("_rows_before"),
            F.sum("_total").over(preceding_window).alias("_total_before"),
            lag("_last").over(group_window).alias("_row_before"),
        )
        .filter("_rows_before IS NOT NULL")
    )


def batch_number(position: ColumnOrName, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based position."""
    return call_function("div", as_column(position) - 1, lit(batch_size)) + 1
