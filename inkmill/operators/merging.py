"""Field-level merging of rows that share a key, independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, max_by, struct, when

_FIELD_VERSIONS_COLUMN = "field_set_at"


def with_field_versions(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Record the row's `order_cols` values as the version of each non-null, non-key field.

    Merged rows keep these versions, so a late-arriving row overwrites only the fields that are older than it.
    """
    version = struct(*order_cols)
    field_versions = (
        when(isnotnull(name), version).alias(name) for name in df.columns if name != key
    )
    return df.withColumn(_FIELD_VERSIONS_COLUMN, struct(*field_versions))


def merge_latest_fields(versioned_df: DataFrame, key: str) -> DataFrame:
    """Merge into one row per key, keeping the latest non-null value of each field and its version."""
    fields = versioned_df.schema[_FIELD_VERSIONS_COLUMN].dataType.names
    latest_values = (
        max_by(name, f"{_FIELD_VERSIONS_COLUMN}.{name}").alias(name) for name in fields
    )
    latest_versions = struct(
        *(F.max(f"{_FIELD_VERSIONS_COLUMN}.{name}").alias(name) for name in fields)
    )
    return versioned_df.groupBy(key).agg(
        *latest_values, latest_versions.alias(_FIELD_VERSIONS_COLUMN)
    )
