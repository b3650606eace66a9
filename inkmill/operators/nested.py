"""Helpers for exploding array and map columns into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, posexplode

from inkmill.functions.text import ColumnOrName


def unnest(df: DataFrame, array_col: ColumnOrName, alias: str = "entry") -> DataFrame:
    """Explode an array into one row per element, adding the element as `alias` and its 1-based `position`."""
    exploded = df.select("*", posexplode(array_col).alias("position", alias))
    return exploded.withColumn("position", expr("position + 1"))


def unnest_map(df: DataFrame, map_col: ColumnOrName, key: str, value: str) -> DataFrame:
    """Explode a map into one row per entry, adding columns named by `key` and `value`."""
    return df.select("*", explode(map_col).alias(key, value))


def unnest_maps(
    df: DataFrame, maps_col: ColumnOrName, key: str, value: str
) -> DataFrame:
    """Explode an array of maps into one row per map entry, with the map's 1-based `position` in the array."""
    return unnest_map(unnest(df, maps_col, "_map"), "_map", key, value).drop("_map")
