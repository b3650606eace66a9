"""Load an exported CSV table into a typed table in the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import StructType

from inkmill.functions.values import read_integer, read_number, read_time
from inkmill.jobs import job
from inkmill.operators.parallel import run_concurrently
from inkmill.sources.csv_files import read_csv
from inkmill.sources.store import Store

_PARSERS_BY_TYPE = {
    "bigint": read_integer,
    "double": read_number,
    "timestamp_ntz": read_time,
}


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select string columns by name and cast them to the types in `schema`. Unparseable values become null."""
    columns = []
    for field in schema:
        parser = _PARSERS_BY_TYPE.get(field.dataType.simpleString(), col)
        columns.append(parser(field.name).try_cast(field.dataType).alias(field.name))
    return raw_df.select(*columns)


@job
def load_csv_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str,
    columns: str,
    key: str,
) -> DataFrame:
    """Overwrite a stored table with the CSV data in `data_dir`, cast to the given schema.

    `columns` is a DDL schema such as 'manga_id string, year bigint'. Rows with a null `key` are quarantined
    unmodified in `<table>_rejects`.
    """
    store = Store(spark, store_dir)
    raw_df = read_csv(spark, data_dir)
    typed_df = cast_to_schema(
        raw_df.filter(isnotnull(key)), StructType.fromDDL(columns)
    )
    loaded_df, _ = run_concurrently(
        spark,
        lambda: store.table(table).replace(typed_df),
        lambda: store.table(f"{table}_rejects").replace(raw_df.filter(isnull(key))),
    )
    return loaded_df
