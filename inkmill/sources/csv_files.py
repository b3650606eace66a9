"""Read and write CSV in the RFC 4180 dialect that warehouse loaders expect: a header row and doubled quotes."""

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(cells: DataFrame, folder: str) -> None:
    """Write `cells` as CSV to the new directory `folder`.

    All values are quoted and nulls are written as empty values. An empty DataFrame still produces a header.
    """
    cells.write.csv(folder, quoteAll=True, emptyValue="", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: list[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with all columns as strings and empty values as nulls.

    Column names come from the header, which must match `columns` if given. Use `multi_line=False` when no values
    contain line breaks, so that Spark can split large files across tasks.
    """
    schema = ", ".join(f"`{name}` string" for name in columns) if columns else None
    return spark.read.csv(
        folder, schema=schema, enforceSchema=False, multiLine=multi_line, **_CSV_OPTIONS
    )
