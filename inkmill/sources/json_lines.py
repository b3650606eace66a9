"""Lossless JSON Lines parsing: each line is either preserved as a complete document or flagged as corrupt.

Spark's JSON reader turns a corrupt line into a row of nulls, ignores anything after a line's first value, and drops
fields missing from the schema. This module reads lines as text and keeps the raw document with its declared columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from inkmill.functions.json_text import parse_json_object
from inkmill.functions.lists import optimization_barrier

# Columns added to the declared schema: the full document as VARIANT, its raw text if needed, and its source file.
RAW_DOCUMENT_COLUMNS = {
    "_document": "variant",
    "_verbatim": "string",
    "_file": "string",
}

# Values VARIANT may not represent exactly: numbers with an exponent or too many digits, and escaped surrogates.
_LOSSY_VARIANT_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]{38}|[0-9.]++[eE])|\\u[dD][89a-fA-F]"


def raw_text_if_lossy(text: Column) -> Column:
    """Return the raw text if converting it to VARIANT may be lossy, otherwise null."""
    return when(text.rlike(_LOSSY_VARIANT_PATTERN), text)


def parse_lines(
    lines_df: DataFrame, schema: StructType, key: str | None = None
) -> DataFrame:
    """Parse the `value` column into the columns of `schema`, plus `RAW_DOCUMENT_COLUMNS`, `_line` and `_problem`.

    `_problem` is 'not_utf8', 'blank', 'not_an_object', 'missing_key' (the `key` column is null), or null for a valid
    line. Existing columns, such as partition columns, override parsed fields. `lines_df` must include `_file`.
    """
    line = col("_line")
    input_df = lines_df.withColumnRenamed("value", "_line")
    parsed = input_df.withColumn(
        "_document", optimization_barrier(parse_json_object(line))
    )
    parsed = parsed.withColumn(
        "_fields",
        optimization_barrier(when(isnotnull("_document"), from_json(line, schema))),
    )
    schema_columns = {name: col("_fields")[name] for name in schema.names}
    schema_columns |= {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if field.name in input_df.columns
    }
    error_reason = (
        when(~is_valid_utf8(line), "not_utf8")
        .when(
            isnull("_document"),
            when(line.rlike(r"^\s*+\z"), "blank").otherwise("not_an_object"),
        )
        .when(schema_columns[key].isNull() if key else lit(False), "missing_key")
    )
    return parsed.withColumns(
        {
            **schema_columns,
            "_verbatim": raw_text_if_lossy(line),
            "_problem": error_reason,
        }
    ).drop("_fields")


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source path as `_file`. `df` must come directly from a file reader."""
    return df.withColumn("_file", col("_metadata.file_path"))


def documents(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid parsed lines with the columns of `schema` and `RAW_DOCUMENT_COLUMNS`."""
    return parsed.filter("_problem IS NULL").select(
        *(f"`{name}`" for name in schema.names), *RAW_DOCUMENT_COLUMNS
    )


def broken_lines(parsed: DataFrame) -> DataFrame:
    """Return the `file`, `reason` and unmodified `raw_line` of each invalid line."""
    return parsed.filter("_problem IS NOT NULL").selectExpr(
        "_file AS file", "_problem AS reason", "_line AS raw_line"
    )


def document_text() -> Column:
    """Return the raw document as JSON text that is semantically equal to its source line."""
    return coalesce("_verbatim", to_json("_document"))
