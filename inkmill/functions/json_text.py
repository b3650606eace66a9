"""Parse semi-structured JSON into a declared schema."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from inkmill.functions.lists import find_first, bind_once
from inkmill.functions.text import ColumnOrName, as_column

# The end marker is random so that input data can't spoof it.
_END_MARKER = uuid.uuid4().hex


def parse_json_struct(text: ColumnOrName, schema: StructType) -> Column:
    """Parse `text` into a struct, returning null unless it is exactly one well-formed JSON object.

    A type mismatch, such as an array in a string field, nulls only that value, whereas `from_json` would
    lose the entire enclosing array. Numbers are read as decimal strings. Duplicate keys are accepted
    only with `spark.sql.variant.allowDuplicateKeys`, which is set in `JOB_SETTINGS`.
    """
    return bind_once(
        parse_json_value(text, _variant_schema_ddl(schema)),
        lambda value: _convert_variant_fields(value, schema),
    )


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse `text` as VARIANT, returning null unless it is exactly one well-formed JSON object."""
    return when(as_column(text).rlike(r"^\s*+\{"), parse_json_value(text))


def parse_json_value(text: ColumnOrName, sql_type: str = "variant") -> Column:
    """Parse `text` as `sql_type`, returning null unless it is exactly one well-formed JSON value."""
    # The parser stops after the first value. Finding the marker next confirms there is no trailing content.
    with_marker = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))
    validated = find_first(
        array(with_marker),
        lambda value: try_variant_get(value, "$[1]", "string") == _END_MARKER,
    )
    return try_variant_get(validated, "$[0]", sql_type)


def scalar_text(value: Column) -> Column:
    """Cast a VARIANT string, number or boolean to a string. Return null for an object or array."""
    is_scalar = isnull(try_variant_get(value, "$", "array<variant>")) & isnull(
        try_variant_get(value, "$", "map<string, variant>")
    )
    return when(is_scalar, try_variant_get(value, "$", "string"))


def _variant_schema_ddl(data_type: DataType) -> str:
    """Return the DDL for `data_type` with strings replaced by VARIANT, so their JSON type can still be checked."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ", ".join(
                f"`{field.name}`: {_variant_schema_ddl(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<string, {_variant_schema_ddl(data_type.valueType)}>"
    return "variant" if isinstance(data_type, StringType) else data_type.simpleString()


def _convert_variant_fields(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _convert_variant_fields(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(isnotnull(value), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda entry: _convert_variant_fields(entry, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, entry: _convert_variant_fields(entry, data_type.valueType)
        )
    return scalar_text(value) if isinstance(data_type, StringType) else value
