"""Shorthand helpers for declaring nested schemas."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
TEXT_MAP = MapType(TEXT, TEXT)


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given nullable fields."""
    return ArrayType(record(**fields))


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])
