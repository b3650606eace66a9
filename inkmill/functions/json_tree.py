"""Traverse JSON of unknown schema and depth within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    coalesce,
    concat,
    expr,
    flatten,
    ifnull,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from inkmill.functions.lists import bind_once
from inkmill.operators.columns import struct_of

# `aggregate` can't exit early and copies its accumulator at every step, even a no-op. Levels are therefore traversed in
# batches of doubling size, which a finished traversal skips entirely. They cover Spark's parser limit of 1,000 levels.
_DEPTH_STEPS = [4, 4, 8, 16, 32, 64, 128, 256, 512]

_NODES_SCHEMA = "array<struct<path: string, value: variant>>"

# Extracting a value as VARIANT rebuilds its entire subtree. Extracting it as an empty struct skips its contents.
_UNEXPANDED_SCHEMA = "struct< >"


def members(value: Column, sql_type: str = "variant") -> Column:
    """Return a VARIANT object as a map with values of `sql_type`, or null if it is not an object."""
    return try_variant_get(value, "$", f"map<string, {sql_type}>")


def _elements(value: Column, sql_type: str = "variant") -> Column:
    return try_variant_get(value, "$", f"array<{sql_type}>")


def string_value(value: Column) -> Column:
    """Return the value of a VARIANT string, or null for any other type."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def variant_size(value: Column) -> Column:
    """Return the number of entries in a VARIANT object or array, or null for any other type."""
    return coalesce(
        array_size(map_keys(members(value, _UNEXPANDED_SCHEMA))),
        array_size(_elements(value, _UNEXPANDED_SCHEMA)),
    )


def variant_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    scalar_types = expr("map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean')")
    scalar_type = try_element_at(
        scalar_types, ifnull(schema_of_variant(value), lit("VOID"))
    )
    return (
        when(try_variant_get(value, "$", _UNEXPANDED_SCHEMA).isNotNull(), "object")
        .when(_elements(value, _UNEXPANDED_SCHEMA).isNotNull(), "array")
        .otherwise(coalesce(scalar_type, lit("number")))
    )


def descendants(
    root: Column,
    root_path: str,
    member_path: Callable[[Column, Column], Column],
    element_path: Callable[[Column, Column], Column],
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return a VARIANT's descendants in breadth-first order, optionally filtered by `predicate`. A null root has none.

    Each node has a `value` and a `path`, built by `member_path(parent_path, key)` or `element_path(parent_path, index)`.
    A path is a single string, so it takes one copy regardless of depth. The traversal is a single expression, so it
    needs no shuffle or extra job per level.
    """

    def get_children(parent: Column) -> Column:
        def build_member_node(entry: Column) -> Column:
            return struct_of(
                path=member_path(parent["path"], entry["key"]), value=entry["value"]
            )

        def build_element_node(value: Column, index: Column) -> Column:
            return struct_of(path=element_path(parent["path"], index), value=value)

        return coalesce(
            transform(map_entries(members(parent["value"])), build_member_node),
            transform(_elements(parent["value"]), build_element_node),
            array(),
        )

    def advance_unless_done(state: Column, next_state: Column) -> Column:
        return when(array_size(state["level"]) > 0, next_state).otherwise(state)

    def traverse_level(state: Column, _: Column) -> Column:
        def visit(nodes: Column) -> Column:
            return struct_of(
                found=concat(
                    state["found"], F.filter(nodes, predicate) if predicate else nodes
                ),
                level=nodes,
            )

        return advance_unless_done(
            state, bind_once(flatten(transform(state["level"], get_children)), visit)
        )

    def traverse_batch(state: Column, num_levels: Column) -> Column:
        return advance_unless_done(
            state, aggregate(array_repeat(lit(0), num_levels), state, traverse_level)
        )

    root_node = struct_of(path=lit(root_path), value=root)
    initial_state = struct_of(found=array(), level=array(root_node)).cast(
        f"struct<found: {_NODES_SCHEMA}, level: {_NODES_SCHEMA}>"
    )
    return aggregate(lit(_DEPTH_STEPS), initial_state, traverse_batch)["found"]
