"""Array helpers that operate within a row and need no shuffle. Null arrays are treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    array_size,
    concat_ws,
    explode,
    get,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from inkmill.functions.text import ColumnOrName, as_column, or_default


def entry_count(entries: ColumnOrName) -> Column:
    """Return the array size as a bigint, or 0 for null."""
    return or_default(array_size(entries), 0).cast("bigint")


def find_first(entries: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first entry that satisfies `predicate`, or null if none does."""
    return get(F.filter(entries, predicate), 0)


def if_filled(entries: ColumnOrName) -> Column:
    """Replace an empty array with null, so that `coalesce` picks the first non-empty array."""
    return find_first(F.array(entries), lambda candidate: array_size(candidate) > 0)


def join_non_null(texts: ColumnOrName, separator: str) -> Column:
    """Join an array's non-null strings with `separator`. Return '' if there are none."""
    return concat_ws(separator, texts)


def span(entries: Column, start: Column, length: Column) -> Column:
    """Return `length` entries from index `start`. Unlike `slice` in a lambda, this doesn't copy the whole array."""
    return transform(
        array_repeat(start, length),
        lambda start_index, offset: get(entries, start_index + offset),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return get(transform(F.array(value), func), 0)


def optimization_barrier(value: Column) -> Column:
    """Stop the optimizer from inlining expensive parsing into downstream filters. Must be a top-level column."""
    return explode(F.array(value))


def value_counts(entries: Column) -> Column:
    """Return each distinct `entry` and its `count`, in ascending entry order. Sorts to stay efficient on large arrays."""

    def count_sorted(sorted_entries: Column) -> Column:
        def count_runs(run_ends: Column) -> Column:
            def encode_run(run_end: Column, index: Column) -> Column:
                count = run_end - or_default(get(run_ends, index - 1), -1)
                return struct(
                    get(sorted_entries, run_end).alias("entry"), count.alias("count")
                )

            return transform(run_ends, encode_run)

        last_positions = transform(
            sorted_entries,
            lambda entry, index: when(
                ~entry.eqNullSafe(get(sorted_entries, index + 1)), index
            ),
        )
        return bind_once(array_compact(last_positions), count_runs)

    return bind_once(sort_array(entries), count_sorted)


def distinct_by(entries: ColumnOrName, field: str, keep_last: bool = False) -> Column:
    """Deduplicate an array by `field`, dropping null keys and preserving first-occurrence order.

    Keeps the first entry for each key, or the last if `keep_last` is set. Sorts to stay efficient on large arrays.
    """

    def deduplicate(array: Column) -> Column:
        key_positions = transform(
            array,
            lambda entry, index: struct(entry[field].alias("key"), index.alias("at")),
        )
        key_bounds = bind_once(sort_array(key_positions), _first_and_last_positions)
        return transform(
            sort_array(key_bounds),
            lambda bounds: get(array, bounds["last" if keep_last else "first"]),
        )

    return bind_once(as_column(entries), deduplicate)


def _first_and_last_positions(places: Column) -> Column:
    def find_boundaries(offset: int) -> Column:
        def is_boundary(entry: Column, index: Column) -> Column:
            return entry["key"].isNotNull() & ~entry["key"].eqNullSafe(
                get(places, index + offset)["key"]
            )

        return F.filter(places, is_boundary)["at"]

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
