"""Parse numbers and timestamps from string columns. Invalid values become null.

Timestamps are TIMESTAMP_NTZ values in UTC. Nothing here depends on the session's time zone or ANSI mode.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, substring, substring_index, trunc, when

from inkmill.functions.text import (
    ColumnOrName,
    as_column,
    first_match,
    is_digits,
    replaced,
)

_FRACTION = r"(?:\z|\.\d++\z)"
_NUMBER = r"^-?\d{1,15}+" + _FRACTION
_EPOCH_SECONDS = r"^(?!\d{16})0*+[1-9]\d{0,9}+" + _FRACTION
_ZONE = r"(?:\+00:00|Z|[+-](?:[01]\d|2[0-3]):[0-5]\d|)"
# Matches a full timestamp string and captures the date and time without the UTC offset.
_CLOCK_TIME = (
    r"^(?!0000)(\d\d\d\d-\d\d-\d\d(?:\z|T\d\d:\d\d:\d\d(?:|\.\d{1,6})))" + _ZONE + r"\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def read_integer(text: ColumnOrName) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero: '2010.0' becomes 2010 and '12.5' becomes 12."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), substring_index(text, ".", 1).try_cast("bigint"))


def read_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. 'NaN' and scientific notation become null."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def read_score(text: ColumnOrName) -> Column:
    """Parse a digits-only review score. Values such as '8/10' and 'N/A' become null."""
    return when(is_digits(text, at_most=9), as_column(text).try_cast("int"))


def read_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date, or a timestamp with optional fractional seconds and offset. No offset means UTC."""
    local_time = first_match(text, _CLOCK_TIME)
    suffix = substring(text, -6, 6)
    offset = when(
        suffix.rlike("^[+-](?!00:00)..:"), suffix.try_cast("interval hour to minute")
    )
    return local_time.try_cast("timestamp_ntz") - offset.otherwise(
        expr("INTERVAL '0' MINUTE")
    )


def read_epoch(text: ColumnOrName) -> Column:
    """Parse Unix epoch seconds (1 to 9999999999) as a timestamp, dropping any fraction. Zero is treated as missing."""
    text = as_column(text)
    seconds = when(
        text.rlike(_EPOCH_SECONDS), substring_index(text, ".", 1).try_cast("bigint")
    )
    return expr(_EPOCH) + seconds * expr("INTERVAL '1' SECOND")


def utc_literal(iso_string: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string. No offset means UTC; invalid input raises a ValueError."""
    time = datetime.datetime.fromisoformat(iso_string)
    if time.tzinfo:
        time = time.astimezone(datetime.UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{time}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return floor(seconds_between(expr(_EPOCH), time)).cast("bigint")


def iso_text(time: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string that `read_time` can parse."""
    return replaced(as_column(time).cast("string"), " ", "T")


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as 'YYYY-MM-DD hh:mm:ss'."""
    return substring(as_column(time).cast("string"), 1, 19)


def week_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week, as a date."""
    return trunc(as_column(time).cast("date"), "week")
