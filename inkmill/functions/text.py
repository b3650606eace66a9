"""Predicates and cleaning functions for string columns."""

import functools
import operator
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    ifnull,
    length,
    lit,
    lpad,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

ColumnOrName = Column | str

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def present(text: ColumnOrName) -> Column:
    """Return true if the text is neither null nor empty, otherwise false. Whitespace-only text counts as present."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def or_default(value: ColumnOrName, default: str | float | bool) -> Column:
    """Replace null with `default`."""
    return ifnull(value, lit(default))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return trim(text, lit(WHITE_SPACE))


def collapsed(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    # The pattern skips single ASCII spaces, which are by far the most common case.
    return trim(
        regexp_replace(text, r"\p{IsWhite_Space}(?:\p{IsWhite_Space}++|(?<! ))", " ")
    )


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match.

    `regexp_extract` returns '' for no match, which makes a later cast slow to fail. `regexp_substr` prevents nested
    schema pruning on the struct that the text comes from.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def replaced(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of `old` with `new`."""
    return replace(text, lit(old), lit(new))


def ascii_only(text: ColumnOrName) -> Column:
    """Replace each CRLF or character outside printable ASCII with a space and trim the result."""
    return trim(regexp_replace(replaced(text, "\r\n", " "), "[^ -~]", " "))


def without_controls(text: ColumnOrName) -> Column:
    """Normalize line endings to LF and replace each control character other than tab and LF with a space."""
    return regexp_replace(
        replaced(replaced(text, "\r\n", "\n"), "\r", "\n"), r"[\x00-\x1F&&[^\t\n]]", " "
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of `substrings` (case-sensitive)."""
    return functools.reduce(operator.or_, map(text.contains, substrings))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains `substring`, ignoring the case of ASCII letters."""
    return as_column(text).rlike("(?i)" + re.escape(substring))


def is_digits(text: ColumnOrName, at_most: int | None = None) -> Column:
    """Check whether the text consists of one or more ASCII digits, with an optional maximum length `at_most`."""
    return as_column(text).rlike(rf"^[0-9]{{1,{at_most or ''}}}\z")


def zero_pad(digits: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to `width`, without truncating longer values."""
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def preferred_text(translations: ColumnOrName, language: str = "en") -> Column:
    """Look up `language` in a language-to-text map, falling back to the first value and then to ''."""
    translations = as_column(translations)
    return coalesce(translations[language], get(map_values(translations), 0), lit(""))
