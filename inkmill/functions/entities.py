"""Decoding the character references of HTML without leaving the JVM. The tables are those of Python's `html`."""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from inkmill.functions.lists import bind_once
from inkmill.functions.text import first_match

_REPLACEMENT_CHAR = "�"

# Some old names count even without their semicolon. The longest that fits is meant.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html.entities.html5 if not name.endswith(";")),
    key=len,
    reverse=True,
)


def _map_literal(entries: dict[str, str]) -> Column:
    return from_json(lit(json.dumps(entries)), "map<string, string>")


def _decode_code_point(code: Column) -> Column:
    """What a reference to a number stands for. Control codes and non-characters are mapped or dropped."""
    controls = _map_literal(
        {
            str(number): html.unescape(f"&#{number};")
            for number in (*range(0x20), *range(0x7F, 0xA0))
        }
    )
    is_noncharacter = code.between(0xFDD0, 0xFDEF) | (code % 0x10000 >= 0xFFFE)
    with_byte_order = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    return (
        when(
            code.isNull() | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF),
            _REPLACEMENT_CHAR,
        )
        .when(is_noncharacter, "")
        .otherwise(
            coalesce(
                try_element_at(controls, code.cast("string")),
                decode(with_byte_order, "UTF-32"),
            )
        )
    )


def _decode_numeric_reference(reference: Column) -> Column:
    from_hex = conv(first_match(reference, "^#[xX]0*([0-9a-fA-F]{1,6});?$"), 16, 10)
    return bind_once(
        coalesce(first_match(reference, "^#0*([0-9]{1,7});?$"), from_hex).cast("int"),
        _decode_code_point,
    )


def _decode_after_ampersand(piece: Column) -> Column:
    """The text that follows an ampersand, together with that ampersand, decoded."""
    names = _map_literal(html.entities.html5)

    def decoded(pattern: str, is_number: bool = False) -> Column:
        def in_place_of(reference: Column) -> Column:
            meaning = (
                _decode_numeric_reference(reference)
                if is_number
                else try_element_at(names, reference)
            )
            return when(
                reference.isNotNull(),
                concat(meaning, substr(piece, length(reference) + 1)),
            )

        return bind_once(first_match(piece, f"^({pattern})"), in_place_of)

    return coalesce(
        decoded("#(?:[0-9]++|[xX][0-9a-fA-F]++);?", is_number=True),
        decoded("[A-Za-z0-9]++;"),
        decoded("|".join(_LEGACY_ENTITY_NAMES)),
        concat(lit("&"), piece),
    )


def unescape_html(text: Column) -> Column:
    """The text with its named and numbered character references decoded, once."""

    def decoded(piece: Column, at: Column) -> Column:
        return when(at == 0, piece).otherwise(_decode_after_ampersand(piece))

    return array_join(transform(split(text, "&"), decoded), "")
