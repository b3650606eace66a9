"""Parse HTML into an outline (a flattened DOM). This is the only step that needs a stack, so it runs in Python.

Element selection and interpretation use Spark column expressions; see `pages`.
"""

import functools
import html
import itertools
import re
from collections import Counter

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, IntegerType, StructType

from inkmill.functions.batched import map_text_values
from inkmill.functions.shapes import TEXT, TEXT_MAP, record, records
from inkmill.functions.text import WHITE_SPACE

# `texts` holds the text nodes between tags. Elements are in document order, starting with a synthetic root,
# so an element's descendants directly follow it. `source` is the content of a script or style element.
OUTLINE_SCHEMA = record(
    texts=ArrayType(TEXT),
    elements=records(
        index=IntegerType(),
        tag=TEXT,
        classes=ArrayType(TEXT),
        attributes=TEXT_MAP,
        source=TEXT,
        parent=IntegerType(),
        depth=IntegerType(),
        first_text=IntegerType(),
        text_count=IntegerType(),
        descendants=IntegerType(),
    ),
)

# Adds the page's `words` and, in `words_before`, the word offset of each text node and of the end of the page.
OUTLINE_WITH_WORDS_SCHEMA = StructType(
    [
        *OUTLINE_SCHEMA,
        *record(words=ArrayType(TEXT), words_before=ArrayType(IntegerType())),
    ]
)

_WORD = re.compile(f"[^{WHITE_SPACE}]+")

# Matches everything between a tag's name and its closing '>'. A '>' in a quoted value doesn't close the tag.
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]) ({_INSIDE_TAG})> (.*?) (?:</\1\s*>|\Z)  # an element whose content isn't markup
        | (/?[a-z][^\s/>]*+) ({_INSIDE_TAG})>?                           # a start or end tag
        | !--.*?(?:-->|\Z) | [!?][^>]*+>?                                # a comment or declaration
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# From the HTML standard: void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li", "p"),
    "p": ("p",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
}


def _parse_attributes(text: str) -> tuple[list[str], list[tuple[str, str]]]:
    matches = reversed(_ATTRIBUTE.findall(text))
    attributes = {
        name.lower(): html.unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }
    return attributes.get("class", "").split(), list(attributes.items())


def _parse_outline(page: str) -> tuple[list[str], list[tuple]]:
    leading_text, *tokens = _MARKUP.split(page)
    texts = [html.unescape(leading_text)]
    elements = [(0, "", [], [], None, 0, 0, 0)]
    stack, open_tags = [("", 0, 0)], Counter()
    parse_attributes_cached = functools.cache(_parse_attributes)

    def close_element() -> str:
        """Close the innermost open element, record its text node and descendant counts, and return its tag."""
        tag, index, first_text = stack.pop()
        open_tags[tag] -= 1
        elements[index] += (len(texts) - first_text, len(elements) - index - 1)
        return tag

    for raw_tag, raw_attr_text, source, tag, attr_text, text in itertools.batched(
        tokens, _MARKUP.groups + 1
    ):
        tag = (tag or raw_tag or "").lower()
        if not tag:
            texts[-1] += html.unescape(text)
            continue
        if tag[0] != "/":
            while stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            classes, attributes = parse_attributes_cached(
                attr_text or raw_attr_text or ""
            )
            index, parent = len(elements), stack[-1][1]
            elements.append(
                (
                    index,
                    tag,
                    classes,
                    attributes,
                    source,
                    parent,
                    len(stack),
                    len(texts),
                )
            )
            stack.append((tag, index, len(texts)))
            open_tags[tag] += 1
            if raw_tag or tag in _VOID_TAGS:
                close_element()
        elif open_tags[tag[1:]]:
            while close_element() != tag[1:]:
                pass
        texts.append(html.unescape(text))
    while stack:
        close_element()
    return texts, elements


def _parse_outline_with_words(
    page: str,
) -> tuple[list[str], list[tuple], list[str], list[int]]:
    texts, elements = _parse_outline(page)
    words = [_WORD.findall(text) for text in texts]
    return (
        texts,
        elements,
        [*itertools.chain(*words)],
        [0, *itertools.accumulate(map(len, words))],
    )


def outline(pages: Column, with_words: bool = False) -> Column:
    """Parse HTML into `OUTLINE_SCHEMA`, or `OUTLINE_WITH_WORDS_SCHEMA` if `with_words` is set. Tolerates unbalanced tags."""
    return (
        map_text_values(pages, _parse_outline_with_words, OUTLINE_WITH_WORDS_SCHEMA)
        if with_words
        else map_text_values(pages, _parse_outline, OUTLINE_SCHEMA)
    )
