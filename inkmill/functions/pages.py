"""Select elements and extract text from parsed HTML using Spark array functions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    transform,
    when,
)

from inkmill.functions.lists import if_filled, span, bind_once
from inkmill.functions.text import collapsed

# Supported CSS selector patterns, mapped to their SQL predicate templates.
_SELECTOR_CONDITIONS = {
    r"(\w+)": "{element}.tag = '{0}'",
    r"\.([\w-]+)": "array_contains({element}.classes, '{0}')",
    r"#([\w-]+)": "{element}.attributes['id'] = '{0}'",
    r"\[([\w-]+)='([^']*)'\]": "{element}.attributes['{0}'] = '{1}'",
    r"\[([\w-]+)\*='([^']*)'\]": "contains({element}.attributes['{0}'], '{1}')",
}


def _selector_to_sql(selector: str, element: str) -> str:
    for pattern, template in _SELECTOR_CONDITIONS.items():
        if match := re.match(pattern, selector):
            condition = template.format(*match.groups(), element=element)
            rest = selector[match.end() :]
            return (
                f"{condition} AND {_selector_to_sql(rest, element)}"
                if rest
                else condition
            )
    raise ValueError(f"Unsupported selector: {selector!r}")


class Page:
    """Query interface for the parsed HTML in column `name` (see `markup.outline`).

    Supports CSS selectors of the form `tag.class#id[name='value'][name*='part']`, with one optional ancestor
    and comma-separated alternatives. Elements are structs; a missing element and its text are both null.
    """

    def __init__(self, name: str = "outline"):
        self._name = name
        self._elements = col(f"{name}.elements")
        self._texts = col(f"{name}.texts")

    def among(self, elements: Column, selector: str) -> Column:
        """Filter `elements` to those matching `selector`."""
        conditions = []
        for alternative in selector.split(","):
            ancestor_selector, _, target_selector = alternative.strip().rpartition(" ")
            condition = _selector_to_sql(target_selector, "element")
            if ancestor_selector:
                condition += f" AND {self._closest_index(ancestor_selector)} > 0"
            conditions.append(condition)
        return call_function(
            "filter", elements, expr("element -> " + " OR ".join(conditions))
        )

    def inside(self, element: Column) -> Column:
        """Return all descendants of an element."""
        return span(self._elements, element["index"] + 1, element["descendants"])

    def select(self, *selectors: str, among: Column | None = None) -> Column:
        """Return all elements found by the first matching selector, in document order."""
        elements = self._elements if among is None else among
        *preferred, fallback = (
            self.among(elements, selector) for selector in selectors
        )
        return coalesce(*map(if_filled, preferred), fallback) if preferred else fallback

    def first(self, *selectors: str, among: Column | None = None) -> Column:
        """Return the first element found by the first matching selector."""
        return coalesce(
            *(get(self.select(selector, among=among), 0) for selector in selectors)
        )

    def text(self, element: Column) -> Column:
        """Return an element's text content, treating each tag as a space and collapsing whitespace."""
        return bind_once(element, self._text_of)

    def texts(self, elements: Column) -> Column:
        """Return the text of each element."""
        return transform(elements, self._text_of)

    def filled_texts(self, elements: Column) -> Column:
        """Return the text of each element, dropping empty strings."""
        return array_remove(self.texts(elements), "")

    def opening(self, element: Column, max_words: int) -> Column:
        """Return the first `max_words` words of an element's text, however long. Requires `OUTLINE_WITH_WORDS_SCHEMA`."""
        word_offsets = col(f"{self._name}.words_before")
        start = get(word_offsets, element["first_text"])
        word_count = (
            get(word_offsets, element["first_text"] + element["text_count"]) - start
        )
        return array_join(
            span(col(f"{self._name}.words"), start, least(word_count, lit(max_words))),
            " ",
        )

    def text_after(self, element: Column) -> Column:
        """Return the text between the end of an element and the next tag, with whitespace collapsed."""
        return collapsed(
            get(self._texts, element["first_text"] + element["text_count"])
        )

    def closest(self, element: Column, selector: str) -> Column:
        """Return the nearest ancestor matching `selector`."""
        find_ancestor = expr(
            f"element -> {self._name}.elements[{self._closest_index(selector)}]"
        )
        return self.first(
            selector, among=call_function("transform", array(element), find_ancestor)
        )

    def later_siblings(self, element: Column) -> Column:
        """Return all following siblings of an element."""
        start = _end(element)
        end = _end(get(self._elements, element["parent"]))
        return F.filter(
            span(self._elements, start, end - start),
            lambda candidate: candidate["parent"] == element["parent"],
        )

    def next_sibling(self, element: Column) -> Column:
        """Return an element's next sibling, or null if it has none."""

        def get_next_sibling(current: Column) -> Column:
            candidate = get(self._elements, _end(current))
            return when(candidate["parent"] == current["parent"], candidate)

        return bind_once(element, get_next_sibling)

    def _text_of(self, element: Column) -> Column:
        return collapsed(
            array_join(
                span(self._texts, element["first_text"], element["text_count"]), " "
            )
        )

    def _closest_index(self, selector: str) -> str:
        """Build SQL for the index of the nearest matching ancestor of `element`, or 0 (the root) if none matches."""
        ancestor_sql = f"{self._name}.elements[at]"
        step_sql = f"(at, step) -> IF({_selector_to_sql(selector, ancestor_sql)}, at, {ancestor_sql}.parent)"
        return f"aggregate(array_repeat(0, element.depth), element.parent, {step_sql})"


def get_attribute(element: Column, name: str) -> Column:
    """Return the value of an element's attribute, or null if it is missing."""
    return element["attributes"][name]


def is_descendant(element: Column, ancestor: Column) -> Column:
    """Check whether `element` is a descendant of `ancestor`."""
    return (element["index"] > ancestor["index"]) & (element["index"] < _end(ancestor))


def _end(element: Column) -> Column:
    return element["index"] + element["descendants"] + 1
