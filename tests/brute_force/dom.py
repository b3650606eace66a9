"""A minimal DOM built on the standard library's HTML parser, with CSS selectors matched by tree traversal."""

import re
from html.parser import HTMLParser

WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"


def trim(text):
    return re.sub(rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\Z", "", text)


def collapse(text):
    return re.sub(f"{WHITESPACE_PATTERN}+", " ", trim(text))


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def get(self, name, default=None):
        return self.attributes.get(name, default)

    @property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return collapse(
            "".join(
                child if isinstance(child, str) else f" {child.text} "
                for child in self.children
            )
        )

    @property
    def ancestors(self):
        return [self.parent, *self.parent.ancestors] if self.parent else []

    @property
    def following(self):
        """The sibling text nodes and elements that follow this node."""
        return self.parent.children[self.parent.children.index(self) + 1 :]

    def walk(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def _is(self, selector):
        base_selector, _, attribute_selector = selector.rstrip("]").partition("[")
        name, _, value = attribute_selector.partition("=")
        if name and not (
            value in self.get(name[:-1], "")
            if name.endswith("*")
            else self.get(name) == value
        ):
            return False
        node_selectors = {
            self.tag,
            f"#{self.get('id')}",
            *(f".{name}" for name in self.get("class", "").split()),
        }
        return node_selectors >= set(re.findall(r"[.#]?[\w-]+", base_selector))

    def _matches(self, selector):
        *ancestor_parts, target_part = selector.split()
        return self._is(target_part) and all(
            any(node._is(part) for node in self.ancestors) for part in ancestor_parts
        )

    def select(self, selectors):
        return [
            node
            for node in self.walk()
            if any(map(node._matches, selectors.split(",")))
        ]

    def first(self, *selectors):
        return next(
            (node for selector in selectors for node in self.select(selector)), None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, self.current)
        self.current.children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        closed_node = next(
            (
                node
                for node in (self.current, *self.current.ancestors)
                if node.tag == tag
            ),
            None,
        )
        self.current = closed_node.parent if closed_node else self.current

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
