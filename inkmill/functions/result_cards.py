"""Extract video cards from a search page's JSON. They can be nested at any depth, which Spark's JSON paths can't express."""

import html
import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column

from inkmill.functions.batched import map_text_values
from inkmill.functions.shapes import TEXT, records

CARDS_SCHEMA = records(
    video_id=TEXT, title=TEXT, channel_title=TEXT, channel_id=TEXT, view_text=TEXT
)

# The script variable that holds the search results, and the JSON key that identifies a video card.
RESULTS_MARKER = "ytInitialData"
CARD_KEY = "videoRenderer"


def _get_field(value: Any, *path: str, kind: type | tuple[type, ...] = str) -> Any:
    """Return the value at `path` if it is an instance of `kind`, otherwise None."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def _runs_text(label: Any) -> str:
    runs = _get_field(label, "runs", kind=(list, dict, str))
    run_list = runs if isinstance(runs, list) else [runs]
    return (
        runs
        if isinstance(runs, str)
        else "".join(_get_field(run, "text") or "" for run in run_list)
    )


def _row(card: dict) -> tuple:
    owner = (_get_field(card, "ownerText", "runs", kind=list) or [None])[0]
    labels = (
        _get_field(card, key, kind=dict)
        for key in ("viewCountText", "shortViewCountText")
    )
    view_texts = (
        _get_field(label, "simpleText") or _runs_text(label)
        for label in labels
        if label is not None
    )
    channel_id = _get_field(owner, "navigationEndpoint", "browseEndpoint", "browseId")
    fields = (
        card["videoId"],
        _runs_text(card.get("title")),
        _get_field(owner, "text"),
        channel_id,
        next(view_texts, None),
    )
    # JSON escapes can produce unpaired surrogates, which can't be encoded as UTF-8 and would fail the whole batch.
    return tuple(text and text.encode(errors="replace") for text in fields)


def _iter_containers(results: dict) -> Iterator[tuple[Any, Any]]:
    """Yield `(key, container)` for every object and array in the results, in document order."""
    stack = [(None, results)]
    while stack:
        key, container = stack.pop()
        yield key, container
        members = (
            container.items() if isinstance(container, dict) else enumerate(container)
        )
        stack += reversed(
            [member for member in members if isinstance(member[1], (dict, list))]
        )


def _parse_cards(page: str) -> list[tuple]:
    _, brace, rest = page.partition(RESULTS_MARKER)[2].partition("{")
    script = html.unescape((brace + rest).replace(r"\x3d", "=").replace(r"\x26", "&"))
    results, _ = json.JSONDecoder().raw_decode(script)
    return [
        _row(card)
        for key, card in _iter_containers(results)
        if key == CARD_KEY and _get_field(card, "videoId")
    ]


def extract_result_cards(pages: Column) -> Column:
    """Extract cards with a video id as `CARDS_SCHEMA`, in document order. Return null for missing or malformed results."""
    return map_text_values(pages, _parse_cards, CARDS_SCHEMA)
