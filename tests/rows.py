"""Builders for test documents and log entries. Omitted fields are null."""

import datetime
import json


def at(iso_string):
    """Parse an ISO 8601 string into a datetime."""
    return datetime.datetime.fromisoformat(iso_string)


def link(kind, target_id, related=None):
    return {"id": target_id, "type": kind, "related": related}


def work(key, work_id, relationships=None, **attributes):
    return {
        "_id": key,
        "id": work_id,
        "type": "manga",
        "attributes": attributes,
        "relationships": relationships,
    }


def chapter(key, work_id, chapter_id=None, relationships=None, **attributes):
    return {
        "_id": key,
        "id": chapter_id,
        "mangaId": work_id,
        "attributes": attributes,
        "relationships": relationships,
    }


def snapshot(key, work_id, epoch_seconds, follows=None, rating=None):
    statistics = {"follows": follows, "rating": {"average": rating}}
    return {
        "_id": key,
        "mangaId": work_id,
        "snapshotTime": epoch_seconds,
        "statistics": statistics,
    }


def related(work_id, *relationships):
    return {"_id": work_id, "relationships": list(relationships)}


def entity(key, entity_id, relationships=None, **attributes):
    return {
        "_id": key,
        "result": "ok",
        "data": {
            "id": entity_id,
            "attributes": attributes,
            "relationships": relationships,
        },
    }


def source_record(record_id, key, when="2025-07-10", status="ok", **fields):
    source, _, source_id = key.partition("_")
    id_fields = {
        "record_id": record_id,
        "_id": key,
        "source": source,
        "source_id": source_id,
    }
    return id_fields | {"fetched_at": at(when), "status": status} | fields


def fetch_entry(
    fetch_id, kind, source_id, body, page=None, code=200, when="2025-07-10"
):
    """Build a fetch log entry, serializing `body` to JSON unless it is a string or None."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(when),
        "source": kind.partition("_")[0],
        "kind": kind,
        "source_id": source_id,
        "page": page,
        "url": f"https://site.example/{kind}/{source_id}/{page}",
        "http_code": code,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def tag_listing(listing_id, body, code=200, when="2025-07-10"):
    """Build a tag listing row, serializing `body` to JSON unless it is a string."""
    body_text = body if isinstance(body, str) else json.dumps(body)
    return {
        "listing_id": listing_id,
        "fetched_at": at(when),
        "http_code": code,
        "body": body_text,
    }


def card(video_id, title="A plain title", views="5,000 views", channel="c1"):
    owner = {
        "text": f"Channel {channel}",
        "navigationEndpoint": {"browseEndpoint": {"browseId": channel}},
    }
    fields = {
        "title": {"runs": [{"text": title}]},
        "ownerText": {"runs": [owner]},
        "viewCountText": {"simpleText": views},
    }
    return {"videoRenderer": {"videoId": video_id, **fields}}


def search(search_id, work_id, cards, query="a manga", when="2025-07-10", code=200):
    """Build a video search row with `cards` embedded in its HTML. If `cards` is a string, use it as the raw HTML."""
    results_json = json.dumps({"contents": cards}, separators=(",", ":"))
    html = (
        cards
        if isinstance(cards, str)
        else f"<script>var ytInitialData = {results_json};</script>"
    )
    return {
        "search_id": search_id,
        "fetched_at": at(when),
        "manga_id": work_id,
        "query": query,
        "http_code": code,
        "html": html,
    }


def video_detail(detail_id, video_id, when="2025-07-10", **fields):
    return {
        "detail_id": detail_id,
        "fetched_at": at(when),
        "video_id": video_id,
        **fields,
    }


def comment_page(*comments):
    """Build the HTML for one page of a thread of synthetic comments."""
    items = "".join(
        f'<li class="comment"><span class="username">u</span><p>{text}</p></li>'
        for text in comments
    )
    return f'<div id="comments"><ul>{items}</ul></div>'
