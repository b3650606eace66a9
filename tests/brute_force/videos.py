"""Brute-force reference implementations of the video search queries."""

import html
import re
from collections import Counter, defaultdict
from fractions import Fraction

import regex

from inkmill.functions.language import VIETNAMESE_LETTERS
from inkmill.statements import load_equivalent_statements
from tests.brute_force.sites import parse_json_object
from tests.datasets import load
from tests.support import run_sql


def get_at_path(value, *path, kind):
    """Return the nested value at `path` if it is an instance of `kind`, else None."""
    for step in path:
        if isinstance(value, list) and step == 0:
            value = value[0] if value else None
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def extract_results_json(page):
    payload = "{" + page.partition("ytInitialData")[2].partition("{")[2]
    depth = 0
    for token in re.finditer(r'"(?:[^"\\]|\\.)*"|[{}]', payload):
        depth += {"{": 1, "}": -1}.get(token[0], 0)
        if not depth:
            return parse_json_object(
                html.unescape(
                    payload[: token.end()].replace("\\x3d", "=").replace("\\x26", "&")
                )
            )
    return None


def walk_json(value, name=None):
    """Recursively yield (key, value) for every JSON node, in document order."""
    yield name, value
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        yield from walk_json(child, key)


def runs(label):
    text_runs = get_at_path(label, "runs", kind=list) or [
        get_at_path(label, "runs", kind=dict)
    ]
    return get_at_path(label, "runs", kind=str) or "".join(
        get_at_path(run, "text", kind=str) or "" for run in text_runs
    )


def parse_search_results(search):
    page = search["html"] or ""
    is_captcha = re.search(
        "Our systems have detected unusual traffic|verify you are human", page
    )
    return (
        extract_results_json(page)
        if search["http_code"] == 200 and not is_captcha
        else None
    )


def hits(value, key, path=()):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for step, child in children:
        if step == key:
            yield (*path, step), child
        if step != key or not isinstance(child, dict):
            yield from hits(child, key, (*path, step))


def embedded_key_search(data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    for search in load(data_dir, "video_searches"):
        for key in ("videoId", "runs", "contents"):
            for path, value in hits(parse_search_results(search), key):
                pointer = "".join(
                    "/" + str(step).replace("~", "~0").replace("/", "~1")
                    for step in path
                )
                text_and_size = get_at_path(value, kind=str), (
                    len(value) if isinstance(value, dict | list) else None
                )
                yield search["search_id"], pointer, key, len(path), json_types.get(
                    type(value), "null"
                ), *text_and_size


def cards(search):
    for name, card in walk_json(parse_search_results(search)):
        if name == "videoRenderer" and get_at_path(card, "videoId", kind=str):
            owner = get_at_path(card, "ownerText", "runs", 0, kind=dict)
            labels = [
                card[key]
                for key in ("viewCountText", "shortViewCountText")
                if isinstance(card.get(key), dict)
            ]
            yield {
                "video_id": card["videoId"],
                "title": runs(card.get("title")),
                "channel_title": get_at_path(owner, "text", kind=str),
                "channel_id": get_at_path(
                    owner, "navigationEndpoint", "browseEndpoint", "browseId", kind=str
                ),
                "view_text": (
                    get_at_path(labels[0], "simpleText", kind=str) or runs(labels[0])
                    if labels
                    else None
                ),
            }


def view_count(text):
    cleaned = re.sub("lượt xem|views?", "", (text or "").lower().replace("\xa0", " "))
    multiplier = (
        10**6
        if "tr" in cleaned or "m" in cleaned
        else 10**3 if re.search(r"ng|k|n\b", cleaned) else 1
    )
    digits = "".join(re.findall("[0-9,.]+", cleaned)[:1]).replace(
        ",", "." if multiplier > 1 else ""
    )
    try:
        count = int(Fraction(digits) * multiplier)
    except ValueError:
        return None
    return count if count < 2**63 else None


def language(title):
    rules = (
        (r"\A\Z|[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]", None),
        (f"[{VIETNAMESE_LETTERS}]", "vi"),
        (r"\A[\p{Latin}\p{N}\p{P}\p{White_Space}]*\Z", "en"),
    )
    return next(
        (lang_code for pattern, lang_code in rules if regex.search(pattern, title)),
        None,
    )


def load_searches(data_dir):
    return sorted(
        load(data_dir, "video_searches"),
        key=lambda row: (row["fetched_at"], row["search_id"]),
    )


def sightings(search):
    first_card_by_id = {
        card["video_id"]: card for card in reversed(list(cards(search)))
    }
    enriched_cards = [
        search
        | card
        | {"views": view_count(card["view_text"]), "language": language(card["title"])}
        for card in first_card_by_id.values()
    ]
    return [
        card
        for card in enriched_cards
        if (card["views"] or 0) >= 1000 and card["language"]
    ]


def group_by_video(data_dir):
    groups = defaultdict(list)
    for search in load_searches(data_dir):
        for record in sightings(search):
            groups[record["video_id"]].append(record)
    return groups.values()


def format_set_columns(records):
    return [
        "\n".join(sorted({record[column] for record in records} - {None}))
        for column in ("manga_id", "query")
    ]


def video_cards(data_dir):
    for search in load_searches(data_dir):
        for position, card in enumerate(cards(search), 1):
            yield search["search_id"], position, search["manga_id"], *card.values()


def video_view_counts(data_dir):
    for text, count in Counter(
        row[-1] for row in video_cards(data_dir) if row[-1] is not None
    ).items():
        yield text, view_count(text), count


def video_collect(data_dir):
    for records in group_by_video(data_dir):
        first, last = records[0], records[-1]
        yield (
            first["video_id"],
            f"https://video.example/watch?v={first['video_id']}",
            first["channel_title"],
            first["channel_id"],
            last["title"],
            last["views"],
            last["view_text"],
            last["language"],
            first["fetched_at"],
            last["fetched_at"],
            *format_set_columns(records),
        )


def stream_video_upsert(data_dir):
    for records in group_by_video(data_dir):
        first, last = records[0], records[-1]
        yield (
            first["video_id"],
            first["channel_id"],
            last["title"],
            last["views"],
            first["fetched_at"],
            last["fetched_at"],
            len(records),
            *format_set_columns(records),
        )


def bridge_video_search(data_dir):
    fetch_times = defaultdict(list)
    for records in group_by_video(data_dir):
        for record in records:
            fetch_times[record["video_id"], record["manga_id"], record["query"]].append(
                record["fetched_at"]
            )
    return [
        (*key, min(timestamps), max(timestamps), len(timestamps))
        for key, timestamps in fetch_times.items()
    ]


def video_visit_plan(data_dir):
    visits = load(data_dir, "video_details")
    transcribed_ids = {
        row[0]
        for row in run_sql(data_dir, load_equivalent_statements()["video_transcripts"])[
            1
        ]
    }
    for *_, latest in group_by_video(data_dir):
        video_visits = [
            visit for visit in visits if visit["video_id"] == latest["video_id"]
        ]
        fetch_flags = (
            not any(visit["comments"] for visit in video_visits),
            latest["video_id"] not in transcribed_ids,
        )
        if any(fetch_flags):
            yield latest["video_id"], latest["views"], len(video_visits), *fetch_flags


def load_latest_works(data_dir):
    return {
        doc["id"]: doc
        for doc in sorted(load(data_dir, "manga_docs"), key=lambda doc: doc["_id"])
        if doc["id"]
    }


def video_search_progress(data_dir):
    latest_by_task = {
        (search["manga_id"], search["query"]): search
        for search in load_searches(data_dir)
    }
    tasks_by_work = defaultdict(list)
    for work_id, _, _, query in run_sql(
        data_dir, load_equivalent_statements()["video_search_tasks"]
    )[1]:
        tasks_by_work[work_id].append((work_id, query))
    for work_id in load_latest_works(data_dir):
        n_tasks = len(tasks_by_work[work_id])
        completed = [
            latest_by_task[task]
            for task in tasks_by_work[work_id]
            if task in latest_by_task
        ]
        n_upserted = sum(len(sightings(search)) for search in completed)
        yield work_id, n_tasks, len(completed), n_tasks - len(
            completed
        ), 0 < n_tasks == len(completed), n_upserted


def manga_video_reach(data_dir):
    follows = {
        row[0]: row[5]
        for row in run_sql(
            data_dir, load_equivalent_statements()["stream_snapshot_log"]
        )[1]
    }
    videos_by_work = defaultdict(list)
    for records in group_by_video(data_dir):
        for work_id in {record["manga_id"] for record in records}:
            videos_by_work[work_id].append(
                records[-1] | {"channel_id": records[0]["channel_id"]}
            )
    for work_id, doc in load_latest_works(data_dir).items():
        videos = sorted(
            videos_by_work[work_id],
            key=lambda video: (-video["views"], video["video_id"]),
        )
        yield (
            work_id,
            get_at_path(doc, "attributes", "title", "en", kind=str),
            follows.get(work_id),
            len(videos),
            sum(video["language"] == "vi" for video in videos),
            len({video["channel_id"] for video in videos} - {None}),
            sum(video["views"] for video in videos),
            videos[0]["video_id"] if videos else None,
        )
