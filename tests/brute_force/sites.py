"""Reference implementations of the review site jobs, parsing one page at a time."""

import itertools
import json
import re
from collections import defaultdict

from inkmill.statements import load_equivalent_statements
from tests.brute_force.dom import Node, collapse, parse, trim
from tests.datasets import load
from tests.support import run_sql

CHALLENGE_MARKERS = (
    "verifying you are human",
    "just a moment",
    "challenge-platform",
    "cf_chl_",
    "turnstile",
    "ray id:",
)


def entries(data_dir, *kinds):
    rows = [row for row in load(data_dir, "fetch_log") if row["kind"] in kinds]
    return sorted(rows, key=lambda row: (row["fetched_at"], row["fetch_id"]))


def good(rows):
    return [
        (row, parse(row["body"]))
        for row in rows
        if row["http_code"] == 200 and row["body"]
    ]


def group_by_id(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["source_id"]:
            groups[row["source_id"]].append(row)
    return groups.items()


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def number(value):
    return (
        float(value) if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]+)?", str(value)) else None
    )


def text_of(node, default=""):
    return node.text if node else default


def parse_work_id(link):
    segment = link.get("href", "").partition("/manga/")[2].partition("/")[0]
    return segment if segment.isascii() and segment.isdigit() else None


def facts(page):
    def get_siblings_after(label):
        return next(
            (
                span.following
                for span in page.select("span")
                if span.text == f"{label}:"
            ),
            [],
        )

    def get_field_text(label):
        return collapse(
            "".join(
                itertools.takewhile(
                    lambda item: isinstance(item, str), get_siblings_after(label)
                )
            )
        )

    def get_link_texts(label):
        return [
            item.text
            for item in get_siblings_after(label)
            if isinstance(item, Node) and item.tag == "a"
        ]

    image = page.first("div.leftside img.lazyload") or {}
    return (
        *map(get_field_text, ["Japanese", "English", "Synonyms"]),
        "".join(get_link_texts("Type")[:1]),
        *map(get_field_text, ["Volumes", "Chapters", "Status", "Published"]),
        *(", ".join(get_link_texts(label)) for label in ["Genres", "Themes"]),
        "".join(get_link_texts("Demographic")[:1]),
        *(", ".join(get_link_texts(label)) for label in ["Serialization", "Authors"]),
        text_of(page.first("span.score-label")),
        *map(get_field_text, ["Ranked", "Popularity", "Members", "Favorites"]),
        image.get("src") or image.get("data-src") or "",
        text_of(page.first("span[itemprop=description]")),
    )


def mal_work_facts(data_dir):
    for row, page in good(entries(data_dir, "mal_main")):
        yield row["fetch_id"], row["source_id"], *facts(page)


def parse_reactions(block):
    reactions = parse_json_object(block.get("data-reactions"))
    if reactions is None:
        return [None] * 7
    if not isinstance(reactions.get("count"), list):
        return [0] * 7
    return [
        None if number(count) is None else int(number(count))
        for count in (reactions["count"] + [None] * 7)[:7]
    ]


def parse_review_blocks(page):
    for position, block in enumerate(
        page.select("div.review-element") or page.select("div.borderDark"), 1
    ):
        review_id = (
            (block.first("div.open a", "a[href*=/reviews/]") or {})
            .get("href", "")
            .split("/")[-1]
        )
        text = text_of(block.first("div.text", "div.review-body"))[:3000]
        score = text_of(block.first("div.rating span.num", "div.score"))
        if review_id and len(text) >= 5:
            yield position, (
                review_id,
                text,
                text_of(block.first("div.username a", "div.reviewer a")),
                int(score) if re.fullmatch("[0-9]{1,9}", score) else None,
                text_of(block.first("div.update_at", "div.date")),
                text_of(block.first(".tag.preliminary span")),
                text_of(block.first(".tag.recommended")),
                (block.first("div.thumb a", "div.reviewer a") or {}).get("href", ""),
                (block.first("div.thumb img", "div.reviewer img") or {}).get("src", ""),
                *parse_reactions(block),
            )


def mal_reviews(data_dir):
    for row, page in good(entries(data_dir, "mal_reviews")):
        for position, review in parse_review_blocks(page):
            yield row["fetch_id"], position, row["source_id"], *review


def parse_recommended_works(page):
    selectors = (
        "div.borderClass",
        "table.anime_detail_related_anime",
        "div.spaceit_pad",
        "td",
    )
    links = [link for selector in selectors for link in page.select(f"{selector} a")]
    links += [
        link
        for link in page.select("a")
        if not re.search("/reviews|/userrecs", link.get("href", ""))
    ]
    works_by_id = {}
    for link in links:
        if parse_work_id(link) and len(link.text) >= 2:
            containers = [
                node
                for tag in ("td", "div")
                for node in link.ancestors
                if node.tag == tag
            ]
            siblings = (
                [item for item in containers[0].following if isinstance(item, Node)]
                if containers
                else []
            )
            reason = siblings[0].text[:200] if siblings else ""
            works_by_id.setdefault(
                parse_work_id(link),
                (parse_work_id(link), link.text, link.get("href"), reason),
            )
    return list(works_by_id.values())[:20]


def mal_recommendations(data_dir):
    for row, page in good(entries(data_dir, "mal_recs")):
        for position, target in enumerate(parse_recommended_works(page), 1):
            yield row["fetch_id"], position, row["source_id"], *target


def mal_collect(data_dir):
    for source_id, rows in group_by_id(
        entries(data_dir, "mal_main", "mal_recs", "mal_reviews")
    ):
        pages = {
            row["kind"]: page
            for row, page in good(rows)
            if row["kind"] != "mal_reviews" or row["page"] == 1
        }
        metadata = facts(pages["mal_main"]) if "mal_main" in pages else [None] * 20
        reviews = list(parse_review_blocks(pages.get("mal_reviews", parse(""))))
        targets = [
            target[0]
            for target in parse_recommended_works(pages.get("mal_recs", parse("")))
        ]
        status = "ok" if "mal_main" in pages or reviews or targets else "no_reviews"
        url = f"https://mal.example/manga/{source_id}"
        yield f"mal_{source_id}", url, status, metadata[1], metadata[13], len(
            reviews
        ), len(targets), ",".join(targets)


def ranking_crawl(data_dir):
    collected_keys = {
        row["_id"]
        for row in load(data_dir, "source_records")
        if row["status"] in ("ok", "no_reviews")
    }
    for run_id, rows in group_by_id(entries(data_dir, "mal_ranking")):
        pages = {row["page"]: page for row, page in good(rows)}
        seen = set()
        pages_without_new_ids = 0
        page_number = 0
        while pages_without_new_ids < 10:
            page_number = page_number + 1
            pages_without_new_ids = pages_without_new_ids + 1
            page = pages.get(page_number, parse(""))
            for link in (
                page.select("a.hoverinfo_trigger")
                or page.select("td.title a")
                or page.select("a")
            ):
                if (work_id := parse_work_id(link)) and work_id not in seen:
                    seen.add(work_id)
                    pages_without_new_ids = 0
                    yield run_id, work_id, page_number, len(seen), work_id.zfill(
                        6
                    ), f"mal_{work_id}" in collected_keys


def overview(page):
    def extract_value(*selectors):
        node = page.first(*selectors)
        return node and {"meta": node.get("content"), "img": node.get("src")}.get(
            node.tag, node.text
        )

    def join_link_texts(selector):
        return ", ".join(
            dict.fromkeys(link.text for link in page.select(selector) if link.text)
        )

    return (
        extract_value("h1", "meta[property=og:title], meta[name=title]"),
        extract_value("div.synopsis p", "meta[name=description]") or "",
        extract_value(
            "div.avgRating, div.rating, span.score", "meta[itemprop=ratingValue]"
        ),
        extract_value("meta[property=og:image]", "img.media-object, img.seriesImage"),
        join_link_texts("a[href*=/people/], a[href*=/manga/author]"),
        join_link_texts("a[href*=/genres/], a[href*=/manga/genre]"),
    )


def ap_overviews(data_dir):
    for row, page in good(entries(data_dir, "ap_main")):
        yield row["fetch_id"], row["source_id"], *overview(page)


def extract_slugs(page):
    def extract_links(node):
        urls = [
            re.sub("^/", "https://ap.example/", trim(link.get("href")))
            for link in node.select("a[href*=/manga/]")
        ]
        urls_by_slug = {
            re.split("[?#]", url.rpartition("/manga/")[2])[0].strip("/"): url
            for url in urls
        }
        return [(slug, url) for slug, url in urls_by_slug.items() if slug]

    for block in page.select("section, div"):
        if extract_links(block) and re.search(
            "recommend|you might like|similar",
            " ".join(block.text.split()[:30]).lower(),
        ):
            return [(*entry, "block") for entry in extract_links(block)]
    return [(*entry, "page") for entry in extract_links(page)[:50]]


def ap_recommendations(data_dir):
    for row, page in good(entries(data_dir, "ap_main", "ap_recs")):
        for position, (slug, url, origin) in enumerate(extract_slugs(page), 1):
            yield row["fetch_id"], slug, row["source_id"], position, url, origin


def parse_written_reviews(page):
    for origin, selector in (
        ("block", ".reviewText, .user-review, article.review"),
        ("list", "li.review, li.comment"),
    ):
        if reviews := [
            (origin, node.text, None, None, None)
            for node in page.select(selector)
            if node.text
        ]:
            return reviews
    script = page.first("script[type=application/ld+json]")
    for review in (parse_json_object(script and "".join(script.children)) or {}).get(
        "review"
    ) or []:
        if isinstance(review, dict):
            author = review.get("author")
            name = (
                author.get("name")
                if isinstance(author, dict)
                else author if isinstance(author, str) else None
            )
            score = number((review.get("reviewRating") or {}).get("ratingValue"))
            reviews.append(
                (
                    "json_ld",
                    review.get("reviewBody"),
                    name,
                    score,
                    review.get("datePublished"),
                )
            )
    return reviews


def ap_reviews(data_dir):
    for row, page in good(entries(data_dir, "ap_reviews")):
        for position, review in enumerate(parse_written_reviews(page), 1):
            yield row["fetch_id"], position, row["source_id"], *review


def is_blocked(row):
    return row["http_code"] == 403 or any(
        marker in (row["body"] or "").lower() for marker in CHALLENGE_MARKERS
    )


def ap_collect(data_dir):
    for source_id, rows in group_by_id(
        entries(data_dir, "ap_main", "ap_recs", "ap_reviews")
    ):
        bodies = {
            row["kind"]: row["body"] for row, _ in good(rows) if not is_blocked(row)
        }
        key = f"ap_{source_id}"
        blocked_count = sum(map(is_blocked, rows))
        if "ap_main" not in bodies:
            yield key, "error", None, 0, "", blocked_count, None
            continue
        main_page, recs_page, reviews_page = (
            parse(bodies.get(kind, "")) for kind in ("ap_main", "ap_recs", "ap_reviews")
        )
        slugs = dict.fromkeys(
            entry[0] for entry in extract_slugs(main_page) + extract_slugs(recs_page)
        )
        reviews = parse_written_reviews(reviews_page)
        status = "ok" if slugs or reviews else "no_reviews"
        yield key, status, overview(main_page)[0], len(reviews), ",".join(
            slugs
        ), blocked_count, bodies["ap_main"][:20000]


def mu_collect(data_dir):
    for source_id, rows in group_by_id(entries(data_dir, "mu_main")):
        page = good(rows)[-1][1] if good(rows) else parse("")
        texts = [
            node.text
            for node in page.select(".sMemberComment, .commentText")
            if node.text
        ]
        ids = [
            link.get("href").rpartition("/series/")[2].partition("?")[0]
            for link in page.select("a[href*=/series/]")
        ]
        has_response = any(row["http_code"] is not None for row in rows)
        status = "ok" if texts or ids else "no_reviews" if has_response else "error"
        yield f"mu_{source_id}", status, len(texts), len(ids), "\n".join(
            texts
        ), ",".join(ids)


def comments(page):
    return [
        (
            text_of(node.first("a[href*=member], span.username"), None),
            " ".join(
                paragraph.text for paragraph in node.select("p") if paragraph.text
            ),
            text_of(node.first("span.date"), None),
        )
        for node in page.select("div#comments div.postbody, div#comments li.comment")
    ]


def mu_comment_threads(data_dir):
    for source_id, rows in group_by_id(entries(data_dir, "mu_comments")):
        pages = {row["page"]: comments(page) for row, page in good(rows)}
        seen = {""}
        positions = itertools.count(1)
        for page_number in itertools.takewhile(pages.__contains__, itertools.count(1)):
            for comment in pages[page_number]:
                if comment[1] not in seen:
                    yield source_id, next(positions), page_number, *comment
            seen.update(comment[1] for comment in pages[page_number])
            if len(pages[page_number]) < 100:
                break


def stream_comment_append(data_dir):
    for source_id, rows in group_by_id(entries(data_dir, "mu_comments")):
        seen = {""}
        for row, page in good(rows):
            for author, content, posted in comments(page):
                if content not in seen:
                    seen.add(content)
                    yield source_id, content, author, posted, row["fetch_id"], row[
                        "fetched_at"
                    ]


def load_latest_pages(data_dir, kind):
    """Return the latest successfully fetched version of each page of `kind`, grouped by source ID."""
    pages = defaultdict(list)
    for source_id, rows in group_by_id(entries(data_dir, kind)):
        pages[source_id] += {row["page"]: page for row, page in good(rows)}.values()
    return pages


def load_api_records(data_dir):
    for source_id, rows in group_by_id(
        entries(data_dir, "api_full", "api_recs", "api_reviews")
    ):
        responses = [
            (row, parse_json_object(row["body"]))
            for row in rows
            if row["http_code"] == 200
        ]
        pages = {
            (row["kind"], row["page"]): body
            for row, body in responses
            if body is not None
        }
        metadata = [
            body
            for row, body in responses
            if row["kind"] == "api_full" and body is not None
        ]
        page_items = [
            (kind, page["data"])
            for (kind, _), page in pages.items()
            if isinstance(page.get("data"), list)
        ]
        counts = [
            sum(len(items) for kind, items in page_items if kind == target_kind)
            for target_kind in ("api_reviews", "api_recs")
        ]
        status = (
            "partial_error"
            if not metadata
            else "ok" if metadata[-1] or any(counts) else "no_data"
        )
        yield f"mal_{source_id}", "mal_api", status, *counts


def source_record_ingest(data_dir):
    review_pages = load_latest_pages(data_dir, "mal_reviews")
    for key, _, status, _, _, _, recommendation_count, _ in mal_collect(data_dir):
        review_ids = {
            review[0]
            for page in review_pages[key.removeprefix("mal_")]
            for _, review in parse_review_blocks(page)
        }
        yield key, "mal", "ok" if review_ids else status, len(
            review_ids
        ), recommendation_count
    yield from load_api_records(data_dir)
    for key, status, _, review_count, slugs, _, _ in ap_collect(data_dir):
        yield key, "ap", status, review_count, len(slugs.split(",")) if slugs else 0
    threads = load_latest_pages(data_dir, "mu_comments")
    series = {f"mu_{source_id}": ("no_comments", 0, 0) for source_id in threads}
    series |= {row[0]: row[1:4] for row in mu_collect(data_dir)}
    for key, (status, review_count, recommendation_count) in series.items():
        thread = {
            comment
            for page in threads[key.removeprefix("mu_")]
            for comment in comments(page)
            if comment[1]
        }
        yield key, "mu", "ok" if thread else status, review_count + len(
            thread
        ), recommendation_count
    get_fetch_order = [row["fetch_id"] for row in entries(data_dir, "al_batch")].index
    _, al_rows = run_sql(data_dir, load_equivalent_statements()["al_collect"])
    al_rows.sort(key=lambda row: (row[3] != "error", get_fetch_order(row[0]), row[1]))
    yield from {row[2]: (row[2], "al", *row[3:6]) for row in al_rows}.values()


def stream_page_frontier(data_dir):
    for kind, full_page_size in {
        "chapter_feed": 1,
        "api_recs": 20,
        "api_reviews": 20,
        "mu_comments": 100,
    }.items():
        for source_id, rows in group_by_id(entries(data_dir, kind)):
            item_counts = {}
            for row in (
                row
                for row in rows
                if row["http_code"] == 200 and row["body"] and (row["page"] or 0) >= 1
            ):
                if kind == "mu_comments":
                    item_counts[row["page"]] = len(comments(parse(row["body"])))
                elif (body := parse_json_object(row["body"])) is not None:
                    item_counts[row["page"]] = (
                        len(body["data"]) if isinstance(body.get("data"), list) else 0
                    )
            pages_read, has_ended = 0, False
            while pages_read + 1 in item_counts and not has_ended:
                pages_read += 1
                has_ended = item_counts[pages_read] < full_page_size or (
                    kind,
                    pages_read,
                ) == ("api_recs", 5)
            state = ("ended", None) if has_ended else ("open", pages_read + 1)
            yield kind, source_id, *state, pages_read, sum(
                item_counts[page + 1] for page in range(pages_read)
            ), len(item_counts) - pages_read
