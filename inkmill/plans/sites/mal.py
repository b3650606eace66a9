"""Parse metadata, reviews and recommendations from `mal` review site pages into one record per work."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    expr,
    get,
    ifnull,
    isnotnull,
    length,
    lit,
    map_concat,
    map_from_arrays,
    substring,
    substring_index,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType

from inkmill.functions.json_text import parse_json_struct
from inkmill.functions.links import linked_work_id
from inkmill.functions.lists import (
    distinct_by,
    entry_count,
    find_first,
    join_non_null,
    bind_once,
)
from inkmill.functions.pages import Page, get_attribute
from inkmill.functions.shapes import TEXT, record
from inkmill.functions.text import null_if_empty, or_default
from inkmill.functions.values import read_integer, read_score
from inkmill.jobs import job
from inkmill.operators.columns import project, struct_of
from inkmill.plans.responses import (
    FETCH_ORDER,
    parse_good_pages,
    filter_requests_with_ids,
    with_outline,
)
from inkmill.plans.sites.assembly import (
    LAST_REQUEST_COLUMNS,
    last_request_aggregates,
    latest_filled,
    explode_page_entries,
    filter_changed_requests,
    when_page_kind,
    record_identity,
)
from inkmill.plans.sites.records import STORED_REASON_LENGTH, STORED_REVIEW_LENGTH
from inkmill.sources.collections import read
from inkmill.sources.store import Store

PAGE_KINDS = ("mal_main", "mal_recs", "mal_reviews")

# Overview page fields and their labels, grouped by value type: text, a single link or a list of links.
TEXT_FACTS = {
    "jp_name": "Japanese:",
    "eng_name": "English:",
    "synonyms": "Synonyms:",
    "volumes": "Volumes:",
    "chapters": "Chapters:",
    "status": "Status:",
    "published": "Published:",
    "ranked": "Ranked:",
    "popularity": "Popularity:",
    "members": "Members:",
    "favorites": "Favorites:",
}
LINK_FACTS = {"type": "Type:", "demographic": "Demographic:"}
LINK_LIST_FACTS = {
    "genres": "Genres:",
    "themes": "Themes:",
    "serialization": "Serialization:",
    "authors": "Authors:",
}
FACT_COLUMNS = (
    "jp_name",
    "eng_name",
    "synonyms",
    "type",
    "volumes",
    "chapters",
    "status",
    "published",
    "genres",
    "themes",
    "demographic",
    "serialization",
    "authors",
    "score",
    "ranked",
    "popularity",
    "members",
    "favorites",
    "cover_image",
    "synopsis",
)

# Review reaction types, in the order of the site's `count` array.
REACTIONS = (
    "nice",
    "love_it",
    "funny",
    "confusing",
    "informative",
    "well_written",
    "creative",
)
_REACTION_SCHEMA = record(count=ArrayType(TEXT))

MIN_REVIEW_LENGTH = 5
MIN_TITLE_LENGTH = 2
RECOMMENDATIONS_PER_PAGE = 20

WORK_LINK_SELECTOR = "a[href*='/manga/']"
# CSS selectors for recommendation containers, in priority order.
_RECOMMENDATION_SELECTORS = (
    "div.borderClass",
    "table.anime_detail_related_anime",
    "div.spaceit_pad",
    "td",
)


def _extract_labelled_facts(page: Page, spans: Column) -> Column:
    """Return a map of labelled field values, given the page's spans as (element, text) structs."""

    def extract_facts(
        labels: dict[str, str], extract_value: Callable[[Column], Column]
    ) -> Column:
        def get_label_value(label: Column) -> Column:
            return bind_once(
                find_first(spans, lambda span: span["text"] == label)["element"],
                extract_value,
            )

        return map_from_arrays(
            lit(list(labels)), transform(lit(list(labels.values())), get_label_value)
        )

    def get_link_texts_after(label: Column) -> Column:
        return page.texts(page.among(page.later_siblings(label), "a"))

    return map_concat(
        extract_facts(TEXT_FACTS, page.text_after),
        extract_facts(LINK_FACTS, lambda label: get(get_link_texts_after(label), 0)),
        extract_facts(
            LINK_LIST_FACTS,
            lambda label: join_non_null(get_link_texts_after(label), ", "),
        ),
    )


def _image_source(image: Column) -> Column:
    return coalesce(
        null_if_empty(get_attribute(image, "src")), get_attribute(image, "data-src")
    )


def extract_work_facts(page: Page) -> Column:
    """Extract the twenty `FACT_COLUMNS` from an overview page as a map of strings, with '' for missing values."""
    spans = transform(
        page.select("span"), lambda span: struct_of(element=span, text=page.text(span))
    )
    unlabelled_facts = {
        "score": page.text(page.first("span.score-label")),
        "synopsis": page.text(page.first("span[itemprop='description']")),
        "cover_image": bind_once(
            page.first("div.leftside img.lazyload"), _image_source
        ),
    }
    facts = map_concat(
        bind_once(
            spans, lambda bound_spans: _extract_labelled_facts(page, bound_spans)
        ),
        map_from_arrays(lit(list(unlabelled_facts)), array(*unlabelled_facts.values())),
    )
    return transform_values(facts, lambda _, value: or_default(value, ""))


def _reaction_counts(reactions: Column) -> Column:
    """Return a review's reaction counts: zeros if the `count` array is missing, or null if parsing failed."""
    counts = ifnull(
        transform(reactions["count"], read_integer),
        array_repeat(lit(0), len(REACTIONS)),
    )
    return when(reactions.isNotNull(), counts)


def _parse_review(page: Page, block: Column, index: Column) -> Column:
    """Parse a review block into a struct, using fallback selectors to support both site layouts."""

    def extract_fields(descendants: Column) -> Column:
        def select_text(*selectors: str) -> Column:
            return or_default(page.text(page.first(*selectors, among=descendants)), "")

        def select_attribute(name: str, *selectors: str) -> Column:
            return or_default(
                get_attribute(page.first(*selectors, among=descendants), name), ""
            )

        return struct_of(
            block_number=index + 1,
            review_id=substring_index(
                select_attribute("href", "div.open a", "a[href*='/reviews/']"), "/", -1
            ),
            text=substring(
                select_text("div.text", "div.review-body"), 1, STORED_REVIEW_LENGTH
            ),
            author=select_text("div.username a", "div.reviewer a"),
            score=bind_once(
                select_text("div.rating span.num", "div.score"), read_score
            ),
            posted=select_text("div.update_at", "div.date"),
            progress=select_text(".tag.preliminary span"),
            verdict=select_text(".tag.recommended"),
            profile_url=select_attribute("href", "div.thumb a", "div.reviewer a"),
            profile_image=select_attribute("src", "div.thumb img", "div.reviewer img"),
            reactions=bind_once(
                parse_json_struct(
                    get_attribute(block, "data-reactions"), _REACTION_SCHEMA
                ),
                _reaction_counts,
            ),
        )

    return bind_once(page.inside(block), extract_fields)


def reviews(page: Page) -> Column:
    """Extract a page's reviews, dropping those with no id or with text shorter than `MIN_REVIEW_LENGTH`."""
    blocks = page.select("div.review-element", "div.borderDark")
    parsed_reviews = transform(
        blocks, lambda block, index: _parse_review(page, block, index)
    )
    return F.filter(
        parsed_reviews,
        lambda review: (review["review_id"] != "")
        & (length(review["text"]) >= MIN_REVIEW_LENGTH),
    )


def recommendations(page: Page) -> Column:
    """Extract the first distinct recommended works on a page, each with the reason adjacent to its link."""

    def prioritise_links(links: Column) -> Column:
        fallback_links = F.filter(
            links, lambda link: ~get_attribute(link, "href").rlike("/reviews|/userrecs")
        )
        return concat(
            *(
                page.among(links, f"{selector} a")
                for selector in _RECOMMENDATION_SELECTORS
            ),
            fallback_links,
        )

    def parse_target(link: Column) -> Column:
        href = get_attribute(link, "href")
        return struct_of(
            target_id=linked_work_id(href), title=page.text(link), url=href, link=link
        )

    def with_reason(entry: Column) -> Column:
        sibling = page.next_sibling(
            ifnull(
                page.closest(entry["link"], "td"), page.closest(entry["link"], "div")
            )
        )
        reason = substring(or_default(page.text(sibling), ""), 1, STORED_REASON_LENGTH)
        return entry.withField("reason", reason).dropFields("link")

    targets = transform(
        bind_once(page.select(WORK_LINK_SELECTOR), prioritise_links), parse_target
    )
    titled_targets = F.filter(
        targets, lambda entry: length(entry["title"]) >= MIN_TITLE_LENGTH
    )
    return transform(
        F.slice(distinct_by(titled_targets, "target_id"), 1, RECOMMENDATIONS_PER_PAGE),
        with_reason,
    )


def work_records(fetch_log: DataFrame) -> DataFrame:
    """Build one record per requested work from its latest overview, recommendation and first review pages."""
    page = Page()
    requests = filter_requests_with_ids(fetch_log, *PAGE_KINDS)
    extracted = project(
        with_outline(requests, expr("kind != 'mal_reviews' OR page = 1")),
        *FETCH_ORDER,
        "source_id",
        facts=when_page_kind(["mal_main"], extract_work_facts(page)),
        reviews=when_page_kind(["mal_reviews"], reviews(page)),
        recommendations=when_page_kind(["mal_recs"], recommendations(page)),
    )
    content_columns = ("facts", "reviews", "recommendations")
    works = extracted.groupBy("source_id").agg(
        *last_request_aggregates(), *map(latest_filled, content_columns)
    )
    has_data = isnotnull("facts") | (
        entry_count("reviews") + entry_count("recommendations") > 0
    )
    status = when(has_data, "ok").otherwise("no_reviews")
    return project(
        works,
        *LAST_REQUEST_COLUMNS,
        *content_columns,
        **record_identity("mal"),
        status=status,
    )


@job
def mal_work_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twenty metadata fields from each stored overview page.

    Values are kept as raw strings, such as '1,558' or 'Unknown'. Missing values are ''.
    """
    pages = parse_good_pages(read(spark, data_dir, "fetch_log"), "mal_main")
    extracted = project(
        pages, "fetch_id", "source_id", facts=extract_work_facts(Page())
    ).dropDuplicates(["fetch_id"])
    return extracted.select(
        "fetch_id", "source_id", *(f"facts.{name}" for name in FACT_COLUMNS)
    )


@job
def mal_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reviews from each stored review page, with author, score and reaction counts.

    `position` is the review's block number on the page, so blocks dropped for a missing id or short text leave gaps.
    """
    return explode_page_entries(
        parse_good_pages(read(spark, data_dir, "fetch_log"), "mal_reviews"),
        reviews(Page()),
    ).selectExpr(
        "fetch_id",
        "block_number AS position",
        "source_id",
        "review_id",
        "text",
        "author",
        "score",
        "posted",
        "progress",
        "verdict",
        "profile_url",
        "profile_image",
        *(f"get(reactions, {index}) AS {name}" for index, name in enumerate(REACTIONS)),
    )


@job
def mal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to twenty distinct recommended works, with reasons, from each stored recommendation page."""
    exploded = explode_page_entries(
        parse_good_pages(read(spark, data_dir, "fetch_log"), "mal_recs"),
        recommendations(Page()),
    )
    return exploded.select(
        "fetch_id", "position", "source_id", "target_id", "title", "url", "reason"
    )


@job
def mal_collect(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert one record per work with its metadata, reviews and recommendations, and summarise the records.

    Each record is built from the latest valid overview, recommendation and first review pages. Its status is 'ok'
    if any of them yielded data, and 'no_reviews' otherwise.
    """
    table = Store(spark, store_dir).table("mal_records", "record_key")
    table.upsert(
        work_records(
            filter_changed_requests(
                read(spark, data_dir, "fetch_log"), PAGE_KINDS, table
            )
        )
    )
    return project(
        table.read(),
        "record_key",
        "source_url",
        "status",
        "facts.eng_name",
        "facts.score",
        review_count=entry_count("reviews"),
        recommendation_count=entry_count("recommendations"),
        recommended_ids=join_non_null("recommendations.target_id", ","),
    )
