"""Extract overviews, recommendations and reviews from the `ap` review site, and build one record per work."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    exists,
    ifnull,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from inkmill.functions.json_text import parse_json_struct, scalar_text
from inkmill.functions.links import AP_HOST, linked_slug
from inkmill.functions.lists import (
    distinct_by,
    entry_count,
    find_first,
    if_filled,
    join_non_null,
    bind_once,
)
from inkmill.functions.pages import Page, get_attribute, is_descendant
from inkmill.functions.shapes import TEXT, record, records
from inkmill.functions.text import or_default, trimmed
from inkmill.functions.values import read_number
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.plans.responses import (
    FETCH_ORDER,
    parse_good_pages,
    is_blocked,
    filter_requests_with_ids,
    with_outline,
)
from inkmill.plans.sites.assembly import (
    LAST_REQUEST_COLUMNS,
    last_request_aggregates,
    latest_filled,
    latest_where,
    explode_page_entries,
    filter_changed_requests,
    when_page_kind,
    record_identity,
)
from inkmill.sources.collections import read
from inkmill.sources.store import Store

PAGE_KINDS = ("ap_main", "ap_recs", "ap_reviews")

# A block is treated as a recommendation block if its opening words contain one of these phrases.
RECOMMENDATION_PHRASES = ("recommend", "you might like", "similar")
OPENING_WORDS = 30
MAX_FALLBACK_LINKS = 50

# Number of characters of the raw overview page kept in each record for later inspection.
RAW_PREFIX_LENGTH = 20_000

JSON_LD_SCHEMA = record(
    review=records(
        author=VariantType(),
        reviewBody=TEXT,
        datePublished=TEXT,
        reviewRating=record(ratingValue=TEXT),
    )
)


def overview(page: Page) -> Column:
    """Extract the title, synopsis, rating, image, authors and genres from an overview page or its meta tags."""

    def get_element_value(element: Column) -> Column:
        return (
            when(element["tag"] == "meta", get_attribute(element, "content"))
            .when(element["tag"] == "img", get_attribute(element, "src"))
            .otherwise(page.text(element))
        )

    def extract_value(*selectors: str) -> Column:
        return bind_once(page.first(*selectors), get_element_value)

    def extract_names(selector: str) -> Column:
        return array_distinct(page.filled_texts(page.select(selector)))

    return struct_of(
        title=extract_value("h1", "meta[property='og:title'], meta[name='title']"),
        synopsis=or_default(
            extract_value("div.synopsis p", "meta[name='description']"), ""
        ),
        rating=extract_value(
            "div.avgRating, div.rating, span.score", "meta[itemprop='ratingValue']"
        ),
        image=extract_value(
            "meta[property='og:image']", "img.media-object, img.seriesImage"
        ),
        authors=extract_names("a[href*='/people/'], a[href*='/manga/author']"),
        genres=extract_names("a[href*='/genres/'], a[href*='/manga/genre']"),
    )


def recommendations(page: Page) -> Column:
    """Extract the distinct works linked in a page's recommendation block, or on the whole page if it has none.

    A duplicated slug keeps its first position and its last URL.
    """

    def parse_link(link: Column) -> Column:
        url = regexp_replace(trimmed(get_attribute(link, "href")), "^/", f"{AP_HOST}/")
        return struct_of(slug=linked_slug(url), url=url, link=link)

    def has_recommendation_phrase(block: Column) -> Column:
        return lower(page.opening(block, OPENING_WORDS)).rlike(
            "|".join(RECOMMENDATION_PHRASES)
        )

    def to_recommendations(links: Column, origin: str) -> Column:
        distinct_links = distinct_by(links, "slug", keep_last=True)
        return transform(
            distinct_links,
            lambda entry: entry.withField("origin", lit(origin)).dropFields("link"),
        )

    def select_recommendations(links: Column) -> Column:
        def is_recommendation_block(block: Column) -> Column:
            return has_recommendation_phrase(block) & exists(
                links, lambda entry: is_descendant(entry["link"], block)
            )

        def get_block_links(block: Column) -> Column:
            return if_filled(
                F.filter(links, lambda entry: is_descendant(entry["link"], block))
            )

        block_links = bind_once(
            find_first(page.select("section, div"), is_recommendation_block),
            get_block_links,
        )
        return coalesce(
            to_recommendations(block_links, "block"),
            F.slice(to_recommendations(links, "page"), 1, MAX_FALLBACK_LINKS),
        )

    parsed_links = transform(page.select("a[href*='/manga/']"), parse_link)
    return bind_once(
        F.filter(parsed_links, lambda entry: entry["slug"] != ""),
        select_recommendations,
    )


def reviews(page: Page) -> Column:
    """Extract reviews from a page's review blocks, falling back to its list items and then its JSON-LD."""

    def extract_html_reviews(origin: str, selector: str) -> Column:
        null_fields = dict.fromkeys(("author", "written_score", "posted"), lit(None))
        texts = if_filled(page.filled_texts(page.select(selector)))
        return transform(
            texts, lambda text: struct_of(origin=lit(origin), text=text, **null_fields)
        )

    def parse_json_ld_review(review: Column) -> Column:
        author = review["author"]
        author_name = when(schema_of_variant(author) == "STRING", author).otherwise(
            try_variant_get(author, "$.name", "variant")
        )
        return struct_of(
            origin=lit("json_ld"),
            text=review["reviewBody"],
            author=scalar_text(author_name),
            written_score=review["reviewRating"]["ratingValue"],
            posted=review["datePublished"],
        )

    json_ld = parse_json_struct(
        page.first("script[type='application/ld+json']")["source"], JSON_LD_SCHEMA
    )
    return coalesce(
        extract_html_reviews("block", ".reviewText, .user-review, article.review"),
        extract_html_reviews("list", "li.review, li.comment"),
        transform(
            F.filter(json_ld["review"], lambda review: review.isNotNull()),
            parse_json_ld_review,
        ),
        array(),
    )


def work_records(fetch_log: DataFrame) -> DataFrame:
    """Build one record per requested work from its latest unblocked page of each kind."""
    page, kind = Page(), col("kind")
    requests = filter_requests_with_ids(fetch_log, *PAGE_KINDS).withColumn(
        "blocked", is_blocked()
    )
    extracted = project(
        with_outline(requests, ~col("blocked"), worded=True),
        *FETCH_ORDER,
        "source_id",
        "kind",
        blocked_id=when(col("blocked"), col("fetch_id")),
        overview=when_page_kind(["ap_main"], overview(page)),
        raw_prefix=when_page_kind(["ap_main"], substring("body", 1, RAW_PREFIX_LENGTH)),
        reviews=when_page_kind(["ap_reviews"], reviews(page)),
        links=when_page_kind(["ap_main", "ap_recs"], recommendations(page)),
    )
    link_arrays = (
        ifnull(latest_where("links", (kind == page_kind) & isnotnull("links")), array())
        for page_kind in ("ap_main", "ap_recs")
    )
    works = extracted.groupBy("source_id").agg(
        *map(latest_filled, ("overview", "raw_prefix", "reviews")),
        *last_request_aggregates(),
        *named(links=concat(*link_arrays), blocked=count_distinct("blocked_id")),
    )
    has_overview = isnotnull("overview")
    has_entries = entry_count("reviews") + entry_count("links") > 0
    return project(
        works,
        *LAST_REQUEST_COLUMNS,
        "overview",
        "raw_prefix",
        "blocked",
        **record_identity("ap"),
        status=when(~has_overview, "error")
        .when(has_entries, "ok")
        .otherwise("no_reviews"),
        reviews=when(has_overview, col("reviews")),
        recommendations=when(has_overview, distinct_by("links", "slug")),
    )


@job
def ap_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, synopsis, rating, image, authors and genres from each stored overview page.

    Meta tags are the fallback when visible elements are missing. Challenge pages are not filtered out, so the
    output also shows what is extracted from them.
    """
    pages = parse_good_pages(read(spark, data_dir, "fetch_log"), "ap_main")
    extracted = project(
        pages, "fetch_id", "source_id", overview=overview(Page())
    ).dropDuplicates(["fetch_id"])
    concatenated_columns = {
        name: join_non_null(name, ", ") for name in ("authors", "genres")
    }
    return extracted.select("fetch_id", "source_id", "overview.*").withColumns(
        concatenated_columns
    )


@job
def ap_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recommended works, by slug, from each stored overview or recommendation page.

    `origin` indicates whether the links come from a recommendation block or, less reliably, from the
    whole page.
    """
    pages = parse_good_pages(
        read(spark, data_dir, "fetch_log"), "ap_main", "ap_recs", worded=True
    )
    exploded = explode_page_entries(pages, recommendations(Page()))
    return exploded.select("fetch_id", "slug", "source_id", "position", "url", "origin")


@job
def ap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reviews from each stored review page, with their position and origin on the page."""
    exploded = explode_page_entries(
        parse_good_pages(read(spark, data_dir, "fetch_log"), "ap_reviews"),
        reviews(Page()),
    )
    scored_reviews = exploded.withColumn("score", read_number("written_score"))
    return scored_reviews.select(
        "fetch_id",
        "position",
        "source_id",
        "origin",
        "text",
        "author",
        "score",
        "posted",
    )


@job
def ap_collect(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each work's record from its unblocked pages, and summarise all stored records.

    The site often returns challenge pages with HTTP status 200; these are counted as `blocked` and skipped. A work
    whose overview page was never fetched successfully has status 'error' and no content.
    """
    table = Store(spark, store_dir).table("ap_records", "record_key")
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
        "status",
        "overview.title",
        review_count=entry_count("reviews"),
        recommended_slugs=join_non_null("recommendations.slug", ","),
        blocked="blocked",
        raw_prefix="raw_prefix",
    )
