"""Build series records and comment threads from `mu` review site pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    count,
    rank,
    transform,
    when,
)

from inkmill.functions.links import extract_series_id
from inkmill.functions.lists import entry_count, join_non_null, bind_once
from inkmill.functions.pages import Page, get_attribute
from inkmill.functions.text import or_default
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.materialize import checkpoint
from inkmill.operators.nested import unnest
from inkmill.operators.ordering import with_row_position
from inkmill.operators.paging import pages_read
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
    filter_changed_requests,
    record_identity,
)
from inkmill.sources.collections import read
from inkmill.sources.store import Store

COMMENTS_PER_PAGE = 100

# Matches comments in both site layouts.
COMMENT_SELECTOR = "div#comments div.postbody, div#comments li.comment"


def build_series_records(fetch_log: DataFrame) -> DataFrame:
    """Build one record per requested series, with the comments and linked series from its latest page."""

    def parse_series_link(link: Column) -> Column:
        href = get_attribute(link, "href")
        return struct_of(id=extract_series_id(href), url=href)

    page = Page()
    extracted = project(
        with_outline(filter_requests_with_ids(fetch_log, "mu_main")),
        *FETCH_ORDER,
        "source_id",
        "http_code",
        reviews=page.filled_texts(page.select(".sMemberComment, .commentText")),
        recommendations=transform(
            page.select("a[href*='/series/']"), parse_series_link
        ),
    )
    works = extracted.groupBy("source_id").agg(
        *map(latest_filled, ("reviews", "recommendations")),
        *last_request_aggregates(),
        count("http_code").alias("answers"),
    )
    has_data = entry_count("reviews") + entry_count("recommendations") > 0
    status = (
        when(has_data, "ok").when(col("answers") == 0, "error").otherwise("no_reviews")
    )
    return project(
        works,
        *LAST_REQUEST_COLUMNS,
        "reviews",
        "recommendations",
        **record_identity("mu"),
        status=status,
    )


def parse_comment_pages(fetch_log: DataFrame) -> DataFrame:
    """Parse the `comments` on each valid comment page, in either site layout. Empty comments are included."""
    page = Page()

    def parse_comment(descendants: Column) -> Column:
        return struct_of(
            author=page.text(
                page.first("a[href*='member'], span.username", among=descendants)
            ),
            content=join_non_null(page.filled_texts(page.among(descendants, "p")), " "),
            posted=page.text(page.first("span.date", among=descendants)),
        )

    blocks = page.select(COMMENT_SELECTOR)
    return project(
        parse_good_pages(fetch_log.filter("source_id != ''"), "mu_comments"),
        *FETCH_ORDER,
        "source_id",
        "page",
        comments=transform(
            blocks, lambda block: bind_once(page.inside(block), parse_comment)
        ),
    )


def extract_non_empty_comments(pages: DataFrame) -> DataFrame:
    """Return one row per non-empty comment, with its position on the page as `place`."""
    comments = project(
        unnest(pages, "comments"),
        *FETCH_ORDER,
        "source_id",
        "page",
        "entry.*",
        place="position",
    )
    return comments.filter("content != ''")


def select_thread_pages(fetch_log: DataFrame) -> DataFrame:
    """Select each series' latest valid comment pages, from the first page until one is missing or partial."""
    latest_pages = checkpoint(
        get_latest_per_key(
            parse_comment_pages(fetch_log), ["source_id", "page"], FETCH_ORDER
        )
    )
    return pages_read(
        latest_pages, ["source_id"], is_last=array_size("comments") < COMMENTS_PER_PAGE
    )


def deduplicate_thread_comments(pages: DataFrame) -> DataFrame:
    """Deduplicate each series' comments across pages and assign each a `position` in the thread.

    Page boundaries shift as a thread grows, so comments whose content appears on an earlier page are dropped.
    """
    # Spark also applies the rank filter before the shuffle, which reduces skew from frequently repeated content.
    page_rank = rank().over(Window.partitionBy("source_id", "content").orderBy("page"))
    deduplicated = (
        extract_non_empty_comments(pages)
        .withColumn("page_rank", page_rank)
        .filter("page_rank = 1")
    )
    numbered = with_row_position(
        deduplicated.drop("page_rank", *FETCH_ORDER), ["source_id"], ["page", "place"]
    )
    return numbered.select(
        "source_id", "position", "page", "author", "content", "posted"
    )


def build_thread_records(
    fetch_log: DataFrame, pages: DataFrame, comments: DataFrame
) -> DataFrame:
    """Build one record per requested series, with its status, last page read and comment count."""
    all_forbidden = bool_and(col("http_code") == 403)
    threads = (
        filter_requests_with_ids(fetch_log, "mu_comments")
        .groupBy("source_id")
        .agg(*last_request_aggregates(), *named(forbidden=all_forbidden))
        .join(
            pages.groupBy("source_id").agg(F.max("page").alias("last_page")),
            "source_id",
            "left",
        )
        .join(comments.groupBy("source_id").count(), "source_id", "left")
    )
    status = (
        when(col("count") > 0, "ok")
        .when(col("forbidden"), "forbidden")
        .otherwise("no_comments")
    )
    derived_columns = {
        **record_identity("mu"),
        "status": status,
        "comment_count": or_default("count", 0),
    }
    return project(threads, *LAST_REQUEST_COLUMNS, "last_page", **derived_columns)


@job
def mu_collect(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert one record per series with its comments and linked series, and summarise the records.

    A series has status 'error' if none of its requests received an HTTP response.
    """
    table = Store(spark, store_dir).table("mu_records", "record_key")
    table.upsert(
        build_series_records(
            filter_changed_requests(
                read(spark, data_dir, "fetch_log"), ["mu_main"], table
            )
        )
    )
    return project(
        table.read(),
        "record_key",
        "status",
        review_count=entry_count("reviews"),
        recommendation_count=entry_count("recommendations"),
        review_texts=join_non_null("reviews", "\n"),
        recommended_ids=join_non_null("recommendations.id", ","),
    )


@job
def mu_comment_threads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite each series' stored comment thread from its fetched pages, and return all comments with positions.

    Pagination starts at the first page and stops at a missing or partial page. `mu_threads` has one record per
    series, with status 'forbidden' if every response was HTTP 403. `mu_thread_comments` has one row per comment.
    """
    store = Store(spark, store_dir)
    threads_table = store.table("mu_threads", "record_key")
    comments_table = store.table("mu_thread_comments", "source_id")
    fetch_log = filter_changed_requests(
        read(spark, data_dir, "fetch_log"), ["mu_comments"], threads_table
    )
    pages = select_thread_pages(fetch_log)
    with store.jointly() as commit_label:
        written_comments = comments_table.refill(
            filter_requests_with_ids(fetch_log, "mu_comments"),
            deduplicate_thread_comments(pages),
            commit_label,
        )
        threads_table.upsert(
            build_thread_records(fetch_log, pages, written_comments), commit_label
        )
    return comments_table.read()
