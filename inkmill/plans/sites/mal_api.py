"""Combine metadata and paginated recommendations and reviews from the `mal_api` JSON API into one document per work."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    from_json,
    get,
    ifnull,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from inkmill.functions.json_text import parse_json_struct
from inkmill.functions.links import mentioned_work_id
from inkmill.functions.lists import (
    optimization_barrier,
    entry_count,
    find_first,
    bind_once,
)
from inkmill.functions.shapes import TEXT, record, records
from inkmill.functions.text import or_default
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import get_latest_per_key
from inkmill.operators.materialize import checkpoint
from inkmill.operators.nested import unnest
from inkmill.operators.paging import pages_read
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.responses import (
    FETCH_ORDER,
    count_outcomes,
    has_content,
    json_outcome,
    of_kind,
    filter_requests_with_ids,
)
from inkmill.plans.sites.assembly import (
    LAST_REQUEST_COLUMNS,
    last_request_aggregates,
    latest_filled,
    latest_where,
    explode_page_entries,
    filter_changed_requests,
    record_identity,
)
from inkmill.sources.collections import read
from inkmill.sources.store import Store

ENTRIES_PER_PAGE = 20
RECOMMENDATION_PAGES = 5

# Maps each document part to the request kind that provides it.
PARTS = {
    "metadata": "api_full",
    "recommendations": "api_recs",
    "reviews": "api_reviews",
}

METADATA_RESPONSE = record(data=record(mal_id=TEXT, title=TEXT, score=TEXT))
REVIEWS_RESPONSE = record(data=records(user=TEXT, rating=TEXT, content=TEXT))
RECOMMENDATIONS_RESPONSE = record(
    data=records(
        entry=records(mal_id=TEXT, url=TEXT),
        url=TEXT,
        recommendation_url=TEXT,
        href=TEXT,
    )
)


def _with_target(fields: Column, text: Column) -> Column:
    entry = get(fields["entry"], 0)
    ids_by_location = {
        "entry": coalesce(entry["mal_id"], mentioned_work_id(entry["url"])),
        "link": coalesce(
            *(
                mentioned_work_id(fields[name])
                for name in ("url", "recommendation_url", "href")
            )
        ),
        "text": mentioned_work_id(text),
    }
    candidates = array(
        *(
            struct_of(target=target_id, place=lit(location))
            for location, target_id in ids_by_location.items()
        )
    )
    return bind_once(
        find_first(candidates, lambda candidate: candidate["target"].isNotNull()),
        lambda match: struct_of(
            rec_manga_id=match["target"],
            found_in=or_default(match["place"], "none"),
            json=text,
        ),
    )


def recommendations(body: Column) -> Column:
    """Parse a response's recommendations, each with its raw JSON and target work id; return null if malformed.

    The API may give the id in the `entry` array, in one of three URL fields, or elsewhere in the JSON text.
    """

    def extract_entries(response: Column) -> Column:
        # VARIANT sorts object keys, so parse the body again to preserve the original key order.
        raw_entries = from_json(body, "data array<string>")["data"]
        return when(
            response.isNotNull(),
            ifnull(zip_with(response["data"], raw_entries, _with_target), array()),
        )

    return bind_once(parse_json_struct(body, RECOMMENDATIONS_RESPONSE), extract_entries)


def reviews(body: Column) -> Column:
    """Parse a response's reviews; return null if the response is malformed."""
    parsed = parse_json_struct(body, REVIEWS_RESPONSE)
    return bind_once(
        parsed,
        lambda response: when(response.isNotNull(), ifnull(response["data"], array())),
    )


def metadata(body: Column) -> Column:
    """Parse a response's `data` and keep the raw body as `json`; return null if the response is malformed."""
    return bind_once(
        parse_json_struct(body, METADATA_RESPONSE),
        lambda response: response.withField("json", body),
    )


def parse_responses(fetch_log: DataFrame) -> DataFrame:
    """Return each API response with its `outcome` and, if valid, its parsed body in the matching `PARTS` column."""
    parsers = {
        "metadata": metadata,
        "recommendations": recommendations,
        "reviews": reviews,
    }
    parts = {
        name: when(has_content() & (col("kind") == kind), parsers[name](col("body")))
        for name, kind in PARTS.items()
    }
    parsed = filter_requests_with_ids(fetch_log, *PARTS.values()).withColumn(
        "parts", optimization_barrier(struct_of(**parts))
    )
    outcome = json_outcome(
        expr(" OR ".join(f"parts.{name} IS NOT NULL" for name in PARTS))
    )
    return project(
        parsed,
        *FETCH_ORDER,
        "source_id",
        "kind",
        "page",
        "http_code",
        "parts.*",
        outcome=outcome,
    )


def select_list_pages(responses: DataFrame) -> DataFrame:
    """Select each work's latest valid recommendation and review pages, stopping at a missing or partial page."""
    page_filter = f"outcome = 'good' AND (kind = 'api_reviews' OR kind = 'api_recs' AND page <= {RECOMMENDATION_PAGES})"
    pages = responses.filter(page_filter).select(
        "source_id", "kind", "page", *FETCH_ORDER, "recommendations", "reviews"
    )
    is_last_page = (
        entry_count("recommendations") + entry_count("reviews") < ENTRIES_PER_PAGE
    )
    return pages_read(
        get_latest_per_key(pages, ["source_id", "kind", "page"], FETCH_ORDER),
        ["source_id", "kind"],
        is_last_page,
    )


def _get_latest_metadata(responses: DataFrame) -> DataFrame:
    """Return each work's latest metadata or the reason it is missing, and the latest HTTP status for each part."""
    kind = col("kind")
    error_message = concat_ws(" ", "outcome", col("http_code").cast("string"))
    last_error = or_default(
        latest_where(error_message, kind == PARTS["metadata"]), "not requested"
    )
    aggregates = named(
        http=struct_of(
            **{
                name: latest_where("http_code", kind == request_kind)
                for name, request_kind in PARTS.items()
            }
        ),
        metadata_error=when(count("metadata") == 0, last_error),
    )
    return responses.groupBy("source_id").agg(
        latest_filled("metadata"), *last_request_aggregates(), *aggregates
    )


def document_status(has_entries: Column) -> Column:
    """Derive a work's status from its `metadata` and whether it has any recommendations or reviews."""
    has_data = has_entries | (entry_count(json_object_keys("metadata.json")) > 0)
    return (
        when(isnull("metadata"), "partial_error")
        .when(has_data, "ok")
        .otherwise("no_data")
    )


def build_work_documents(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one document per work, with its review count and the recommendations from a bounded number of pages."""
    recommendation_pages = collect_list(
        when(isnotnull("recommendations"), struct("page", "recommendations"))
    )
    aggregates = named(
        recommendations=flatten(sort_array(recommendation_pages)["recommendations"]),
        review_count=F.sum(entry_count("reviews")),
    )
    documents = _get_latest_metadata(responses).join(
        pages.groupBy("source_id").agg(*aggregates), "source_id", "left"
    )
    status = document_status(entry_count("recommendations") + col("review_count") > 0)
    output_columns = (
        *LAST_REQUEST_COLUMNS,
        "http",
        "metadata_error",
        "metadata",
        "recommendations",
        "review_count",
    )
    return project(
        documents.fillna({"review_count": 0}),
        *output_columns,
        **record_identity("mal"),
        status=status,
    )


@job
def api_recommendation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target work id of each API recommendation and where in the response it was found."""
    responses = of_kind(read(spark, data_dir, "fetch_log"), "api_recs").filter(
        has_content()
    )
    exploded = explode_page_entries(responses, recommendations(col("body")))
    return exploded.select(
        "fetch_id", "position", "source_id", "rec_manga_id", "found_in"
    )


@job
def api_crawl(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert one document per work from the API responses, and summarise the documents.

    Pagination starts at the first page and stops at a missing or partial page. The status is 'partial_error' if
    metadata is missing, or 'no_data' if the API returned only empty results. Reviews are unbounded, so they are
    stored by page and position in `api_reviews`, separately from the work's row in `api_documents`.
    """
    store = Store(spark, store_dir)
    table = store.table("api_documents", "record_key")
    fetch_log = filter_changed_requests(
        read(spark, data_dir, "fetch_log"), list(PARTS.values()), table
    )
    responses = checkpoint(parse_responses(fetch_log))
    pages = checkpoint(select_list_pages(responses))
    review_rows = unnest(pages, "reviews").select(
        "source_id", "page", "position", "entry.*"
    )
    with store.jointly() as commit_label:
        outcomes, *_ = run_concurrently(
            spark,
            partial(count_outcomes, responses),
            partial(table.upsert, build_work_documents(responses, pages), commit_label),
            partial(
                store.table("api_reviews", "source_id").refill,
                responses,
                review_rows,
                commit_label,
            ),
        )
    store.report("api_crawl", {"responses": outcomes})
    return project(
        table.read(),
        "record_key",
        "source_id",
        "metadata.data.title",
        "status",
        recommendation_count=entry_count("recommendations"),
        review_count="review_count",
    )
