"""Normalise the records extracted from each site's responses to the `source_records` schema.

Site-specific fields are mapped to a `main` map and to `reviews` and `recommendations` with common fields, so that
downstream jobs on collected records can run directly on fetch log data. For paginated lists, the latest successful
fetch of every page is used.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    max_by,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
)

from inkmill.functions.lists import distinct_by, entry_count
from inkmill.functions.pages import Page
from inkmill.functions.text import ColumnOrName, or_default, present
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, named, project, struct_of
from inkmill.operators.keyed import get_latest_per_key, union_all
from inkmill.operators.materialize import checkpoint, save_with_metrics
from inkmill.operators.parallel import run_concurrently
from inkmill.plans.responses import (
    FETCH_ORDER,
    parse_good_pages,
    has_content,
    is_blocked,
    of_kind,
    filter_requests_with_ids,
)
from inkmill.plans.sites import al, ap, mal, mal_api, mu
from inkmill.plans.sites.assembly import last_request_aggregates, record_identity
from inkmill.sources.collections import read
from inkmill.sources.schemas import SOURCE_RECORD
from inkmill.sources.store import Store

# A `record_id` is the record's last fetch id followed by this many bits to distinguish records that share it.
# Record ids therefore follow arrival order and are higher than any id assigned by the collectors.
_SERIAL_BITS = 20
_FIRST_RECORD_ID = 2**62

_MU_KINDS = ("mu_main", "mu_comments")


def _text_map(**facts: ColumnOrName) -> Column:
    """Build a map column from the keyword arguments, omitting missing values."""
    values_by_name = map_from_arrays(lit(list(facts)), array(*facts.values()))
    return map_filter(values_by_name, lambda _, value: present(value))


def _select_struct_fields(entries: ColumnOrName, **fields: str) -> Column:
    """Select and rename fields in an array of structs. `fields` maps output names to source field names."""
    return transform(
        entries,
        lambda entry: struct_of(
            **{name: entry[source_field] for name, source_field in fields.items()}
        ),
    )


def _texts_as_reviews() -> Column:
    return transform(
        "reviews", lambda text: struct_of(user=lit(None), date=lit(None), text=text)
    )


def _summarize_requests(requests: DataFrame, site: str) -> DataFrame:
    """Aggregate `requests`, which must have an `outcome`, into each work's last fetch and `http` and `errors` maps.

    Both maps are keyed by request kind: `http` holds the latest status code, and `errors` the error if none succeeded.
    """
    last_response = max_by(
        struct(col("http_code").cast("string").alias("code"), "outcome"),
        struct(*FETCH_ORDER),
    )
    last_fetch_aggregates = named(
        fetched_at=F.max("fetched_at"), fetch_id=F.max("fetch_id")
    )
    distinct_requests = requests.select(
        "source_id", "kind", *FETCH_ORDER, "http_code", "outcome"
    ).distinct()
    summary_by_kind = distinct_requests.groupBy("source_id", "kind").agg(
        *last_fetch_aggregates,
        *named(
            last=last_response,
            serial=count("*"),
            is_good=bool_or(col("outcome") == "good"),
        )
    )

    def collect_by_kind(value: Column) -> Column:
        return map_from_entries(
            sort_array(collect_list(when(value.isNotNull(), struct("kind", value))))
        )

    error = when(~col("is_good"), concat_ws(" ", "last.outcome", "last.code"))
    work_aggregates = named(
        serial=F.sum("serial"),
        http=collect_by_kind(col("last.code")),
        errors=collect_by_kind(error),
    )
    return (
        summary_by_kind.groupBy("source_id")
        .agg(*last_fetch_aggregates, *work_aggregates)
        .withColumns(record_identity(site))
    )


def _summarize_page_requests(
    fetch_log: DataFrame, site: str, kinds: Sequence[str]
) -> DataFrame:
    outcome = (
        when(is_blocked(), "blocked").when(has_content(), "good").otherwise("failed")
    )
    return _summarize_requests(
        filter_requests_with_ids(fetch_log, *kinds).withColumn("outcome", outcome), site
    )


def _collect_page_entries(pages: DataFrame, name: str, entries: Column) -> DataFrame:
    """Concatenate `entries` from the latest version of each page, in page order, into column `name` per `source_id`."""
    page_entries = project(pages, *FETCH_ORDER, "source_id", "page", entries=entries)
    sorted_pages = sort_array(collect_list(struct("page", "entries")))
    pages_by_work = get_latest_per_key(
        page_entries, ["source_id", "page"], FETCH_ORDER
    ).groupBy("source_id")
    return pages_by_work.agg(flatten(sorted_pages["entries"]).alias(name))


def _join_parts(works: DataFrame, *parts: DataFrame) -> DataFrame:
    for part in parts:
        works = works.join(part, "source_id", "left")
    return works


def _has_entries() -> Column:
    return entry_count("reviews") + entry_count("recommendations") > 0


def _build_mal_records(fetch_log: DataFrame) -> DataFrame:
    works = mal.work_records(fetch_log.filter("kind != 'mal_reviews'")).select(
        "source_id", "facts", "recommendations"
    )
    fields = {
        "reviewId": "review_id",
        "user": "author",
        "score": "score",
        "date": "posted",
        "text": "text",
    }
    reviews = _collect_page_entries(
        parse_good_pages(fetch_log, "mal_reviews"),
        "reviews",
        _select_struct_fields(mal.reviews(Page()), **fields),
    )
    return _join_parts(
        _summarize_page_requests(fetch_log, "mal", mal.PAGE_KINDS), works, reviews
    ).withColumns(
        {
            "status": when(isnotnull("facts") | _has_entries(), "ok").otherwise(
                "no_reviews"
            ),
            "main": _text_map(
                title="facts.eng_name", rating="facts.score", synopsis="facts.synopsis"
            ),
            "reviews": distinct_by("reviews", "reviewId"),
            "recommendations": _select_struct_fields(
                "recommendations",
                id="target_id",
                title="title",
                url="url",
                reason="reason",
            ),
        }
    )


def _build_mal_api_records(fetch_log: DataFrame) -> DataFrame:
    responses = checkpoint(mal_api.parse_responses(fetch_log))
    metadata_responses = project(
        responses.filter("metadata IS NOT NULL"), "source_id", *FETCH_ORDER, "metadata"
    )
    metadata = get_latest_per_key(metadata_responses, "source_id", FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    array_columns = {
        "reviews": _select_struct_fields(
            "reviews", user="user", score="rating", text="content"
        ),
        "recommendations": _select_struct_fields("recommendations", id="rec_manga_id"),
    }
    paginated_parts = (
        _collect_page_entries(responses.filter(isnotnull(name)), name, entries)
        for name, entries in array_columns.items()
    )
    return _join_parts(
        _summarize_requests(responses, "mal"), metadata, *paginated_parts
    ).withColumns(
        {
            "status": mal_api.document_status(_has_entries()),
            "main": _text_map(
                title="metadata.data.title", rating="metadata.data.score"
            ),
        }
    )


def _build_ap_records(fetch_log: DataFrame) -> DataFrame:
    works = ap.work_records(fetch_log).select(
        "source_id", "status", "overview", "reviews", "recommendations"
    )
    return _join_parts(
        _summarize_page_requests(fetch_log, "ap", ap.PAGE_KINDS), works
    ).withColumns(
        {
            "main": _text_map(
                title="overview.title",
                rating="overview.rating",
                synopsis="overview.synopsis",
            ),
            "reviews": _select_struct_fields(
                "reviews",
                user="author",
                score="written_score",
                date="posted",
                text="text",
            ),
            "recommendations": _select_struct_fields(
                "recommendations", slug="slug", url="url"
            ),
        }
    )


def _build_mu_records(fetch_log: DataFrame) -> DataFrame:
    series = mu.build_series_records(fetch_log).select(
        "source_id", "status", "reviews", "recommendations"
    )
    non_empty_comments = F.filter("comments", lambda comment: comment["content"] != "")
    comments = _select_struct_fields(
        non_empty_comments, user="author", date="posted", text="content"
    )
    threads = _collect_page_entries(
        mu.parse_comment_pages(fetch_log), "thread", comments
    )
    works = _join_parts(
        _summarize_page_requests(fetch_log, "mu", _MU_KINDS), series, threads
    )
    return works.withColumns(
        {
            "status": when(entry_count("thread") > 0, "ok").otherwise(
                or_default("status", "no_comments")
            ),
            "reviews": flatten(
                array_compact(array(_texts_as_reviews(), array_distinct("thread")))
            ),
        }
    )


def _build_al_records(fetch_log: DataFrame) -> DataFrame:
    def get_title(titles: Column) -> Column:
        return coalesce(titles["english"], titles["romaji"])

    records = al.build_work_records(fetch_log).withColumn(
        "answered", col("status") != "error"
    )
    http_code = col("http_code").cast("string")
    return get_latest_per_key(
        records, "record_key", ["answered", *FETCH_ORDER, "position"]
    ).withColumns(
        {
            "serial": col("position"),
            "http": _text_map(al_batch=http_code),
            "errors": _text_map(
                al_batch=when(
                    ~col("answered"), concat_ws(" ", lit("failed"), http_code)
                )
            ),
            "main": _text_map(title=get_title(col("title"))),
            "reviews": _texts_as_reviews(),
            "recommendations": transform(
                "recommendations",
                lambda work: struct_of(id=work.id, title=get_title(work.title)),
            ),
        }
    )


RECORD_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mal": _build_mal_records,
    "mal_api": _build_mal_api_records,
    "ap": _build_ap_records,
    "mu": _build_mu_records,
    "al": _build_al_records,
}


# Request kinds used to build each source's records.
SOURCE_KINDS = {
    "mal": mal.PAGE_KINDS,
    "mal_api": tuple(mal_api.PARTS.values()),
    "ap": ap.PAGE_KINDS,
    "mu": _MU_KINDS,
    "al": ("al_batch",),
}


def _with_subject(fetch_log: DataFrame) -> DataFrame:
    """Return the sources' requests with `origin` and `subject`, the key for requests that must be processed together.

    A subject is one work, except for `al`: only a batch's body identifies its works, so all batches share one subject.
    """
    origin = coalesce(
        *(
            when(col("kind").isin(*kinds), source)
            for source, kinds in SOURCE_KINDS.items()
        )
    )
    subject = when(origin == "al", "").otherwise(or_default("source_id", ""))
    requests = of_kind(
        fetch_log, *(kind for kinds in SOURCE_KINDS.values() for kind in kinds)
    )
    return requests.withColumns({"origin": origin, "subject": subject})


def envelopes(fetch_log: DataFrame, source: str) -> DataFrame:
    """Build a source's records in the `source_records` schema. `record_id` is deterministic for the same requests."""
    sequence_number = shiftleft("fetch_id", _SERIAL_BITS).bitwiseOR(
        col("serial") % 2**_SERIAL_BITS
    )
    id_columns = {
        "record_id": sequence_number.bitwiseOR(_FIRST_RECORD_ID),
        "_id": col("record_key"),
        "source": lit(source),
    }
    return RECORD_BUILDERS[source](fetch_log).withColumns(id_columns).to(SOURCE_RECORD)


@job
def source_record_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest each work's review site and JSON service responses from the fetch log into `source_records`.

    Returns the inserted records. Downstream jobs can read them by using the store as their data directory.
    Reruns are incremental: only works with new requests, as tracked in `ingested_requests`, are parsed.
    """
    store, fetch_log = Store(spark, store_dir), _with_subject(
        read(spark, data_dir, "fetch_log")
    )
    state_table = store.table("ingested_requests", "origin", "subject")
    changes = fetch_log.groupBy(*state_table.key).agg(*last_request_aggregates())
    changes = (
        changes.join(state_table.read(), changes.columns, "left_anti")
        if state_table.exists()
        else changes
    )
    changes, sources = save_with_metrics(changes, collect_set("origin"))
    fetch_log = (
        fetch_log.join(changes, state_table.key, "left_semi")
        if state_table.exists()
        else fetch_log
    )

    def extract_records(source: str) -> DataFrame:
        return checkpoint(envelopes(fetch_log.drop(*state_table.key), source))

    source_dfs = run_concurrently(
        spark, *(partial(extract_records, source) for source in sources)
    )
    records = union_all(
        [*source_dfs, create_literal_df(spark, [], SOURCE_RECORD.toDDL())]
    )
    inserted = store.table("source_records", "record_id").insert_absent(records)
    state_table.upsert(changes)
    return project(
        inserted,
        record_key="_id",
        source="source",
        status="status",
        review_count=entry_count("reviews"),
        recommendation_count=entry_count("recommendations"),
    )
