"""Extract records from the `al` review service, which returns a batch of works per response."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    split,
    transform,
    when,
)

from inkmill.functions.lists import entry_count, join_non_null
from inkmill.functions.shapes import TEXT, TEXT_MAP, record, records
from inkmill.functions.text import null_if_empty
from inkmill.jobs import job
from inkmill.operators.columns import project, struct_of
from inkmill.operators.nested import unnest
from inkmill.plans.responses import FETCH_ORDER, of_kind, with_json
from inkmill.plans.sites.assembly import record_identity
from inkmill.sources.collections import read
from inkmill.sources.store import Store

_MEDIA_SCHEMA = records(
    id=TEXT,
    title=TEXT_MAP,
    recommendations=record(
        edges=records(node=record(mediaRecommendation=record(id=TEXT, title=TEXT_MAP)))
    ),
    reviews=record(nodes=records(summary=TEXT, body=TEXT)),
)
BATCH_RESPONSE = record(data=record(Page=record(media=_MEDIA_SCHEMA)))


def _drop_null_ids(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry["id"].isNotNull())


def _review_text(review: Column) -> Column:
    return coalesce(null_if_empty(review["summary"]), null_if_empty(review["body"]))


def _media_to_record(media: Column) -> Column:
    return struct_of(
        source_id=media["id"],
        title=media["title"],
        reviews=array_compact(transform(media["reviews"]["nodes"], _review_text)),
        recommendations=_drop_null_ids(
            media["recommendations"]["edges"]["node"]["mediaRecommendation"]
        ),
    )


def _empty_record(source_id: Column) -> Column:
    return struct_of(
        source_id=source_id,
        title=lit(None),
        reviews=lit(None),
        recommendations=lit(None),
    )


def build_work_records(fetch_log: DataFrame) -> DataFrame:
    """Build one record per work in each response. A failed response yields an error record per requested id."""
    parsed_records = transform(
        _drop_null_ids(col("json.data.Page.media")), _media_to_record
    )
    error_records = transform(array_remove(split("source_id", ","), ""), _empty_record)
    batches = project(
        with_json(of_kind(fetch_log, "al_batch"), BATCH_RESPONSE),
        *FETCH_ORDER,
        "http_code",
        failed=isnull("json"),
        works=when(isnull("json"), error_records).otherwise(parsed_records),
    )
    works = unnest(batches.dropDuplicates(["fetch_id"]), "works")
    works = works.select(*FETCH_ORDER, "http_code", "position", "failed", "entry.*")
    has_entries = entry_count("reviews") + entry_count("recommendations") > 0
    status = (
        when(col("failed"), "error").when(has_entries, "ok").otherwise("no_reviews")
    )
    return project(
        works,
        *works.drop("failed", "source_id").columns,
        **record_identity("al"),
        status=status,
    )


@job
def al_collect(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert a record for each work in the batch responses not yet stored, and summarise all stored records.

    A review's text is its summary, falling back to its body if the summary is empty. When a batch fails, each
    requested id gets an error record to distinguish it from ids that were never requested.
    """
    table = Store(spark, store_dir).table("al_records", "fetch_id")
    table.insert_absent(build_work_records(read(spark, data_dir, "fetch_log")))
    return project(
        table.read(),
        "fetch_id",
        "position",
        "record_key",
        "status",
        review_count=entry_count("reviews"),
        recommendation_count=entry_count("recommendations"),
        review_texts=join_non_null("reviews", "\n"),
        recommended_ids=join_non_null("recommendations.id", ","),
    )
