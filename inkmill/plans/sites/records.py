"""Query the log of collected site records for reviews, recommendations and links to the catalogue.

The log contains every collection attempt for a work. Each job documents which attempt it uses per record key `_id`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    desc,
    sort_array,
    substring,
    transform,
)

from inkmill.functions.links import linked_target, record_key, source_to_site
from inkmill.functions.lists import distinct_by, entry_count, join_non_null
from inkmill.functions.text import ColumnOrName, collapsed, null_if_empty, trimmed
from inkmill.functions.values import read_number, read_score
from inkmill.jobs import job
from inkmill.operators.columns import named, project, struct_of
from inkmill.operators.keyed import (
    join_skewed,
    get_latest_per_key,
    lookup,
    top_per_group,
)
from inkmill.operators.materialize import checkpoint
from inkmill.operators.nested import unnest, unnest_map
from inkmill.plans.documents import REVIEW_SITES, get_current_works, get_latest_stats
from inkmill.sources.collections import read

RECORD_ORDER = ("fetched_at", "record_id")
STORED_REVIEW_LENGTH = 3000
STORED_REASON_LENGTH = 200


def is_successful() -> Column:
    """Return whether an attempt fetched its work successfully, with or without reviews."""
    return col("status").isin("ok", "no_reviews")


def latest_records(
    attempts: DataFrame, /, *columns: ColumnOrName, **derived_columns: ColumnOrName
) -> DataFrame:
    """Select the given columns from the latest attempt for each `record_key`."""
    return get_latest_per_key(
        project(attempts, *RECORD_ORDER, *columns, record_key="_id", **derived_columns),
        "record_key",
        RECORD_ORDER,
    )


def get_latest_reviews(source_records: DataFrame) -> DataFrame:
    """Return one row per `review` from each record's latest attempt that has reviews."""
    records = latest_records(
        source_records.filter(entry_count("reviews") > 0), "source", "reviews"
    )
    return unnest(records, "reviews", "review").select(
        "record_key", "position", "source", "review"
    )


@job
def source_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the reviews from all sites into one table, with numeric scores and normalised text.

    Each record's latest attempt with reviews is used, so a later failure does not discard data.
    """
    return project(
        get_latest_reviews(read(spark, data_dir, "source_records")),
        "record_key",
        "position",
        "source",
        review_id="review.reviewId",
        author="review.user",
        score=read_score(trimmed("review.score")),
        posted="review.date",
        text=null_if_empty(
            substring(collapsed("review.text"), 1, STORED_REVIEW_LENGTH)
        ),
    )


def get_recommended_targets(source_records: DataFrame) -> DataFrame:
    """Return one row per distinct target from each record's latest attempt that has recommendations."""

    def parse_target(entry: Column) -> Column:
        return struct_of(
            target_id=coalesce(
                null_if_empty(entry["id"]),
                null_if_empty(entry["slug"]),
                linked_target(entry["url"]),
            ),
            title=entry["title"],
            url=entry["url"],
            reason=substring(entry["reason"], 1, STORED_REASON_LENGTH),
        )

    records = latest_records(
        source_records.filter(entry_count("recommendations") > 0),
        "source",
        "recommendations",
    )
    targets = unnest(
        records, distinct_by(transform("recommendations", parse_target), "target_id")
    )
    return targets.select(
        "record_key",
        "entry.target_id",
        "position",
        "source",
        "entry.title",
        "entry.url",
        "entry.reason",
    )


@job
def source_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the recommendations from all sites into one table, resolving targets by id, slug or URL.

    Each record's latest attempt with recommendations is used, so a later failure does not discard data. Targets
    are deduplicated within each record.
    """
    return get_recommended_targets(read(spark, data_dir, "source_records"))


@job
def most_reviewed_works(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the `count` most reviewed works per source, using each work's latest attempt with status 'ok'."""
    attempts = read(spark, data_dir, "source_records").filter("status = 'ok'")
    records = latest_records(
        attempts,
        "source",
        title="main.title",
        review_count=entry_count("reviews.reviewId"),
    )
    top_works = top_per_group(
        records.filter("review_count > 0"),
        "source",
        [desc("review_count"), "record_key"],
        count,
    )
    return top_works.select("source", "position", "record_key", "title", "review_count")


@job
def recommenders_of_work(
    spark: SparkSession, data_dir: str, *, site: str = "mal", site_id: str = "20"
) -> DataFrame:
    """Return the works on `site` that recommend `site_id`, using each work's latest attempt with status 'ok'."""
    attempts = read(spark, data_dir, "source_records").filter(
        (source_to_site("source") == site) & (col("status") == "ok")
    )
    records = latest_records(attempts, title="main.title", targets="recommendations.id")
    return project(
        records.filter(array_contains("targets", site_id)),
        "record_key",
        "title",
        first_position=array_position("targets", site_id).cast("int"),
        matches=entry_count(F.filter("targets", lambda target: target == site_id)),
        recommendation_count=entry_count("targets"),
    )


def extract_site_links(manga_docs: DataFrame, limit: int | None = None) -> DataFrame:
    """Return one row per work and review `site` linked from its current document, with the site's `record_key`.

    If `limit` is set, only the first `limit` works with links are included, in insertion order.
    """
    works = get_current_works(manga_docs, "attributes.links").filter(
        "links IS NOT NULL"
    )
    links = unnest_map(
        works if limit is None else works.orderBy("doc_id").limit(limit),
        "links",
        "site",
        "link",
    )
    site_ids = project(
        links.filter(col("site").isin(*REVIEW_SITES)),
        "manga_id",
        "site",
        site_id=trimmed("link"),
    )
    return site_ids.filter("site_id != ''").withColumn(
        "record_key", record_key(col("site"), "site_id")
    )


@job
def source_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each work to its record on every linked review site, with both the site and catalogue ratings.

    Each record's latest successful attempt is used. Unmatched links are kept with `matched` set to false;
    `site_collection_plan` lists them for the collectors.
    """
    records = latest_records(
        read(spark, data_dir, "source_records").filter(is_successful()),
        site_title="main.title",
        site_rating=read_number("main.rating"),
        review_count=entry_count("reviews.reviewId"),
    )
    ratings = get_latest_stats(read(spark, data_dir, "stat_docs"), "rating_avg")
    links = extract_site_links(read(spark, data_dir, "manga_docs")).join(
        ratings, "manga_id", "left"
    )
    return lookup(links, records, "record_key").selectExpr(
        "manga_id",
        "site",
        "site_id",
        "record_id IS NOT NULL AS matched",
        "record_id",
        "site_title",
        "site_rating",
        "review_count",
        "rating_avg AS catalogue_rating",
    )


@job
def catalogue_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map review site recommendations to pairs of catalogue works, listing the sites that support each pair.

    A recommendation pairs every work linked to its source record with every other work linked to its target.
    """
    manga_docs = read(spark, data_dir, "manga_docs")
    links = checkpoint(
        extract_site_links(manga_docs).select("manga_id", "site", "record_key")
    )
    targets = checkpoint(
        get_recommended_targets(read(spark, data_dir, "source_records")).select(
            "record_key", "target_id"
        )
    )
    work_targets = join_skewed(links, targets, "record_key")
    keyed_by_target = checkpoint(
        project(
            work_targets,
            "manga_id",
            "site",
            record_key=record_key(col("site"), "target_id"),
        )
    )
    pairs = join_skewed(
        keyed_by_target,
        project(links, "record_key", recommended_id="manga_id"),
        "record_key",
    )

    sites = sort_array(collect_set("site"))
    by_pair = pairs.filter("manga_id != recommended_id").groupBy(
        "manga_id", "recommended_id"
    )
    pair_sites = by_pair.agg(
        *named(sites=join_non_null(sites, ","), site_count=entry_count(sites))
    )
    titles = get_current_works(manga_docs, recommended_title="attributes.title.en")
    pairs_with_titles = lookup(
        pair_sites,
        titles.withColumnRenamed("manga_id", "recommended_id"),
        "recommended_id",
    )
    return pairs_with_titles.select(
        "manga_id", "recommended_id", "recommended_title", "sites", "site_count"
    )
