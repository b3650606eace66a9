"""Discover works to collect from the ranking pages of the `mal` review site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from inkmill.functions.links import linked_work_id, record_key
from inkmill.functions.pages import Page, get_attribute
from inkmill.functions.text import or_default, zero_pad
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import get_earliest_per_key, get_latest_per_key, lookup
from inkmill.operators.materialize import checkpoint
from inkmill.operators.nested import unnest
from inkmill.operators.ordering import with_row_position
from inkmill.operators.paging import pages_read
from inkmill.plans.responses import FETCH_ORDER, parse_good_pages
from inkmill.plans.sites.mal import WORK_LINK_SELECTOR
from inkmill.plans.sites.records import is_successful
from inkmill.sources.collections import read
from inkmill.sources.store import Store

MAX_CONSECUTIVE_EMPTY_PAGES = 10
PADDED_ID_WIDTH = 6


def extract_ranked_ids(
    fetch_log: DataFrame, max_empty_pages: int = MAX_CONSECUTIVE_EMPTY_PAGES
) -> DataFrame:
    """Extract the distinct work ids of each crawl `run`, with the `page` and `position` of their first occurrence.

    A run ends after `max_empty_pages` consecutive pages that are missing or contain no new ids.
    """
    links = Page().select("a.hoverinfo_trigger", "td.title a", WORK_LINK_SELECTOR)
    pages = project(
        parse_good_pages(
            fetch_log.filter("source_id != '' AND page >= 1"), "mal_ranking"
        ),
        *FETCH_ORDER,
        "page",
        run="source_id",
        ids=transform(links, lambda link: linked_work_id(get_attribute(link, "href"))),
    )
    exploded_ids = unnest(
        get_latest_per_key(pages, ["run", "page"], FETCH_ORDER), "ids", "mal_id"
    ).filter("mal_id IS NOT NULL")
    first_occurrences = get_earliest_per_key(
        project(exploded_ids, "run", "mal_id", "page", place="position"),
        ["run", "mal_id"],
        ["page", "place"],
    )
    ids_before_cutoff = pages_read(
        checkpoint(first_occurrences), ["run"], patience=max_empty_pages
    )
    return with_row_position(ids_before_cutoff, ["run"], ["page", "place"]).drop(
        "place"
    )


@job
def ranking_crawl(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List each crawl's work ids in rank order, and write those not yet collected to `ranking_work_list`.

    Rankings shift during a crawl, so only the first occurrence of each id is kept. A crawl ends after ten
    consecutive pages with no new ids.
    """
    collected_records = read(spark, data_dir, "source_records").filter(
        is_successful() & col("_id").startswith("mal_")
    )
    ranked_ids = extract_ranked_ids(read(spark, data_dir, "fetch_log"))
    keyed_ids = ranked_ids.withColumn("_id", record_key(lit("mal"), "mal_id"))
    store = Store(spark, store_dir)
    ranked_works = store.table("ranked_works").replace(
        project(
            lookup(
                keyed_ids,
                project(collected_records, "_id", collected=lit(True)).distinct(),
                "_id",
            ),
            *ranked_ids.columns,
            padded_id=zero_pad("mal_id", PADDED_ID_WIDTH),
            collected=or_default("collected", False),
        )
    )
    work_list = (
        ranked_works.filter("NOT collected")
        .groupBy("mal_id")
        .agg(F.min("position").alias("best_position"))
    )
    store.table("ranking_work_list").replace(work_list)
    return ranked_works
