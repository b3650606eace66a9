"""Record linkage: propose missing links between catalogue works and review-site records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    expr,
    ifnull,
    length,
    lower,
    map_filter,
    map_keys,
    regexp_replace,
    sort_array,
    trim,
)

from inkmill.functions.links import source_to_site
from inkmill.functions.text import present
from inkmill.jobs import job
from inkmill.operators.keyed import join_skewed
from inkmill.operators.materialize import checkpoint
from inkmill.operators.similarity import find_similar_pairs
from inkmill.plans.documents import get_current_works
from inkmill.plans.sites.records import latest_records
from inkmill.sources.collections import read

MIN_TITLE_LENGTH = 3


def normalize_title(title: Column | str) -> Column:
    """Normalize a title to lowercase ASCII alphanumeric tokens separated by single spaces."""
    return lower(trim(regexp_replace(title, "[^A-Za-z0-9]+", " ")))


def find_link_candidates(
    manga_docs: DataFrame, source_records: DataFrame, threshold: float
) -> DataFrame:
    """Return work-record pairs with similar titles, where the work has no link to the record's site.

    Titles are deduplicated before comparison, and only the matches are joined back to their works and records.
    """
    linked_sites = map_keys(
        map_filter("attributes.links", lambda _, site_id: present(site_id))
    )
    works = get_current_works(
        manga_docs,
        work_title=normalize_title("attributes.title.en"),
        linked_sites=sort_array(ifnull(linked_sites, array())),
    ).filter(length("work_title") >= MIN_TITLE_LENGTH)
    records = latest_records(
        source_records.filter("status = 'ok' AND main.title != ''"),
        record_title=normalize_title("main.title"),
        site=source_to_site("source"),
    ).filter(length("record_title") >= MIN_TITLE_LENGTH)
    works = checkpoint(works)
    records = checkpoint(records)

    work_join_keys = ["work_title", "linked_sites"]
    record_join_keys = ["record_title", "site"]
    matches = find_similar_pairs(
        works.select(*work_join_keys).distinct(),
        "work_title",
        records.select(*record_join_keys).distinct(),
        "record_title",
        threshold,
        condition=expr("NOT array_contains(linked_sites, site)"),
    )
    pairs = join_skewed(
        checkpoint(join_skewed(checkpoint(matches), works, work_join_keys)),
        records,
        record_join_keys,
    )
    return pairs.select("manga_id", "record_key", "site", "similarity")


@job
def title_link_candidates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Propose missing links between works and review-site records by fuzzy title matching.

    Titles are compared by trigram similarity, which tolerates misspellings. The results are candidates for editorial
    review: a work or record may appear in several pairs.
    """
    return find_link_candidates(
        read(spark, data_dir, "manga_docs"),
        read(spark, data_dir, "source_records"),
        threshold,
    )
