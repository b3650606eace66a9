"""Shared helpers for site jobs: exploding page entries and assembling one record from multiple responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from inkmill.functions.links import record_key, work_url
from inkmill.operators.columns import named, project
from inkmill.operators.materialize import save
from inkmill.operators.nested import unnest
from inkmill.plans.responses import FETCH_ORDER, filter_requests_with_ids
from inkmill.sources.store import Table

LAST_REQUEST_COLUMNS = ("fetched_at", "last_fetch_id", "request_digest")


def when_page_kind(kinds: Sequence[str], value: Column) -> Column:
    """Return `value` for pages of the given kinds that have a parsed `outline`, and null otherwise."""
    return when(col("kind").isin(*kinds) & isnotnull("outline"), value)


def explode_page_entries(pages: DataFrame, entries: Column) -> DataFrame:
    """Deduplicate responses and explode `entries` into `fetch_id`, `source_id`, `position` and the struct fields."""
    page_entries = project(
        pages, "fetch_id", "source_id", entries=entries
    ).dropDuplicates(["fetch_id"])
    return unnest(page_entries, "entries").select(
        "fetch_id", "source_id", "position", "entry.*"
    )


def latest_where(value: Column | str, condition: Column) -> Column:
    """Return an aggregate for `value` in the latest row matching `condition`, or null if no row matches."""
    return max_by(value, when(condition, struct(*FETCH_ORDER)))


def latest_filled(name: str) -> Column:
    """Return an aggregate for a column's latest non-null value, aliased to the column name."""
    return latest_where(name, isnotnull(name)).alias(name)


def last_request_aggregates() -> list[Column]:
    """Return the aggregates for `LAST_REQUEST_COLUMNS`, which track the log entries a record was built from.

    The digest changes with every new entry, including late-arriving entries with a lower id.
    """
    digest = F.sum(F.hash("fetch_id"))
    return named(
        fetched_at=F.max("fetched_at"),
        last_fetch_id=F.max("fetch_id"),
        request_digest=digest,
    )


def filter_changed_requests(
    fetch_log: DataFrame, kinds: Sequence[str], records_table: Table
) -> DataFrame:
    """Return all log entries for works whose requests of these kinds are not reflected in a stored record.

    This lets a rerun parse only what changed. The ids are materialized first so Spark knows if it can broadcast them.
    """
    if not records_table.exists():
        return fetch_log
    request_summary = (
        filter_requests_with_ids(fetch_log, *kinds)
        .groupBy("source_id")
        .agg(*last_request_aggregates())
    )
    changed_works = request_summary.join(
        records_table.read(), ["source_id", *LAST_REQUEST_COLUMNS], "left_anti"
    )
    return fetch_log.join(
        save(changed_works.select("source_id")), "source_id", "left_semi"
    )


def record_identity(site: str) -> dict[str, Column]:
    """Return the columns that identify a record's site and work, derived from its `source_id`."""
    return {
        "record_key": record_key(lit(site), "source_id"),
        "source_id": col("source_id"),
        "source_url": work_url(site, "source_id"),
    }
