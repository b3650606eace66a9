"""One-time backfill of the tag collection from the catalogue's full tag listing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    inline,
    isnotnull,
    map_keys,
    schema_of_variant,
    sort_array,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from inkmill.functions.lists import distinct_by, entry_count, join_non_null
from inkmill.functions.shapes import record, records
from inkmill.functions.text import null_if_empty
from inkmill.functions.values import read_integer
from inkmill.jobs import job
from inkmill.operators.columns import project, struct_of
from inkmill.operators.materialize import checkpoint
from inkmill.plans.backfill.progress import Progress, save_progress
from inkmill.plans.responses import count_outcomes, json_outcome, with_json
from inkmill.sources.collections import read
from inkmill.sources.schemas import TAG
from inkmill.sources.store import Store

LISTING_SCHEMA = record(
    data=records(id=VariantType(), attributes=TAG["attributes"].dataType)
)
LISTING_ORDER = ("fetched_at", "listing_id")


def parse_listings(tag_listings: DataFrame) -> DataFrame:
    """Parse each listing into its `outcome` and `tags`, keeping the first tag for each non-empty string id."""

    def parse_tag(element: Column) -> Column:
        tag_id = when(
            schema_of_variant(element["id"]) == "STRING",
            try_variant_get(element["id"], "$", "string"),
        )
        return struct_of(_id=null_if_empty(tag_id), attributes=element["attributes"])

    tags = distinct_by(transform("json.data", parse_tag), "_id")
    outcome = json_outcome(isnotnull("json"))
    return project(
        with_json(tag_listings, LISTING_SCHEMA),
        *LISTING_ORDER,
        tags=tags,
        outcome=outcome
    )


def seed_tags(store: Store, tag_listings: DataFrame) -> DataFrame:
    """Return the `tag_docs` table, seeding it from the earliest listing with tags if it is missing or empty."""
    table = store.table("tag_docs", "_id")
    if not table.exists() or table.read().isEmpty():
        listings = checkpoint(parse_listings(tag_listings))
        earliest_listing = (
            listings.filter(entry_count("tags") > 0).orderBy(*LISTING_ORDER).limit(1)
        )
        table.replace(earliest_listing.select(inline("tags"), *LISTING_ORDER))
        store.report(
            "tag_ingest", {"responses": count_outcomes(listings, "listing_id")}
        )
    return table.read()


@job
def tag_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Seed the store's tag collection from the earliest valid listing with tags, and return the stored tags.

    A non-empty collection is never reloaded, regardless of the saved progress. The `tags` phase is marked
    completed only while the collection contains tags.
    """
    store = Store(spark, store_dir)
    tags = seed_tags(store, read(spark, data_dir, "tag_listings"))
    save_progress(store, {"tags": Progress(completed=not tags.isEmpty())})
    return project(
        tags,
        tag_id="_id",
        name_en="attributes.name.en",
        description_en="attributes.description.en",
        tag_group="attributes.group",
        version=read_integer("attributes.version"),
        languages=join_non_null(sort_array(map_keys("attributes.name")), ","),
        listing_id="listing_id",
        fetched_at="fetched_at",
    )
