"""Type 2 slowly changing dimension (SCD2) tracking each work's title, status and content rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import get_latest_per_key, lookup
from inkmill.operators.materialize import checkpoint
from inkmill.operators.ordering import with_row_position
from inkmill.plans.documents import read_valid
from inkmill.plans.warehouse.dimensions import flatten_works
from inkmill.sources.store import Store

TRACKED_COLUMNS = ("title_en", "status", "content_rating")


def extract_work_states(manga_docs: DataFrame) -> DataFrame:
    """Extract the tracked columns from each document with a valid update timestamp."""
    states = flatten_works(manga_docs).select(
        "doc_id", "manga_id", "updated_at", *TRACKED_COLUMNS
    )
    return states.filter("updated_at IS NOT NULL")


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build each work's SCD2 rows in `updated_at` order, starting a new version when a tracked column changes."""
    deduplicated = get_latest_per_key(
        states, ["manga_id", "updated_at"], "doc_id"
    ).drop("doc_id")
    with_previous = with_row_position(
        deduplicated, ["manga_id"], ["updated_at"], previous=TRACKED_COLUMNS
    )
    changes = with_previous.filter(
        ~struct(*TRACKED_COLUMNS).eqNullSafe(col("previous"))
    ).select(*deduplicated.columns)
    versions = with_row_position(changes, ["manga_id"], ["updated_at"])
    end_times = project(
        versions, "manga_id", position=col("position") - 1, valid_to="updated_at"
    )
    return versions.join(end_times, ["manga_id", "position"], "left").selectExpr(
        "manga_id",
        "int(position) AS version_number",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


@job
def manga_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update the SCD2 history of titles, statuses and content ratings.

    Only works with new or changed documents are rewritten. Every processed state is persisted, so a document
    updated in place closes its previous version, and a late-arriving one is inserted in chronological order.
    """
    store = Store(spark, store_dir)
    history_table = store.table("manga_history", "manga_id")
    states_table = store.table("manga_states", "doc_id", "updated_at")
    states = new_states = extract_work_states(read_valid(spark, data_dir, "manga_docs"))
    if states_table.exists():
        new_states = checkpoint(new_states.subtract(states_table.read()))
        existing_states = lookup(
            states_table.read(),
            new_states.select("manga_id").distinct(),
            "manga_id",
            "left_semi",
        )
        states = new_states.unionByName(
            existing_states.join(new_states, states_table.key, "left_anti")
        )
    # Write the history before marking states as processed, so a failure between the upserts loses no data.
    history_table.upsert(build_scd2_versions(states))
    states_table.upsert(new_states)
    return history_table.read()
