"""Work credits and social links for creators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, bool_or, col, concat_ws, inline, lit, when

from inkmill.functions.text import or_default
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import lookup
from inkmill.plans.documents import CREDIT_TYPES, get_current_entities, read_valid
from inkmill.sources.collections import read
from inkmill.sources.schemas import SOCIAL_FIELDS

UNKNOWN_NAME = "Unknown"


def extract_work_credits(works: DataFrame) -> DataFrame:
    """Return one row per creator and work, with merged `roles`. Requires `manga_id` and `relationships` columns."""
    relationship_arrays = project(
        works, "manga_id", creator_id="relationships.id", role="relationships.type"
    )
    roles = (when(bool_or(col("role") == role), role) for role in CREDIT_TYPES)
    return (
        relationship_arrays.select("manga_id", inline(arrays_zip("creator_id", "role")))
        .filter(col("role").isin(*CREDIT_TYPES) & (col("creator_id") != ""))
        .groupBy("creator_id", "manga_id")
        .agg(concat_ws(",", *roles).alias("roles"))
    )


def social_links(creators: DataFrame) -> DataFrame:
    """Unpivot the social fields into one row per `creator_id` and platform, dropping null or empty URLs."""
    return creators.unpivot(
        "creator_id", list(SOCIAL_FIELDS), "platform", "url"
    ).filter("url != ''")


@job
def creator_work_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one credit (author, artist or both) per creator and work, with the creator's name if stored.

    Credits are extracted from all stored versions of a work, so a credit removed in a later version is retained.
    """
    credits = extract_work_credits(
        read_valid(spark, data_dir, "manga_docs").withColumnRenamed("id", "manga_id")
    )
    creators = get_current_entities(
        read(spark, data_dir, "creator_docs"),
        "creator_id",
        stored=lit(True),
        name="data.attributes.name",
    )
    return project(
        lookup(credits, creators, "creator_id"),
        *credits.columns,
        stored=or_default("stored", False),
        creator_name=or_default("name", UNKNOWN_NAME),
    )


@job
def creator_social_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per creator and platform with a non-empty URL."""
    social_columns = {field: f"data.attributes.{field}" for field in SOCIAL_FIELDS}
    return social_links(
        get_current_entities(
            read(spark, data_dir, "creator_docs"), "creator_id", **social_columns
        )
    )
