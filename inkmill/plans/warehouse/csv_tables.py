"""Tables shared by both CSV exports, using the schemas their loaders expect rather than the warehouse schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from inkmill.operators.columns import project
from inkmill.operators.nested import unnest, unnest_map, unnest_maps
from inkmill.plans.warehouse import dimensions, facts
from inkmill.sources.schemas import SOCIAL_FIELDS


def chapters(docs: DataFrame) -> DataFrame:
    """Return the chapter facts with the document's `type` as the second column and `fetched_at` unparsed."""
    chapter_facts = facts.flatten_chapters(
        docs.withColumn("as_fetched", col("fetched_at")), "type", "as_fetched"
    )
    other_columns = chapter_facts.drop("chapter_id", "fetched_at", "as_fetched").columns
    return project(chapter_facts, "chapter_id", *other_columns, fetched_at="as_fetched")


def creators(docs: DataFrame) -> DataFrame:
    """Return the creator dimension with the social columns renamed to their source field names."""
    rename_map = {dimensions.column_name(field): field for field in SOCIAL_FIELDS}
    return dimensions.flatten_creators(docs).withColumnsRenamed(rename_map)


def tags(docs: DataFrame) -> DataFrame:
    """Return one row per tag."""
    return docs.selectExpr(
        "_id AS tag_id",
        "attributes.group",
        "attributes.version",
        "attributes.name.en AS name_en",
    )


def tag_names(docs: DataFrame) -> DataFrame:
    """Explode each tag's names into one row per language."""
    names = unnest_map(docs, "attributes.name", "lang_code", "tag_name")
    return names.selectExpr("_id AS tag_id", "lang_code", "tag_name")


def group_alt_names(docs: DataFrame) -> DataFrame:
    """Explode each group's alternative names into one row per name."""
    names = unnest_maps(docs, "data.attributes.altNames", "lang_code", "alt_name")
    return names.selectExpr("data.id AS group_id", "lang_code", "alt_name")


def group_languages(docs: DataFrame) -> DataFrame:
    """Return the languages that each group translates into."""
    return project(
        unnest(docs, "data.attributes.focusedLanguages"),
        group_id="data.id",
        lang_code="entry",
    )
