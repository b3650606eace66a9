"""Bridge tables that flatten the arrays and maps nested in documents into one row per entry.

`position` is the entry's 1-based index in the unfiltered array, which distinguishes duplicate entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from inkmill.functions.text import ascii_only, or_default, replaced, without_controls
from inkmill.functions.values import read_integer, read_time
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import union_all
from inkmill.operators.nested import unnest, unnest_map, unnest_maps
from inkmill.plans.documents import chapter_id, read_valid


def work_relationships(manga_docs: DataFrame) -> DataFrame:
    """Explode each work document's relationships to creators, covers and other works."""
    return project(
        unnest(manga_docs, "relationships"),
        doc_id="_id",
        position="position",
        manga_id="id",
        related_id="entry.id",
        related_type="entry.type",
        related_role="entry.related",
        rel_created_at=read_time("entry.attributes.createdAt"),
        rel_updated_at=read_time("entry.attributes.updatedAt"),
        rel_version=read_integer("entry.attributes.version"),
        rel_volume="entry.attributes.volume",
        rel_name="entry.attributes.name",
        rel_file_name="entry.attributes.fileName",
    )


def work_tag_entries(manga_docs: DataFrame) -> DataFrame:
    """Explode each work document's tags, leaving their values unchanged."""
    return project(
        unnest(manga_docs.select("_id", "id", "attributes.tags"), "tags"),
        doc_id="_id",
        position="position",
        manga_id="id",
        tag_id="entry.id",
        tag_name_en="entry.attributes.name.en",
        tag_group="entry.attributes.group",
    )


def work_tags(manga_docs: DataFrame) -> DataFrame:
    """Return the tag entries that have a non-empty id."""
    return work_tag_entries(manga_docs).filter("tag_id != ''")


def flatten_work_texts(manga_docs: DataFrame) -> DataFrame:
    """Flatten each work document's alternative titles, descriptions and links, stripping control characters."""
    maps_by_kind = {
        "alt_title": col("attributes.altTitles"),
        "description": array("attributes.description"),
        "link": array("attributes.links"),
    }
    entries = union_all(
        unnest_maps(
            project(manga_docs, "_id", "id", kind=lit(kind), maps=maps),
            "maps",
            "code",
            "text",
        )
        for kind, maps in maps_by_kind.items()
    )
    return project(
        entries.filter("text IS NOT NULL"),
        doc_id="_id",
        kind="kind",
        position="position",
        code="code",
        manga_id="id",
        text=without_controls("text"),
    )


def creator_biographies(creator_docs: DataFrame) -> DataFrame:
    """Return one biography row per creator document and language."""
    entries = unnest_map(
        creator_docs, "data.attributes.biography", "lang_code", "biography"
    )
    return project(
        entries,
        doc_id="_id",
        creator_id="data.id",
        lang_code="lang_code",
        biography="biography",
    )


def flatten_group_details(group_docs: DataFrame) -> DataFrame:
    """Flatten each group document's alternative names, languages and members."""

    def project_details(
        kind: str, entries: DataFrame, code: str, value: str | Column
    ) -> DataFrame:
        return project(
            entries,
            doc_id="_id",
            group_id="data.id",
            kind=lit(kind),
            position="position",
            code=code,
            value=value,
        )

    alt_names = unnest_maps(group_docs, "data.attributes.altNames", "language", "name")
    return union_all(
        [
            project_details("alt_name", alt_names, "language", "name"),
            project_details(
                "language",
                unnest(group_docs, "data.attributes.focusedLanguages"),
                "entry",
                lit(None),
            ),
            project_details(
                "relationship",
                unnest(group_docs, "data.relationships"),
                "entry.type",
                "entry.id",
            ),
        ]
    )


def chapter_groups(chapter_docs: DataFrame) -> DataFrame:
    """Return the translation groups credited in each chapter document."""
    return project(
        unnest(chapter_docs, "relationships").filter(
            "entry.type = 'scanlation_group' AND entry.id != ''"
        ),
        doc_id="_id",
        position="position",
        chapter_id=chapter_id(),
        group_id="entry.id",
        created_at=read_time("entry.attributes.createdAt"),
        updated_at=read_time("entry.attributes.updatedAt"),
    )


def related_entries(related_docs: DataFrame) -> DataFrame:
    """Return an edge from each work to every related entity, leaving `fetched_at` unparsed."""
    return project(
        unnest(related_docs, "relationships"),
        related_group_id="_id",
        position="position",
        fetched_at="fetched_at",
        entity_id="entry.id",
        entity_type="entry.type",
        relation_type="entry.related",
    )


def related_edges(related_docs: DataFrame) -> DataFrame:
    """Return the related entries with `fetched_at` parsed as a timestamp."""
    return related_entries(
        related_docs.withColumn("fetched_at", read_time("fetched_at"))
    )


@job
def bridge_manga_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking work documents to creators, covers and other works."""
    return work_relationships(read_valid(spark, data_dir, "manga_docs"))


@job
def bridge_manga_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each work document's tags to the tag collection, adding a `known` flag and the current name.

    Work documents hold a denormalized copy of each tag's name, which may be stale; `dim_name_en` is the current
    value.
    """
    tags = project(
        read_valid(spark, data_dir, "tag_docs"),
        tag_id="_id",
        known=lit(True),
        dim_name_en="attributes.name.en",
    )
    links = work_tags(read_valid(spark, data_dir, "manga_docs"))
    return project(
        links.join(tags, "tag_id", "left"),
        *links.columns,
        known=or_default("known", False),
        dim_name_en="dim_name_en"
    )


@job
def bridge_manga_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works' alternative titles, descriptions and links, keeping non-ASCII text but not control characters."""
    return flatten_work_texts(read_valid(spark, data_dir, "manga_docs"))


@job
def bridge_creator_biography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creator biographies by language, with an ASCII-only, CSV-escaped copy in `csv_text`."""
    biographies = creator_biographies(read_valid(spark, data_dir, "creator_docs"))
    csv_text = or_default(replaced(ascii_only("biography"), '"', '""'), "")
    return project(
        biographies, "doc_id", "lang_code", "creator_id", "biography", csv_text=csv_text
    )


@job
def bridge_group_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table of translation groups' alternative names, languages and members."""
    return flatten_group_details(read_valid(spark, data_dir, "group_docs"))


@job
def bridge_chapter_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking chapters to their translation groups."""
    return chapter_groups(read_valid(spark, data_dir, "chapter_docs"))


@job
def bridge_manga_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the `related_docs` collection into an edge list.

    Edges point to people, covers and groups as well as works. Duplicates, dangling edges and self-loops are kept.
    """
    return related_edges(read_valid(spark, data_dir, "related_docs"))
