"""Record lookups by id, with linked entities resolved from the other collections.

Jobs process all records unless `ids` is given; unknown ids return no rows. `include` lists the link types to
resolve. With `whole`, a job returns each record's `id`, `attributes` and `relationships` instead of the flat summary,
plus a `linked` column containing its links with all attributes of their targets.

When `ids` is given, scans are filtered to those ids and the ids they link to. On a `lookup_copy`, this reads only
a few row groups.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    get,
    ifnull,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    when,
    zip_with,
)

from inkmill.functions.links import cover_url
from inkmill.functions.lists import entry_count, join_non_null
from inkmill.functions.text import ColumnOrName, null_if_empty
from inkmill.functions.values import read_integer, read_time
from inkmill.jobs import job
from inkmill.operators.columns import create_literal_df, named, project, struct_of
from inkmill.operators.keyed import among, get_latest_per_key, lookup
from inkmill.operators.materialize import save
from inkmill.plans.documents import CREDIT_TYPES, chapter_id, related_ids
from inkmill.sources.collections import read


class LinkTarget(NamedTuple):
    """The target collection for a set of link types, and the attribute used as a target's label."""

    collection: str
    link_types: tuple[str, ...]
    label: str


TARGETS = {
    "work": LinkTarget("manga_docs", ("manga",), "title.en"),
    "creator": LinkTarget("creator_docs", CREDIT_TYPES, "name"),
    "cover": LinkTarget("cover_docs", ("cover_art",), "fileName"),
    "group": LinkTarget("group_docs", ("scanlation_group",), "name"),
}


def _read_documents(
    spark: SparkSession, data_dir: str, collection: str, ids: Sequence[str] = ()
) -> DataFrame:
    """Read documents with an id (in `ids`, if given), normalised to `_id`, `id`, `attributes`, `relationships`."""

    def build_id_filter(column_name: str) -> Column:
        return col(column_name).isin(*ids) if ids else lit(True)

    documents = read(spark, data_dir, collection)
    if collection == "chapter_docs":
        # Only predicates on stored columns are pushed down to the scan.
        return (
            documents.filter(build_id_filter("id") | build_id_filter("_id"))
            .withColumn("id", chapter_id())
            .filter(build_id_filter("id"))
        )
    documents = (
        documents if collection == "manga_docs" else documents.select("_id", "data.*")
    )
    return documents.filter("id != ''").filter(build_id_filter("id"))


def _read_link_targets(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str],
    whole: bool,
    link_rows: DataFrame | None,
) -> DataFrame:
    """Read the `kind`, `id` and `label` of each target's latest document, limited to those in `link_rows` if given.

    With `whole`, the targets' attributes are appended as additional columns.
    """
    if unknown_types := set(include).difference(
        *(target.link_types for target in TARGETS.values())
    ):
        raise ValueError(f"There are no links of the types {sorted(unknown_types)}")
    targets = create_literal_df(
        spark, [], "kind string, id string, _id string, label string"
    )
    for kind, target in TARGETS.items():
        if set(include) & set(target.link_types):
            fields = {"label": f"attributes.{target.label}"} | (
                {kind: "attributes"} if whole else {}
            )
            documents = _read_documents(spark, data_dir, target.collection)
            if link_rows is not None:
                documents = among(
                    documents, "id", link_rows.filter(col("kind") == kind).select("id")
                )
            target_rows = project(documents, "id", "_id", kind=lit(kind), **fields)
            targets = targets.unionByName(
                get_latest_per_key(target_rows, "id", "_id"), allowMissingColumns=True
            )
    return targets


def _relationship_links() -> Column:
    return zip_with(
        "relationships.type",
        "relationships.id",
        lambda link_type, target_id: struct_of(type=link_type, id=target_id),
    )


def _look_up_details(
    spark: SparkSession,
    data_dir: str,
    collection: str,
    ids: Sequence[str],
    include: Sequence[str],
    whole: bool,
    links: Column,
    **summary: ColumnOrName,
) -> DataFrame:
    """Return the latest document per `id`, in full or as `summary` columns, with its distinct links in `linked`."""
    documents = _read_documents(spark, data_dir, collection, ids)
    payload = struct("attributes", "relationships") if whole else struct_of(**summary)
    included_links = array_distinct(
        F.filter(
            links, lambda link: link["type"].isin(list(include)) & (link["id"] != "")
        )
    )
    records = get_latest_per_key(
        project(documents, "_id", record_id="id", own=payload, links=included_links),
        "record_id",
        "_id",
    )

    # Carry each record's payload on its first link row only, to avoid joining the record back to its links.
    exploded = records.select(
        "record_id", "own", posexplode_outer("links").alias("place", "link")
    )
    kind_cases = (
        when(col("link.type").isin(*target.link_types), kind)
        for kind, target in TARGETS.items()
    )
    payload = expr("IF(place > 0, NULL, own)")
    link_rows = project(
        exploded,
        "record_id",
        "place",
        "link.*",
        kind=coalesce(*kind_cases),
        own=payload,
    )
    link_rows = save(link_rows) if ids else link_rows
    targets = _read_link_targets(
        spark, data_dir, include, whole, link_rows if ids else None
    )
    link = struct(
        "place", "type", "id", isnotnull("_id").alias("resolved"), *targets.columns[3:]
    )
    sorted_links = array_sort(
        collect_list(when(isnotnull("place"), link)),
        lambda left, right: left["place"] - right["place"],
    )
    aggregations = named(own=first("own", ignorenulls=True), linked=sorted_links)
    details = (
        lookup(link_rows, targets, ["kind", "id"])
        .groupBy("record_id")
        .agg(*aggregations)
    )
    return details.selectExpr("record_id AS id", "own.*", "linked")


def _links_of_type(*types: str) -> Column:
    return F.filter("linked", lambda link: link["type"].isin(*types))


def _concat_link_ids(*types: str) -> Column:
    return join_non_null(_links_of_type(*types)["id"], ",")


def _concat_link_labels(*types: str) -> Column:
    return join_non_null(array_remove(_links_of_type(*types)["label"], ""), "; ")


def _count_unresolved_links() -> Column:
    return entry_count(F.filter("linked", lambda link: ~link["resolved"]))


@job
def work_details(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    include: Sequence[str] = (*CREDIT_TYPES, "cover_art"),
    whole: bool = False,
) -> DataFrame:
    """Look up works with their authors, artists and cover. `unresolved` counts links with no matching target."""
    summary = {
        "title_en": "attributes.title.en",
        "description_en": "attributes.description.en",
        "status": "attributes.status",
        "content_rating": "attributes.contentRating",
        "year": read_integer("attributes.year"),
    }
    works = _look_up_details(
        spark,
        data_dir,
        "manga_docs",
        ids,
        include,
        whole,
        _relationship_links(),
        **summary,
    )
    if whole:
        return works
    cover = get(_links_of_type("cover_art"), 0)
    return project(
        works.withColumnRenamed("id", "manga_id"),
        "manga_id",
        *summary,
        author_ids=_concat_link_ids("author"),
        authors=_concat_link_labels("author"),
        artist_ids=_concat_link_ids("artist"),
        artists=_concat_link_labels("artist"),
        cover_id=cover["id"],
        cover_url=cover_url("manga_id", cover["label"]),
        unresolved=_count_unresolved_links(),
    )


@job
def chapter_details(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    include: Sequence[str] = ("manga", "scanlation_group"),
    whole: bool = False,
) -> DataFrame:
    """Look up chapters with their work, translation groups and uploader.

    A chapter's work is identified by `mangaId`, falling back to the first work in its relationships.
    """
    work_id = coalesce(
        null_if_empty("mangaId"), get(related_ids("relationships", "manga"), 0)
    )
    other_links = F.filter(_relationship_links(), lambda link: link["type"] != "manga")
    links = array_prepend(
        ifnull(other_links, array()), struct_of(type=lit("manga"), id=work_id)
    )
    attribute_columns = {
        "volume": "attributes.volume",
        "chapter": "attributes.chapter",
        "title": "attributes.title",
        "translated_language": "attributes.translatedLanguage",
        "publish_at": read_time("attributes.publishAt"),
        "pages": read_integer("attributes.pages"),
    }
    summary = {
        "manga_id": work_id,
        "uploader_id": get(related_ids("relationships", "user"), 0),
        **attribute_columns,
    }
    chapters = _look_up_details(
        spark, data_dir, "chapter_docs", ids, include, whole, links, **summary
    )
    if whole:
        return chapters
    return project(
        chapters,
        *named(
            chapter_id="id",
            manga_id="manga_id",
            work_title=get(_links_of_type("manga"), 0)["label"],
        ),
        *attribute_columns,
        group_ids=_concat_link_ids("scanlation_group"),
        group_names=_concat_link_labels("scanlation_group"),
        uploader_id="uploader_id",
        unresolved=_count_unresolved_links(),
    )


def _look_up_with_works(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    label_column: str,
    ids: Sequence[str],
    whole: bool,
) -> DataFrame:
    collection, _, attribute = TARGETS[kind]
    summary = {label_column: f"attributes.{attribute}"}
    entities = _look_up_details(
        spark,
        data_dir,
        collection,
        ids,
        ["manga"],
        whole,
        _relationship_links(),
        **summary,
    )
    if whole:
        return entities
    work_columns = {
        "manga_ids": _concat_link_ids("manga"),
        "work_titles": _concat_link_labels("manga"),
        "unresolved": _count_unresolved_links(),
    }
    return project(
        entities, col("id").alias(f"{kind}_id"), label_column, **work_columns
    )


@job
def creator_details(
    spark: SparkSession, data_dir: str, *, ids: Sequence[str] = (), whole: bool = False
) -> DataFrame:
    """Look up creators with the works that their documents link to."""
    return _look_up_with_works(spark, data_dir, "creator", "name", ids, whole)


@job
def cover_details(
    spark: SparkSession, data_dir: str, *, ids: Sequence[str] = (), whole: bool = False
) -> DataFrame:
    """Look up covers with the works that their documents link to."""
    return _look_up_with_works(spark, data_dir, "cover", "file_name", ids, whole)
