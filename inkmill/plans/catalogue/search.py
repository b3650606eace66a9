"""Filtered, paginated search over works, chapters, creators and covers.

All filters are optional, and unset filters are ignored. A multi-value filter matches any of its values, except
`included_tags`, which requires all of them. Null or unparseable values fail their filter. Timestamps are ISO
strings, and `*_since` bounds are inclusive.
"""

import datetime
import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    desc_nulls_last,
    exists,
    explode,
    lit,
    map_values,
    row_number,
    struct,
    when,
)

from inkmill.functions.links import cover_url
from inkmill.functions.text import (
    ColumnOrName,
    as_column,
    contains_ignore_case,
    or_default,
    present,
)
from inkmill.functions.values import read_number, utc_literal
from inkmill.jobs import job
from inkmill.operators.columns import project
from inkmill.operators.keyed import among, get_latest_per_key, lookup
from inkmill.plans.catalogue.names import find_ids_by_name
from inkmill.plans.documents import (
    CREDIT_TYPES,
    get_current_entities,
    is_valid,
    related_ids,
)
from inkmill.plans.warehouse.dimensions import flatten_covers, flatten_works
from inkmill.plans.warehouse.facts import flatten_chapters
from inkmill.sources.collections import read

MAX_PAGE_SIZE = 100


@dataclass(frozen=True)
class Search:
    """Sorting and pagination options. `order` lists columns, prefixed with '-' for descending; nulls sort last."""

    order: Sequence[str] = ("-created_at",)
    offset: int = 0
    limit: int = 10
    ids: Sequence[str] = ()

    @property
    def order_columns(self) -> list[str]:
        """The column names in `order`, without direction prefixes."""
        return [name.lstrip("-") for name in self.order]


@dataclass(frozen=True)
class WorkSearch(Search):
    """Filters on works. `title` matches a substring of any title; tags are given by id or by English name."""

    title: str | None = None
    authors: Sequence[str] = ()
    artists: Sequence[str] = ()
    years: Sequence[int] = ()
    included_tags: Sequence[str] = ()
    excluded_tags: Sequence[str] = ()
    statuses: Sequence[str] = ()
    original_languages: Sequence[str] = ()
    demographics: Sequence[str] = ()
    content_ratings: Sequence[str] = ()
    created_since: str | None = None
    updated_since: str | None = None
    has_available_chapters: bool | None = None
    has_unavailable_chapters: bool | None = None
    group: str | None = None


@dataclass(frozen=True)
class ChapterSearch(Search):
    """Filters on chapters and their works. `now` is the cutoff for future timestamps (default: the current time).

    Chapter labels are strings, so order by `chapter_number` to sort numerically (9 before 10).
    """

    works: Sequence[str] = ()
    groups: Sequence[str] = ()
    languages: Sequence[str] = ()
    original_languages: Sequence[str] = ()
    content_ratings: Sequence[str] = ()
    created_since: str | None = None
    updated_since: str | None = None
    published_since: str | None = None
    include_future_updates: bool = True
    include_future: bool = False
    include_empty: bool = False
    include_external: bool = False
    include_unavailable: bool = False
    now: str | None = None


@dataclass(frozen=True)
class CreatorSearch(Search):
    """Filters on creators. `name` matches a substring of the creator's name."""

    order: Sequence[str] = ("name",)
    name: str | None = None


@dataclass(frozen=True)
class CoverSearch(Search):
    """Filters on covers and the status of their works."""

    works: Sequence[str] = ()
    uploaders: Sequence[str] = ()
    locales: Sequence[str] = ()
    work_statuses: Sequence[str] = ()


def _isin_filter(value: ColumnOrName, allowed_values: Sequence) -> Column | None:
    return as_column(value).isin(*allowed_values) if allowed_values else None


def _relationship_filter(relationship_type: str, ids: Sequence[str]) -> Column | None:
    return (
        arrays_overlap(related_ids("relationships", relationship_type), lit(list(ids)))
        if ids
        else None
    )


def _since_filter(time_column: str, since: str | None) -> Column | None:
    return col(time_column) >= utc_literal(since) if since else None


def _find_current_hits(
    documents: DataFrame,
    id_column: str,
    filters: Sequence[Column | None],
    output_columns: Sequence[str],
) -> DataFrame:
    """Return the id and `output_columns` of each entity whose latest document passes all active filters.

    Filters are evaluated map-side, so a non-matching document adds only its two keys to the shuffle.
    """
    predicate = functools.reduce(
        operator.and_, (cond for cond in filters if cond is not None), lit(True)
    )
    fields = struct(
        *(
            name
            for name in dict.fromkeys(["doc_id", *output_columns])
            if name != id_column
        )
    )
    candidates = project(documents, id_column, "doc_id", hit=when(predicate, fields))
    return (
        get_latest_per_key(candidates, id_column, "doc_id")
        .filter("hit IS NOT NULL")
        .select(id_column, "hit.*")
    )


def _filter_by_work(
    hits: DataFrame, manga_docs: DataFrame, **allowed_values: Sequence[str]
) -> DataFrame:
    """Keep hits whose work has an allowed value in each given column of the work dimension."""
    if not any(allowed_values.values()):
        return hits
    filters = [_isin_filter(name, values) for name, values in allowed_values.items()]
    works = _find_current_hits(
        flatten_works(manga_docs.filter(is_valid("manga_docs"))),
        "manga_id",
        filters,
        [],
    )
    return lookup(hits, works, "manga_id", "left_semi")


def _filter_by_existence(
    df: DataFrame, key: str, lookup_df: DataFrame, should_exist: bool = True
) -> DataFrame:
    """Semi-join `df` to `lookup_df` on `key`, or anti-join if `should_exist` is false."""
    return lookup(
        df,
        lookup_df.select(key).distinct(),
        key,
        "left_semi" if should_exist else "left_anti",
    )


def _paginate(
    hits: DataFrame, search: Search, id_column: str, output_columns: Sequence[str]
) -> DataFrame:
    """Return the requested page with each hit's `position`. Each task keeps its top N rows, avoiding a full sort."""
    sort_order = [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in (*search.order, id_column)
    ]
    if search.ids:
        hits = hits.filter(_isin_filter(id_column, search.ids))
    page = (
        hits.orderBy(*sort_order)
        .offset(search.offset)
        .limit(min(search.limit, MAX_PAGE_SIZE))
    )
    position = row_number().over(Window.orderBy(*sort_order)) + search.offset
    return page.select(position.alias("position"), id_column, *output_columns)


def _has_title(substring: str) -> Column:
    def matches_any_language(titles: Column) -> Column:
        return exists(
            map_values(titles), lambda title: contains_ignore_case(title, substring)
        )

    return matches_any_language(col("attributes.title")) | exists(
        "attributes.altTitles", matches_any_language
    )


def _build_tag_filters(tag_docs: DataFrame, search: WorkSearch) -> list[Column]:
    """Build filters on a document's tag ids. The few tags requested by id or English name are resolved once."""
    requested = [*search.included_tags, *search.excluded_tags]
    tags = project(tag_docs.filter("_id != ''"), "_id", name="attributes.name.en")
    resolved = (
        tags.filter(col("_id").isin(requested) | col("name").isin(requested)).collect()
        if requested
        else []
    )

    def has_tag(id_or_name: str) -> Column:
        ids = lit([tag["_id"] for tag in resolved if id_or_name in tuple(tag)]).cast(
            "array<string>"
        )
        return or_default(arrays_overlap("attributes.tags.id", ids), False)

    return [
        *map(has_tag, search.included_tags),
        *(~has_tag(tag) for tag in search.excluded_tags),
    ]


def search_works(
    manga_docs: DataFrame,
    chapter_docs: DataFrame,
    tag_docs: DataFrame,
    search: WorkSearch,
) -> DataFrame:
    """Return a page of works whose latest document matches. Other collections are read only if a filter needs them."""
    filters = [
        _has_title(search.title) if search.title else None,
        _relationship_filter("author", search.authors),
        _relationship_filter("artist", search.artists),
        _isin_filter("year", search.years),
        _isin_filter("status", search.statuses),
        _isin_filter("original_language", search.original_languages),
        _isin_filter("demographic", search.demographics),
        _isin_filter("content_rating", search.content_ratings),
        _since_filter("created_at", search.created_since),
        _since_filter("updated_at", search.updated_since),
        *_build_tag_filters(tag_docs, search),
    ]
    output_columns = ["title_en", "status", "year", "created_at"]
    documents = flatten_works(
        manga_docs.filter(is_valid("manga_docs")), "attributes", "relationships"
    )
    hits = _find_current_hits(
        documents, "manga_id", filters, output_columns + search.order_columns
    )

    chapters = chapter_docs.withColumnRenamed("mangaId", "manga_id")
    is_unavailable = or_default("attributes.isUnavailable", False)
    if search.has_available_chapters is not None:
        hits = _filter_by_existence(
            hits,
            "manga_id",
            chapters.filter(~is_unavailable),
            search.has_available_chapters,
        )
    if search.has_unavailable_chapters is not None:
        hits = _filter_by_existence(
            hits,
            "manga_id",
            chapters.filter(is_unavailable),
            search.has_unavailable_chapters,
        )
    if search.group:
        hits = _filter_by_existence(
            hits,
            "manga_id",
            chapters.filter(_relationship_filter("scanlation_group", [search.group])),
        )
    return _paginate(hits, search, "manga_id", output_columns)


def search_chapters(
    chapter_docs: DataFrame, manga_docs: DataFrame, search: ChapterSearch
) -> DataFrame:
    """Return a page of chapters whose latest document matches the search."""

    def exclusion_filter(include: bool, condition: Column) -> Column | None:
        return None if include else ~or_default(condition, False)

    now = utc_literal(search.now or datetime.datetime.now(datetime.UTC).isoformat())
    filters = [
        _isin_filter("manga_id", search.works),
        _isin_filter("translated_language", search.languages),
        _relationship_filter("scanlation_group", search.groups),
        _since_filter("created_at", search.created_since),
        _since_filter("updated_at", search.updated_since),
        _since_filter("publish_at", search.published_since),
        exclusion_filter(search.include_future_updates, col("updated_at") > now),
        exclusion_filter(search.include_future, col("publish_at") > now),
        exclusion_filter(search.include_empty, col("pages") == 0),
        exclusion_filter(search.include_external, present("external_url")),
        exclusion_filter(search.include_unavailable, col("is_unavailable")),
    ]
    output_columns = [
        "manga_id",
        "chapter",
        "translated_language",
        "publish_at",
        "pages",
    ]
    documents = flatten_chapters(chapter_docs, "relationships").withColumn(
        "chapter_number", read_number("chapter")
    )
    hits = _filter_by_work(
        _find_current_hits(
            documents, "chapter_id", filters, output_columns + search.order_columns
        ),
        manga_docs,
        original_language=search.original_languages,
        content_rating=search.content_ratings,
    )
    return _paginate(hits, search, "chapter_id", output_columns)


def search_creators(
    creator_docs: DataFrame, manga_docs: DataFrame, search: CreatorSearch
) -> DataFrame:
    """Return a page of creators. `works` counts the works that credit the creator in any document version."""
    hits = get_current_entities(creator_docs, "creator_id", name="data.attributes.name")
    if search.name:
        hits = hits.filter(contains_ignore_case("name", search.name))
    page = _paginate(hits, search, "creator_id", ["name"])
    credited_id = explode(related_ids("relationships", *CREDIT_TYPES))
    credits = project(
        manga_docs.filter(is_valid("manga_docs")), "id", creator_id=credited_id
    )
    # Broadcast the page and its counts (at most MAX_PAGE_SIZE rows each), so only the page's credits are shuffled.
    page_credits = credits.join(broadcast(page), "creator_id", "left_semi")
    counts = page_credits.groupBy("creator_id").agg(count_distinct("id").alias("works"))
    return project(
        page.join(broadcast(counts), "creator_id", "left"),
        *page.columns,
        works=or_default("works", 0)
    )


def search_covers(
    cover_docs: DataFrame, manga_docs: DataFrame, search: CoverSearch
) -> DataFrame:
    """Return a page of covers whose latest document matches the search, with their image URLs."""
    filters = [
        _isin_filter("manga_id", search.works),
        _isin_filter("uploader_id", search.uploaders),
        _isin_filter("locale", search.locales),
    ]
    output_columns = ["manga_id", "locale", "volume", "created_at", "cover_url"]
    documents = flatten_covers(cover_docs.filter(is_valid("cover_docs")))
    documents = documents.withColumn("cover_url", cover_url("manga_id", "file_name"))
    hits = _find_current_hits(
        documents, "cover_id", filters, output_columns + search.order_columns
    )
    return _paginate(
        _filter_by_work(hits, manga_docs, status=search.work_statuses),
        search,
        "cover_id",
        output_columns,
    )


# Sample searches used when a job is called without `search`.
DEFAULT_WORK_SEARCH = WorkSearch(
    title="the",
    statuses=("ongoing", "completed"),
    original_languages=("ja", "ko"),
    content_ratings=("safe", "suggestive"),
    created_since="2019-01-01",
    included_tags=("Lantern Tales",),
    excluded_tags=("Harbor Tales",),
    has_available_chapters=True,
    limit=500,
)
DEFAULT_CHAPTER_SEARCH = ChapterSearch(
    languages=("vi", "en"),
    published_since="2021-01-01",
    content_ratings=("safe", "suggestive"),
    now="2025-09-01",
    order=("-publish_at",),
    offset=20,
    limit=100,
)
DEFAULT_CREATOR_SEARCH = CreatorSearch(name="ox")
DEFAULT_COVER_SEARCH = CoverSearch(
    locales=("ja", "ko"), work_statuses=("ongoing",), limit=100
)


@job
def catalogue_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    search: WorkSearch = DEFAULT_WORK_SEARCH
) -> DataFrame:
    """Search works by title, creators, tags, status, language, rating, time and chapters; sorted and paginated.

    Returns at most 100 hits per page. `search` defaults to a sample search for recent Japanese and Korean works.
    With `store_dir`, the title is looked up in that store's name index to prefilter the work and chapter documents.
    In that case, a work is missed if the matching title was added after the last index update.
    """
    works, chapters, tags = (
        read(spark, data_dir, name)
        for name in ("manga_docs", "chapter_docs", "tag_docs")
    )
    if store_dir and search.title:
        matching_ids = find_ids_by_name(spark, store_dir, "work", search.title)
        works = among(works, "id", matching_ids)
        chapters = among(chapters, "mangaId", matching_ids)
    return search_works(works, chapters, tags, search)


@job
def chapter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    search: ChapterSearch = DEFAULT_CHAPTER_SEARCH
) -> DataFrame:
    """Search chapters, excluding future, empty, external and unavailable ones by default.

    Returns at most 100 hits per page. `search` defaults to a sample search for recent readable chapters.
    """
    return search_chapters(
        read(spark, data_dir, "chapter_docs"),
        read(spark, data_dir, "manga_docs"),
        search,
    )


@job
def creator_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    search: CreatorSearch = DEFAULT_CREATOR_SEARCH
) -> DataFrame:
    """Search creators by name and count the works that credit each one.

    Returns at most 100 hits per page. `search` defaults to a sample substring search. With `store_dir`, the
    name is looked up in that store's name index, as in `catalogue_search`.
    """
    creators = read(spark, data_dir, "creator_docs")
    if store_dir and search.name:
        creators = among(
            creators,
            "data.id",
            find_ids_by_name(spark, store_dir, "creator", search.name),
        )
    return search_creators(creators, read(spark, data_dir, "manga_docs"), search)


@job
def cover_search(
    spark: SparkSession, data_dir: str, *, search: CoverSearch = DEFAULT_COVER_SEARCH
) -> DataFrame:
    """Search covers by work, uploader and locale, returning each with its image URL.

    Returns at most 100 hits per page. `search` defaults to a sample search for covers of ongoing works.
    """
    return search_covers(
        read(spark, data_dir, "cover_docs"), read(spark, data_dir, "manga_docs"), search
    )
