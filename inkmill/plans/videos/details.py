"""Extract view counts, languages, comments and transcripts from visits to individual video pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from inkmill.functions.language import (
    declared_language,
    has_english_words,
    has_vietnamese_letter,
    title_language,
)
from inkmill.functions.lists import (
    optimization_barrier,
    entry_count,
    find_first,
    join_non_null,
)
from inkmill.functions.text import or_default, trimmed
from inkmill.jobs import job
from inkmill.operators.columns import project, struct_of
from inkmill.operators.keyed import get_earliest_per_key, get_latest_per_key
from inkmill.operators.nested import unnest
from inkmill.plans.videos.cards import MIN_VIEWS, SEARCH_ORDER
from inkmill.sources.collections import read
from inkmill.sources.store import Store

DETAIL_ORDER = ("fetched_at", "detail_id")
IDS_PER_SEARCH = 50
COMMENTS_PER_VIDEO = 50

# Caption tracks eligible as transcripts, as (method, language) pairs with the highest priority first.
TRACK_PREFERENCE = (("api", "vi"), ("api", "en"), ("whisper", "vi"), ("whisper", "en"))

# Regexes for extracting video ids and view counts from raw HTML.
_VIDEO_ID_PATTERN = '"videoId":"([A-Za-z0-9_-]{11})"'
_VIEW_COUNT_PATTERN = '"viewCount":"([0-9]{1,18})"'


def get_first_search_hits(video_searches: DataFrame) -> DataFrame:
    """Return each video's earliest search and position, using the first `IDS_PER_SEARCH` ids of each HTTP 200 page."""
    video_ids = F.slice(
        array_distinct(regexp_extract_all("html", lit(_VIDEO_ID_PATTERN))),
        1,
        IDS_PER_SEARCH,
    )
    hits = unnest(video_searches.filter("http_code = 200"), video_ids, "video_id")
    return get_earliest_per_key(
        hits.drop("html", "http_code"), "video_id", SEARCH_ORDER
    ).drop("fetched_at")


def get_latest_view_counts(video_details: DataFrame) -> DataFrame:
    """Return each video's latest watch-page view count if positive, else `fallback_views`; `method` records which."""
    parsed_views = regexp_extract("watch_html", _VIEW_COUNT_PATTERN, 1).try_cast(
        "bigint"
    )
    visits = project(
        video_details, "video_id", *DETAIL_ORDER, "fallback_views", shown=parsed_views
    )
    return get_latest_per_key(visits, "video_id", DETAIL_ORDER).selectExpr(
        "video_id",
        "IF(shown > 0, shown, fallback_views) AS view_count",
        "IF(shown > 0, 'page', 'fallback') AS method",
    )


@job
def video_id_collect(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_views: int = MIN_VIEWS
) -> DataFrame:
    """Insert popular videos into `found_videos` using ids matched in search pages, even those with invalid JSON.

    This is the fallback for when cards can't be parsed. View counts come from each video's latest visit, so
    unvisited videos are excluded.
    """
    popular_videos = get_latest_view_counts(
        read(spark, data_dir, "video_details")
    ).filter(col("view_count") >= min_views)
    table = Store(spark, store_dir).table("found_videos", "video_id")
    table.insert_absent(
        popular_videos.join(
            get_first_search_hits(read(spark, data_dir, "video_searches")), "video_id"
        )
    )
    return table.read()


def select_caption_track(captions: Column) -> Column:
    """Return the highest-priority non-empty caption track, or null. Ties are broken by lowest array index."""
    preference = array(*(lit(list(track_type)) for track_type in TRACK_PREFERENCE))

    def build_candidate(track: Column, index: Column) -> Column:
        return struct_of(
            rank=array_position(preference, array(track["method"], track["language"])),
            index=index,
            method=track["method"],
            language=track["language"],
            transcript=trimmed(
                join_non_null(array_remove(track["segments"]["text"], ""), " ")
            ),
        )

    candidates = transform(captions, build_candidate)
    return array_min(
        F.filter(
            candidates, lambda track: (track["rank"] > 0) & (track["transcript"] != "")
        )
    )


@job
def video_transcripts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store one transcript per video. Prefer published captions to speech recognition, then Vietnamese to English."""
    store = Store(spark, store_dir)
    visits = read(spark, data_dir, "video_details")
    tracks = project(
        visits,
        "video_id",
        *DETAIL_ORDER,
        track=optimization_barrier(select_caption_track(col("captions")))
    )
    earliest_tracks = get_earliest_per_key(
        tracks.filter("track IS NOT NULL"), "video_id", DETAIL_ORDER
    )
    table = store.table("video_transcripts", "video_id")
    table.insert_absent(
        earliest_tracks.select(
            "video_id",
            "detail_id",
            "track.method",
            "track.language",
            "track.transcript",
        )
    )
    missing_count = (
        visits.select("video_id")
        .distinct()
        .join(table.read(), "video_id", "left_anti")
        .count()
    )
    store.report("video_transcripts", {"videos_without_transcript": missing_count})
    return table.read()


@job
def video_comments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    per_video: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """For each video with no stored comments, insert the first `per_video` from its earliest visit with comments."""
    visits = read(spark, data_dir, "video_details").filter(entry_count("comments") > 0)
    truncated = project(
        visits, "video_id", *DETAIL_ORDER, comments=F.slice("comments", 1, per_video)
    )
    comments = project(
        unnest(get_earliest_per_key(truncated, "video_id", DETAIL_ORDER), "comments"),
        "video_id",
        "position",
        author=or_default("entry.authorDisplayName", ""),
        text=or_default("entry.text", ""),
        like_count=or_default("entry.likeCount", 0),
        published_at=or_default("entry.publishedAt", ""),
    )
    table = Store(spark, store_dir).table("video_comments", "video_id")
    table.insert_absent(comments)
    return table.read()


@job
def video_title_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the title from each visit as English, Vietnamese or neither, based on its characters."""
    titles = (
        read(spark, data_dir, "video_details")
        .select("detail_id", "video_id", "snippet.title")
        .distinct()
    )
    return titles.withColumn("language", title_language("title"))


@job
def video_language_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's language and the evidence used: declared codes first, then the title and description."""
    visits = read(spark, data_dir, "video_details").select(
        "video_id", *DETAIL_ORDER, "snippet"
    )
    text = lower(concat_ws("\n", "snippet.title", "snippet.description"))
    signals = {
        "audio": declared_language("snippet.defaultAudioLanguage"),
        "declared": declared_language("snippet.defaultLanguage"),
        "letters": when(has_vietnamese_letter(text), "vi"),
        "words": when(has_english_words(text), "en"),
    }
    candidates = array(
        *(
            struct_of(language=language, evidence=lit(name))
            for name, language in signals.items()
        )
    )
    classified = get_latest_per_key(visits, "video_id", DETAIL_ORDER).withColumn(
        "finding",
        find_first(candidates, lambda candidate: candidate["language"].isNotNull()),
    )
    return project(
        classified,
        "video_id",
        "finding.language",
        evidence=or_default("finding.evidence", "none"),
    )
