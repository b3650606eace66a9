"""Extract video cards from stored search pages. Cards that pass the view and language filters are sightings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull, isnull, when

from inkmill.functions.language import read_view_count, title_language
from inkmill.functions.lists import distinct_by
from inkmill.functions.result_cards import extract_result_cards
from inkmill.functions.text import contains_any, or_default
from inkmill.jobs import job
from inkmill.operators.columns import project, filter_without_pushdown
from inkmill.operators.nested import unnest
from inkmill.operators.parallel import ensure_parallelism
from inkmill.sources.collections import read

SEARCH_ORDER = ("fetched_at", "search_id")
MIN_VIEWS = 1000
OUTCOMES = ("parsed", "failed", "captcha", "unparsable")

# Phrases that identify the video site's captcha pages.
CAPTCHA_PHRASES = ("Our systems have detected unusual traffic", "verify you are human")


def refusal() -> Column:
    """Return 'failed' for a missing or non-200 HTTP status, 'captcha' for a captcha page, and null otherwise."""
    is_captcha = contains_any(col("html"), CAPTCHA_PHRASES)
    return when(~col("http_code").eqNullSafe(200), "failed").when(is_captcha, "captcha")


def parse_search_results(video_searches: DataFrame) -> DataFrame:
    """Parse each search page into an `outcome` and the `cards` that have a video id, dropping the raw HTML."""
    pages = ensure_parallelism(video_searches).withColumn("refusal", refusal())
    return project(
        pages.withColumn(
            "cards", extract_result_cards(when(isnull("refusal"), col("html")))
        ),
        *SEARCH_ORDER,
        "manga_id",
        "query",
        "cards",
        outcome=when(isnotnull("cards"), "parsed").otherwise(
            or_default("refusal", "unparsable")
        ),
    )


def explode_cards(results: DataFrame) -> DataFrame:
    """Deduplicate searches by `search_id` and explode them into one row per card."""
    searches = results.select("search_id", "manga_id", "cards").dropDuplicates(
        ["search_id"]
    )
    return unnest(searches, "cards").select(
        "search_id", "position", "manga_id", "entry.*"
    )


def sightings(results: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Return the first card per search and video, if it meets `min_views` and has an English or Vietnamese title."""
    cards = results.select(
        *SEARCH_ORDER, "manga_id", "query", inline(distinct_by("cards", "video_id"))
    )
    enriched = cards.withColumns(
        {
            "view_count": read_view_count("view_text"),
            "language": title_language("title"),
        }
    )
    return filter_without_pushdown(
        enriched, (or_default("view_count", 0) >= min_views) & isnotnull("language")
    )


@job
def video_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the video cards from each stored search page's JSON, at any nesting depth."""
    return explode_cards(parse_search_results(read(spark, data_dir, "video_searches")))


@job
def video_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct view-count string with its parsed value and the number of cards that use it.

    Useful for spotting new view-count formats that are parsed incorrectly.
    """
    text_counts = (
        video_cards(spark, data_dir)
        .groupBy("view_text")
        .count()
        .filter("view_text IS NOT NULL")
    )
    return project(
        text_counts, "view_text", view_count=read_view_count("view_text"), cards="count"
    )
