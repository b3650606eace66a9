"""Build record keys and URLs, and extract ids from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, trim, when

from inkmill.functions.text import ColumnOrName, as_column, first_match, null_if_empty

# Base URLs of the source sites.
COVER_HOST = "https://uploads.example"
VIDEO_HOST = "https://video.example"
AP_HOST = "https://ap.example"
WORK_URL_PREFIXES = {
    "al": "https://al.example/manga/",
    "ap": f"{AP_HOST}/manga/",
    "mal": "https://mal.example/manga/",
    "mu": "https://mu.example/series/",
}


def source_to_site(source: ColumnOrName) -> Column:
    """Map a source to its review site. The JSON API `mal_api` covers the same works as `mal`."""
    source = as_column(source)
    return when(source == "mal_api", "mal").otherwise(source)


def record_key(site: Column, site_id: ColumnOrName) -> Column:
    """Build the key of a work's record on a review site, such as 'mal_20'."""
    return concat(site, lit("_"), site_id)


def work_url(site: str, site_id: ColumnOrName) -> Column:
    """Build the URL of a work's page on a review site."""
    return concat(lit(WORK_URL_PREFIXES[site]), site_id)


def cover_url(manga_id: ColumnOrName, file_name: ColumnOrName) -> Column:
    """Build a cover image URL, or return null if the file name is null or empty."""
    return concat(
        lit(f"{COVER_HOST}/covers/"), manga_id, lit("/"), null_if_empty(file_name)
    )


def video_url(video_id: ColumnOrName) -> Column:
    """Build a video page URL."""
    return concat(lit(f"{VIDEO_HOST}/watch?v="), video_id)


def channel_url(channel_id: ColumnOrName) -> Column:
    """Build a channel page URL, or return null if the id is null or empty."""
    return concat(lit(f"{VIDEO_HOST}/channel/"), null_if_empty(channel_id))


def mentioned_work_id(text: ColumnOrName) -> Column:
    """Extract the id from the first '/manga/<digits>' match, or return null if there is none."""
    return first_match(text, "/manga/([0-9]+)")


def linked_work_id(href: ColumnOrName) -> Column:
    """Extract the path segment after the first '/manga/', returning null unless it is all digits."""
    return first_match(href, r"(?s)^(?>.*?/manga/)([0-9]+)(?:/|\z)")


def linked_slug(href: ColumnOrName) -> Column:
    """Extract the slug after the last '/manga/', stripping the query string, fragment and surrounding slashes."""
    return trim(regexp_extract(href, r"(?s)^.*/manga/([^?#]*)", 1), lit("/"))


def extract_series_id(href: ColumnOrName) -> Column:
    """Extract everything after the last '/series/', up to the query string."""
    return regexp_extract(href, r"(?s)^.*/series/([^?]*)", 1)


def linked_target(url: ColumnOrName) -> Column:
    """Extract the path segment after the first '/manga/' or '/series/', or return null if there is none."""
    return null_if_empty(regexp_extract(url, r"/(?:manga|series)/([^/?#]*)", 1))
