"""Classify fetch log responses as successful, blocked or failed, and parse their bodies.

Bodies are parsed in the task that scans them. Only the extracted data is shuffled, to deduplicate
redelivered responses or to choose between multiple fetches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, when
from pyspark.sql.types import StructType

from inkmill.functions.json_text import parse_json_struct
from inkmill.functions.lists import optimization_barrier
from inkmill.functions.markup import outline
from inkmill.functions.text import contains_any, or_default
from inkmill.operators.keyed import count_by
from inkmill.operators.parallel import ensure_parallelism

FETCH_ORDER = ("fetched_at", "fetch_id")
JSON_OUTCOMES = ("good", "malformed", "failed")

# Lowercase phrases that identify bot-protection challenge pages.
CHALLENGE_PHRASES = (
    "verifying you are human",
    "just a moment",
    "challenge-platform",
    "cf_chl_",
    "turnstile",
    "ray id:",
)


def of_kind(fetch_log: DataFrame, *kinds: str) -> DataFrame:
    """Filter the fetch log to the given request kinds."""
    return fetch_log.filter(col("kind").isin(*kinds))


def filter_requests_with_ids(fetch_log: DataFrame, *kinds: str) -> DataFrame:
    """Filter the fetch log to requests of the given kinds with a non-empty `source_id`."""
    return of_kind(fetch_log, *kinds).filter("source_id != ''")


def has_content() -> Column:
    """Check whether a response has HTTP status 200 and a non-empty body."""
    return expr("http_code = 200 AND body != ''")


def is_blocked() -> Column:
    """Check whether a response has HTTP status 403 or is a challenge page."""
    return or_default(
        (col("http_code") == 403) | contains_any(lower("body"), CHALLENGE_PHRASES),
        False,
    )


def with_outline(
    responses: DataFrame, should_parse: Column | bool = True, worded: bool = False
) -> DataFrame:
    """Add the parsed `outline` for pages that have content and match `should_parse`; it is null otherwise."""
    return ensure_parallelism(responses).withColumn(
        "outline", outline(when(has_content() & should_parse, col("body")), worded)
    )


def parse_good_pages(
    fetch_log: DataFrame, *kinds: str, worded: bool = False
) -> DataFrame:
    """Return the HTML responses of the given kinds that have content, with their parsed `outline`."""
    return (
        of_kind(fetch_log, *kinds)
        .filter(has_content())
        .withColumn("outline", outline(col("body"), worded))
    )


def with_json(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse each response body into a `json` column, which is null for failed and malformed responses."""
    return responses.withColumn(
        "json",
        optimization_barrier(when(has_content(), parse_json_struct("body", schema))),
    )


def parse_good_json(responses: DataFrame, schema: StructType) -> DataFrame:
    """Return the successful responses whose body is a valid JSON object, parsed into the `json` column."""
    return with_json(responses.filter(has_content()), schema).filter("json IS NOT NULL")


def json_outcome(is_parsed: Column) -> Column:
    """Classify a response as 'good' if it parsed, 'malformed' if its content did not parse, or 'failed' otherwise."""
    return when(is_parsed, "good").when(has_content(), "malformed").otherwise("failed")


def count_outcomes(responses: DataFrame, entry_id: str = "fetch_id") -> dict[str, int]:
    """Count distinct entries by the `outcome` column, which holds the result of `json_outcome`."""
    return count_by(
        responses.select(entry_id, "outcome").distinct(), "outcome", JSON_OUTCOMES
    )
