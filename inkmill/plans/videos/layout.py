"""Locate keys in the JSON embedded in search pages, to diagnose schema drift when the video site changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    inline,
    instr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    position,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from inkmill.functions.entities import unescape_html
from inkmill.functions.json_tree import descendants, variant_size, variant_type
from inkmill.functions.lists import optimization_barrier, bind_once
from inkmill.functions.result_cards import RESULTS_MARKER
from inkmill.functions.text import or_default, replaced
from inkmill.jobs import job
from inkmill.operators.columns import project, struct_of
from inkmill.operators.parallel import deduplicate_and_rebalance
from inkmill.plans.videos.cards import OUTCOMES, refusal
from inkmill.sources.collections import read
from inkmill.sources.store import Store

# Placeholder for the '/' before an array index, replaced on output. It cannot occur in an escaped JSON Pointer key.
_ARRAY_PATH_MARKER = "~["


def extract_embedded_results(html: Column) -> Column:
    """Unescape the JSON object in a search page's script and parse it as VARIANT; null if missing or malformed."""

    def extract_script(brace_position: Column) -> Column:
        return when(brace_position > 0, substr(html, brace_position))

    script = bind_once(
        position(lit("{"), html, instr(html, RESULTS_MARKER)), extract_script
    )
    # The parser stops at the object's closing brace and ignores any trailing content.
    return try_parse_json(
        unescape_html(replaced(replaced(script, r"\x3d", "="), r"\x26", "&"))
    )


def find_members_by_key(root: Column, keys: Sequence[str]) -> Column:
    """Find members matching `keys` at any depth of a VARIANT, except those nested in an object under the same key."""
    escaped_keys = [key.replace("~", "~0").replace("/", "~1") for key in keys]

    def build_member_path(parent: Column, key: Column) -> Column:
        return concat(parent, lit("/"), replaced(replaced(key, "~", "~0"), "/", "~1"))

    def build_element_path(parent: Column, index: Column) -> Column:
        return concat(parent, lit(_ARRAY_PATH_MARKER), index.cast("string"))

    def get_last_token(node: Column) -> Column:
        return substring_index(node["path"], "/", -1)

    def is_match(node: Column) -> Column:
        ancestor_segment = concat(lit("/"), get_last_token(node), lit("/"))
        return get_last_token(node).isin(escaped_keys) & ~node["path"].contains(
            ancestor_segment
        )

    def format_match(node: Column) -> Column:
        pointer = replaced(node["path"], _ARRAY_PATH_MARKER, "/")
        value = node["value"]
        return struct_of(
            path=pointer,
            json_key=replaced(replaced(get_last_token(node), "~1", "/"), "~0", "~"),
            depth=octet_length(pointer) - octet_length(replaced(pointer, "/", "")),
            json_type=variant_type(value),
            text=when(
                variant_type(value) == "string", try_variant_get(value, "$", "string")
            ),
            size=variant_size(value),
            value=or_default(to_json(value), "null"),
        )

    return transform(
        descendants(root, "", build_member_path, build_element_path, is_match),
        format_match,
    )


@job
def embedded_key_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    keys: Sequence[str] = ("videoId", "runs", "contents"),
) -> DataFrame:
    """Find `keys` at any depth of each search page's JSON and return their paths and a summary of their values.

    Use this to locate fields after the site changes its schema. Matched objects aren't searched again for the same
    key, but matched arrays are. The `embedded_keys` table also stores each full `value` as JSON, and the run report
    counts failed, captcha and unparsable pages.
    """
    store = Store(spark, store_dir)
    observation = Observation()
    searches = deduplicate_and_rebalance(
        read(spark, data_dir, "video_searches"), "search_id"
    ).withColumn("refusal", refusal())
    results = optimization_barrier(
        when(isnull("refusal"), extract_embedded_results(col("html")))
    )
    parsed = project(
        searches.withColumn("results", results),
        "search_id",
        outcome=when(isnotnull("results"), "parsed").otherwise(
            or_default("refusal", "unparsable")
        ),
        hits=find_members_by_key(col("results"), keys),
    )
    observed = parsed.observe(
        observation,
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
    )
    matches = store.table("embedded_keys").replace(
        observed.select("search_id", inline("hits"))
    )
    store.report("embedded_key_search", {"pages": observation.get})
    return matches.drop("value")
