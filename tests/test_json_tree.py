"""JSON traversal reaches every level, with a step count that scales with nesting depth. All responses are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    inline,
    lit,
    monotonically_increasing_id,
    parse_json,
    raise_error,
    regexp_count,
    to_json,
    when,
)

from inkmill.functions.json_tree import variant_size, variant_type
from inkmill.plans.quality import drift
from inkmill.plans.videos import layout
from tests import rows
from tests.support import assert_rows_equal


@pytest.fixture
def few_steps(monkeypatch):
    """Fail a task if an `aggregate` expression exceeds 50 steps in it. Each step copies the accumulator."""
    original_aggregate = aggregate

    def limited_aggregate(array, initial_value, merge):
        def merge_with_step_limit(acc, x):
            step_count = monotonically_increasing_id() % 2**33
            return when(step_count < 50, merge(acc, x)).otherwise(
                raise_error("too many steps")
            )

        return original_aggregate(array, initial_value, merge_with_step_limit)

    monkeypatch.setattr(F, "aggregate", limited_aggregate)


@pytest.fixture
def few_records(monkeypatch):
    """Fail a task once an `aggregate` accumulator holds 100 records. Each step copies all of them."""
    original_aggregate = aggregate

    def limited_aggregate(array, initial_value, merge):
        def merge_with_record_limit(acc, x):
            record_count = regexp_count(to_json(acc), lit("[{]"))
            return when(record_count < 100, merge(acc, x)).otherwise(
                raise_error("too many records")
            )

        return original_aggregate(array, initial_value, merge_with_record_limit)

    monkeypatch.setattr(F, "aggregate", limited_aggregate)


def test_undeclared_fields_stays_within_step_limit_for_shallow_response(
    spark, data, few_steps
):
    data_dir = data(
        fetch_log=[rows.fetch_entry(1, "images", "c", {"extra": [1, 2, 3]})]
    )
    actual_df = drift.undeclared_fields(spark, data_dir).select(
        "path", "occurrences", "lacks"
    )
    assert_rows_equal(actual_df, [("$.extra", 1, "path"), ("$.extra[]", 3, "path")])


def test_drift_reports_each_level_once_within_step_limit(spark, data, few_steps):
    data_dir = data(
        fetch_log=[rows.fetch_entry(1, "images", "c", '{"a":' * 17 + "null" + "}" * 17)]
    )
    actual_df = drift.schema_drift(spark, data_dir).select(
        "path", "json_type", "occurrences"
    )
    assert_rows_equal(
        actual_df,
        [
            ("$" + ".a" * depth, "object" if depth < 17 else "null", 1)
            for depth in range(1, 18)
        ],
    )


def test_drift_accumulates_one_record_per_value_regardless_of_depth(
    spark, data, few_records
):
    data_dir = data(
        fetch_log=[
            rows.fetch_entry(1, "images", "c", '{"a":' + "[" * 60 + "]" * 60 + "}")
        ]
    )
    actual_df = drift.schema_drift(spark, data_dir).select(
        "path", "json_type", "occurrences"
    )
    assert_rows_equal(
        actual_df, [("$.a" + "[]" * depth, "array", 1) for depth in range(60)]
    )


def test_variant_type_and_size_depend_only_on_top_level_structure(spark):
    expected = [
        ("{}", "object", 0),
        ('{"a": null, "b": [1], "": {"c": 2}}', "object", 3),
    ]
    expected += [("[]", "array", 0), ('[null, 1, "x", [], {}]', "array", 5)]
    expected += [
        (text, "string", None)
        for text in ('""', '"{}"', '"[1]"', '"7"', '"true"', '"null"')
    ]
    expected += [(text, "number", None) for text in ("0", "-1.50", "1e300", "9" * 50)]
    expected += [("true", "boolean", None), ("null", "null", None)]
    df = spark.createDataFrame([row[:1] for row in expected], "text string")
    variant = parse_json("text")
    assert_rows_equal(
        df.select("text", variant_type(variant), variant_size(variant)), expected
    )


def test_key_search_distinguishes_array_indices_from_object_keys(spark):
    text = '{"k": {"0": {"k": 1}}, "0": [{"0": 2}], "~[": [{"~1/é": 3}], "": [{"": {"": 4}}], "x/k": {"k": 5}}'
    matches = layout.find_members_by_key(
        parse_json(lit(text)), ["k", "0", "~[", "~1/é", ""]
    )
    assert_rows_equal(
        spark.range(1).select(inline(matches)).select("path", "json_key", "depth"),
        [
            ("/k", "k", 1),
            ("/k/0", "0", 2),
            ("/0", "0", 1),
            ("/0/0/0", "0", 3),
            ("/~0[", "~[", 1),
            ("/~0[/0/~01~1é", "~1/é", 3),
            ("/", "", 1),
            ("//0/", "", 3),
            ("/x~1k/k", "k", 2),
        ],
    )


def test_key_search_stays_within_step_limit_for_shallow_page(spark, data, few_steps):
    data_dir = data(video_searches=[rows.search(1, "w", [{"videoId": "v"}])])
    actual_df = layout.embedded_key_search(spark, data_dir).select("path", "text")
    assert_rows_equal(actual_df, [("/contents", None), ("/contents/0/videoId", "v")])


def test_key_search_deduplicates_pages_before_traversal(spark, data, few_steps):
    data_dir = data(video_searches=[rows.search(1, "w", [{"videoId": "v"}])] * 2000)
    actual_df = layout.embedded_key_search(spark, data_dir).select("path", "text")
    assert_rows_equal(actual_df, [("/contents", None), ("/contents/0/videoId", "v")])


def test_key_search_reaches_every_parsable_depth(spark):
    depths = [1, 4, 5, 8, 9, 512, 513, 1000]
    texts = [
        (depth, '{"a":' * (depth - 1) + '{"k":0' + "}" * depth) for depth in depths
    ]
    matches = layout.find_members_by_key(parse_json("text"), ["k"])
    actual_df = spark.createDataFrame(texts, "depth int, text string").select(
        "depth", matches["depth"]
    )
    assert_rows_equal(actual_df, [(depth, [depth]) for depth in depths])
