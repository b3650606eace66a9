"""Edge-case tests for column functions. Malformed text, JSON and HTML inputs are synthetic."""

import contextlib
import datetime
import random
import re

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from inkmill.functions import language, links, text, values
from inkmill.functions.json_text import parse_json_struct
from inkmill.functions.lists import distinct_by
from inkmill.functions.markup import outline
from inkmill.functions.pages import Page, get_attribute
from inkmill.functions.result_cards import extract_result_cards
from inkmill.functions.shapes import TEXT, record, records
from tests.brute_force import dom, sites, videos
from tests.rows import at
from tests.support import settings

CASES = {
    values.read_integer: {
        "2010.0": 2010,
        "-12.9": -12,
        "007": 7,
        "12.": None,
        "1e3": None,
        "7\n": None,
        "٣": None,
    },
    values.read_number: {
        "7.25": 7.25,
        "-3": -3.0,
        "NaN": None,
        ".5": None,
        "1" * 16: None,
        "": None,
    },
    values.read_score: {"8": 8, "8/10": None, "1234567890": None},
    values.read_time: {
        "2021-03-14": at("2021-03-14"),
        "2021-03-14T02:30:00": at("2021-03-14T02:30:00"),
        "2021-03-14T02:30:00.25Z": at("2021-03-14T02:30:00.25"),
        "2021-01-01T06:00:00+07:00": at("2020-12-31T23:00:00"),
        "2021-01-01T00:00:00-23:59": at("2021-01-01T23:59:00"),
        "2021-02-29": None,
        "2021-01-01Z": None,
        "2021-01-01 10:00:00": None,
        "2021-01-01T10:00:00.1234567": None,
        "2021-01-01T10:00:00+07:60": None,
    },
    values.read_epoch: {
        "1.9": at("1970-01-01T00:00:01"),
        "009999999999": at("2286-11-20T17:46:39"),
        "0.9": None,
        "-5": None,
        "10000000000": None,
        "0" * 15 + "1": None,
    },
    text.collapsed: {"\xa0a \n b\tc d\u3000": "a b c d", "a\x1fb": "a\x1fb", " ": ""},
    text.trimmed: {"\x85 a  b\u2028": "a  b"},
    text.ascii_only: {"a\r\nb\rc😀d  é": "a b c d", "星": ""},
    text.without_controls: {" a\r\r\nb\t\x00\x7f星": " a\n\nb\t \x7f星"},
    language.title_language: {
        "Brücke 2!": "en",
        "café": "vi",
        "đ | 😀": "vi",
        "a + b": None,
        "đ 𠀀": None,
        "": None,
    },
    language.declared_language: {"EN-gb": "en", "vi": "vi", "eng": None},
    language.read_view_count: {
        "4.1M views": 4_100_000,
        "1,2\xa0N lượt\xa0xem": 1200,
        "1.234 lượt xem": 1,
        "12,230 views": 12_230,
        "Premieres 12": 12_000_000,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1.234.567 lượt xem": None,
        "No views": None,
    },
    links.linked_work_id: {
        "/manga/12/x": "12",
        "/manga/12": "12",
        "/manga/12?x": None,
        "/manga/x/manga/3": None,
    },
    links.mentioned_work_id: {"/manga/x/manga/3b": "3", "/manga/": None},
    links.linked_slug: {"/manga/a/manga//b/c/#d": "b/c", "/manga/?a": ""},
    links.linked_target: {"/series/4#x": "4", "/manga//series/3": None},
}


def texts(spark, given):
    return spark.range(1).select(explode(lit(list(given))).alias("given"))


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_function_handles_edge_cases_and_null(spark, function, ansi):
    expected = CASES[function] | {None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(texts(spark, expected).select("given", function("given")).collect())
            == expected
        )


def plain_time(given):
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
        given,
        re.ASCII,
    ):
        with contextlib.suppress(ValueError):
            timestamp = at(given)
            return (
                timestamp - (timestamp.utcoffset() or datetime.timedelta())
            ).replace(tzinfo=None)
    return None


@pytest.mark.parametrize(
    ("function", "plain", "valid", "characters"),
    [
        (
            values.read_time,
            plain_time,
            ["2020-02-28", "2021-12-30T21:08:59.25-07:30"],
            "0123456789TZ+-:. ",
        ),
        (
            values.read_number,
            sites.number,
            ["-12.50", "12345678901234"],
            "0123456789.-e ",
        ),
        (
            language.read_view_count,
            videos.view_count,
            ["1,234 views", "4.1 N lượt xem"],
            "0189.,kmng\xa0",
        ),
        (
            text.collapsed,
            dom.collapse,
            ["a b c"],
            text.WHITE_SPACE + "\x1c\N{ZERO WIDTH SPACE}",
        ),
    ],
)
def test_function_matches_python_reference_on_fuzzed_input(
    spark, function, plain, valid, characters
):
    rng = random.Random(0)
    samples = list(valid)
    while len(samples) < 5000:
        original = rng.choice(samples[:100])
        offset = rng.randrange(len(original) + 1)
        samples.append(
            original[:offset]
            + rng.choice(["", *characters])
            + original[offset + rng.choice([0, 1, 1]) :]
        )
    actual_df = spark.createDataFrame(zip(samples), "given string").select(
        "given", function("given")
    )
    assert dict(actual_df.collect()) == {sample: plain(sample) for sample in samples}


def test_search_term_is_matched_literally(spark):
    matches_df = texts(spark, ["An (A.B) É", "an (axb) É", "an (a.b) é"]).filter(
        text.contains_ignore_case("given", "(a.b) É")
    )
    assert matches_df.collect() == [("An (A.B) É",)]


def test_json_schema_mismatch_yields_null_without_affecting_sibling_fields(spark):
    expected = {
        '{"id": 12345678.0, "list": [{"id": "a"}, 3, {"id": {"x": 1}}]}': (
            "12345678",
            [("a",), None, (None,)],
        ),
        ' {"id": "{not json}", "list": {"id": "a"}}\n': ("{not json}", None),
        **dict.fromkeys(
            [
                '{"id": 1} x',
                '{"id": 1}]}',
                '{"id": 1},{"id": 2}',
                "{'id': 1}",
                '[{"id": 1}]',
                "{",
                "1",
                "",
            ]
        ),
    }
    parsed_df = texts(spark, expected).select(
        "given", parse_json_struct("given", record(id=TEXT, list=records(id=TEXT)))
    )
    assert dict(parsed_df.collect()) == expected


def test_distinct_by_keeps_first_or_last_duplicate_in_first_seen_order(spark):
    entries = expr("array(('b', 1), ('a', 2), (NULL, 3), ('b', 4), NULL)")
    first = distinct_by(entries, "col1")
    last = distinct_by(entries, "col1", keep_last=True)
    assert spark.range(1).select(first, last).first() == (
        [("b", 1), ("a", 2)],
        [("b", 4), ("a", 2)],
    )


@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<ul><li>a<li>b<p>c<p>d<li>e</ul>f", "li", ["a", "b c d", "e"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "tr", ["a b", "c"]),
        ("<p>a<!-- <p>b</p> -->c<script>'<p>d</p>'</script>e</P></b>", "p", ["ac e"]),
        (
            "<div id=x><b class='k l'>1 < 2&nbsp;</b></div><b class=k>no</b>",
            "div#x .k.l",
            ["1 < 2"],
        ),
        (
            '<i title="a>b">yes</i><i title=a>no</i><i title="cut',
            "i[title*='>'], u",
            ["yes"],
        ),
    ],
)
def test_selectors_handle_malformed_html(spark, html, selector, expected):
    page = Page()
    pages_df = texts(spark, [html]).select(outline(col("given")).alias("outline"))
    assert pages_df.select(page.texts(page.select(selector))).first()[0] == expected


def test_first_duplicate_attribute_is_returned_unescaped(spark):
    pages_df = texts(spark, ["<A HREF='?a=1&amp;b' href=2>"]).select(
        outline(col("given")).alias("outline")
    )
    assert (
        pages_df.select(get_attribute(Page().first("a"), "href")).first()[0] == "?a=1&b"
    )


def test_outline_handles_deep_nesting_and_invalid_utf8(spark):
    html = expr(
        "concat('<b>', repeat('<div></p>', 100000), '<a>', string(unhex('61FF')))"
    )
    page = Page()
    pages_df = spark.range(1).select(outline(html).alias("outline"))
    assert (
        pages_df.select(page.text(page.first("b a"))).first()[0]
        == "a\N{REPLACEMENT CHARACTER}"
    )


def test_unsupported_selector_raises(spark):
    with pytest.raises(ValueError, match="Unsupported"):
        Page().select("div > p")


def test_pathological_result_pages_do_not_fail_the_batch(spark):
    lone_surrogate = (
        'ytInitialData={"videoRenderer":{"videoId":"v","title":{"runs":"a'
        + "\\"
        + 'ud83d"}}}'
    )
    deeply_nested = 'ytInitialData={"a":' + "[" * 200_000
    oversized_entity = 'ytInitialData={"a":"&#' + "9" * 5000 + ';"}'
    pages_df = texts(spark, [lone_surrogate, deeply_nested, oversized_entity])
    assert pages_df.select(extract_result_cards(col("given"))["title"]).collect() == [
        (["a?"],),
        (None,),
        (None,),
    ]
    assert pages_df.select(outline(col("given")).isNull()).collect() == [
        (False,),
        (False,),
        (True,),
    ]
