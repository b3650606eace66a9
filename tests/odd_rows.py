"""Edge-case input rows for the jobs.

All rows are synthetic, including the deliberately malformed HTML and JSON.
"""

import itertools

from tests.random_pages import random_pages
from tests.rows import (
    source_record,
    card,
    chapter,
    comment_page,
    entity,
    fetch_entry,
    link,
    tag_listing,
    related,
    search,
    snapshot,
    video_detail,
    work,
)

MESSY_TEXT = ' "Quoted", back\\slash\r\nnew\rline\ttab\x01\x00 xin chào 星 😀\xa0 '
TIMESTAMP_STRINGS = (
    "2021-03-14T02:30:00",
    "2020-01-01T06:59:59+07:00",
    "2019-12-31T23:30:00.123456-00:45",
    "2022-12-31T23:59:59Z",
    "1900-01-01",
    "1899-12-31T23:59:59",
    "2021-02-30",
    "2021-01-01T24:00:00",
    "2021-01-01 10:00:00",
    "2021-01-01\n",
    "",
)
NUMBER_STRINGS = (
    "2010.0",
    "-3.9",
    "12.",
    ".5",
    "1e3",
    "NaN",
    " 7",
    "1234567890123456",
    "007",
    "٣",
    "0.0",
)

_id_counter = itertools.count(9_000_000)


def _make_fetch(*args, **kwargs):
    return fetch_entry(next(_id_counter), *args, **kwargs)


def _make_source_record(*args, **kwargs):
    return source_record(next(_id_counter), *args, **kwargs)


def _make_ranking_page(*work_ids):
    return "".join(f'<a href="/manga/{work_id}/t">t</a>' for work_id in work_ids)


WORKS = [
    *(
        work(
            f"odd-t{index:02d}",
            "timeline",
            createdAt=ts,
            updatedAt=ts,
            year=year,
            status=("a", None)[index % 2],
        )
        for index, (ts, year) in enumerate(zip(TIMESTAMP_STRINGS, NUMBER_STRINGS))
    ),
    work("odd-0", "dated-the-day-before", createdAt="2019-12-31T00:30:00-23:45"),
    work(
        "odd-00", "dated-before-the-first-mark", createdAt="1899-12-31T23:00:00-02:00"
    ),
    work(
        "odd-edge",
        "edge",
        title={"en": "THE edge"},
        createdAt="2019-01-01",
        status="ongoing",
        originalLanguage="ko",
        contentRating="safe",
        tags=[{"id": "odd-lantern"}],
    ),
    work("odd-1", "\xa0 "),
    work(
        "odd-2",
        "nulls",
        [None],
        title={"ja": None, "vi": "b"},
        altTitles=[None, {}],
        tags=[None],
        links={"al": None},
    ),
    work(
        "odd-3",
        "messy",
        [
            link("artist", "odd-c"),
            link("author", "odd-c"),
            link("cover_art", None),
            link("cover_art", "odd-v"),
        ],
        title={"en": MESSY_TEXT, "vi": "\u3000"},
        altTitles=[{"en": MESSY_TEXT.strip()}, {"vi": "x", "en": "X"}, {"vi": "x"}],
        description={"en": '""'},
        links={"mal": "\xa0900001 ", "ap": "", "MAL": "1"},
        availableTranslatedLanguages=["en", "en", None, ""],
    ),
]

CHAPTERS = [
    chapter(
        "odd-1",
        "messy",
        "shared",
        translatedLanguage="en",
        chapter="",
        publishAt=TIMESTAMP_STRINGS[1],
        pages="0.9",
    ),
    chapter(
        "odd-2",
        "nulls",
        "shared",
        [link("scanlation_group", "odd-g")] * 2,
        translatedLanguage="vi",
        publishAt=TIMESTAMP_STRINGS[2],
    ),
    chapter(
        "odd-3", "nulls", "", translatedLanguage="en", chapter="Unknown", volume="none"
    ),
    chapter(
        "odd-edge",
        "edge",
        None,
        [link("author", "odd-not-harvested")],
        translatedLanguage="en",
    ),
    chapter(
        "odd-now",
        "edge",
        None,
        [link("scanlation_group", "odd-g")],
        translatedLanguage="en",
        publishAt="2025-09-01",
    ),
    chapter("odd-4", "", None, [None, link("manga", ""), link("manga", "messy")]),
]

STATISTICS = [
    snapshot("odd-1", "messy", "1615689000", "10", "7.5"),
    snapshot("odd-2", "messy", "1615689000.9", "x", "17.5"),
    snapshot("odd-3", "messy", "9999999999", "-4.5"),
    snapshot("odd-4", "messy", "10000000000", "1"),
    snapshot("odd-5", "messy", "0.5", "1"),
    # Week boundaries: the last second of a Sunday and the first of the next two Mondays. Follows rise, then stay flat.
    snapshot("odd-6", "edge", "1578268799", "5"),
    snapshot("odd-7", "edge", "1578268800", "6"),
    snapshot("odd-8", "edge", "1578873600", "6"),
    snapshot("nulls", None, None, "3"),
    {"_id": "edge"},
    snapshot("unknown-work", "", None, "3"),
]

RELATED = [
    *(
        related(f"ring{index}", link("manga", f"ring{(index + 1) % 3}", "sequel"))
        for index in range(3)
    ),
    related("behind-ring", link("manga", "ring0", "prequel")),
    related("edge", link("author", "odd-fetched-twice")),
    related("alone", link("manga", "alone", "sequel"), None),
    related("start-b", link("manga", "meet", "sequel")),
    related(
        "start-a", link("manga", "meet", "sequel"), link("manga", "meet", "sequel")
    ),
    related("meet", link("manga", "loop", "sequel"), link("manga", "loop", "prequel")),
]

SOURCE_RECORDS = [
    _make_source_record(
        "mal_900001",
        "2025-07-31T23:59:59.999999",
        main={"title": MESSY_TEXT, "rating": "8."},
        source_id="150001",
    ),
    _make_source_record(
        "mal_900001", "2025-08-01", "error", main={}, reviews=[], source_id="0150003"
    ),
    _make_source_record(
        "mal_900002", "2025-08-01", "error", main={"synopsis": "only this"}
    ),
    _make_source_record("mu_odd", "2025-07-12"),
    _make_source_record("mu_odd", "2025-07-11"),
    _make_source_record("elsewhere_1"),
    _make_source_record(
        "mal_7",
        "2025-03-09T02:30:00",
        source="mal_api",
        source_id="007",
        errors={"metadata": "404"},
    ),
    _make_source_record(
        "ap_odd",
        reviews=[
            None,
            {"score": "\xa08 ", "text": "\u2003"},
            {"score": "1234567890", "text": "😀 \n" * 2000},
        ],
        recommendations=[
            None,
            {"url": "/manga//series/3"},
            {"id": "", "url": "/series/4#x"},
            {"slug": "4", "reason": "r" * 300},
        ],
    ),
]

JSON_FETCHES = [
    _make_fetch(
        "statistics",
        None,
        {"statistics": {"a": None, "b": 5, "c": {"follows": 12345678.0, "rating": []}}},
    ),
    _make_fetch(
        "statistics",
        None,
        {"statistics": {"c": {"follows": [1]}, "d": {"follows": "7.9"}}},
        when="2025-07-10T00:00:00.5",
    ),
    _make_fetch("statistics", None, '{"statistics": {"trailing": null}} x'),
    _make_fetch("statistics", None, [{"statistics": {"listed": None}}]),
    _make_fetch("manga", "odd-gone", "{'data': {}}"),
    _make_fetch("manga", "odd-gone", None, code=404),
    _make_fetch("manga", "odd-gone", {}),
    *(
        _make_fetch("author", "odd-fetched-twice", {}, when=day)
        for day in ("2025-07-12", "2025-07-11")
    ),
    _make_fetch(
        "manga", "odd-shapes", {"data": {"relationships": [1, None, {"type": "manga"}]}}
    ),
    _make_fetch(
        "chapter_feed",
        "odd-a",
        {"data": [{"id": "odd-x"}, 3, {"id": ""}, {"id": "odd-1"}]},
        page=1,
    ),
    _make_fetch("chapter_feed", "odd-a", {"data": [{"id": "odd-lost"}]}, page=2),
    _make_fetch(
        "chapter_feed", "odd-a", {"data": {"id": "odd-y"}}, page=2, when="2025-07-11"
    ),
    _make_fetch("chapter_feed", "odd-a", {"data": [{"id": "odd-late"}]}, page=3),
    _make_fetch(
        "chapter_feed",
        "odd-b",
        {"data": [{"id": "odd-x"}, {"id": "odd-z", "attributes": []}]},
        page=1,
    ),
    _make_fetch("chapter_feed", "odd-bb", {"data": [{"id": "odd-z"}]}, page=1),
    _make_fetch("chapter_feed", "odd-c", {"data": [{"id": "odd-zero"}]}, page=0),
    _make_fetch("chapter_feed", "odd-c", {"data": [{"id": "odd-far"}]}, page=2**31 - 1),
    _make_fetch("images", "shared", {"result": "error"}),
    _make_fetch(
        "images",
        "shared",
        {
            "result": "ok",
            "baseUrl": "u",
            "chapter": {"hash": "h", "data": ["1", None, "1"]},
        },
    ),
    _make_fetch("al_batch", ",1, 2,,1", "cut {"),
    _make_fetch("al_batch", "3", {"data": None}),
    _make_fetch(
        "al_batch",
        None,
        {
            "data": {
                "Page": {
                    "media": [
                        None,
                        {"id": None},
                        {"id": 4, "reviews": {"nodes": [None]}},
                    ]
                }
            }
        },
    ),
    _make_fetch("api_full", "odd", {}),
    _make_fetch("api_reviews", "odd", {"data": [None] * 20}, page=1),
    _make_fetch("api_reviews", "odd", {"data": None}, page=2),
    _make_fetch("api_reviews", "odd", {"data": [{}]}, page=3),
    *(
        _make_fetch("api_reviews", "odd-2", {"data": [{}] * 19}, page=page)
        for page in (1, 2)
    ),
    *(
        _make_fetch("api_recs", "odd-2", {"data": [{}] * 20}, page=page)
        for page in range(1, 7)
    ),
    _make_fetch(
        "api_recs",
        None,
        {
            "data": [
                {
                    "href": "/manga/3",
                    "recommendation_url": "/manga/2",
                    "url": "/manga/1",
                }
            ]
        },
    ),
    _make_fetch(
        "api_recs",
        None,
        {
            "data": [
                None,
                "/manga/5",
                {"z": "/manga/x /manga/6", "a": "/manga/7"},
                {"entry": [3]},
            ]
        },
    ),
]

PAGE_FETCHES = [
    _make_fetch(
        "mal_main",
        "odd",
        "<span>English:</span> a &lt; b <!-- c --><div><span> Type: </span><b><a>no</a></b><a>yes</a></div>",
    ),
    _make_fetch(
        "mal_main",
        "odd-2",
        '<SPAN>Genres:</SPAN><A>x</A><a></a></p><div class=leftside><img class="lazyload"></div> 1 < 2',
    ),
    _make_fetch(
        "mal_recs",
        "odd",
        "".join(
            f'<div><a href="/manga/{n % 23}">t{n}</a></div><p>{"r" * 250}</p>'
            for n in range(30)
        ),
    ),
    _make_fetch(
        "mal_recs",
        "odd-2",
        '<a href="/manga/x/manga/5">no</a><td><div><a href="/manga/6/reviews">ok</a></div></td>',
    ),
    _make_fetch(
        "mal_reviews",
        "odd",
        "".join(
            f"<div class='review-element' data-reactions='{reactions}'><div class='text'>{text}</div>"
            "<div class='score'>8/10</div><a href='/reviews/1'>x</a></div>"
            for reactions, text in [
                ("{}", "😀" * 3100),
                ("[1]", "tiny"),
                ("{", "a<br>b c"),
                ('{"count":[1,"x",2.9]}', "valid"),
            ]
        ),
        page=1,
    ),
    *(
        _make_fetch("mal_ranking", "odd", _make_ranking_page(*ids), page=page)
        for page, ids in [
            (10, [1234567, 1, "x", 1]),
            (15, [1]),
            (20, [900001]),
            (31, [3]),
        ]
    ),
    _make_fetch(
        "mal_ranking",
        "odd-mixed",
        f'{_make_ranking_page(1)}<td class="title">{_make_ranking_page(2)}</td>',
        page=1,
    ),
    _make_fetch(
        "mal_ranking",
        "odd-mixed",
        f"<td class=title>{_make_ranking_page(3)}<a class=hoverinfo_trigger href=/manga/4>",
        2,
    ),
    _make_fetch("mal_ranking", "odd-late", _make_ranking_page(1), page=11),
    _make_fetch(
        "ap_main",
        "odd",
        "<h1></h1><meta name=title content=t>"
        + "".join(f'<a href=" /manga/s{n % 55}/?{n}">x</a>' for n in range(60)),
    ),
    _make_fetch("ap_main", "odd", "<h1>JUST A MOMENT</h1>", when="2025-07-11"),
    _make_fetch(
        "ap_recs",
        "odd",
        '<div>Similar <a href="/manga/">x</a></div><div>You <b>might</b>like <a href="/manga/z#1">z</a></div>',
    ),
    _make_fetch(
        "ap_recs", "odd-3", f'<div>{"word " * 29}similar <a href="/manga/a">a</a></div>'
    ),
    _make_fetch(
        "ap_recs",
        "odd-2",
        f'<div>{"word " * 30}similar <a href="/manga/a/manga/b/">b</a></div>',
    ),
    _make_fetch(
        "ap_reviews",
        "odd",
        '<p class="reviewText">&nbsp;</p><script type="application/ld+json">{"review":'
        '[1,{"author":"a","reviewRating":{"ratingValue":"4.5"}},{"author":7,"reviewBody":"<b>&amp;"}]}</script>',
    ),
    _make_fetch(
        "mu_main",
        "odd",
        '<a href="/series/">x</a><a href="/series/1/series/2/t?a#b">y</a>',
    ),
    _make_fetch("mu_main", "odd-2", None, code=None),
    _make_fetch(
        "mu_comments", "odd", comment_page(*["same", "", "Same", "same"] * 25), page=1
    ),
    _make_fetch("mu_comments", "odd", comment_page("same", "new", "new"), page=2),
    _make_fetch("mu_comments", "odd", comment_page("after the short page"), page=3),
    _make_fetch("mu_comments", "odd-2", comment_page(*range(99)), page=1),
    _make_fetch(
        "mu_comments", "odd-2", comment_page("after a page that is one short"), page=2
    ),
    *(_make_fetch(*page, page=1) for page in random_pages(40)),
]

SEARCHES = [
    search(
        next(_id_counter),
        "messy",
        [
            card("odd-video-1", views="999 views"),
            card("odd-video-1"),
            card(""),
            *(
                card(f"odd-views{n:02d}", views=text)
                for n, text in enumerate(
                    [
                        "4.1M views",
                        "1,2\xa0N lượt xem",
                        ",5K",
                        ".",
                        "1n2",
                        "99999999999999999999",
                        "0,0009 tr",
                        "3 người",
                    ]
                )
            ),
            {
                "videoRenderer": {
                    "videoId": "odd-outer",
                    "title": {"runs": "a } b"},
                    "viewCountText": {},
                    "in": [card("odd-inner")],
                }
            },
            {
                "videoRenderer": {
                    "videoId": "odd-shapes",
                    "title": "t",
                    "ownerText": {"runs": []},
                    "viewCountText": "9K",
                }
            },
        ],
        query="X manga",
    ),
    search(
        next(_id_counter),
        None,
        [card("odd-inner", "Tiêu đề mới", "2K", None)],
        when="2025-07-09",
    ),
    search(
        next(_id_counter),
        "messy",
        [card("odd-captcha", "verify you are human")],
        query="x manga",
    ),
    search(
        next(_id_counter), "messy", [card("odd-entity", "a &quot; breaks the page")]
    ),
    search(next(_id_counter), "messy", "{} ytInitialData"),
    search(
        next(_id_counter),
        "edge",
        [card(f"odd-place{rank:02d}") for rank in range(1, 52)],
    ),
]

VIDEO_DETAILS = [
    *(
        video_detail(next(_id_counter), f"odd-place{rank}", fallback_views=2000)
        for rank in (50, 51)
    ),
    *(
        video_detail(next(_id_counter), f"odd-{n}", snippet={"title": title})
        for n, title in enumerate(
            [
                "Brücke",
                "café",
                "CAFÉ",
                "a | b",
                "đ 😀",
                "đ 星",
                "\xa0",
                "the it's of, THE in",
                "e\u0301",
            ]
        )
    ),
    video_detail(
        next(_id_counter),
        "odd-video-1",
        watch_html='"viewCount":"0" "viewCount":"5000"',
        fallback_views=1000,
        comments=[None] * 51,
        captions=[
            None,
            {"method": "api", "language": "vi", "segments": [None, {"text": "\xa0"}]},
            {
                "method": "api",
                "language": "en",
                "segments": [{"text": "b "}, {"text": ""}, {"text": "a"}],
            },
            {"method": "api", "language": "en", "segments": [{"text": "a"}]},
        ],
    ),
]

TAG_LISTINGS = [
    tag_listing(900_001, {"data": [{"id": "refused"}]}, 503, "2001-01-01"),
    tag_listing(900_002, {"data": [None, {"id": ""}, {"id": 7}]}, when="2001-01-02"),
    tag_listing(900_003, '{"data": [{"id": "cut"}', when="2001-01-02"),
    tag_listing(
        900_004,
        {
            "data": [
                {
                    "id": "a",
                    "attributes": {
                        "name": {"vi": "Trà", "en": "Tea"},
                        "description": [],
                        "version": 2,
                    },
                },
                {"id": "a", "attributes": {"name": {"en": "Again"}}},
                {
                    "id": "b",
                    "attributes": {"name": [], "group": "theme", "version": "3.0"},
                },
                {"id": "bare"},
            ]
        },
        when="2001-01-03",
    ),
    tag_listing(900_005, {"data": [{"id": "tied"}]}, when="2001-01-03"),
]

EDGE_CASE_ROWS = {
    "manga_docs": WORKS,
    "chapter_docs": CHAPTERS,
    "stat_docs": STATISTICS,
    "related_docs": RELATED,
    "tag_docs": [
        {
            "_id": "odd",
            "attributes": {"name": {}, "description": {"fr": None}, "version": "x"},
        },
        {"_id": "odd-lantern", "attributes": {"name": {"en": "Lantern Tales"}}},
    ],
    "creator_docs": [
        entity(
            "odd-c",
            "odd-c",
            name="OX",
            biography={"en": MESSY_TEXT, "ja": "星", "vi": None},
            skeb="",
        )
    ],
    "cover_docs": [
        entity(
            "odd-v",
            "odd-v",
            [link("manga", None), link("manga", "messy")],
            fileName="f.png",
        )
    ],
    "group_docs": [
        entity(
            "odd-g",
            "odd-g",
            [None],
            altNames=[None, {"en": None, "ja": MESSY_TEXT}],
            focusedLanguages=[None],
        )
    ],
    "source_records": SOURCE_RECORDS,
    "fetch_log": JSON_FETCHES + PAGE_FETCHES,
    "video_searches": SEARCHES,
    "video_details": VIDEO_DETAILS,
    "tag_listings": TAG_LISTINGS,
    "reader_scores": [],
}
