"""Synthetic HTML pages that randomly nest each site's markup to fuzz the selectors."""

import random

_TEXTS = (
    "",
    " ",
    "ab",
    "five words",
    "&nbsp;x&amp;y",
    "Similar",
    "you might",
    "like",
    "Type:",
    "Genres:",
    "English:",
    "<br>",
    "<!-- <p>hidden</p> -->",
    "<img src=s class=lazyload>",
    "<img class=seriesImage>",
    "<span>Themes:</span>",
)
_ELEMENTS = {
    "mal_main": (
        "div class=leftside",
        "span",
        "span",
        "a",
        "span class=score-label",
        "span itemprop=description",
    ),
    "mal_recs": (
        "div class=borderClass",
        "div class=spaceit_pad",
        "table class=anime_detail_related_anime",
        "div",
    ),
    "mal_reviews": (
        "div class=review-element",
        "div class=borderDark",
        "div class=text",
        "div class='review-body thumb'",
        "div class=open",
        "div class='reviewer date'",
        "a href=/reviews/{}",
        "i class='tag preliminary'",
        "span",
    ),
    "ap_main": (
        "section",
        "div",
        "h1",
        "div class='synopsis rating'",
        "a href=/people/{}",
        "a href=/manga/genre/{}",
    ),
    "ap_reviews": (
        "article class=review",
        "div class=user-review",
        "div class=review",
        "ul",
        "b",
    ),
    "mu_comments": (
        "div id=comments",
        "div class=postbody",
        "div class=postbody",
        "a href=member",
        "span class=date",
    ),
}
# Wrap elements that implicitly close an open element with the same tag, so that all parsers build the same tree.
_WRAPPER_TEMPLATES = (
    "<table><td>{}</td></table>",
    "<ul><li class=comment>{}</li></ul>",
    "<div><p>{}</p></div>",
)


def _random_markup(rng, elements, depth):
    if not depth or rng.random() < 0.25:
        return rng.choice(_TEXTS)
    inner_html = "".join(
        _random_markup(rng, elements, depth - 1) for _ in range(rng.randint(1, 4))
    )
    if rng.random() < 0.2:
        return rng.choice(_WRAPPER_TEMPLATES).format(inner_html)
    start_tag = rng.choice([*elements, "a href=/manga/{}"]).format(rng.randrange(30))
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"


def random_pages(count):
    """Yield `count` pages of each kind as (kind, source_id, body) tuples."""
    rng = random.Random(0)
    for kind, elements in _ELEMENTS.items():
        for index in range(count):
            yield kind, f"random-{index}", _random_markup(rng, elements, 5)
