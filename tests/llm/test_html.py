"""Extraction of article text, and the cut against trying every labelling."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wxframe.llm import html

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/x">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div><script>var t="</p><p>no</p>";</script>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>word,<br>next&nbsp;line.<p>Short.<div class="ad">Buy!</div><p>1 < 2 and a&lt;b
   wrapped</p><form><p>Mail</p></form><!-- <p>gone</p> --><ul><li>item</li></ul><section id="comments"><p>A reader says hi.</p></section></article>
<aside><p>Related words in a long sentence, with commas, that looks like an article.</p></aside><footer>&copy; us</footer></body></html>"""
WANT = "Title & more First boldword, next line. Short. 1 < 2 and a<b wrapped item"


def plain_cut(gain, edges):
    value = lambda x: sum(g for g, k in zip(gain, x, strict=True) if k) - sum(w for a, b, w in edges if x[a] != x[b])
    return max(map(value, itertools.product([False, True], repeat=len(gain)))), value


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 8).flatmap(lambda n: st.tuples(st.lists(st.integers(-6, 6), min_size=n, max_size=n), st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1), st.integers(0, 5)), max_size=14))))
def test_cut_is_minimal(case):
    gain, edges = case
    best, value = plain_cut(gain, edges)
    assert abs(value(html.minimum_cut(gain, edges)) - best) < 1e-6


def test_pages(spark):
    plain = "<html><body><ul class=menu><li><a>A</a><li><a>B</a></ul><div><p>{0}</p><p>Yes.</p><p>{0}</p></div><div><a>Terms</a> <a>Help</a></div>"
    text = "A long paragraph of ordinary prose, with several clauses, that ends in a full stop. " * 3
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text"), (5, "u", PAGE[: PAGE.index("Short.") + 6]), (6, "u", plain.format(text)), (1, "u", PAGE), (7, "u", "<p>x</p>" * 20_000)]
    pages = spark.createDataFrame([(*r, "c") for r in rows], "page_id long, url string, html string, text string")
    weights = html.train(pages)
    assert np.any(weights)
    got = sorted((r.page_id, r.text) for r in html.extract(pages, weights).collect())
    text = text.strip()
    assert [g for g in got if g[0] not in (4, 7)] == [(1, WANT), (1, WANT), (2, ""), (3, ""), (5, "Title & more First boldword, next line. Short."), (6, f"{text} Yes. {text}")]
    assert len(got) == len(rows)
    assert html.extract(pages.limit(0), html.train(pages.limit(0))).collect() == []


PROSE = "A long paragraph of ordinary prose, with several clauses, that ends in a full stop. " * 2
FRAME = '<body><nav><a href="/">Home</a></nav>{0}<div class="comments"><p>I agree, this was a good read.</p></div><footer>Imprint</footer></body>'


def test_wrappers_and_teasers():
    article = f"<article><h1>Title</h1><p>{PROSE}</p><p>Short.</p><div class=ad>Buy!</div></article>"
    want = f"Title {PROSE.strip()} Short."
    for wrapper in ('div class="content has-sidebar"', 'div class="page-header-fixed content"', 'div class="share"', 'div class="layout sidebar-left"', "form", "div"):
        page = FRAME.format(f"<{wrapper}>{article}</{wrapper.split()[0]}>")
        assert html.main_text(page, html.PRIOR) == want, wrapper
    story = f"<div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div>"
    teasers = '<article><a href="/a">Ten things to see</a></article><article><a href="/b">Read this next</a></article>'
    for page in (FRAME.format(story + teasers), FRAME.format(f"{story}<aside>{teasers}</aside>")):
        assert html.main_text(page, html.PRIOR) == f"Title {PROSE.strip()} {PROSE.strip()}"


def test_cut_overrules_tags():
    """A menu without a telling name inside the article goes, a short line between its paragraphs stays."""
    menu = "<ul>" + "".join(f'<li><a href="/{k}">More about topic {k}</a></li>' for k in range(12)) + "</ul>"
    page = FRAME.format(f"<article><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p>{menu}</article>")
    assert {b.evidence for b in html.blocks(page) if "topic" in b.text} == {1}
    assert html.main_text(page, html.PRIOR) == f"{PROSE.strip()} Yes. {PROSE.strip()}"
