"""Main text of pages: layouts the model has not seen, exact marginals, the given pages."""

from __future__ import annotations

import html
import itertools
import math
import re
import time

import pytest
from carebook.llm.main_text import MainTextModel, PageTree, example_pages, features, page_texts, with_main_text

BODY = "Rain fell over the valley all night, and by the morning the lower fields stood under water as far as the mill."
# Invented pages; what lies between [ and ] is the text to find.
PAGES = {
    "div": f'<div class="header"><a href=x>Home</a></div><div class="article-content"><h1>[Flood &amp; after</h1><p>{BODY}<p>Yes.<p>{BODY}]</div><div class="comments"><p>{BODY}</p></div><div class="footer">Bye</div>',
    "nested": f"<header><nav><ul><li><a>One<li><a>Two</ul></nav></header><main><article><h1>[Flood</h1><p>{BODY}</p><ul><li>a<li>b</ul><p>{BODY}]</p></article><aside><p>{BODY}</p></aside></main><form><p>Join us today</p></form><footer><p>{BODY}</p></footer>",
    "plain": f"<title>x</title><p>[{BODY}</p>\n<p>{BODY}</p><script>var a = '<p>no</p>';</script><style>p {{}}</style>\n<p>end]</p>",
    "ad": f'<nav><a>a</a></nav><div class="ad">Buy this now</div><article><h1>[T</h1><p>{BODY}</p><p>ok</p><div class="ad">]Buy more[</div><p>{BODY}]</p></article><div class="cookie-notice"><p>{BODY}</p></div>',
}


@pytest.fixture(scope="module")
def model():
    return MainTextModel(example_pages())


@pytest.mark.parametrize("name", PAGES)
def test_unseen_layouts(model, name):
    inside = " ".join(re.findall(r"\[(.*?)\]", PAGES[name], flags=re.S))
    want = re.sub(r"\s+", " ", html.unescape(re.sub(r"<script.*?</script>|<style.*?</style>|<[^>]*>", " ", inside, flags=re.S))).strip()
    assert model.text(re.sub(r"[\[\]]", "", PAGES[name])) == want


def test_marginals_match_enumeration(model):
    blocks = PageTree("<div class=ad><p>a</p></div><article><p>one</p><h1>two</h1></article>").blocks
    own = [sum(model.weights[model.number[f]] for f in features(b) if f in model.number) for b in blocks]
    sums = [[0.0, 0.0] for _ in blocks]
    for state in itertools.product((0, 1), repeat=len(blocks)):
        weight = math.exp(sum(o * s for o, s in zip(own, state)) + sum(model.bonds[model.kind(blocks, k)] * (1 if state[k] == state[b.parent] else -1) for k, b in enumerate(blocks) if k))
        for k, s in enumerate(state):
            sums[k][s] += weight
    assert model.marginals(blocks) == pytest.approx([math.log(b / a) for a, b in sums])


def test_given_pages_keep_their_articles(spark, small):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    for r in page_texts(spark, small).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], flags=re.S)[1]
        want = re.sub(r"\s+", " ", html.unescape(re.sub(r"</?b>", "", re.sub(r"</?(?!b>)[a-z][^>]*>", " ", article)))).strip()
        assert r.text == want and r.n_chars == len(want)


def test_words_and_formulas_stay_whole(model):
    page = f"<article><h1>T</h1><p>{BODY}</p><p>super<wbr>cali and <math><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></math> hold.<br>Yes.</p></article>"
    assert model.text(page) == f"T {BODY} supercali and x=y2 hold. Yes."


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "x", "<b>" * 100_000 + "<p>x</i>" * 50_000, "<ul><li>" * 50_000 + "x" + "</li></ul>" * 50_000])
def test_deep_pages_take_seconds(model, page):
    start = time.monotonic()
    model.text(page)
    assert time.monotonic() - start < 20


def test_odd_rows(spark):
    deep = "<div>" * 3000 + "x"
    rows = [(1, None, 1), (1, None, 1), (None, "", 2), (3, "<", 3), (4, "<p", 3), (5, deep, 1), (6, "<p>" + "word " * 50000, 1), (7, "</p></div><!-- a <b", 1)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, html string, text int"))
    assert got.columns == ["page_id", "html", "text"] and got.count() == 8 and got.where("html is null and text = ''").count() == 2
    assert with_main_text(got.limit(0)).collect() == []
