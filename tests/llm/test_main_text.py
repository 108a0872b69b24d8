"""Main text of pages made up for the tests, and smallest cuts against all ways to cut."""

import itertools
import random

import pytest

from ordersmith.llm.main_text import extracted_text, main_text
from ordersmith.llm.max_flow import FlowGraph

LONG = "This sentence was made up for the test and it has quite a few more words than a menu entry."


def test_cut_costs_as_little_as_the_best_of_all():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randint(1, 8)
        pull = [rng.randint(-6, 6) for _ in range(size)]
        edges = [(*rng.sample(range(size), 2), rng.randint(1, 5)) for _ in range(rng.randint(0, 12))] if size > 1 else []
        graph = FlowGraph(pull)
        for edge in edges:
            graph.join(*edge)

        def cost(sides):
            return sum(abs(p) for p, s in zip(pull, sides) if (p > 0) != s and p) + sum(w for a, b, w in edges if sides[a] != sides[b])

        assert cost(graph.positive_side()) == min(map(cost, itertools.product((False, True), repeat=size)))


def test_long_rows_of_blocks_take_little_time():
    size = 50_000
    graph = FlowGraph([3 if k % 100 < 50 else -3 for k in range(size)])
    for k in range(1, size):
        graph.join(k - 1, k, 2)
    assert sum(graph.positive_side()) == size // 2


PAGES = {
    "article with everything around and in it": (f"""
<!doctype html><html><head><title>Shop &amp; news</title><style>p{{}}</style></head><body class="single has-sidebar">
<div id="cookie-notice"><p>{LONG} We use cookies.</p></div>
<header><a href="/">Shop</a><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav></header>
<main><article class="post comments-open"><header><h1>A title</h1><p>By A. Writer</p></header>
<p>{LONG}</p><div class="advert-slot"><p>{LONG} Buy now!</p></div><p>Short.</p>
<script>if (a < b) document.write("<p>no</p>")</script><form><label>Email</label><input name=e></form>
<ul><li>First</li><li>Second &lt;b&gt;</li></ul>
<section id="comments"><h2>2 comments</h2><article><p>{LONG} I disagree.</p></article></section></article>
<aside><h3>Related</h3><p>{LONG} Read this too.</p></aside></main>
<footer><p>&copy; 2024 Shop</p></footer></body></html>""",
        ["A title", "By A. Writer", LONG, "Short.", "First", "Second <b>"]),
    "only divisions": (f"""
<body><div class="topbar"><a href=1>Home</a> | <a href=2>About</a></div><div id="wrapper"><div class="sidebar"><p>{LONG} Side.</p></div>
<div class="entry-content"><h1>Title</h1><p>{LONG}</p><p>Yes.</p><blockquote>{LONG} Quoted.</blockquote></div></div>
<div id="respond"><p>{LONG} Leave a reply.</p></div><div class="siteFooter">All rights reserved</div></body>""",
        ["Title", LONG, "Yes.", f"{LONG} Quoted."]),
    "no names at all": (f"<ul><li><a href=1>One</a></li><li><a href=2>Two</a></li><li><a href=3>Three</a></li></ul>"
                        f"<h1>Title</h1><p>{LONG}<p>{LONG} More.<div><a href=4>Next page</a></div>", ["Title", LONG, f"{LONG} More."]),
    "a form around the whole page": (f'<form id="aspnetForm"><div class="menu"><a href=1>Home</a></div><h1>Title</h1><p>{LONG}</p></form>', ["Title", LONG]),
    "nothing closed, and cut off": (f'<body><nav><a href=1>Home</a></nav><article><h1>Title<p><b>{LONG}<br>Next&nbsp;line<p>Last <i>wor', ["Title", f"{LONG} Next line", "Last wor"]),
    "hidden text": (f'<article><p>{LONG}</p><p hidden>No</p><p style="display: none">No</p></article>', [LONG]),
    "menu only": ("<nav><a href=1>Home</a></nav>", []),
    "text only": (f"  {LONG}\n ", [LONG]),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_stays_and_the_rest_goes(name):
    page, lines = PAGES[name]
    assert main_text(page).split("\n") == (lines or [""])


def test_odd_pages_have_a_result(spark):
    pages = [None, "", "<", "<!-- open", "<script>", "< p>x", '<p title="open>x', "</p></p>", "&#xD800;&bogus;", "<article>" * 3000 + "x", "a\x00b",
             "<p>" + "word " * 200_000]
    rows = spark.createDataFrame([(k, p, "own") for k, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.found for r in rows.select("page_id", extracted_text(rows.html).alias("found")).collect()}
    assert found[0] == found[1] == found[3] == found[4] == found[7] == ""
    assert found[9] == "x" and len(found[11]) == 999_999
    assert rows.limit(0).select(extracted_text(rows.html)).count() == 0
