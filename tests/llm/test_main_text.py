"""Main text of made-up pages, and of all pages of a table whose article element is known."""

from __future__ import annotations

import html
import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm.main_text import extract, main_text
from tests.conftest import data_root

LONG = "The ferry left the harbour before dawn, slowly, with its lights off, and nobody on the quay said a word about it."


def test_pages_give_their_whole_article():
    pages = pq.read_table(os.path.join(data_root(), "sf0.1", "pages.parquet")).column("html").to_pylist()
    for page in pages:
        article = re.search(r"<article>(.*?)</article>", page, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"</?(b|a)\b[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1|br)>", article)]
        assert extract(page) == "\n".join(b for b in blocks if b)


PAGE = f"""<html><head><title>T</title></head><body>
<div class="cookie-notice">We use cookies, many, many, many of them. {LONG}</div>
<header><a href="/">Home</a> {LONG}</header><ul class="menu"><li><a href="/a">One</a><li><a href="/b">Two</a></ul>
<div id="wrap"><div class="content">{{body}}</div>
<div class="sidebar"><p>{LONG}</p></div><form><p>{LONG}</p></form>
<section id="comments"><h2>Comments</h2><p>{LONG} {LONG}</p></section></div>
<footer><p>{LONG}</p></footer></body></html>"""


@pytest.mark.parametrize("body, text", [
    (f"<h1>Fish &amp; ships</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}", f"Fish & ships\n{LONG}\nYes.\n{LONG}"),
    (f"<h2>A</h2><div><p>{LONG}<p>{LONG}</div><div><p>{LONG}</div>", f"A\n{LONG}\n{LONG}\n{LONG}"),
    (f"{LONG}<br>\n\n{LONG} <b>bo</b>ld &#233;&nbsp;x", f"{LONG}\n{LONG} bold é x"),
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><aside>no</aside><script>if (a < b) x('</p>')</script></article>", f"Title\n{LONG}"),
    (f"<p>{LONG}</p><table><tr><td>1<td>2<tr><td>3</table><ul><li>a<li>b</ul>", f"{LONG}\n1\n2\n3\na\nb"),
    ("<article><header><h1>Title</h1></header><div class=lead><p>One sentence.</p></div>"
     f"<div class=text>{f'<p>{LONG}</p>' * 10}</div><ul><li>a</ul><section><p>End.</p></section><div class=share>Share</div></article>",
     "\n".join(["Title", "One sentence.", *[LONG] * 10, "a", "End."])),
    (f"<main><div><h1>Title</h1></div><div>{f'<p>{LONG}</p>' * 10}</div><table><tr><td>1</table></main>",
     "\n".join(["Title", *[LONG] * 10, "1"])),
    ('<article><h2 id="side-effects">Side effects</h2><section id="related-work"><p class="social">Yes.</p></section>'
     f'<p>{LONG}</p><math><mi>x</mi><mo>=</mo><mn>2</mn></math><div class="share-buttons">Share</div><div id="comments">No.</div></article>',
     f"Side effects\nYes.\n{LONG}\nx=2"),
    (f"<div><h1>Title</h1></div><p>Lead.</p><div>{f'<p>{LONG}</p>' * 10}</div><table><tr><td>1</table><ul><li>a</ul>"
     '<ul><li><a href="/b">Elsewhere</a></ul><p>End.</p>', "\n".join(["Title", "Lead.", *[LONG] * 10, "1", "a", "End."])),
])
def test_parts_around_the_text_are_left_out(body, text):
    assert extract(PAGE.format(body=body)) == text


@pytest.mark.parametrize("opening", ["<div>", "<p><table><tr><td>", "<b>", "<p><table><td><div><div>"])
def test_deep_pages_take_time_in_proportion(opening):
    started = time.monotonic()
    assert extract(opening * 20_000 + "deep") == "deep"
    assert time.monotonic() - started < 5


def test_odd_pages(spark):
    pages = [None, "", "plain, text", "<", "<p", "&am", "</div></p>", "<p>a</p", "<div>" * 20_000 + "deep", "<nav>only menus</nav>", "\x00<p>x"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "text int, html string")
    texts = [r.t for r in rows.orderBy("text").select(main_text(F.col("html")).alias("t")).collect()]
    assert texts[:3] == ["", "", "plain, text"] and texts[7:10] == ["a", "deep", ""]
    assert rows.limit(0).select(main_text(F.col("html"))).count() == 0
