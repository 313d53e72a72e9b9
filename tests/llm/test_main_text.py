"""Main texts of pages made up for the test, and of whole tables."""

import re
import time
from html import unescape

import pytest

from cohortlab.llm.main_text import extract_main_text, main_text, page_texts

LONG = "A sentence of the article that says something at length, with a point and a comma. " * 3
AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h2>Site</h2><p>A motto that is fairly long for a motto, as mottos go.</p></header>
<nav><ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul></nav>
<div id="cookie-notice">We use cookies, and we tell you so at great length. {long}</div>{article}
<aside>Most read: {long}</aside><div class="comments"><article class="comment"><p>{long}</article></div>
<form><label>Name</label><input name="a"><button>Send</button></form>
<script>var a = "</p><p>{long}";</script><footer>&copy; All rights reserved</footer></body></html>"""


@pytest.mark.parametrize("opening, closing", [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<div class='text'>", "</div>"),
    ("<div class='sidebar-left'><article>", "</article></div>"), ("<div><div>", "</div></div>")])
def test_article_among_other_parts(opening, closing):
    inner = (f"<h1>Head&amp;line</h1><p>{LONG}<b>Bold<br>and\n\n more</b><p class=x title='a > b'>1 &lt; 2"
             f"<div class='ad'>Buy</div><ul><li>One<li>Two</ul><blockquote>{LONG}</blockquote>")
    text = main_text(AROUND.format(long=LONG, article=opening + inner + closing))
    assert text.split("\n") == ["Head&line", f"{LONG}Bold and more", "1 < 2", "One", "Two", LONG.strip()]


def test_header_of_the_article():
    page = f"<article><header><h1>Title</h1><p>By A. Writer</header><p>{LONG}</article>"
    assert main_text(page) == f"Title\n{LONG.strip()}"


def test_unmarked_page():
    """Without any names, menus fall out by their density."""
    menu = "<div>" + "<a href='/x'>Menu entry</a> " * 20 + "</div>"
    page = f"<body>{menu}<div><p>{LONG}<p>{LONG}</div>{menu}<div><a href='/i'>Imprint</a></div>"
    assert main_text(page) == f"{LONG.strip()}\n{LONG.strip()}"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("Plain text", "Plain text"), ("a < b &am &amp c", "a < b &am & c"),
    ("<p>a<!-- b", "a"), ("<p>a</p", "a"), ("<script>x", ""), ("<p>a</q>b</div>c", "abc"), ("<", "<")])
def test_broken_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<", "a <", "<!--", "<a href=\"", "<div>x", "&", "</ ", "<a b='>", "<p>a<hr>"])
def test_time_grows_with_the_page(piece):
    start = time.monotonic()
    main_text(piece * 100_000)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, name):
    """Every page of these tables has one article of headings and paragraphs."""
    folder = request.getfixturevalue(name)
    want = []
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", r.html or "")
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        text = "\n".join(t for t in texts if t)
        want.append((r.page_id, r.url, text, len(text)))
    found = [tuple(r) for r in page_texts(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_clashing_names_and_empty_table(spark):
    pages = spark.createDataFrame([("<p>a", "old", 1), (None, "old", 2)], "html string, text string, n int")
    assert [tuple(r) for r in extract_main_text(pages).sort("n").collect()] == [
        ("<p>a", "a", 1), (None, "", 2)]
    assert extract_main_text(pages.limit(0)).count() == 0
