"""Main texts of awkward but ordinary pages, and templates learned from many.  All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from kiln.llm import extraction

ARTICLE = "<h1>Title</h1><p>First part.</p><p>Second part, rather longer than the first.</p>"
TEXT = "Title\nFirst part.\nSecond part, rather longer than the first."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><svg-icon name=x></svg-icon><svg-icon>{ARTICLE}", TEXT),
        (f"<body><svg/><button-bar></button-bar><svg viewBox='0'><path d=m /><text>x</text></svg>{ARTICLE}", TEXT),
        (f"<body><form id=aspnetForm action=x><input type=hidden><div>{ARTICLE}</div></form>", TEXT),
        (f"<body><form class=search><label>Find</label></form><main>{ARTICLE}</main>", TEXT),
        ("<article><h2 id=social-history>Social history</h2><p>a</p><section id=related-work><p>b</p></section></article>",
         "Social history\na\nb"),
        (f"<div><button>Menu<p>x</div><div>{ARTICLE}</div>", TEXT),
        (f"<template><div>no</div></template>{ARTICLE}<select><option>a<option>b</select>", TEXT),
        (f"<nav><ul><li>Home</nav><article>{ARTICLE}<section class=comments><article>me too</article></section></article>"
         "<section id=comments><article>first!</article></section><div class='ad-slot'>buy</div>", TEXT),
        (f"<header>Site</header>{ARTICLE}<div id='related-posts'>more</div><section class='comment-list'>{'long ' * 99}</section>", TEXT),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<p>5 &lt; 6 &amp;amp; <b>b</b>old<br>x\n\ty</p>", "5 < 6 &amp; bold x y"),
    ],
    ids=["custom", "svg", "aspnet", "search", "names", "unclosed", "template", "comments", "related", "deep", "references"],
)
def test_pages_give_their_article(page, text):
    assert extraction.main_text(page, set()) == text


def test_tree_matching_joins_most_elements():
    a = [(0, "html"), (1, "div"), (2, "p"), (1, "ul"), (1, "div"), (2, "h2"), (2, "p")]
    b = [(0, "html"), (1, "div"), (2, "h2"), (2, "p"), (1, "table")]
    assert extraction.match(a, b) == {0: 0, 4: 1, 5: 2, 6: 3}
    long = [(0, "html"), *((1, "ph"[k % 2]) for k in range(1500))]
    assert len(extraction.match(long, long[:-3])) == len(long) - 3


def site_pages(n=60):
    draw = random.Random(2)
    pages = []
    for k in range(n):
        new = k >= 40  # a later layout, with another menu and a notice below the text
        menu = "".join(f"<div>{x}</div>" for x in (("Start", "News", "About us") if new else ("Home", "Shop")))
        body = "".join(f"<p>{' '.join(draw.choices('abcdefgh', k=12))} {k}</p>" for _ in range(draw.randint(1, 4)))
        end = "<span>All rights reserved</span>" if new else "<div><p>Call us today</p></div>"
        pages.append((k, f"http://a.example/{k}", f"<html lang={'de' if new else 'en'}><body>{menu}<section>{body}</section>{end}"))
    return pages


def test_unnamed_menus_go_because_they_repeat(spark):
    rows = site_pages()
    odd = [(900, "http://a.example/odd", "<table><tr><td>Home<td>alone"), (901, None, None), (902, "http://a.example/", "")]
    schema = "page_id long, url string, html string, host string, text string"
    found = []
    for order in (rows + odd, odd[::-1] + rows[::-1]):
        pages = spark.createDataFrame([(*r, "x", "y") for r in order], schema).repartition(len(found) + 1)
        found.append({r["page_id"]: r["text"] for r in extraction.extract_main_text(pages).collect()})
    assert found[0] == found[1]
    assert found[0][900] == "Home\nalone" and found[0][901] == found[0][902] == ""
    for k, _, html in rows:
        whole = extraction.main_text(html, set()).split("\n")
        article = [line for line in whole if line.endswith(f" {k}")]
        assert found[0][k] == "\n".join(article) and len(whole) > len(article)


def test_copies_of_an_article_are_no_template(spark):
    rows = [(k, f"http://b.example/{k}", f"<p>The same article</p><p>{'in two parts ' * 9}</p>") for k in range(30)]
    pages = spark.createDataFrame(rows + rows, "page_id long, url string, html string")
    found = extraction.extract_main_text(pages).collect()
    assert len(found) == 60 and {r["text"] for r in found} == {"The same article\n" + ("in two parts " * 9).strip()}
    assert extraction.extract_main_text(pages.limit(0)).count() == 0
