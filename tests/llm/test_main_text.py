"""Main text of made-up pages that share a template."""

from __future__ import annotations

import pytest

from souk.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T{0}</title><style>p {{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="top">All rights reserved</div><article><h1>Story {0}</h1><p>First &amp; <b>bold</b>{0}
 line.</p><script>var x = "<p>no</p>";</script><p>Second&nbsp;part {0}</p></article><div class="comments"><p>Nice {0}!</p></div><footer>Contact</footer></body></html>"""


def test_slots_of_a_template(spark):
    rows = [(i, f"https://News.example/{i}", PAGE.format(i), "x") for i in range(8)]
    rows += [(90, None, None, "x"), (91, "no url", "", "x"), (92, "https://other.example/", "<p>Alone<p>Two", "x"), (92, "https://other.example/", "<p>Alone<p>Two", "x")]
    made = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, `_host` string"))
    assert made.columns == ["page_id", "url", "_host", "text"]
    found = sorted((r["page_id"], r["text"]) for r in made.collect())
    assert found[:8] == [(i, f"Story {i}\nFirst & bold{i} line.\nSecond part {i}") for i in range(8)]
    assert found[8:] == [(90, ""), (91, ""), (92, "Alone\nTwo"), (92, "Alone\nTwo")]


def test_empty_table(spark):
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def texts(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    made = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in made.orderBy("page_id").collect()]


def test_names_are_only_hints(spark):
    heading = '<article><h2 id="market-share-2020">Shares {0}</h2><p>Body {0}</p></article>'
    layout = '<h1>T{0}</h1><div class="content has-sidebar"><p>' + "Long story {0}. " * 20 + '</p><div class="sidebar">Other {0}</div></div>'
    story = " ".join(["Long story {0}."] * 20)
    for n in (1, 8):  # without and with a template
        pages = [(f"http://a{n}.example/", heading.format(i)) for i in range(n)] + [(f"http://b{n}.example/", layout.format(i)) for i in range(n)]
        assert texts(spark, pages) == [f"Shares {i}\nBody {i}" for i in range(n)] + [f"T{i}\n{story.format(i)}" for i in range(n)]


def test_template_wording_inside_the_article_and_comments_as_articles(spark):
    page = ('<article><h1>Story {0}</h1><p>Read on below</p><p>Text {0}</p></article>'
            '<section id="comments"><article><p>Nice {0}</p></article></section><article class="comment" id="comment-{0}">So {0}</article>')
    assert texts(spark, [("http://c.example/", page.format(i)) for i in range(8)]) == [f"Story {i}\nText {i}" for i in range(8)]


@pytest.mark.parametrize("own_names", [False, True])
def test_equal_pages_give_equal_text_on_hosts_of_any_size(spark, own_names):
    """Menus, adverts and comments go, also where every page has class names of its own."""
    page = ('<div class="menu{1}"><a href="/">Home</a> <a href="/x">More {0}</a></div><h1>Story {0}</h1><p>' + "A long line of story {0}. " * 5
            + '</p><div class="advert{1}">Buy {0} now</div><div class="comments{1}"><p>Nice {0}!</p></div>')
    names = "abcdefghijklmnopqrstuvwxyz"
    made = lambda i: page.format(i, " " + names[i % 26] + names[i // 26 % 26] if own_names else "")
    sizes = (4, 8, 300)
    pages = [(f"http://h{n}.example/{i}", made(i)) for n in sizes for i in range(n)]
    story = " ".join(["A long line of story {0}."] * 5)
    assert texts(spark, pages) == [f"Story {i}\n{story.format(i)}" for n in sizes for i in range(n)]


def test_a_column_named_text(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>Body", "kept")], "page_id long, url string, html string, text string")
    with pytest.raises(ValueError):
        main_text.main_text(pages)
    assert main_text.main_text(pages, out="main").first().asDict() == {"page_id": 1, "url": "http://a.example/", "text": "kept", "main": "Body"}
