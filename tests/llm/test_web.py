"""URL rules and words, main text of pages, and web archives."""

import base64
import hashlib

import numpy as np
import pytest

from touchline.llm.html import PageModel, extracted_pages, tag_counts
from touchline.llm.urls import judged_urls
from touchline.llm.warc import reached, read_pages, write_pages


def test_url_rules_and_words(spark):
    cases = {
        "http://A.Example.org/es/5": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12?x=casino": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://x.com/de/1#t": ("x.com", "/de/1", "com/de/", "block"),
        "https://telecom/de/1": ("telecom", "/de/1", None, "allow"),
        "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
        "http://bestcasinos.net": ("bestcasinos.net", "", None, "allow"),
        "http://cheap.net/cheap": ("cheap.net", "/cheap", None, "allow"),
        "http://cheap.net/pills": ("cheap.net", "/pills", None, "block"),
        "no-scheme.net/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages).collect()} == cases
    assert judged_urls(pages.limit(0)).count() == 0


def test_main_text_leaves_out_everything_around_the_article(spark):
    # Made-up pages in the manner of a news site.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li>One<li>Two</ul></nav>
    <div class="cookie-notice">We use cookies</div>%s<h1>Caf&eacute; &amp; bar</h1><p>First <b>bold</b>
    line<br>goes on.<div class="ad"><div>Buy</div> now</div><p>Second &lt;line&gt;.</p><script>var x = "</p>words";</script>
    <form>Name <input></form>%s<section id="comments"><p>Nice article, thanks a lot for it</p></section><footer>&copy; Site</footer>"""
    expected = "Café & bar\nFirst bold line goes on.\nSecond <line>."
    rows = [(k, "u", page % tags) for k, tags in enumerate([("<article>", "</article>"), ("<div class='story'>", "</div>"), ("", "")])]
    rows += [(3, None, None), (4, "u", ""), (5, "u", "<nav>only a menu</nav>"), (6, "u", "plain  words"), (6, "u", "plain  words")]
    found = [(r.page_id, r.text, r.n_chars) for r in extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    texts = [expected] * 3 + ["", "", "", "plain words", "plain words"]
    assert sorted(found) == [(i, t, len(t)) for (i, _, _), t in zip(rows, texts)]


def test_an_article_may_be_about_menus_and_comments(spark):
    # A made-up page whose headings and classes contain words that name menus and adverts elsewhere.
    page = """<div class="left-menu">Home</div><article><h2 id="search-results">Search results</h2><section id="related-work"><p>Others wrote this.</p></section>
    <div class="comment-syntax teaser">How to write comments</div><pre><span class="token comment"># a comment</span></pre><div class="big share">Share this</div></article>"""
    text = PageModel(skipped=frozenset(["div.teaser"])).main_text(page)
    assert text == "Search results\nOthers wrote this.\nHow to write comments\n# a comment"


READERS = """<div id="comments" class="comments-area"><h3>2 readers say</h3><ol><li class="comment"><article class="comment-body"><p>Nice article,
    thanks a lot for writing all of it down for us here</p></article></li></ol></div>"""
ASIDES = """<div class="ad-slot">Buy ten for the price of nine today</div><div class="site-sidebar">Most read this week</div><ul class="related-posts"><li>More of
    this</ul><div class="cookie-notice">We use cookies</div><p class="notice">The site is down tonight</p>"""


@pytest.mark.parametrize("page", [
    "<article>%s</article>" + READERS + ASIDES,
    "<main><article>%s</article>" + READERS + "</main>" + ASIDES,
    "<article>" + ASIDES + "%s" + READERS + "</article>",
    "<main>" + ASIDES + "%s" + READERS + "</main>",
    "<div>" + ASIDES + "%s" + READERS + "</div>",
])
def test_what_stands_beside_or_in_an_article_is_left_out(page):
    # Made-up pages in the manner of blogs.
    text = "<h1 id='search-results'>A title</h1><p>Some words of the text.</p><pre><span class='comment'># kept</span></pre><p>The end.</p>"
    assert PageModel().main_text(page % text) == "A title\nSome words of the text.\n# kept\nThe end."


def test_main_text_takes_the_best_region():
    model = PageModel(costs={"td": 4.0})
    page = "<td>a b<td>c<td>" + "<p>one two three four five six</p>" * 2 + "<td>e<td>f"
    assert model.main_text(page) == "one two three four five six\none two three four five six"


def test_main_text_takes_an_article_to_both_ends():
    # A made-up page; li and a cost as much as where they stand in menus only.
    page = """<ul><li>Home<li>News</ul>%s<h1>Short title</h1><p><a href="x">By</a> A. Writer</p><p><a>one</a> two three four five six seven eight nine ten eleven twelve</p>
    <ul><li>salt</li><li>oil</li></ul>%s<p><a>Next</a></p>"""
    for tags in (("<article>", "</article>"), ("<main>", "</main>")):
        assert PageModel(costs={"li": 9.0, "a": 9.0}).main_text(page % tags) == (
            "Short title\nBy A. Writer\none two three four five six seven eight nine ten eleven twelve\nsalt\noil")
    assert tag_counts("<nav><ul><li><a>Home</a></ul></nav><article><p>x</article><b>y</b>") == {("nav", False): 1, ("p", True): 1, ("b", False): 1}


def test_archives_return_every_page(spark, workdir):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: record, 2: "", 3: None, 4: "é" * 5, 5: "x\r\n\r\n", 6: record * 3 + "WARC/1.1\r\n", 7: "é" * 5, 8: "WARC/1.1\r\n", 9: "long " * 50_000}
    write_pages(spark.createDataFrame([(i, None if i == 4 else f"http://é/{i}\r\nX: 1", h) for i, h in pages.items()], "page_id long, url string, html string"),
                f"{workdir}/archive")
    found = {r.page_id: r for r in read_pages(spark, f"{workdir}/archive").collect()}
    latest = {h or "": i for i, h in pages.items()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        data, response = (html or "").encode(), latest[html or ""]
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (found[i].html, found[i].record_type, found[i].refers_to) == ((html or "", "response", None) if response == i else (None, "revisit", response))


def test_only_offsets_on_the_chain_are_reached():
    starts = np.array([0, 5, 10, 12, 30, 40])
    assert reached(starts, np.array([10, 12, 30, 40, 50, 60])).tolist() == [True, False, True, False, True, False]
    assert reached(np.arange(0, 1000, 10), np.arange(10, 1010, 10)).all()
