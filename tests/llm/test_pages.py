"""Extraction from made-up pages, the common subsequence against a plain search, and stored pages."""

from __future__ import annotations

import html
import os
import random
import re
import time

from chartdex.llm import pages as page_texts
from chartdex.llm.pages import GROUP_PAGES, main_texts, page_lines, shared_lines

PAGE = ("<html><head><title>t</title><script>var x='<p>no</p>';</script></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<div class='ad'>buy</div><article><h1>A &amp; B</h1><p><b>One<br>two  three<p>Quoted&nbsp;line</p>"
        "<form>mail</form><section class='comments'><p>nice!</p></section></article><footer>&copy; x</footer></body></html>")


def texts(spark, pages):
    rows = [(i, f"http://h/{i}", p) for i, p in enumerate(pages)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_an_article_is_kept_without_the_parts_around_it(spark):
    assert texts(spark, [PAGE, PAGE]) == ["A & B\n\nOne two three\n\nQuoted line"] * 2


def test_lines_shared_with_a_neighbour_go_where_markup_says_nothing(spark):
    pages = [f"<div>Welcome</div><div>Story {i}</div><p>Body {i}</p><div>All rights</div>" for i in range(3)]
    assert texts(spark, pages) == [f"Story {i}\n\nBody {i}" for i in range(3)]
    # An article's page is not changed by its neighbour, but helps to find the neighbour's template.
    assert texts(spark, [pages[0], "<div>Welcome</div><article>Own</article>"]) == ["Story 0\n\nBody 0\n\nAll rights", "Own"]


def test_neighbours_are_compared_across_groups(spark):
    def page(i):
        return f"<p>Story {i}</p>" + "<p>Shared by two</p>" * (i in (GROUP_PAGES - 1, GROUP_PAGES)) + f"<p>Body {i}</p>"

    n = 3 * GROUP_PAGES
    rows = [(i, f"http://h/{i:03}", page(i)) for i in range(n)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [f"Story {i}\n\nBody {i}" for i in range(n)]


def test_attributes_and_subject_names_keep_their_text():
    page = ("<article><div class='entry-header'><h1>Title</h1></div><p title=don't>First</p><p data-x='a > b' title=\"it's\">Second</p>"
            "<section class='social-history'><p>Third</p></section><section id=market-share><p>Fourth</p></section>"
            "<div class='share-buttons'>Tweet</div><div title='class=ad'>Fifth</div><ol id=user-comments><li>nice</ol></article>")
    assert [x.text for x in page_lines(page)] == ["Title", "First", "Second", "Third", "Fourth", "Fifth"]
    assert [x.text for x in page_lines("<p>One</p> 1 < 2 <p class=\"open>Two</p><p>Three")] == ["One", "1 < 2", "Two", "Three"]


def test_doubtful_parts_lose_only_shared_lines(spark):
    pages = [f"<article><p>Quoted</p><div class='share-plan'><p>Follow us</p><p>Plan {i}</p></div></article>" for i in range(2)]
    assert texts(spark, pages) == ["Quoted\n\nPlan 0", "Quoted\n\nPlan 1"]


def test_broken_markup_takes_time_in_proportion():
    start = time.monotonic()
    for piece in ("<p ", "<a b='", "</i", "<div><zz></b></zz>", "<x y=\"<", "<!", "<p title=don't ", "&lt<", "<script "):
        page_lines(piece * 50_000)
    assert time.monotonic() - start < 30


def test_common_subsequence_is_longest(monkeypatch):
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *(r for r in _next(row, x, b))]
        return row[-1]

    def _next(row, x, b):
        left = 0
        for j, y in enumerate(b):
            left = row[j] + 1 if x == y else max(left, row[j + 1])
            yield left

    rng = random.Random(3)
    for turn in range(400):
        monkeypatch.setattr(page_texts, "TABLE_CELLS", 4 if turn % 2 else 1_000_000)
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        i, j = shared_lines(a, b)
        assert len(i) == len(j) == longest(a, b) and [a[k] for k in sorted(i)] == [b[k] for k in sorted(j)]


def test_stored_pages_give_their_whole_articles(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))

    def article(page):
        inner = re.search(r"<article>(.*)</article>", page, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1|br)>", inner)]
        return "\n\n".join(b for b in blocks if b)

    want = {r["page_id"]: article(r["html"]) for r in pages.collect()}
    assert {r["page_id"]: r["text"] for r in main_texts(pages).collect()} == want


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "no host", ""), (3, "http://h/a", "<p>only < text & \"quote"), (3, "http://h/a", "<p>again"),
            (4, "http://h/b", "<!-- open"), (None, None, "<article>x</article>")]
    out = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in out) == [
        (0, "x"), (1, ""), (2, ""), (3, "again"), (3, "only < text & \"quote"), (4, "")]
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
