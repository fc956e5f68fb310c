"""Main text of odd and of given web pages."""

import html
import re
import time

import pytest

from dimtrail.llm.html_text import main_text

TEXT = "It's a long enough sentence of plain words, said here for the test. " * 5


@pytest.mark.parametrize("tag", ["<p data-x=it's>", "<p title=\"a > b\">", "<p title = 'x\"y>z'>",
                                 "<p x='unclosed>", "<p a=b=\"c>", "<p =\"x\">", "<p/>", "<P\nclass=a\n>"])
def test_quotes_in_tags_swallow_no_text(tag):
    page = f"<body><div>{tag}{TEXT}</p><p>{TEXT}don't</p></div></body>"
    assert main_text(page) == f"{TEXT.strip()}\n\n{TEXT}don't"


@pytest.mark.parametrize("piece", ["<a ", "<a href=\"", "<a x='", "</p>", "<div>", "<li>", "<!-", "<!--x",
                                   "<script>", "&#x", "<div class=nav>", "<div></span></b></i></x>",
                                   "<li><ul><div><li></li>", "<", "<a x=\">\" ", "<nav><p>a</p>"])
def test_a_megabyte_of_odd_markup_takes_seconds(piece):
    page = f"<p>{TEXT}</p>" + piece * ((1 << 20) // len(piece))
    began = time.monotonic()
    main_text(page)
    main_text(page + ">")
    assert time.monotonic() - began < 20


def article_blocks(page):
    """Blocks of the article element, read off the source text alone."""
    inner = re.search(r"<article[^>]*>(.*)</article>", page, re.S)[1]
    inner = re.sub(r"<(script|style|aside|figure|form|nav)\b.*?</\1>", "", inner, flags=re.S)
    blocks = re.split(r"</?(?:p|h\d|div|ul|ol|li|blockquote|section|article|pre|table|tr|td)\b[^>]*>", inner)
    words = (" ".join(html.unescape(re.sub(r"<br\s*/?>", " ", b)).split()) for b in blocks)
    return [" ".join(re.sub(r"<[^>]*>", "", w).split()) for w in words]


def test_all_given_pages_hold_their_article(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").where("html LIKE '%<article%'").collect()
    assert pages
    for r in pages:
        assert main_text(r["html"]) == "\n\n".join(b for b in article_blocks(r["html"]) if b), r["url"]
