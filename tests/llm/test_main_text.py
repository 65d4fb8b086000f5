"""Tests for extracting the full article text from HTML without boilerplate. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpora import make_df

FIRST = "The pass reopened in May, two weeks late, and the counter at the summit recorded a busy first weekend."
SECOND_PARAGRAPH = "Motorcycles, caravans and coaches made up most of the traffic, while lorries kept to the tunnel below."
COMMENT_TEXT = (
    "Well, I think, honestly, that this, like so much else, is wrong, misleading, and, frankly, absurd. "
    * 3
)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{number}">Another story, number {number}, to read</a></li>'
    for number in range(12)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><p>{COMMENT_TEXT}</p></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Contact</div>",
        f'<div class="x">{ARTICLE_HTML}</div><div id="readerComments"><div class="comment-body"><p>{COMMENT_TEXT}</p></div></div>',
        f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>',
        f'<article><p>{FIRST}</p><div class="ad">{COMMENT_TEXT}</div><ul>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}</p></article>',
        f"<article>{ARTICLE_HTML}<form><p>{COMMENT_TEXT}</p><input></form></article><div><p>{FIRST}</p></div>",
        f'<article>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><div style="display: none">{COMMENT_TEXT}</div></article>',
        f'<div role="dialog">{COMMENT_TEXT}</div><div>{FIRST}<hr>{SECOND_PARAGRAPH}</div>',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>",
        f'<div><div class="part"><div><p>{FIRST}</p></div></div><div class="part"><p>{SECOND_PARAGRAPH}</p></div></div>',
        f"<form><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
        f'<title>Title</title><script>"</p><p>{COMMENT_TEXT}"</script><!-- <p>{COMMENT_TEXT} --><P><b>{FIRST}<br><P>{SECOND_PARAGRAPH}',
        f'<div></span></p><p title="a > b">{FIRST}</p><p>{SECOND_PARAGRAPH}</p><a href="/cut',
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == f"{FIRST}\n\n{SECOND_PARAGRAPH}"


def test_preserves_block_order_and_short_blocks():
    page = f"""<article><header><h1>Pass  open</h1><p>By our reporter</p></header>
        <p>Fish &amp; chips,\n\t<i>caf</i>&eacute; &#x1F600; 1 < 2&nbsp;<a href="/x">here</a>.</p>
        <ul><li>one<li>two</ul><blockquote>{FIRST}</blockquote><h2>End</h2><p>Yes.</p></article>"""
    blocks = [
        "Pass open",
        "Fish & chips, café 😀 1 < 2 here.",
        "one",
        "two",
        FIRST,
        "End",
        "Yes.",
    ]
    assert extract_page_text(page).split("\n\n") == blocks


def test_includes_content_siblings_of_best_container():
    page = f"<h1>Title</h1><p>A short lead.</p><div>{ARTICLE_HTML * 3}</div><h2>More</h2><ul>{LINKS_HTML}</ul>"
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        "A short lead.",
        *[FIRST, SECOND_PARAGRAPH] * 3,
    ]


def test_prefers_short_article_with_headline_over_longer_unmarked_text():
    page = f"<article><h1>Title</h1><p>{FIRST}</p></article><div><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>"
    assert extract_page_text(page) == f"Title\n\n{FIRST}"


def test_deeply_nested_and_very_long_pages():
    assert (
        extract_page_text("<div>" * 30_000 + ARTICLE_HTML)
        == f"{FIRST}\n\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML * 10_000}</article>").count(
            SECOND_PARAGRAPH
        )
        == 10_000
    )
    assert extract_page_text(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;") == "� A"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>=\"' &/", "</", "p", "div", "a href", "li", "!--", "x,"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>é😀</p>"),
        (3, f"<nav>{LINKS_HTML}</nav>"),
        (4, "bare"),
        (4, "bare"),
    ]
    pages = make_df(spark, rows, "page_id long, html string").withColumns(
        {"text": F.lit(1), "n_chars": F.lit("clash")}
    )
    actual = sorted(
        (row.page_id or 0, row.text, row.n_chars)
        for row in extract_main_text(pages).collect()
    )
    assert actual == [
        (0, "é😀", 2),
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (4, "bare", 4),
        (4, "bare", 4),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_articles_from_generated_pages(spark, medium_dir):
    expected = {}
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        expected[page["page_id"]] = "\n\n".join(
            " ".join(block) for block in blocks if block
        )
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, medium_dir).collect()
    } == expected
