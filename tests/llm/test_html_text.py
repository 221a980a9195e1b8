import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmart.llm import queries
from gridmart.llm.html_text import (
    extract_main_text,
    extract_main_blocks,
    find_dense_line_ranges,
)
from gridmart.sources.tables import inline_table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.made_up import prose, read_sample_rows

FIRST = prose(1, 60)
SECOND = prose(2, 50)
ASIDE = prose(3, 20)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"


def test_dense_line_ranges_extend_to_gaps_around_each_peak():
    lengths = [9, 0, 0, 0, 5, 0, 200, 0, 0, 3, 0, 0, 0, 30, 0, 0, 0, 50, 40]
    selected_lengths = [
        list(filter(None, lengths[start:end]))
        for start, end in find_dense_line_ranges(lengths)
    ]
    assert selected_lengths == [[5, 200, 3], [50, 40]]


def test_text_density_finds_article_without_semantic_tags():
    page = (
        f"<div>Welcome</div><div>{MENU_HTML}</div><div><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}"
        f"<ul><li>one<li>two</ul></div><div><div>{ASIDE}</div></div><div><p>&copy; 2020</div>"
    )
    assert extract_main_blocks(page) == ["Title", FIRST, "Yes.", SECOND, "one", "two"]


@pytest.mark.parametrize(
    "chrome",
    [
        f"<nav>{ASIDE}</nav>",
        f"<aside><article>{ASIDE}</article></aside>",
        f"<footer><p>{ASIDE}</footer>",
        f"<form><label>{ASIDE}</label><input></form>",
        f"<div class='box cookie-notice'><div>{ASIDE}</div>{ASIDE}</div>",
        f"<section id=comments><h2>3 replies</h2><p>{ASIDE}</p></section>",
        f"<div style='display: none'>{ASIDE}</div>",
        f"<SCRIPT>if (a < b) write('</p>{ASIDE}')</SCRIPT><style>p > b {{}}</style>",
        f"<!-- <p>{ASIDE}</p> -->",
        MENU_HTML,
    ],
)
def test_removes_boilerplate_anywhere_without_truncating_article(chrome):
    article = f"<article><p>{FIRST}</p>{chrome}<p>End.</article>"
    page = f"<header>{ASIDE}</header>{chrome}{article}{chrome}"
    assert extract_main_blocks(page) == [FIRST, "End."]
    non_semantic_page = f"<div><p>{FIRST}</p>{chrome}<p>End.</div>{chrome}"
    assert extract_main_blocks(non_semantic_page) == [FIRST, "End."]


@pytest.mark.parametrize("parent", ["main", "div", "body"])
@pytest.mark.parametrize(
    "section", ["<section><p>{}</section>", "<div><div><p>{}</div></div>"]
)
def test_keeps_all_sections_of_varying_length(parent, section):
    paragraphs = [prose(word_count, word_count) for word_count in (40, 280, 95)]
    page = f"<{parent}>{''.join(map(section.format, paragraphs))}</{parent}><div><p>{ASIDE}</div>"
    assert extract_main_blocks(page) == paragraphs


@pytest.mark.parametrize("parent", ["body", "main"])
def test_prefers_main_content_over_teaser_article(parent):
    content = f"<div><p>{FIRST}<p>{SECOND}</div>"
    teaser = f"<article><p>{prose(4, 14)}</article>"
    assert extract_main_blocks(f"<{parent}>{content}{teaser}") == [FIRST, SECOND]
    assert extract_main_blocks(f"<{parent}>{teaser}{content}") == [FIRST, SECOND]


def test_prefers_article_over_adjacent_text_of_similar_length():
    assert extract_main_blocks(
        f"<div><p>{SECOND}</div><article><p>{FIRST}</article>"
    ) == [FIRST]
    assert extract_main_blocks(
        "<div>Welcome to our site</div><article>Yes.</article>"
    ) == ["Yes."]


def test_layout_tables_split_content_but_data_tables_do_not():
    data_table = "<table><tr><td>1<td>2<tr><td>3</table>"
    page = f"<table><tr><td>{MENU_HTML}<td><p>{FIRST}</p>{data_table}</td><td><p>{ASIDE}</table>"
    assert extract_main_blocks(page) == [FIRST, "1", "2", "3"]


def test_handles_html_entities_whitespace_and_inline_tags():
    page = "<p title='a>b'> A&amp;amp;B\n\t&lt;b&gt; un<b>bro</b>ken&nbsp;&#233; 1 < 2<br>next"
    assert extract_main_blocks(f"{page} <a hr") == [
        "A&amp;B <b> unbroken é 1 < 2",
        "next",
    ]


@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "</", "<p", "<div>", "</p>", "=", '"', "<!--", "a", " "]
        )
    )
)
@settings(deadline=None)
def test_tolerates_malformed_html(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks("".join(fragments))
    )


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def expected_row(page: dict) -> tuple:
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article")[0]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>?", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    result = queries.page_texts(spark, sample_dir)
    assert_same_rows(result, map(expected_row, read_sample_rows(sample_dir, "pages")))
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_cases_and_empty_input(spark):
    long_page = "<div>" * 5000 + f"<p>{FIRST}" * 3000
    rows = [
        (1, None, "x"),
        (1, None, "x"),
        (None, "", "x"),
        (2, MENU_HTML, None),
        (3, "😀", "x"),
    ]
    pages = inline_table(
        spark, [*rows, (4, long_page, "x")], "page_id long, html string, text string"
    )
    long_text = " ".join([FIRST] * 3000)
    expected = [(1, "", 0), (1, "", 0), (None, "", 0), (2, "", 0), (3, "😀", 1)]
    assert_same_rows(
        extract_main_text(pages), [*expected, (4, long_text, len(long_text))]
    )
    assert extract_main_text(pages.limit(0)).collect() == []
