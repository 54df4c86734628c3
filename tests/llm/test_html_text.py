"""Tests for HTML text extraction on synthetic pages, both well-formed and malformed."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfspark.llm.html_text import extract_text, render_page
from shelfspark.llm.queries import page_texts
from shelfspark.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import create_df, rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns

LAYOUT_CASES = {
    "inline runs": (
        "a <b> b</b>c<i>d </i> e\n\tf&nbsp;&amp;&#x1F642; 1 < 2",
        "a bcd e f &🙂 1 < 2",
    ),
    "blocks": (
        "<h1>T</h1><div>a<div>b</div></div><p>c<br>d<br><br>e",
        "T\n\na\nb\n\nc\nd\n\ne",
    ),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "misnested inline": ("<b><p>a</b>b</p>c", "ab\n\nc"),
    "nested lists": (
        "<ol start=9><li>a<ul><li>b<br>c</ul><li><p>d<li value=1>e",
        "9. a\n   - b\n     c\n10. d\n1. e",
    ),
    "empty and hidden items": ("<ol><li><li hidden>a<li>b</ol>c", "2. b\n\nc"),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d", "a\n  b\nc\n\n  d"),
    "preformatted": ("<pre>\nif a:\n\n  <b>b</b>  c\n</pre>d", "if a:\n\n  b  c\n\nd"),
    "table": (
        "<table><caption>C<tr><th>name<th>n<tr><td>漢字<td>1<tr><td>x<td>22",
        "C\nname | n\n漢字 | 1\nx    | 22",
    ),
    "spanning cells": (
        "<table><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f<br>g",
        "a | b |   | c\n  | d | e | f\n  |   |   | g",
    ),
    "stray text in a table": (
        "<table><tfoot><td>z</tfoot>note<tr><td>a<tr hidden><td>b</table>",
        "note\n\na\nz",
    ),
    "layout table": (
        "<table><td>menu<td><table><td>a<td>b</table></table>",
        "menu\n\na | b",
    ),
    "scripts and comments": (
        "<head><script>'</p><p>x'</SCRIPT ><!-- <p>y --></head>a<template><p>z</template>",
        "a",
    ),
    "quoted bracket": (
        "<a title='1 > 0' href=x>a</a><img alt=\"b\"><svg><path/><title>t</title></svg>c",
        "ac",
    ),
    "inline styles": (
        "<i style='color:red; DISPLAY: none'>a</i><span style='display:block'>b</span>c",
        "b\nc",
    ),
    "visibility": (
        "<p style=visibility:hidden>a<b style=visibility:visible>b</b>c",
        "b",
    ),
    "style sheets": (
        "<style>.x,#y{display:none} @media print{u{display:none}}</style><p class='w x'>a<p id=y>b<p><u>c",
        "c",
    ),
    "compound selectors": (
        "<style>P.x,.y.z{display:none}</style><p class=x>a</p><i class=x>b</i><i class='z y'>c</i><i class=y>d",
        "bd",
    ),
    "specificity": (
        "<style>#k{display:inline} i.x.y{display:none}</style><i class='x y' id=k>a<i class='x y'>b",
        "a",
    ),
    "later rule": (
        "<style>.x{display:none} .y{display:block} .x{display:none}</style>a<p class='x y'>b",
        "a",
    ),
    "important": (
        "<style>.x{display:none !important} .y{display:none}</style>"
        "<p class=x style=display:block>a<p class=y style=display:block>b",
        "b",
    ),
    "transparency": (
        "<i style='opacity:0.0'>a</i><i style='opacity:.05'>b</i><i style='opacity:100%'>c</i>",
        "bc",
    ),
    "form controls": (
        "Find<input placeholder=name><input type=hidden value=x><input type=submit value='Go &gt;'><button>Stop",
        "Find name Go > Stop",
    ),
    "closed details": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "cut off": ("<p>a<a href='never closed", "a"),
    "huge character number": (f"a&#{'9' * 5000};&#{'0' * 20}66;", "a\ufffdB"),
}


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert render_page(html)[1] == text


TAGS = "a b blockquote br caption dd div dl h1 li ol p pre span table tbody td th thead tr ul colgroup".split()


@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=30,
    )
)
def test_any_visible_tag_sequence_renders_each_word_exactly_once(tags):
    html = "".join(f"{tag} w{i}w " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render_page(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "x</b><span>", "x<a b='", "<td>x", "x<!-"],
)
def test_pathological_repetition_takes_linear_time_and_space(unit):
    start_time = time.process_time()
    text = render_page("<table>" + unit * 20_000)[1]
    assert time.process_time() - start_time < 10 and 0 < len(text) < 70 * 20_000


def test_many_css_rules_on_one_class_take_linear_time():
    start_time = time.process_time()
    stylesheet = "".join(f".x.c{i}{{display:none}}" for i in range(20_000))
    assert (
        render_page(
            f"<style>{stylesheet}</style>"
            + "<i class=x>a</i><i class='x c7'>b</i>" * 10_000
        )[1]
        == "a" * 10_000
    )
    assert time.process_time() - start_time < 10


def test_handles_null_empty_long_and_duplicate_pages(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<title> A\nB </title>" + "<p>word" * 50_000)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["pages"], pages), "text"
    )
    rendered_df = extract_text(pages_df)
    long_page_row = (None, "A B", "\n\n".join(["word"] * 50_000))
    assert rows(rendered_df, "page_id", "title", "text") == [
        long_page_row,
        long_page_row,
        (1, None, ""),
        (2, None, ""),
    ]
    assert (
        get_physical_plan(rendered_df).count("ArrowEvalPython") == 1
        and extract_text(pages_df.limit(0)).isEmpty()
    )


def test_sample_pages_preserve_visible_words_in_order(spark, sample_dir):
    texts = dict(rows(page_texts(spark, sample_dir), "page_id", "text"))
    for page_id, html in rows(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        expected_words = unescape(
            re.sub("<[^>]*>", " ", html.partition("<body>")[2])
        ).split()
        assert re.sub("(?m)^- ", "", texts[page_id]).split() == expected_words
