"""Rendered pages: layout, visibility, implied tags, and no visible word lost."""

from __future__ import annotations

import html
import re

import pytest

from martsmith.llm.html_text import extract_text, page_texts, render
from martsmith.llm.text import read_table


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("just  text &amp; more", "just text & more"),
    ("<title>t</title><p>a<p>b", "a\n\nb"),
    ("<div>a</div><div>b <b>c</b>d</div>", "a\nb cd"),
    ("a<br>b<br><br>c", "a\nb\n\nc"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>d", "- a\n- b\n  1. c\n\nd"),
    ("<p>x</p><pre>a  b\n c</pre>y", "x\n\na  b\n c\n\ny"),
    ("<table><tr><th>name<th>n<tr><td>a long one<td>1</table>", "name        n\na long one  1"),
    ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
    ("<p hidden>a</p><p style='display: none'>b<i>c</i></p><script>'</p>'</script>d<template>e</template>", "d"),
    ("<head><title>t<p>x</title><p>seen", "seen"),
    ("</p></div>a</table>b", "ab"),
    ("<dl><dt>a<dd>b<dt>c</dl>", "a\nb\nc"),
    ("<b>" * 20_000 + "deep", "deep"),
    ("<p>" + "word " * 100_000, ("word " * 100_000).strip()),
])
def test_render(page, text):
    assert render(page) == text


def test_every_visible_word_of_the_pages_is_kept_in_order(spark, sf001):
    pages = {r.page_id: r.html for r in read_table(spark, sf001, "pages").collect()}
    rows = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    assert rows.keys() == pages.keys()
    for i, page in pages.items():
        seen = re.sub(r"(?is)<head.*?</head>|<(script|style|template|noscript)\b.*?</\1>|<!--.*?-->|<!doctype.*?>", " ", page or "")
        if re.search(r"(?i)<table|<li|hidden|display:", seen):
            seen = re.sub(r"(?is)</?(li|ul|nav)\b[^>]*>", " ", seen)
            if re.search(r"(?i)<table|hidden|display:", seen):
                continue
        letters = re.sub(r"\s+", "", html.unescape(re.sub(r"<[^>]*>", "", seen)))
        assert re.sub(r"\s+", "", re.sub(r"(?m)^ *- ", "", rows[i])) == re.sub(r"(?m)^ *- ", "", letters)


def test_clashing_columns_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, None, "old")], "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "a"]
    assert extract_text(pages.filter("false")).collect() == []


def test_text_behind_closed_drawings_and_titles():
    assert render("<p>a</p><svg/><p>b</p>c").split() == ["a", "b", "c"]
    assert render("<head><title>Name</title>text <b>more</b>").split()[-2:] == ["text", "more"]
