"""Rendering of pages: layout by hand-made examples, and no visible word is lost."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomnet.llm.rendering import rendered_pages, visible_text

CASES = {
    "<p>One <b>two</b>\n three<p>four<br>five</p>six": "One two three\n\nfour\nfive\n\nsix",
    "<html><head><title>T</title><style>p{}</style><body>a<script>var t='</p>';</script>b": "ab",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>e": "- a\n- b\n  3. c\n  4. d\n\ne",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td colspan=2>all</table>": "name      | n\nlong name | 1\nall",
    "x<span hidden>no</span><div style='display: none'><p>no</div>y<!-- <p>no -->z": "xyz",
    "<table><tr><td rowspan=2>a<td>b1<td>c<tr><td>b2<td>d<tr><td>e<td>f</table>": "a | b1 | c\n  | b2 | d\ne | f",
    "<table><tr><td>a<td rowspan=3 colspan=2>b<tr><td>c<td>d<tr></table>": "a | b\nc |     | d",
    "<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>!": "yes\n!",
    "<div style='display:none'><b style='visibility:visible'>no</b></div>!": "!",
    "<table>stray<tr><td>x<td>y</table>": "stray\n\nx | y",
    "<style>/* .a{} */ .off, p#gone {color:red; display:none} @media print { .a {display:none} } li{visibility:hidden}</style><p class='a off'>no<p id=gone>no<p class=a>yes<li>no<i class=off style='display:inline'>no</i>": "yes",
    "<style>.off{display:none}</style><b class=off style='display:inline'>yes</b><b class='x off'>no</b>": "yes",
    "<pre>a  b\n\n  c</pre>d &lt; &eacute;": "a  b\n\n  c\n\nd < é",
    "a < b and 1<2 <p": "a < b and 1<2",
    "<td>a</td><td>b</td></tr></table></li>c": "abc",
    "<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>": "in | ner | out",
    "<textarea>a<b></textarea><select><option>x<option>y</select>": "a<b>\nx\ny",
    "<head><title>T</title><p>Hello": "Hello",
    "<html><head><meta name=a><bgsound src=b><style>p{}</style>\n Hello <b>you</b></head>!": "Hello you!",
    "<head><template><p>no</template><link rel=a><br>yes": "yes",
    "<a title=Bob's>Hello</a> <i \">it's</i> <b a=5\"hidden\">me</b>": "Hello it's me",
    "<a title = 'x>y' alt=\"a>b\"c=>Hello<br/>you": "Hello\nyou",
    "a<a title='x>lost": "a",
    "<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math> then": "If x= 1 2 then",
    "<svg><title>no</title><defs><text>no</text></defs><script href=a /><defs/><path d='M0'/><text>North</text><text>South &amp; <![CDATA[<East>]]></text></svg>end": "North South & <East> end",
    "<svg><g display=none><text>no</text></g><foreignObject><div>in</div></foreignObject><defs><p>out": "in\n\nout",
    "<desc>a</desc><svg/>b": "ab",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


PARTS = ["<p>", "</p>", "<div>", "</div>", "<ul>", "<li>", "</ul>", "<ol>", "</ol>", "<table>", "<tr>", "<td>", "<th>", "</td>", "</tr>", "</table>", "<b>", "</b>", "<br>", "<pre>", "</pre>", "<dl>", "<dt>", "<dd>", " ", "\n", "<caption>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40))
def test_every_word_is_kept_in_any_nesting(parts):
    html = "".join(f"{p}w{i}x" for i, p in enumerate(parts))
    text = visible_text(html)
    assert all(text.count(f"w{i}x") == 1 for i in range(len(parts)))


@pytest.mark.parametrize("html", ["<b>" * 100_000, "<ul><li>a" * 30_000, "<table><tr><td>" * 3_000 + "a", "<a \"" * 100_000, "<!-- " * 100_000, "<p>" + "a " * 500_000])
def test_long_odd_pages_take_little_time(html):
    begin = time.monotonic()
    visible_text(html)
    assert time.monotonic() - begin < 20


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "clash"), (1, "<p>a", "clash"), (None, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in rendered_pages(pages).collect()) == [(0, ""), (1, "a"), (1, "a")]
    assert rendered_pages(pages.limit(0)).count() == 0
