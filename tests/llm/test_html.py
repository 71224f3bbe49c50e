import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.html_text import extract_text, render
from barloom.session import create_local_df
from tests.llm.samples import as_multiset, stored

EXAMPLES = {
    "blocks": (
        "<h1>Title</h1><p>One\n  two<br>three<p>Four<div>a</div>b",
        "Title\n\nOne two\nthree\n\nFour\n\na\nb",
    ),
    "inline": (
        "un<b>break</b>able <i> and </i> &lt;so&gt;&nbsp;on",
        "unbreakable and <so> on",
    ),
    "head": (
        '<title>T</title><script>"</p>"</script><style>p{}</style><!-- c -->seen',
        "seen",
    ),
    "hidden": (
        '<p hidden>a<p>b<span style="DISPLAY: none">c<b>d</b></span><dialog>e</dialog>',
        "b",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>',
        "b",
    ),
    "sheet": (
        "<style>.x,#y{display:none}@media print{i{display:none}}</style><b class=x>a</b><i>b<u id=y>c",
        "b",
    ),
    "late sheet": ("<p class=x>a<p>b<style>.x{display:none}</style>", "b"),
    "inert sheets": (
        "<noscript><style>p{display:none}</style></noscript><style media=print>p{display:none}</style><p>a",
        "a",
    ),
    "media": (
        "<style>@media screen{b{display:none}}@media (width<9em){i{display:none}}</style><b>a</b><i>b</i>",
        "b",
    ),
    "ancestors": (
        "<style>.js nav>.x b{display:none}</style><body class=js>"
        "<nav><p class=x><i class=x><b>a</b>b</i></p><div><p class=x><b>c</b></nav>",
        "b\n\nc",
    ),
    "attributes": (
        '<style>[data-off],b[lang="x"]{display:none}</style><i data-off>a</i><b lang=x>b</b><b>c',
        "c",
    ),
    "specificity": (
        "<style>b.x{display:inline}.x{display:none}</style><b class=x>a</b><i class=x>b</i>",
        "a",
    ),
    "importance": (
        "<style>b{display:none !important}i{display:none}</style>"
        "<b style=display:inline>a</b><i style=display:inline>b</i><u hidden style=display:inline>c",
        "bc",
    ),
    "unknown selectors": (
        "<style>i+b,b:hover,:is(u,b,s) q,{display:none}</style><i>a</i><b>b</b>",
        "ab",
    ),
    "self-closing": ("a<br/>b<svg><desc>c</desc><path/><text>d</text></svg>", "a\nbd"),
    "misnested": ("<b style=white-space:pre><p>a</b>b</p>c  d", "ab\n\nc d"),
    "details": (
        "<details><summary>a</summary>b<p>c</details><details open>d</details>",
        "a\nd",
    ),
    "preformatted": ("a<pre>\n  x <b>y</b>\n\n z</pre>b", "a\n\n  x y\n\n z\n\nb"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<li>c<br>d</ul><li>e<li value=2>f</ol>",
        "9. a\n   - b\n   - c\n     d\n10. e\n2. f",
    ),
    "lettered list": (
        "<ol type=a start=26><li>x<li>y<li value=0>z</ol>",
        "z. x\naa. y\n0. z",
    ),
    "roman list": (
        "<ol type=I start=1994><li>x<li value=4>y</ol>",
        "MCMXCIV. x\nIV. y",
    ),
    "reversed list": ("<ol reversed><li>x<li hidden>y<li>z</ol>", "2. x\n1. z"),
    "controls": (
        "a<input value=b><input type=hidden value=c><input type=password value=d><input type=Submit value=e>",
        "a b e",
    ),
    "aligned cells": (
        "<style>.n{text-align:right}</style>"
        "<table align=right><tr><td>fruit<td>1000<tr align=center><td>a<td class=n>5",
        "fruit  1000\n  a       5",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": (
        "<table><caption>C<th>Name<th>N<tr><td>語<td>10<tr><td><td>5</table>x",
        "C\nName  N\n語    10\n      5\n\nx",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<br>c<td>d<tr><td>eee<td>f<tr><td colspan=2>long cell<td>g</table>",
        "a  b       d\n   c\n   eee     f\nlong cell  g",
    ),
    "nested table": (
        "<table>stray<tr><td><table><td>a<td>b</table></div><td>c</table>",
        "stray\na  b  c",
    ),
    "stray end tags": ("a</p>b</span></br>c", "a\n\nb\nc"),
}
TAGS = "p div b a li ul ol dl dd table tr td tbody caption h1 pre br form".split()


@pytest.mark.parametrize(("source", "wanted"), EXAMPLES.values(), ids=EXAMPLES)
def test_layout(source, wanted):
    assert render(source) == wanted


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    text = render("".join(f"{tag} w{index} " for index, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


def test_deep_nesting_preserves_order_and_visibility():
    source = (
        "".join(f"<div>{depth}" for depth in range(5000))
        + "<b hidden><i>no</i></b></div>end"
    )
    assert render(source).split() == [*map(str, range(5000)), "end"]
    assert render("<table><td>" * 2000 + "core") == "core"


def test_table_rendering_scales_with_cell_count_not_span_size():
    source = "<table><tr>" + "<td colspan=999999999 rowspan=2>a" * 3000 + "<tr><td>b"
    assert render(source) == "  ".join("a" * 3000) + "\n" + "   " * 3000 + "b"


def test_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (None, "", "old"),
        (2, "<p>a", "old"),
        (2, "<p>a", "old"),
        (3, "<p>word" * 50_000, None),
    ]
    pages = create_local_df(spark, rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["word"] * 50_000)),
    ]
    assert as_multiset(extract_text(pages).select("page_id", "text")) == as_multiset(
        expected
    )
    assert extract_text(pages.limit(0)).collect() == []


def test_report_preserves_all_body_words(spark, data_dir):
    texts = dict(
        queries.page_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page_id, source in stored(data_dir, "pages", "page_id", "html"):
        body = source.partition("<body>")[2].replace("<li>", " - ")
        assert (
            texts[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
