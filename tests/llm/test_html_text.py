"""Tests for text extraction from synthetic HTML pages, many of them deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteyield.llm.html_layout import render
from siteyield.llm.html_text import extract_text
from siteyield.llm.html_tree import parse
from siteyield.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpus import with_conflicting_columns

SPACING_CASES = {
    "<h1>Head</h1><p>one  two\n three</p><div>a</div><div>b</div>": "Head\n\none two three\n\na\nb",
    "un<b>bro</b>ken <i> words </i> here": "unbroken words here",
    "a<br>b<br><br>c<div><div><p></p></div></div>d": "a\nb\n\nc\n\nd",
    "x<pre>\n  if a:\n\n\tb <b>c</b></pre>y": "x\n\n  if a:\n\n\tb c\n\ny",
    "&lt;p&gt; &amp;amp; &copy &#x41;&nbsp;&nbsp;z a < b": "<p> &amp; © A  z a < b",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
    "say<blockquote>so<br>much</blockquote>": "say\n\n  so\n  much",
}
IMPLIED_TAG_CASES = {
    "<p>one<p><b>two<div>three</div>": "one\n\ntwo\n\nthree",
    "<html><head><title>T</title><p>no body tag</html>after": "no body tagafter",
    "<p hidden>gone<p>shown<li hidden>gone<li>item": "shown\n\n* item",
    "a</div></span>b</p>c": "ab\n\nc",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<table>stray<td>a<td>b<tr><td>c</table>end": "stray\n\na  b\nc\n\nend",
    "<a title='1 > 0' href=x>link</a><p class=\"cut off": "link",
}
VISIBILITY_CASES = {
    "a<script>let p = '</p><p>';</script><style>p{}</style><!-- <p>x -->b": "ab",
    "<div hidden><p>x</div><i style='DISPLAY:none !important'>y</i>z": "z",
    "<p style='visibility:hidden'>x<b style='visibility:visible'>y</b></p>": "y",
    "<template><td>x</template><noscript>y</noscript><svg/>a<svg><title/><g>z</svg>b": "ab",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>y": "a\nb",
    "<style>.ad, #x{display:none} @media print{p{display:none}}</style>"
    "<p class='big ad'>no<p id=x>no<p aria-hidden=true>yes": "yes",
}
LIST_AND_TABLE_CASES = {
    "<ul><li>a<ol start=9><li>b<li hidden>x<li>c<br>d</ol><li>e</ul>": (
        "* a\n  9. b\n  10. c\n      d\n* e"
    ),
    "<table><caption>Stock</caption><tfoot><tr><td>all<td align=right>12"
    "<thead><tr><th>item<th>count<tbody><tr><td>apples<br>(red)<td align=right>5</table>": (
        "Stock\nitem    count\napples      5\n(red)\nall        12"
    ),
    "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td colspan=2>spanning<tr><td>d<td><td>f</table>": (
        "a  bb  c\n   spanning\nd      f"
    ),
    "<table><tr><td>日本<td>x<tr><td>a<td><table><td>y<td>z</table></table>": "日本  x\na     y  z",
}
LIST_MARKER_CASES = {
    "<ol type=a start=26><li>x<li>y</ol><ol type=I start=1994><li>z<li value=0>w": (
        "z. x\naa. y\n\nMCMXCIV. z\n0. w"
    ),
    "<ol reversed> <li>a <li hidden>x <li>b </ol>": "2. a\n1. b",
    "<ul style='list-style: none'><li>a<ul><li>b</ul></ul>": "a\n* b",
}
CSS_CASCADE_CASES = {
    "<style>.open .tab{display:block} .tab{display:none}</style>"
    "<div class=open><div><i class=tab>yes</i></div></div><i class=tab>no": "yes",
    "<style>.a{display:none} .b{display:block}</style><p class='b a'>yes": "yes",
    "<style>.a.b, UL > li > b, [data-ad], [role='x y']{display:none}</style><p class=a>1"
    "<p class='b a'>no<p data-ad>no<p role='x y'>no<ul><li><b>no</b><i><b>2": "1\n\n* 2",
    "<style>h1 + p, hr ~ p{display:none}</style><h1>a</h1><p>no<p>b<hr><p>no<p>no": "a\n\nb",
    "<style>p{display:none!important} #i{display:none}</style>"
    "<p style='display:block'>no</p><b id=i style='display:inline'>yes": "yes",
    "<style>p:hover, p::before{display:none} /* p{display:none} */</style><p>yes": "yes",
    "<style>html body .on{display:block</style><p hidden class=on>yes<p hidden>no": "yes",
}
CASES = (
    SPACING_CASES
    | IMPLIED_TAG_CASES
    | VISIBILITY_CASES
    | LIST_AND_TABLE_CASES
    | LIST_MARKER_CASES
    | CSS_CASCADE_CASES
)


@pytest.mark.parametrize("html", CASES, ids=range(len(CASES)))
def test_layout(html):
    assert render(parse(html)) == CASES[html]


TAGS = "a b p div li ul ol table tbody tr td th caption pre h1 dd br option button body".split()


@settings(max_examples=400)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS), st.booleans())
    ),
    st.sampled_from([0, 124, 125, 126, 127]),
)
def test_malformed_html_preserves_all_visible_words(tags, depth):
    words = [f"w{n}" if with_word else "" for n, (*_, with_word) in enumerate(tags)]
    html = "".join(
        f"<{slash}{name}> {word} " for (slash, name, _), word in zip(tags, words)
    )
    rendered_words = render(parse("<span>" * depth + html)).split()
    assert sorted(word for word in rendered_words if word[0] == "w") == sorted(
        filter(None, words)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<table><td>x",
        "<ul><li>x",
        "<a b='",
        "<!--",
        "<",
        "&#1",
        "<td>x",
        "</b>x",
    ],
)
def test_pathological_html_renders_within_time_limit(unit):
    start_time = time.process_time()
    text = render(parse("&#" + "9" * 5_000 + "<table>" + unit * 10_000))
    assert text.count("x") == 10_000 * unit.count("x")
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    "selector", ["div .c{}", ".c{} div", ".a.c{}", "div div div div #c{}"]
)
def test_large_stylesheet_on_large_page_renders_within_time_limit(selector):
    stylesheet = "".join(selector.format(n) + "{display:none}" for n in range(10_000))
    start_time = time.process_time()
    assert (
        render(parse(f"<style>{stylesheet}</style>" + "<div class=a>x" * 10_000)).count(
            "x"
        )
        == 10_000
    )
    assert time.process_time() - start_time < 20


def test_extract_text_returns_one_row_per_input_row(spark):
    def make_pages_df(rows):
        df = create_small_df(spark, rows, "page_id long, url string, html string")
        return with_conflicting_columns(df).withColumn("text", df["url"]).coalesce(2)

    page = (1, "u", "<title> A &amp;\nB </title><p>text")
    rows = [page, page, (2, None, None), (None, "", ""), (3, "u", "<p>word" * 50_000)]
    expected = [(1, "u", "A & B", "text")] * 2 + [
        (2, None, None, ""),
        (None, "", None, ""),
    ]
    expected.append((3, "u", None, "\n\n".join(["word"] * 50_000)))
    assert_rows(extract_text(make_pages_df(rows)), expected)
    assert extract_text(make_pages_df([])).collect() == []
