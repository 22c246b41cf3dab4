"""Unit tests for the HTML table parser. All malformed markup here is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantstack.sources.html_table import read_first_table
from tests import brute_force

URL = "https://plants.example/list/0"


def _parse_cell_texts(html):
    return [list(row[0]) for row in read_first_table(html, URL)[1]]


@pytest.mark.parametrize(
    "html",
    [
        *[None, "", "<p>none</p>", "<tablet>", "<table"],
        *["<!-- <table> -->", "<script>'<table>'</script>", "<p title='<table>'>"],
    ],
)
def test_returns_none_when_page_has_no_table(html):
    assert read_first_table(html, URL) is None


@pytest.mark.parametrize(
    "html",
    [
        "<table><tbody><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></tbody></table>",
        "<TABLE BORDER=1><TR><TD>a<TD>b<TR><TD>c</TABLE>",
        "<table><td>a<td>b</tr><td>c",
        "<table><tr><td><svg><title/></svg>a<td><svg/><script/>x</script>b<tr><td><math><style /></math>c</table>",
        "<table><tr><td>a<td>b<tr><td>c<td class='cut off",
        "<table><tbody><td>a<td>b</tbody><tbody><td>c</table>",
        "<table><caption>x</caption><colgroup><col><tr><td>a<th>x<td>b<tr><th>x<tr><tr><td>c</table>",
        "<table><tfoot><tr><td>x</tfoot><tr><td>a<td>b<thead><td>x<tbody><td>c</table>",
        "<table><tr><td>a<td>b<tr><td>c</table><table><tr><td>x</table>",
        "<table><tr><td>a<td>b<tr><td>c</td></tr><table><tr><td>x</table>",
        "<div><table>x<tr>x<td><b>a</div></td>x<td>b</th></body><tr><td>c<!-- never closed",
        "<table><tr><td><table><tr><td><table><td>a</table></table><td>b<tr><td>c</table>",
        "<table><tr><td>a<style>td {}</style><td><!-->b<script>'</td><td>'</SCRIPT ><tr><td>\0c",
    ],
)
def test_malformed_markup_is_parsed_like_a_browser(html):
    assert _parse_cell_texts(html) == [["a", "b"], ["c"]]


@pytest.mark.parametrize(
    ("cell", "whole", "numeric"),
    [
        ("<span>500</span> kW", "500 kW", "500"),
        ("<b>about</b> 5 MW", "about 5 MW", None),
        ("<i>x</i><b>a <u>7</u></b><i>8</i>", "xa 78", "a 7"),
        ("<img alt=1> 5 <br> 6", "5\n6", None),
        ("<span>&#53;</span>&nbsp;&amp;&lt;td&gt; &eacute", "5 &<td> é", "5"),
        (
            "&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";",
            "A\N{REPLACEMENT CHARACTER}",
            None,
        ),
        ("<span>５</span> MW", "５ MW", None),
        ("<br> a \n\t b <br><br/> c<br>", "a b\n\nc", None),
        ("<p>a<p>1<p>2", "a12", "1"),
        ("<p>a<div>1</div><a>b<a>2", "a1b2", "1"),
        ("<li>a<li>5<li>7", "a57", "5"),
        ("<dt>a<dd>5<dd>7", "a57", "5"),
        ("<li>a<ul><li>5</ul><li>7", "a57", "a5"),
        ("<b>a<i>b</b>5</i> kW", "ab5 kW", "5"),
        ("<xmp>5 <MW>&amp;</xmp> x", "5 <MW>&amp; x", "5 <MW>&amp;"),
        ("<b><textarea>5 &amp;lt;</textarea> MW</b>", "5 &lt; MW", "5 &lt; MW"),
        ("\x1fa\u2003b\x1f", "\x1fa b\x1f", None),
        ("<span>" * 600 + "</span>" * 599 + "5</span> kW", "5 kW", "5"),
        ("<script>1</script><!-- 2 -->x", "x", None),
        ("<span title='a > 1'>x</span> 1 < 2", "x 1 < 2", None),
        ("<table><tr><td>8 </td><td>kW</td></tr></table> peak", "8 kW peak", "8 kW"),
    ],
)
def test_extracts_cell_text_and_numeric_child(cell, whole, numeric):
    texts, numerics, *_ = read_first_table(
        f"<table><tr><td>{cell}</td></tr></table>", URL
    )[1][0]
    assert (list(texts), list(numerics)) == ([whole], [numeric])


@pytest.mark.parametrize(
    ("cell", "link"),
    [
        ("<a href='/p/1'>a</a><a href='/p/2'>b</a>", "https://plants.example/p/1"),
        ("<A class=x HREF = ../p>a", "https://plants.example/p"),
        (
            '<a href=" //mirror.example/p?a=1&amp;b=2&copy=3 ">',
            "https://mirror.example/p?a=1&b=2&copy=3",
        ),
        (
            '<a title="href=x" data-href=y href=z href=w>',
            "https://plants.example/list/z",
        ),
        ("<a href=''>", URL),
        ("<a href='http://[broken'>", "http://[broken"),
        ("<a name=top></a><a href='/p/1'>", None),
        ("no link", None),
    ],
)
def test_links_are_resolved_against_page_url(cell, link):
    assert tuple(read_first_table(f"<table><td>{cell}", URL)[1][0][2:]) == (link, link)


def test_headers_are_collected_from_all_thead_rows():
    html = "<table><thead><tr><th>A<th><tr><th><b>1</b> B<tbody><tr><th>x<td><table><thead><th>x</table><thead><th>C"
    assert read_first_table(html, URL)[0] == ["A", "", "1 B", "C"]
    assert read_first_table(html, URL, headers_only=True) == (["A", "", "1 B", "C"], [])


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<table><td>",
        "<b>1",
        "<b></i>",
        "&",
        "<p><b>",
        "<svg>",
    ],
)
def test_pathological_input_parses_in_linear_time(piece):
    start_time = time.process_time()
    read_first_table("<table><td>" + piece * 100_000, URL)
    assert time.process_time() - start_time < 10


HTML_FRAGMENTS = [
    *["<tr>", "</tr>", "<td>", "<td>", "</td>", "<th>", "</th>"],
    *["<thead>", "</thead>", "<tbody>", "</tbody>", "<tfoot>"],
    *[
        "<span>",
        "</span>",
        "<br>",
        "<!-- <td> -->",
        "<td><table><tr><td>4</td></tr></table>",
        "a",
        "1",
        " ",
        "&amp;",
    ],
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10, max_size=40))
def test_matches_reference_parser_on_random_markup(fragments):
    html = "<table>" + "".join(fragments)
    headers, rows = read_first_table(html, URL)
    expected_headers, expected_rows = brute_force.parse_first_table(html)
    assert [text or f"col_{i}" for i, text in enumerate(headers)] == expected_headers
    assert read_first_table(html, URL, headers_only=True)[0] == headers
    assert [
        [(full_text, numeric or full_text) for full_text, numeric in zip(*row[:2])]
        for row in rows
    ] == [[(cell.text(), cell.value()) for cell in cells] for cells in expected_rows]
