"""The text of small pages made up for these tests."""

import pytest
from mergeyard.llm.html_text import page_text, with_page_text

PAGES = {
    "blocks": ("<h1>A  b</h1><p>One\n two<p>Three<br>four<div>five</div>six", "A b\n\nOne two\n\nThree\nfour\n\nfive\nsix"),
    "inline": ("a<b> b</b>c <i>d</i> e", "a bc d e"),
    "unseen": ("<head><title>t</title><body>x<script>var t='</p>';</script><style>p{}</style><p hidden>no<b>no</b></p>"
               "<div style='color:red; display : none'>no</div><template>no</template>y<!-- no -->", "xy"),
    "head without end": ("<html><head><title>t</title><meta name=a>\n<noscript><p>no</noscript><p>Hello<p>you", "Hello\n\nyou"),
    "text ends the head": ("<head><style>p{}</style> Hello <title>t</title><b>you</b>", "Hello you"),
    "styles": ("<b style='color:red;backface-visibility: hidden'>a</b><b style='--display:none'>b</b><b style='/* c */ display:none'>no</b>"
               "<b style='top:0; VISIBILITY:hidden'>no</b>", "ab"),
    "formula": ("so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
                "<annotation>no</annotation></semantics></math>, <desc>yes</desc>", "so x = 1 2 , yes"),
    "drawing": ("a<svg><title>no</title><defs><text>no</text></defs>no<g><path d=''/><text>Jan <tspan>1</tspan></text><text>Feb</text></g></svg>b",
                "a\nJan 1\nFeb\nb"),
    "open drawing": ("<svg><defs><path><p>a<svg><foreignObject><div>b</div></foreignObject></svg>c", "a\nb\nc"),
    "lists": ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>z", "- a\n- b\n  3. c\n  4. d\n\nz"),
    "table": ("<table><tr><th>n<th>name<tr><td>10<td>x<td>y</table>", "n   name\n10  x     y"),
    "spans": ("<table><tr><td colspan=2>wide<td>c<tr><td>1<td>2<td>3</table>", "wide     c\n1     2  3"),
    "rows that span": ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td rowspan=0>e<tr><td>f<td>g<td>h<tbody><tr><td>i<td>j<td>k</table>",
                       "a  b  c\n   d  e\nf  g     h\ni  j  k"),
    "stray end tags": ("<div><table><tr><td>a</div></li></body><td>b</p><tr><td>c</table></div>d", "a  b\nc\n\nd"),
    "dialogs": ("a<dialog>no</dialog><dialog open>b</dialog>c", "a\nb\nc"),
    "visible again": ("<div style='visibility:hidden'>no<b style='visibility: visible'>a<i>b</i></b>no</div>c", "ab\nc"),
    "style sheet": ("<style>/* x */ .off, p#x { color:red; display:none } @media print { .on { display:none } } nav .y{display:none}</style>"
                    "<b class='a off'>no</b><p id=x>no</p><b class=on>a</b><b class=y>b</b><b class=off style='display:inline'>c</b>", "abc"),
    "shown again": ("<style>.tab,.wide,.no{display:none} .tabs > .tab.on{display:block} @media (min-width: 9em){.wide{display:inline}} .no:hover{display:block}</style>"
                    "<b class=tab>no</b><b class='tab on'>a</b><b class=wide>b</b><b class=no>no</b>", "ab"),
    "layout table": ("<table><tr><td><p>a<p>b<td>c</table>", "a\n\nb\nc"),
    "text beside cells": ("<table>lost<tr><td>a</table>", "lost\n\na"),
    "pre": ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    "references": ("&lt;a&gt; &amp;amp; &eacute;&#233;&bogus;", "<a> &amp; éé&bogus;"),
    "broken": ("</p></div><td>a</td><li>b</ul><b>c<!-- open", "a\n- bc"),
    "nothing": ("<br> \n", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    html, text = PAGES[name]
    assert page_text(html) == text


def test_deep_and_long_pages():
    assert page_text("<div>" * 20_000 + "x") == "x"
    assert page_text("<ul><li>" * 3_000 + "x").endswith("x")
    assert len(page_text("word " * 400_000).split()) == 400_000
    for sheet in ("@", "a", "/*", "{", "@a{", "a{", "a{}", "@a{b{display:none}"):
        assert page_text(f"<style>{sheet * 100_000}</style>x") == "x"


def test_rows_stay(spark):
    rows = [(1, "<p>a", "kept"), (1, "<p>a", "kept"), (None, None, None), (2, "", "")]
    df = spark.createDataFrame(rows, "page_id bigint, html string, text string").withColumnRenamed("text", "_text")
    found = with_page_text(df)
    assert found.columns == ["page_id", "_text", "text"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == [(1, "kept", "a"), (1, "kept", "a"), (2, "", ""), (None, None, None)]
    assert with_page_text(df.where("page_id = 7")).collect() == []
