import time

import pytest

from panelcast.llm.html_text import page_text, visible_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>One<p>Two <b>bold</b>\n text<br>next", "One\n\nTwo bold text\nnext"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>Size<tr><td>long name<td>1<tr><td>x<td>22</table>", "Name       Size\nlong name  1\nx          22"),
        ("<div>a<div hidden>no</div><span style='display: none'>no</span><i style='Visibility:hidden'>no</i>b</div>", "ab"),
        ("<title>t</title><script>var a = '</p><p>no';</script><style>p{}</style><!-- <p>no --><p>yes &amp; &lt;b&gt; &copy;", "yes & <b> ©"),
        ("<pre>a  b\n  c</pre>x", "a  b\n  c\n\nx"),
        ("a < b and c > d <unclosed", "a < b and c > d <unclosed"),
        ("<p title=\"a > b\" data-x='<i>'>text</p>", "text"),
        ("<dl><dt>T<dd>D<dt>U<dd>E</dl>", "T\nD\nU\nE"),
        ("<table><tr><td>a<table><tr><td>inner</table><td>b</table>", "a      b\n\ninner"),
        ("<select><option>x<option>y</select><p>after", "x\n\nafter"),
        ("<select><optgroup><option>x<option selected>y</optgroup></select>", "y"),
        ("<a href=foo'>one</a> two <b>it's</b> three", "one two it's three"),
        ("<a title='open>one</a> two", "one two"),
        ("<a title=\"x>y\" b>one</a><i c=>two", "onetwo"),
        ("<math><mi>x</mi><annotation>tex</annotation></math> <svg><title>t</title><text>label</text></svg><object data=o>instead</object>", "x labelinstead"),
        ("<table><tr><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>d</table>", "wide cell  c\na  b       d"),
        ("<textarea>a &amp; b\n<b></textarea>", "a & b\n<b>"),
        ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</div>", "yes"),
        ("<style>/* .a{} */ .x, p#y{display:none} @media print{.z{display:none}} i{visibility:hidden}</style><b class='w x'>no</b><p id=y>no<p class=z>yes<i>no</i>", "yes"),
        ("x<!-- never closed", "x"),
        ("", ""),
        (None, None),
    ],
)
def test_layout(page, text):
    assert page_text(page) == text


def test_no_visible_word_is_lost_in_deep_or_long_pages():
    deep = "<div>" * 5000 + "core" + "</div>" * 5000 + "tail"
    assert page_text(deep).split() == ["core", "tail"]
    assert page_text("<b>" * 20_000 + "x") == "x"
    assert len(page_text("<p>word " * 20_000).split()) == 20_000
    assert page_text("<a href='" * 2000) is not None


@pytest.mark.parametrize("part", ["<a ", "<a href='", "<a b=\"c' ", "<b>", "</b>", "<b></i>", "<p><b>", "<table><b><div>", "<", "<!", "<!--", "<ul><li>", "<td>", "<a b='>"])
def test_time_grows_with_the_length_alone(part):
    start = time.process_time()
    assert page_text(part * (300_000 // len(part))) is not None
    assert time.process_time() - start < 10


def test_hidden_text_stays_hidden_at_any_depth():
    assert page_text("<i>" * 3000 + "a<div hidden>no</div><table><tr><td>b<td>c</table>").split() == ["a", "b", "c"]


def test_column(spark):
    df = spark.createDataFrame([(1, "<p>a"), (2, None), (2, "<p>a")], "page_id long, html string")
    assert sorted((r[0], r[1] or "") for r in df.select("page_id", visible_text(df.html)).collect()) == [(1, "a"), (2, ""), (2, "a")]
