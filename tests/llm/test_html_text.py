import html
import os
import re
import time

import pytest

from tallyho.llm.html_text import extract_text, html_text_query, visible_text
from tests.conftest import data_dir

# Pages made up for the tests.
PAGES = [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two\n  three</p>four", "one\n\ntwo three\n\nfour"),
    ("<div>a</div><div>b<br>c<br><br>d</div>", "a\nb\nc\n\nd"),
    ("a<b>b</b> <i> c</i>d", "ab cd"),
    ("<ul><li>x<li>y<ul><li>deep</ul><li>z</ul>end", "- x\n- y\n  - deep\n- z\n\nend"),
    ("<ol start=3><li>c</li><li>d</li></ol>", "3. c\n4. d"),
    ("<head><title>T</title><style>p{}</style>loose<p>x", "loose\n\nx"),
    ("<p hidden>no</p><p style='color:red; display : none'>no<b>no</b></p>yes<script>'</p>' <p>no</p></script>", "yes"),
    ("<!-- <p>no</p> -->a<!-- never closed", "a"),
    ("a<!-- never <b>closed</b> x", "a"),
    ("<a title='>' href=\"x>y\">link</a> it's <a title=it's>b</a>", "link it's b"),
    ("<pre>a  b\n   c</pre>", "a  b\n   c"),
    ("1 < 2 <3> x", "1 < 2 <3> x"),
    ("<dl><dt>t<dd>d<dt>u<dd>e</dl>", "t\nd\nu\ne"),
    ("<table><tr><th>name<th>n<tr><td>apple<td>10<tr><td>fig<td>2</table>", "name   n\napple  10\nfig    2"),
    ("<table><tr><td colspan=2>wide cell<td>z</tr><tr><td>a<td>b<td>c</table>", "wide cell     z\na          b  c"),
    ("<table><tr><td rowspan=2>tall<td>1<tr><td>2</table>", "tall  1\n      2"),
    ("<table><tr><td><p>a<p>b<td><table><tr><td>in<td>ner</table></table>after", "a  in  ner\n\nb\n\nafter"),
    ("</p></table><td>cell</td></li>x", "cell\nx"),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_layout(page, text):
    assert visible_text(page) == text


def test_all_visible_words_of_the_pages_are_kept(spark):
    folder = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    rows = html_text_query(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        page = re.sub(r"(?s)<(script|style|title)\b.*?</\1>|<!--.*?-->", " ", pages[r.page_id] or "")
        page = re.sub(r"<(?!/?(b|i|a|em|strong|span)\b)[^>]*>", " ", page)
        assert sorted(re.sub("^(- |[0-9]+[.] )", "", r.text, flags=re.M).split()) == sorted(html.unescape(re.sub("<[^>]*>", "", page)).split()), r.page_id


def test_hostile_pages_take_linear_time():
    began = time.process_time()
    for page in ("<a" * 200_000, "<div>" * 50_000 + "x", "<ul><li>" * 2_000 + "x", "<table><tr><td>" * 2_000 + "x", "<a b='" * 100_000 + ">", "<p>" * 100_000, "<td>x" * 50_000):
        visible_text(page)
    assert "x" in visible_text("<table><tr><td>" * 50 + "x")
    assert time.process_time() - began < 20


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, "<p>x", "a"), (None, "<p>x", None)], "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(rows, ["page_id"]).collect()) == ["", "x", "x"]
    assert extract_text(rows.limit(0), ["page_id"]).count() == 0
