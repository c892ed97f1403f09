"""Main text of pages: made-up pages of several layouts, and repeated and odd rows."""

import pytest

from sward.llm.main_text import extract_main_text, main_text

LONG = "This paragraph has enough words to stand out from the menus and notes around it, as article text does."

MARKED = f"""<html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>code";</script></head><body>
<header><h1>My site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>{LONG}</p></div><aside><p>{LONG}</p></aside>
<article><h1>Heading</h1><p>One&nbsp;&amp; <b>t</b>wo.<p>x &lt;b&gt; y<div class="ad">Buy!</div><p>{LONG}</p><p>End.</p>
<form><p>Your mail</p><input name="a"><button>Send</button></form>
<section id="comments"><article><p>{LONG}</p></article></section></article>
<footer>Copyright</footer></body></html>"""

PLAIN = f"""<div id="top"><div>My site</div></div><div><a href="/a">News</a> <a href="/b">Sport</a></div>
<div><div><h2>Heading</h2><p>{LONG}<br>Short.</p><p>{LONG}</p><p>End.</p></div></div>
<div><div><span>Copyright</span></div></div>"""


@pytest.mark.parametrize("html, text", [
    (MARKED, f"Heading One & two. x <b> y {LONG} End."),
    (PLAIN, f"Heading {LONG} Short. {LONG} End."),
    ("<p>Only this.", "Only this."),
    ("<article><p>One</p><p class=ad>Buy<p>Two <img alt='a > b'>three<!-- no --></article", "One Two three"),
    ("<script>var a = 1;", ""), ("", ""), (None, ""), ("no markup", "no markup"), ("<<<", "<<<"),
])
def test_layouts(html, text):
    assert main_text(html) == text


def test_whole_long_text_is_kept():
    words = [f"word{i}" for i in range(200_000)]
    page = "<article>" + "".join(f"<p>{w}</p>" for w in words) + "</article>"
    assert main_text(page) == " ".join(words)


def test_rows_and_columns_stay(spark):
    rows = [(1, MARKED, "old"), (1, MARKED, "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.text == main_text(r.html), r.n_chars == len(r.text)) for r in found) == [
        (0, True, True), (1, True, True), (1, True, True)]
    assert extract_main_text(pages.limit(0)).collect() == []
