"""Main text of made-up pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.llm.main_text import main_text, main_texts

LONG = "This is the part that you came for, and it has all the words of a sentence."
NAV = '<ul class="menu"><li><a href="/a">Home</a><li><a href="/b">About</a></ul>'


@pytest.mark.parametrize("html, text", [
    (f"<nav>{LONG}</nav><article><h1>Short</h1><p>{LONG}<p>End &amp; out&nbsp;now<br>then\n</article><footer>{LONG}</footer>",
     f"Short\n{LONG}\nEnd & out now then"),
    ("<header>Site</header><main><p>Only a few words.</p></main><p>Elsewhere</p>", "Only a few words."),
    (f'{NAV}<div class="post"><h2>Title</h2><p>{LONG}</p><p>Short.</p></div><div id="comments"><p>{LONG}</p></div>',
     f"Title\n{LONG}\nShort."),
    (f'<body class="has-sidebar menu-open"><div><p>{LONG}</p></div><div class="cookieNotice">{LONG}</div><aside>{LONG}</aside>', LONG),
    (f'<article><p>{LONG}</p><ul><li><a href="/x">See also this</a></li></ul><form>{LONG}<input></form>'
     f'<script>var t="</p>{LONG}";</script><style>p {{}}</style></article>', LONG),
    ("<article><p>&lt;b&gt; &copy; &#233; &nosuch; <b>a</b>b <!-- no --></p><![odd[ x ]]></article>", "<b> © é &nosuch; ab"),
    (f"<article><table><tr><td>One<td>Two<tr><td>{LONG}</table>", f"One\nTwo\n{LONG}"),
    ("", ""), ("<nav>menu", ""), ("plain < text", ""), ("<p>" + "words repeated hither thither " * 3, ""),
])
def test_blocks_are_judged(html, text):
    assert main_text(html) == text


def test_pages_keep_their_columns(spark):
    rows = [(1, None, None), (1, "u", ""), (None, "v", f"<article>{LONG}</article>"), (4, "w", "<article><p>é" + "<b>x" * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit(1), "linked": F.lit("mine")})
    got = main_texts(pages).collect()
    assert [(r.page_id, r.url, r.linked) for r in got] == [(p, u, "mine") for p, u, _ in rows]
    assert [(r.text, r.n_chars) for r in got] == [("", 0), ("", 0), (LONG, len(LONG)), ("é" + "x" * 20_000, 20_001)]
    assert main_texts(pages.limit(0)).isEmpty()
