"""Main texts of small made-up pages."""

from __future__ import annotations

import pytest

from skupulse.llm.main_text import extract_main_text, main_text

SENTENCE = "A made-up sentence that is long enough to look like part of an article, and then some."
PAGES = [
    ("<article><h1>Title</h1><p>One\n  <b>two</b>&nbsp;three</p>four</article>", "Title\nOne two three\nfour"),
    ("<nav><a>Home</a></nav><article><p>Short.</p></article><footer>c</footer>", "Short."),
    ("<article><p>a &amp;amp; b &lt;p&gt; 1 < 2 &copy;</p>", "a &amp; b <p> 1 < 2 ©"),
    ("<article><script>var t = '</p>';</SCRIPT ><p>x<!-- <p>no</p> --><br>y</p><style>p{}</style>", "x y"),
    ("<article><p title='a>b' data-x=\"</p>\">in</p><div class='ad-box'>Buy</div><p>on</p></article>", "in\non"),
    ("<article><header><h1>T</h1></header><p>x</p><section id=comments><p>Nice!</p></section></article>", "T\nx"),
    ("<main><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></main><aside>s</aside>", "one\ntwo\na b"),
    (f"<div><a href=x>Home</a> <a>About</a></div><h1>Title</h1><p>{SENTENCE}<p>{SENTENCE}"
     "<div class=cookieNotice>We use cookies</div><form><input>Name</form>", f"Title\n{SENTENCE}\n{SENTENCE}"),
    ("<header>Site</header><article><p>word " * 1 + "long " * 50_000, "word" + " long" * 50_000),
    ("<div><a>only</a></div>", ""), ("", ""), ("<!-- open", ""), ("<article><p>cut <b", "cut"),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_keeps_the_article_alone(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<", "<!--", "<a b='", "<p", "<script", "</", "<div class=ad>", "&", "<b>"])
def test_broken_markup_takes_time_in_proportion(part):
    main_text("<article>" + part * 50_000)


def test_every_row_has_a_result(spark):
    rows = [(i, f"u{i}", page, "x", 1) for i, (page, _) in enumerate(PAGES)]
    rows += [(None, None, None, None, None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    expected = [(i, f"u{i}", text, len(text)) for i, (_, text) in enumerate(PAGES)]
    assert found == sorted([*expected, (None, None, "", 0), expected[0]], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
