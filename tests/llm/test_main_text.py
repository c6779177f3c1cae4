"""Articles taken from web pages; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from offerwatch.llm import main_text

STORY = [
    "The river rose again on Tuesday, higher than in any year since the bridge was built.",
    "Farmers moved their herds uphill, the school stayed shut, and the ferry was tied up.",
    "By Friday, the water had fallen, slowly, and left a line of mud on every wall.",
]
BODY = "".join(f"<p>{x}</p>" for x in STORY)
TEXT = "\n".join(STORY)
AROUND = """<header><a href="/">The Daily</a><h2>News, views, and more</h2></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>"""
AFTER = """<div class="sidebar"><p>Most read, today, this week, this month, and this year so far.</p></div>
<div id="cookie-notice">We use cookies, as everyone does, to count visits.</div><footer>&copy; The Daily, all rights reserved</footer>"""
REPLIES = "<p>What a story, I was there, too, and saw it all, really, all of it, from my roof.</p>" * 9

PAGES = {
    "article element": (f"<html><body class='has-sidebar'>{AROUND}<article><h1>Flood</h1>{BODY}</article>{AFTER}</body></html>", f"Flood\n{TEXT}"),
    "plain containers": (f"{AROUND}<div id=x><h1>Flood</h1><div class=text>{BODY}</div></div>{AFTER}", f"Flood\n{TEXT}"),
    "longer comments": (f"<div>{BODY}</div><section class='comments'>{REPLIES}</section>", TEXT),
    "comments in articles": (f"<article>{BODY}<div id=comments><article class=comment>{REPLIES}</article></div></article>", TEXT),
    "advert inside": (f"<article>{BODY}<div class='ad'>Buy, buy, buy!</div><p>End.</p></article>", f"{TEXT}\nEnd."),
    "form inside": (f"<article>{BODY}<form><p>Your mail:</p><input name=m><button>Send</button></form></article>", TEXT),
    "one great form": (f"<form id=all>{AROUND}<div>{BODY}</div></form>", TEXT),
    "sections": (f"<main>{''.join(f'<section><h2>{k}</h2><p>{x}</p></section>' for k, x in enumerate(STORY))}</main>", "\n".join(f"{k}\n{x}" for k, x in enumerate(STORY))),
    "menu without a name": (f"<article>{BODY}<ul><li><a href=1>One thing</a><li><a href=2>Another</a></ul></article>", TEXT),
    "link in a paragraph": ("<article><p>See <a href=x>this</a>, and <b>that</b>.</article>", "See this, and that."),
    "references": ("<article><p>a &amp; b &lt;i&gt; &#8364;&nbsp;5\n\t &eacute;</p></article>", "a & b <i> € 5 é"),
    "scripts": ("<article><script>if (a < b) document.write('</p><p>no</p>')</script><style>p{}</style><p>yes<!-- <p>no</p> --></article>", "yes"),
    "unclosed": ("<article><p>One <b>two<br>three<p>four<ul><li>five<li>six</ul></article>", "One two three\nfour\nfive\nsix"),
    "odd attributes": ("""<article><p title="a > b" data-x='<p>'>one</p><p title=">two</p>""", "one"),
    "words in other attributes": (f'<div style="overflow: hidden" data-role="menu" title="class=ad id=nav"><p id = intro>{STORY[0]}</p>{BODY}</div>', f"{STORY[0]}\n{TEXT}"),
    "hidden parts": (f"<article>{BODY}<p hidden>a</p><div style='color:red; display: none'>b</div><p aria-hidden=true>c</p></article>", TEXT),
    "table": ("<article><table><tr><th>Day<th>Level<tr><td>Tue</td><td>4 m</td></tr></table></article>", "Day Level\nTue 4 m"),
    "text alone": ("no tags, a < b", "no tags, a < b"),
    "no text": ("<html><nav>Home</nav></html>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article(name):
    page, text = PAGES[name]
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "<", "<!--", '<a "', "<a ='", "<li><ul>", "</div>", "<p>x", "&", "<script>", "<table><tr><td>"])
def test_hostile_pages_take_little_time(part):
    began = time.monotonic()
    main_text.main_text(part * 100_000)
    assert time.monotonic() - began < 20


def test_all_rows_and_columns_stay(spark):
    rows = [(k, None, page, "clash", "clash") for k, (page, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame([*rows, rows[0], (None, "u", "<p>x", None, None)], "page_id long, url string, html string, text string, n_chars string")
    found = main_text.extract(pages.repartition(3))
    assert found.columns == ["page_id", "url", "n_chars", "text"]
    expected = [text for _, text in PAGES.values()]
    assert sorted(r["text"] for r in found.collect()) == sorted([*expected, expected[0], "x"])
    assert main_text.extract(pages.limit(0)).collect() == []
