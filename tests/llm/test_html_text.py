"""Main text of pages written for the test."""

import re
import time

import pytest
from crease.llm.html_text import extract_text, main_text

PROSE = "Grounds dry out late in the season, and seamers, oddly, get less help. " * 3

PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p><p>No</p>";</script></head>
<body class="has-sidebar"><header><p>No, no, no</p></header><div class="cookie-notice"><p>{PROSE}</p></div>
<nav><ul><li><a href="/x">No</a><li><a href='/y'>No</a></ul></nav>
<div id=content><h1>Dry&nbsp;grounds &amp; seam</h1><div class="body"><p>{PROSE}<p>One<b>word</b><br>next &lt;b&gt; &#233;<form><p>No</form>
<blockquote>{PROSE}</blockquote></div><p>Last, one.</p><div class="ad">{PROSE}</div></div>
<aside><p>{PROSE}</p></aside><section id="comments"><p>{PROSE}</p><p>{PROSE}</p></section><!-- no --><footer>{PROSE}</footer></body></html>"""


def test_keeps_the_article_only():
    prose = PROSE.strip()
    assert main_text(PAGE) == f"Dry grounds & seam {prose} Oneword next <b> é {prose} Last, one."
    assert main_text(f"<article><h1>T</h1><p>Short</p></article><p>{PROSE}</p>") == f"T Short {prose}"


def test_story_beside_a_teaser_card():
    prose, card = PROSE.strip(), '<article><a href="/x"><h3>No</h3><p>No, no</p></a></article>'
    story = f"<div><h1>T</h1><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div>"
    for page in (f"{card}{story}{card}", f"<main>{story}<section>{card}{card}</section></main>"):
        assert main_text(f"<body>{page}</body>") == f"T {prose} {prose} {prose}"


def test_story_in_several_articles():
    prose, part = PROSE.strip(), f"<article><h2>T</h2><div><p>{PROSE}</p><p>{PROSE}</p></div></article>"
    for outer in ("body", "main", "div"):
        assert main_text(f"<{outer}>{part * 3}</{outer}>") == " ".join([f"T {prose} {prose}"] * 3)


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<html><body></body></html>") == ""
    assert main_text("<nav>No</nav><script>no") == ""
    assert main_text("<p>a < b, 1 <2 and <i class=\"x>y") .startswith("a < b, 1 <2 and")
    assert main_text("<div>" * 20_000 + "<p>Deep, text") == "Deep, text"
    assert len(main_text("<p>" + "long, text " * 300_000)) == 11 * 300_000 - 1


def test_extract_keeps_other_columns(spark):
    rows = [(1, "u", PAGE, "old"), (1, "u", PAGE, "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    assert [(r.page_id, r.url, len(r.text) > 0) for r in found] == [(1, "u", True), (1, "u", True), (None, None, False)]
    assert extract_text(pages.limit(0)).columns == ["page_id", "url", "text"]


STORY = "<p>The ground was wet, the toss late, and the first over was slow, as many had feared.</p>"
LINE = re.sub("<.*?>", "", STORY)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<body><div class="content has-sidebar">{STORY * 2}</div></body>', f"{LINE} {LINE}"),
        (f"<body><form action='/'><input><div>{STORY * 2}</div></form></body>", f"{LINE} {LINE}"),
        (f"<body>{LINE}<br>{LINE}</body>", f"{LINE} {LINE}"),
        (f"<body><div><div>{STORY * 2}</div></div><div><div>{STORY}</div></div></body>", f"{LINE} {LINE} {LINE}"),
        (f'<body><article><div class="post-header"><h1>Title</h1></div>{STORY}</article></body>', f"Title {LINE}"),
        (f'<body><div>{STORY}<p class="share-price">It rose, then fell.</p></div></body>', f"{LINE} It rose, then fell."),
        (f'<body><div>{STORY}</div><div class="comments">{STORY * 9}</div><form><p>Your name, please</p></form></body>', LINE),
    ],
)
def test_names_do_not_overrule_the_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a "', "<i></b>", "<b><div><i></b>", "<!--", "<p", "&lt;<", "<script>"])
def test_long_malformed_pages_take_little_time(part):
    start = time.process_time()
    main_text(f"<body>{STORY}{part * (1_000_000 // len(part))}")
    assert time.process_time() - start < 30
