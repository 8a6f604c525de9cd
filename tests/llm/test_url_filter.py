"""Verdicts on addresses against a plain Python version."""

from urllib.parse import urlsplit

import pytest

from crease.llm import url_filter

URLS = [
    "https://www.Ground.example.net/en/7?utm_source=feed#top",
    "http://ground.example.net/en/7/",
    "http://ground.example.net/en/7?b=1&a=2",
    "http://ground.example.net/en/8",
    "https://a.EXAMPLE.org/es/1",
    "https://a.example.org/en/12",
    "https://a.example.org/en/2",
    "https://example.org",
    "https://notexample.org/es/",
    "http://x.com/fr/?q",
    "http://x.com/de/#f",
    "http://x.com/defr",
    "no scheme/de/",
    "://host/p",
    "",
    None,
]


@pytest.mark.parametrize("blocks", [url_filter.MAX_BLOCKS, 1])
def test_verdicts(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", blocks)
    listed = [("http://ground.example.net/en/7",), ("HTTP://ground.example.net/en/7?a=2&b=1",), (None,), ("https://a.example.org/en/2",)]
    listed += [(f"http://l{i}.example.net/x",) for i in range(500)]
    pages = spark.createDataFrame([*enumerate(URLS), (0, URLS[0])], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(listed, "url string")).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        parts = urlsplit(url[url.index("://") + 1 :]) if url and "://" in url else None
        host, path = (parts.netloc.lower(), parts.path) if parts else ("", "")
        fits = [r for r in url_filter.RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        name, start, verdict = max(fits, key=lambda r: len(r[0] + r[1]), default=(None, None, "block" if i < 3 else "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, name and name + start, verdict), url


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, URLS[0]), (1, URLS[0])], "page_id long, url string")
    none = spark.createDataFrame([], "url string")
    assert [r.verdict for r in url_filter.judge_urls(pages, none).collect()] == ["allow", "allow"]
    assert url_filter.judge_urls(pages.limit(0), pages.select("url")).count() == 0
