"""Rules and listed URLs against a plain search."""

import re

from innflow.llm import url_filter
from innflow.llm.queries import URL_RULES

URLS = [None, "", "no-scheme.org/x", "http://A.Example.ORG/en/1x?u=1#t", "https://example.org/es/", "https://example.org/es",
        "http://x.com/fr/1", "http://x.com/de/1", "http://com/de/", "http://notcom/de/", "https://a.b.org", "https://a.b.org/",
        "http://m.test/p?utm_source=a&b=2&a=1", "https://www.m.test/p/?a=1&b=2#top", "https://m.test/p", "http://y.test:80/q",
        "ftp://u/v://w/", "http://example.org/en/2", "http://x.com/fr/1"]


def plain(url):
    hit = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (hit[1].lower(), hit[2]) if hit else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "z", "z") for i, u in enumerate(URLS)],
                                  "page_id long, url string, rule string, key string")
    repeated = spark.createDataFrame([("m.test/p?a=1&b=2",), ("example.org/es",), ("a.b.org",)], "url string")
    got = url_filter.judge(pages, URL_RULES, repeated).orderBy("page_id").collect()
    for row, url in zip(got, URLS, strict=True):
        host, path, rule, verdict = plain(url)
        listed = url == "https://a.b.org" or "m.test/p" in (url or "") and "?" in url
        assert tuple(row)[1:] == (host, path, rule, verdict or ("block" if listed else "allow"))
    assert url_filter.judge(pages.limit(0), URL_RULES, repeated).count() == 0
    assert url_filter.judge(pages, (), repeated.limit(0)).where("verdict = 'block'").count() == 0


def test_one_spelling_of_each_page_stays(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    others = url_filter.other_spellings(pages, URL_RULES)
    expected = {"https://a.b.org", "http://m.test/p?utm_source=a&b=2&a=1"}
    assert {r["url"] for r in others.collect()} == expected
    verdicts = {URLS[r["page_id"]]: r["verdict"] for r in url_filter.judge(pages, URL_RULES, others).collect()}
    assert {u for u, v in verdicts.items() if v == "block" and plain(u)[3] is None} == expected
    assert verdicts["https://a.b.org/"] == verdicts["https://www.m.test/p/?a=1&b=2#top"] == "allow"


def test_filter_passes_every_listed_key_and_few_others(spark):
    keys = spark.range(40_000).selectExpr("concat('k', id) AS key")
    listed = keys.limit(20_000)
    passed = url_filter.possible(keys, listed)
    assert passed.join(listed, "key").count() == 20_000
    assert passed.count() < 20_000 * 1.1
