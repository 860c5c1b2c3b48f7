"""URL verdicts against a plain reading of the rules."""

from __future__ import annotations

import re

from corpusmill.llm.jobs import URL_RULES
from corpusmill.llm.url_rules import judge_urls

#: Invented addresses.
URLS = [
    None, "", "no scheme", "http://", "http://example.org", "http://example.org/es/1", "HTTP://WWW.Example.ORG/es/1?x=/en/1", "https://notexample.org/es/1",
    "https://a.b.example.org/en/12#top", "ftp://example.com/fr/x://y/de/", "http://com/de/", "http://x.com/DE/", "http://\xc9xample.com/de/", "http://x.com?/de/", "http://user@x.com:80/de/",
    "http://x..com/de/a\nb", "http://x.com/de/", "http://x.com/de/",
]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def rules(spark, rows=URL_RULES):
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def test_rules(spark, sf):
    made = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    for pages in (made, spark.read.parquet(f"{sf}/pages.parquet")):
        urls = {r.page_id: r.url for r in pages.select("page_id", "url").collect()}
        got = judge_urls(pages, rules(spark)).collect()
        assert len(got) == len(urls)
        for r in got:
            assert (r.host, r.path, r.rule, r.verdict) == expected(urls[r.page_id]), urls[r.page_id]


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://x.com/de/")], "page_id long, url string")
    assert judge_urls(pages.where("false"), rules(spark)).count() == 0
    assert judge_urls(pages, rules(spark, []), default="block").first().verdict == "block"


def test_hosts_of_many_labels(spark):
    """Made-up hosts far longer than any rule's, whose suffixes would add up to gigabytes."""
    urls = [f"http://{'a.' * 30_000}{end}/de/x" for end in ("example.com", "example.net")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("com", "/de/", "block"), ("a.example.com", "/de/", "allow")], "host string, path string, verdict string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules).collect())
    assert got == [(0, "a.example.com/de/", "allow"), (1, None, "allow")]


def test_digests_decide_between_rules_with_one_prefix(spark, monkeypatch):
    monkeypatch.setattr("corpusmill.llm.url_rules.HASH_PREFIX_BYTES", 0)
    pages = spark.createDataFrame([(1, "http://x.org/a"), (2, "http://y.com/b"), (3, "http://z.net/")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "block"), ("com", "/b", "allow"), ("com", "/", "block")], "host string, path string, verdict string")
    assert sorted((r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()) == [(1, "org/", "block"), (2, "com/b", "allow"), (3, None, "allow")]
