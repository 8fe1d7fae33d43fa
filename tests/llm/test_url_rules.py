"""URL rules against a plain-Python reading of the same rules. All URLs are made up."""

from __future__ import annotations

from tillstar.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("Tie.org", "/", "block"), ("tie.org", "/", "allow"), ("bare.net", "", "allow")]
URLS = [None, "", "no scheme.net/", "http://a.net", "HTTP://A.Example.NET/en/x?y", "https://example.net/en", "https://example.net/en/",
        "x://example.com/de/1#t", "x://myexample.com/de/1", "x://b.org/fr/2", "x://b.org/fr", "x://b.org?q=/fr/", "x://tie.org/q",
        "x://net", "x://a..net/", "x://a.net./", "a\nb://net/c\nd", "x:///p", "x://a.net/://b.org/fr/", "x://example.com//de/", "x://bare.net?x"]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, tail = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
        path = tail.split("?")[0].split("#")[0]
    fits = [(-len(f"{h}{p}"), v, f"{h.lower()}{p}") for h, p, v in rules
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = min(fits, default=None)
    return host, path, best and best[2], best[1] if best else "allow"


def test_judge_urls(spark, monkeypatch):
    pages = spark.createDataFrame([(i, u, "h", "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for limit in (500_000, 0):  # broadcast and shuffled
        monkeypatch.setattr(url_rules, "BROADCAST_RULES", limit)
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
        assert got == {i: plain(u, RULES) for i, u in enumerate(URLS * 2)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).first().verdict == "allow"
