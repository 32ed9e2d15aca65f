"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

import pytest

from martsmith.llm import url_filter
from martsmith.llm.text import read_table
from martsmith.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls

SITES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def site_rule(host, path):
    fitting = []
    for rule in SITES:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fitting.append(rule)
    return max(fitting, key=len, default=None)


def test_pages_equal_brute_force(spark, sf001):
    urls = {r.page_id: r.url for r in read_table(spark, sf001, "pages").collect()}
    rows = url_filter.page_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = split_url(urls[r.page_id])
        rule = site_rule(host, path)
        topic = any(re.search(rf"(^|[^A-Za-z0-9]){t.name.strip('^')}([^A-Za-z0-9]|$)", host + path, re.A | re.I) for t in url_filter.TOPIC_RULES)
        verdict = SITES[rule] if rule else BLOCK if topic else ALLOW
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


@pytest.mark.parametrize("url", [
    None, "", "no scheme.org/x", "http://", "http://EXAMPLE.org", "http://example.org/", "http://example.org?x=/es/",
    "http://a.example.org/es/1", "http://example.org/en/12", "http://notexample.org/es/", "http://x.com/fr",
    "http://x.com/fr/#a", "http://com/de/x?y", "a://b://c.org/x", "http://ÄB.org/É", "http://x.net/a\nb/c",
    "https://www.casino-win.example.net/", "https://casinos.example.net/" + "long/" * 5000,
])
def test_odd_urls(spark, url):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, host string")
    rows = judge_urls(pages, url_filter.SITE_RULES).collect()
    host, path = split_url(url)
    rule = site_rule(host, path)
    assert len(rows) == 2 and len(set(rows)) == 1  # repeated rows stay; a clashing column is replaced
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == (host, path, rule, SITES.get(rule, ALLOW))


def test_wildcards_and_rules_without_tokens(spark):
    rules = (UrlRule("*track*", BLOCK), UrlRule("^ads^*banner", BLOCK), UrlRule("||cdn.net/*.js", ALLOW, listed=True))
    assert [r.tokens for r in rules] == [[], ["ads"], ["cdn", "net"]]
    urls = ["http://a.b/xtrackx", "http://ads.b/x/banner1", "http://a.b/loads/banner", "http://x.cdn.net/track.js"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.verdict, r.matched_by) for r in judge_urls(pages, rules).collect()}
    assert found == {0: (BLOCK, "*track*"), 1: (BLOCK, "^ads^*banner"), 2: (ALLOW, None), 3: (ALLOW, "cdn.net/*.js")}


def test_rules_are_filed_under_their_rarest_token(spark):
    rule = UrlRule("||example.org/es/", BLOCK)
    buckets = url_filter._index((rule,), {"example": 9, "org": 4, "es": 7})
    assert [token for b in buckets for token in b] == ["org"]


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, url_filter.SITE_RULES).collect() == []
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(one, ()).first().verdict == ALLOW


def test_topics_are_found_in_capitals_too(spark):
    urls = ["http://example.net/Casino/", "http://example.net/casino/", "http://example.com/DE/x", "http://example.com/de/x"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = judge_urls(pages, url_filter.SITE_RULES + url_filter.TOPIC_RULES).orderBy("page_id").collect()
    assert [r.verdict for r in judged] == [BLOCK, BLOCK, ALLOW, BLOCK] and judged[0].path == "/Casino/"
