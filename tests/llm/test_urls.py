"""URL verdicts against every rule run on every URL."""

import re

from fitloom.llm.urls import PAGE_RULES, SITE_RULES, UrlRule, filter_urls, page_url_verdicts
from tests.conftest import data_dir

# Made-up addresses.
URLS = [
    None, "", "no scheme", "http://", "http://a.org", "http://a.org/", "HTTP://WWW.Example.ORG/es/x?q#f",
    "https://example.org/en/123", "https://example.org/en/2", "https://notexample.org/es/1", "http://x.com/fr/1",
    "http://x.com/de/", "http://x.com/de", "http://com/de/1", "http://x.net/login/a", "http://x.net/loginx/a",
    "http://a.org?u=http://example.org/es/", "http://a.b#/de/", "http://x.com/DE/1", "http://x.org/login",
]


def expected(url):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = []
    for r in SITE_RULES:
        h, _, p = r.name.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append(r)
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.action
    return host, path, None, "block" if any(re.search(r.pattern, path) for r in PAGE_RULES) else "allow"


def test_verdicts_equal_all_rules_on_all_urls(spark):
    rows = [(i, u, "kept") for i, u in enumerate(URLS)] + [(4, URLS[4], "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = sorted((r.page_id, (r.host, r.path, r.rule, r.verdict))
                 for r in filter_urls(pages, SITE_RULES + PAGE_RULES).collect())
    assert got == sorted((i, expected(u)) for i, u, _ in rows)


def test_general_patterns_and_empty_inputs(spark):
    pages = spark.createDataFrame([(1, "http://x.net/tag/a"), (2, "http://x.net/a")], "page_id long, url string")
    rule = UrlRule("tags", "block", "/tag/", ("tag",))
    assert {r.page_id: (r.verdict, r.pattern) for r in filter_urls(pages, [rule]).collect()} == {
        1: ("block", "tags"), 2: ("allow", None)}
    assert filter_urls(pages, []).where("verdict = 'allow'").count() == 2
    assert filter_urls(pages.limit(0), [rule]).count() == 0


def test_delivered_pages(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        urls = sorted((r.page_id, expected(r.url)) for r in spark.read.parquet(f"{base}/pages.parquet").collect())
        got = sorted((r.page_id, (r.host, r.path, r.rule, r.verdict)) for r in page_url_verdicts(spark, base).collect())
        assert str(got) == str(urls)
