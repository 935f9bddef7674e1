"""URL verdicts equal those of trying every rule on every address."""

import re

import pytest

from barsmith.llm.url_rules import CRAWL_RULES, RULE_COLUMNS, judge_urls

# Made-up addresses.
URLS = [
    None, "", "no scheme.org/", "http://example.org/es/a", "https://WWW.Example.ORG/es/a?x=/en/1", "http://example.org/en/12#f",
    "http://example.org/en", "http://badexample.org/es/", "http://a.com/fr/x", "http://a.com/de/x", "http://a.com/it", "http://org",
    "ftp://org/", "http://a.org?/q", "x://y://org/", "http://.org/", "http://example.org/es/" + "y" * 5000, "http://" + "a." * 3000 + "org/",
    "http://example.org/es/a",
]


def brute(url, rules, default="allow"):
    if url is None or "://" not in url:
        return "", "", None, default
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), a == "block", a, h + p) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[4], best[3] if best else default


@pytest.mark.parametrize("broadcast_rules", [0, 100])
def test_verdicts_equal_trying_every_rule(spark, broadcast_rules):
    rules = CRAWL_RULES + [("allow", "example.org", "/es/a"), ("block", "a.com", "/it"), ("allow", "a.com", "/it")]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, None, "x"), (None, "http://org/", "y")], "page_id long, url string, rule string")
    got = judge_urls(df, spark.createDataFrame(rules, RULE_COLUMNS), broadcast_rules=broadcast_rules).collect()
    want = [(i, *brute(u, rules)) for i, u in enumerate(URLS)] + [(0, "", "", None, "allow"), (None, "org", "/", "org/", "allow")]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(CRAWL_RULES, RULE_COLUMNS)).count() == 0
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(one, spark.createDataFrame([], RULE_COLUMNS), default="block").first().verdict == "block"
