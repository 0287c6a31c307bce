"""Address rules against a plain loop over all rules."""

from __future__ import annotations

import re

import pytest

from revlens.llm import url_rules
from revlens.llm.url_rules import ALLOW, BLOCK

PLACES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK,
          "a.com": BLOCK, "a.com/x.y": ALLOW, r"odd.net/\E(": BLOCK}
URLS = [
    "http://example.org/en/12", "http://EXAMPLE.org/en/2", "https://www.example.org/es/1?x=/de/", "http://org/",
    "http://example.org", "http://notexample.org/es/", "http://myorg/es/", "x://b.com/fr/a#b", "http://b.com/FR/a",
    "http://b.com/de", "http://b.com/de/", "http://b.com/de/://c.org/", "http://a.com", "http://w.a.com?q", "http://a.com/xay",
    "http://a.com/x.yz", "http://ba.com/", r"http://odd.net/\E(", "http://b.org:80/", "no scheme org/es/", "", None, "://",
    "http://b.net/login", "http://b.net/user/login.php", "http://b.net/logins", "http://casino.net/", "http://b.org/cart",
    "http://b.net/a\nb/setup.exe", "http://b.org/\n", "http://ÉÀ.ORG/", "http://b.net/" + "a/" * 20_000,
]


def judged(url: str | None) -> tuple[str, str, str | None, str]:
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c < "\x80" else c for c in host)
    fitting = []
    for rule in PLACES:
        place, slash, rest = rule.partition("/")
        if ("." + host).endswith("." + place) and path.startswith(slash + rest):
            fitting.append(rule)
    if fitting:
        rule = max(fitting, key=len)
        return host, path, rule, PLACES[rule]
    useless = any(re.search(pattern.replace(r"\z", r"\Z"), host + path) for pattern in url_rules.USELESS_PAGES)
    return host, path, None, BLOCK if useless else ALLOW


@pytest.fixture(scope="module")
def rules(spark):
    return url_rules.place_rules(spark, PLACES).unionByName(
        url_rules.pattern_rules(spark, url_rules.USELESS_PAGES))


def test_verdicts_equal_a_loop_over_all_rules(spark, rules):
    # The columns host, word and rule clash with names that the operator makes. Some rows repeat.
    rows = [(i, url, "h", "w", "r") for i, url in enumerate(URLS + URLS[:5])] + [(3, URLS[3], None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, word string, rule string")
    found = url_rules.judged_urls(pages, rules)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((row[0], *judged(row[1])) for row in rows), key=str)


def test_rules_are_filed_under_their_rarest_word(spark, rules):
    urls = spark.createDataFrame([("example.org", "/en/1"), ("b.org", "/en/"), ("b.org", "/es/")], "host string, path string")
    filed = {row["rule"]: row["word"] for row in url_rules.filed_rules(rules, urls).collect() if row["rule"]}
    assert filed["example.org/es/"] in ("es", "example") and filed["example.org/en/1"] == "example"
    assert filed["org/"] == "org" and filed["a.com/x.y"] == "a"


def test_no_pages(spark, rules):
    assert url_rules.judged_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
