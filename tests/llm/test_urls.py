"""Verdicts on page addresses against trying every rule on every page."""

from __future__ import annotations

import random
import re

from orderlens.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("x.com", "/de", "allow")]


def _verdict(url):
    rest = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), rest[1]), rest[2]) if rest else ("", "")
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(8)
    hosts = ["ORG", "example.org", "b.a.Example.org", "notexample.org", "x.com", "y.x.com", "com", "", "é.com", ".org", "org."]
    urls = [f"{rng.choice(['http', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/es/1', '/de', '/de/?q=/fr/', '/fr/#a', '?/de/'])}"
            for _ in range(400)]
    urls += [None, "", "example.org/es/", "a://b://c.org/", "http://" + "." * 1_000_000 + "org/", "http://" + "a." * 500_000 + "com/de/"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: _verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).collect() == []
