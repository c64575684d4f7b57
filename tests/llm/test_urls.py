"""Cascades against sets, url verdicts against a plain scan of the rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clickfeed.llm import urls

RULES = [*urls.RULES, ("a.example.org/x", "block"), ("ORG/", "block"), ("org/", "allow"), (None, "block"), ("b.de", "block")]
# Made-up urls: nulls, no scheme, no path, ports, odd hosts, repeats.
URLS = [None, "", "example.net/en/", "http://example.net", "http://example.net/en/a", "https://A.Example.NET/en/?q=://x/",
        "http://notexample.net/en/", "http://example.com/de/", "http://x.example.com/de#a/", "http://a.example.org/xyz",
        "http://a.example.org/fr/x", "http://org/fr/", "http://.net/", "http://b.de", "http://b.de?x", "http://b.de:80/",
        "ftp://é.net/ü", "://net/", "http:///fr/", "http://org./fr/", "http://a.b.c.d.e.org/" + "y" * 5000] * 2


def verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = {}
    for rule, answer in RULES:
        if rule is None:
            continue
        own, start = re.match("([^/]*)(.*)", rule).groups()
        own = own.lower()
        if (host == own or host.endswith("." + own)) and path.startswith(start):
            fits[own + start] = min(answer, fits.get(own + start, "block"), key=["block", "allow"].index) \
                if own + start in fits else answer
    rule = max(fits, key=lambda r: (len(r), r.split("/")[0].count(".")), default=None)
    return host, path, rule, fits.get(rule, "allow")


def test_verdicts_match_plain_scan(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS)], "page_id int, url string, host string, keys int")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(URLS)}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    unruled = urls.judge_urls(pages, rules.limit(0)).collect()
    assert {(r["rule"], r["verdict"]) for r in unruled} == {(None, "allow")} and len(unruled) == len(URLS)


@pytest.mark.parametrize("listed", [0, 1, 500, 20_000])
def test_cascade_is_exact(spark, listed):
    keys = [f"key {i}" for i in range(20_000)]
    chosen = set(random.Random(listed).sample(keys, listed))
    universe = spark.createDataFrame([(k,) for k in [*keys, None, keys[0]]], "key string")
    cascade = urls.build_cascade(universe, spark.createDataFrame([(k,) for k in chosen], "key string"))
    assert len(cascade.levels) > 2 or listed != 500
    found = universe.where("key is not null").withColumn("hit", F.get(urls._lists(spark, cascade, F.array("key")), F.lit(0)))
    assert {r["key"] for r in found.where("hit").collect()} == chosen
