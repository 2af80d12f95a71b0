"""Url rules against checking every rule on every url."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fleetpulse.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.com", "/", "allow"), ("example.com", "/de/a/", "allow"), ("example.com", "/de/ab", "block"),
         ("example.com", "/", "block"), ("example.com", "/", "allow")]


def parts(url: str | None) -> tuple[str, str]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return "".join(c.lower() if c.isascii() else c for c in host), path


def expected(url: str | None) -> tuple:
    host, path = parts(url)
    fitting = [(len(h + p), verdict, h + p) for h, p, verdict in RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, verdict, rule = max(fitting, default=(0, "allow", None))
    return host, path, rule, verdict


def test_against_every_rule(spark):
    draw = random.Random(1)
    hosts = ["net", "x.net", "example.net", "EXAMPLE.net", "b.a.example.com", "example.com", "notexample.com", "q.org", "org.", "a..net",
             "é.ÉX.net", "u@x.net:80", ""]
    paths = ["", "/", "/en/", "/en/1", "/de/", "/de/a", "/de/a/b", "/de/abc", "/de", "/fr/é", "/\U0010ffff", "//en/", "/de/a/?x=/en/", "#/en/"]
    urls = [f"{draw.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme/net/", "a://b://c.net/", "http://x.net/" + "deep/" * 20_000, "http://" + "a." * 3000 + "net/"] + ["http://x.net/en/"] * 200
    pages = (spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
             .select("page_id", "url", url_rules.url_host("url").alias("host"), url_rules.url_path("url").alias("path"), F.lit(1).alias("rule")))
    judged = url_rules.judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(judged) == len(urls)
    for r in judged:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected(r["url"]), r["url"]


def test_without_rules_or_urls(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([("x.net", "/")], "host string, path string")
    assert url_rules.judge(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in url_rules.judge(pages, rules.limit(0), otherwise="block").collect()] == [("x.net", "/", None, "block")]


def test_columns_of_any_name_come_back(spark):
    urls = spark.createDataFrame([("a.net", "/x", 1, 2, 3, 4, "old")], "host string, path string, best int, _host int, _path int, top int, rule string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    row, = url_rules.judge(urls, rules).collect()
    assert row.asDict() == {"host": "a.net", "path": "/x", "best": 1, "_host": 2, "_path": 3, "top": 4, "rule": "net/", "verdict": "block"}
