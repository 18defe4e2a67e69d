"""Verdicts on URLs against a plain search through all rules."""

import re

from rentscope.llm.url_rules import RULES, judge_urls, url_report

URLS = [
    None, "", "www.example.com/en/", "://", "http://", "http://com", "http://COM/", "https://a.example.com/en/1?x=/fr/", "http://example.com/en",
    "http://WWW.Example.com/en/x", "http://a.www.example.com/en/", "http://notexample.com/en/", "http://x.net/fr/#a", "http://net/es/",
    "http://x.net?/fr/", "http://x.net#/fr/", "http://x.net/EN/", "http://internet/es/", "mailto:http://b.com//en/", "http://İ.com/é\n/", "http://a.com.",
    "http://.com/", "http://" + "a." * 3000 + "net/fr/" + "b/" * 30_000,
]
RULE_TABLE = "host string, path string, verdict string"


def plain(url, rules, default="allow"):
    rest = re.split("[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fitting = [(-len(h + p), -len(h), verdict, h + p) for h, p, verdict in rules
               if (h in ("", host) or host.endswith("." + h)) and path.startswith(p)]
    *_, verdict, rule = min(fitting, default=(default, None))
    return host, path, rule, verdict


def test_verdicts_equal_a_plain_search(spark, tmp_path):
    rows = [*enumerate(URLS), (3, URLS[7]), (None, URLS[7])]
    spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' as host", "'y' as rule", "1 as digest") \
        .write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, url_report(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(((i, *plain(u, RULES)) for i, u in rows), key=str)
    assert {g[4] for g in got} == {"allow", "block"}


def test_rules_of_any_shape(spark):
    rules = [("", "", "block"), ("example.com", "/e", "allow"), ("a.example.com", "", "block"), ("com", "/en/1", "allow"), ("com", "/en/1", "block")]
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    got = sorted(map(tuple, judge_urls(pages, spark.createDataFrame(rules, RULE_TABLE)).collect()))
    assert got == sorted((i, *plain(u, rules)) for i, u in enumerate(URLS))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    no_rules = spark.createDataFrame([], RULE_TABLE)
    assert list(map(tuple, judge_urls(pages, no_rules, "block").collect())) == [(1, "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), no_rules).count() == 0
