"""URL rules: the longest fitting rule decides, for any form of address."""

import os

from agebook.checks import compare
from agebook.llm import urls


def judged(spark, addresses, rules):
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(addresses)], "page_id long, url string, host string, rule string")
    out = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}


def test_longest_rule_wins(spark):
    rules = [("example.com", "/en/", "block"), ("com", "/", "allow"), ("www.example.com", "/en/", "allow"), ("org", "/a/b", "block"), (None, "/", "block")]
    got = judged(spark, [
        "http://EXAMPLE.com/en/1?q=/x", "https://www.example.com/en/", "https://a.b.example.com/en", "http://notexample.com/en/1",
        "http://x.org/a/bcd", "http://x.org/a/c", "http://example.com", "example.com/en/", None, "", "://", "http://example.com?/en/",
    ], rules)
    assert got[0] == ("example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2] == ("a.b.example.com", "/en", "com/", "allow")
    assert got[3] == ("notexample.com", "/en/1", "com/", "allow")
    assert got[4] == ("x.org", "/a/bcd", "org/a/b", "block")
    assert got[5] == ("x.org", "/a/c", None, "allow")
    assert got[6] == ("example.com", "", None, "allow")
    assert got[7] == got[8] == got[9] == got[10] == ("", "", None, "allow")
    assert got[11] == ("example.com", "", None, "allow")


def test_odd_tables(spark):
    long = "http://" + "a." * 3000 + "com/" + "en/" * 3000
    assert judged(spark, [long, long], [("com", "/en/", "block")])[1][2:] == ("com/en/", "block")
    assert judged(spark, [], [("com", "/", "block")]) == {}
    assert judged(spark, ["http://a.com/"], [])[0] == ("a.com", "/", None, "allow")


def test_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sql = open(os.path.join(os.path.dirname(urls.__file__), "site_verdicts.sql")).read()
    ok, message = compare(urls.site_verdicts(spark, folder), sql, folder)
    assert ok, message
