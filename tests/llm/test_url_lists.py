"""URLs judged by dated domain lists, against check SQL and by cases made up for the test."""

import datetime as dt

from helpers import assert_same
from starforge.llm.queries import JUDGE_URLS_SQL, judge_urls
from starforge.llm.url_lists import judge_by_lists


def test_judge_urls_matches_check_sql(spark, sf0001, odd):
    for tables in (sf0001, odd):
        assert_same(judge_urls(spark, tables), tables, JUDGE_URLS_SQL)


def test_the_list_in_force_decides_by_the_longest_domain(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    lists = spark.createDataFrame([
        (day(2), " A.example ", "block"), (day(2), "example", "allow"), (day(2), "b.example", "allow"), (day(2), "B.example", "block"),
        (day(5), "example", "allow")], "published_at timestamp, domain string, verdict string")
    cases = [
        ("http://a.example/x", 1, "a.example", None, None), ("http://a.example/x", 2, "a.example", "a.example", "block"),
        ("HTTPS://me@x.A.Example.:80?q", 4, "x.a.example", "a.example", "block"), ("http://a.example/x", 5, "a.example", "example", "allow"),
        ("http://b.example", 3, "b.example", "b.example", "block"), ("http://xa.example", 3, "xa.example", "example", "allow"),
        ("ftp://a.example", 3, None, None, None), ("http://", 3, None, None, None), (None, 3, None, None, None), ("http://other", 3, "other", None, None)]
    rows = [(url, day(n)) for url, n, *_ in cases] * 2
    got = judge_by_lists(spark.createDataFrame(rows, "url string, fetched_at timestamp"), lists).collect()
    want = [(url, day(n), host, domain, verdict) for url, n, host, domain, verdict in cases] * 2
    assert sorted([(r.url, r.fetched_at, r.host, r.domain, r.verdict) for r in got], key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://a.example", dt.datetime(2025, 1, 1))], "url string, fetched_at timestamp")
    lists = spark.createDataFrame([], "published_at timestamp, domain string, verdict string")
    (row,) = judge_by_lists(captures, lists).collect()
    assert (row.host, row.published_at, row.domain, row.verdict) == ("a.example", None, None, None)
    assert judge_by_lists(captures.limit(0), lists).collect() == []
