"""Captures judged by the list as it stood at their time, against a loop over all entries."""

from __future__ import annotations

import datetime as dt
import random

from fleetlens.llm.url_lists import judge_captures


def test_equals_a_loop_over_all_entries(spark):
    rng = random.Random(9)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))
    names = ["example.com", "a.example.com", "b.a.example.com", "example.org", "com"]
    entries = [(rng.choice(names), day(), rng.random() < 0.6, "x") for _ in range(60)] + [(None, day(), True, "x"), ("example.net", None, True, "x"), ("EXAMPLE.org", day(), None, "x")]
    urls = ["https://a.example.com/x?u=http://example.org", "http://user@B.A.Example.com:80/", "ftp://example.org.", "http://notexample.com/", "example.com", "", None, "http:///x", "https://example.net/"]
    pages = [(i, rng.choice(urls), day() if i % 50 else None, True) for i in range(2000)]
    hosts = dict(zip(urls, ["a.example.com", "b.a.example.com", "example.org", "notexample.com", None, None, None, None, "example.net"]))

    def expected(url, at):
        host, best = hosts[url], None
        for name, since, blocked, _ in entries:
            if host and at and name and since and blocked is not None and since <= at and (host == name or host.endswith("." + name)):
                best = max(best or (0,), (len(name), since, blocked, name))
        return (best[2], best[3]) if best else (False, None)

    found = judge_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, blocked boolean"),
                           spark.createDataFrame(entries, "host string, listed_at timestamp, blocked boolean, url string")).collect()
    assert len(found) == len(pages)
    assert {r.page_id: (r.blocked, r.listed_host) for r in found} == {i: expected(url, at) for i, url, at, _ in pages}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/", dt.datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "host string, listed_at timestamp, blocked boolean")
    assert [r.blocked for r in judge_captures(pages, entries).collect()] == [False]
    assert judge_captures(pages.limit(0), entries).collect() == []
