"""Revisits against a plain search; all records are made up."""

import datetime as dt
import random

from tillroll.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, kind string, status int, headers map<string,string>, digest string, r string"
DAY = dt.datetime(2024, 1, 1)


def test_hand_made_records(spark):
    def record(i, url, day, kind, headers, digest=None, status=200):
        return i, url, day if day is None else DAY + dt.timedelta(day), kind, status, headers, digest, "clash"

    rows = [
        record(1, "http://www.Example.org:80/a/", 0, "response", {"ETag": "x", "Server": "s", "Date": "0"}, "d1"),
        record(2, "https://example.org/a#top", 1, "revisit", {"etag": "x", "date": "1", "Server": "other"}),
        record(3, "http://example.org/a", 2, "response", {"ETag": "y"}, "d2"),
        record(4, "http://example.org/a", 3, "revisit", {"ETag": "x"}),
        record(5, "http://example.org/a", 4, "revisit", {}, "d2"),
        record(6, "http://example.org/a", 4, "revisit", {"Date": "4"}),
        record(7, "http://example.org/a", -1, "revisit", {"ETag": "x"}),
        record(8, None, 5, "revisit", None),
        record(9, "http://example.org/a", None, "revisit", {"ETag": "y"}),
        record(10, "http://example.org/a", 5, "response", {"ETag": "z"}, "d3", status=500),
        record(11, "http://example.org/a", 6, "revisit", {"ETag": "y"}),
        record(12, "http://example.org/b", 6, "revisit", {"ETag": "y"}),
        record(13, "http://example.org/s/?u=b/", 1, "response", {"ETag": '"w"'}),
        record(14, "http://example.org/s?u=b/", 2, "revisit", {"ETag": 'W/"w"'}),
        record(15, "http://example.org/s?u=b", 2, "revisit", {"ETag": '"w"'}),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 3), 6: ("unvalidated", None), 7: ("missing", None),
        8: ("missing", None), 9: ("missing", None), 11: ("resolved", 3), 12: ("missing", None),
        14: ("resolved", 13), 15: ("missing", None),
    }
    assert got[2].headers == {"etag": "x", "server": "s", "date": "1"}


def test_a_busy_page_over_many_partitions(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(3_000):
        url = "http://busy.example/" if rnd.random() < 0.5 else f"http://h.example/{rnd.randrange(50)}"
        kind = "response" if rnd.random() < 0.1 else "revisit"
        rows.append((i, url, DAY + dt.timedelta(rnd.randrange(400)), kind, 200, {"ETag": "same"}, None, ""))
    want, latest = {}, {}
    for i, url, _, kind, *_ in sorted(rows, key=lambda r: (r[2], r[0])):
        if kind == "response":
            latest[url.rstrip("/")] = i
        else:
            want[i] = latest.get(url.rstrip("/"))
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {r.record_id: r.response_id for r in resolve_revisits(spark, frame).collect()} == want
    assert resolve_revisits(spark, frame.limit(0)).count() == 0
