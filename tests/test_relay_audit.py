"""Numbers recovered from the history table, quotes that the relay lost, long crawls and the published lake."""

from collections import Counter

import pytest

from quoteflow.functions.payload import canonical_json
from quoteflow.functions.text import parse_market_cap, parse_money, parse_price, scrub
from quoteflow.operators.landing import relay_audit
from quoteflow.operators.pages import crawl_chain, distinct_page_urls
from quoteflow.plans import jobs


def test_same_json_value():
    same = ['{"a": 1.50, "b": null}', ' {"b":null,"a":15e-1}', '{"a":"x","a":1.5,"b":null}', '{"\\u0061":0.15E+1,"b":null}']
    assert len({canonical_json(t) for t in same}) == 1
    other = ['{"a":"1.5","b":null}', '{"a":1.5}', '{"a":1.5,"b":"null"}', '{"a":[1.5],"b":null}', '{"a":15,"b":null}', '{"a":-1.5,"b":null}', same[0]]
    assert len({canonical_json(t) for t in other}) == len(other)
    assert canonical_json("0.0") == canonical_json("-0") == canonical_json("0e5")
    assert [canonical_json(t) for t in (None, "", "{} x", "NaN", "﻿{}")] == [None] * 5


def test_lost_and_repeated_quotes(spark):
    landed = [("a", 1, '{"Rank":1}'), ("a", 2, '{"Rank": 1.0}'), ("b", 1, '{"Rank":"1"}'), ("b", 2, '{"Rank":2}'), ("b", 3, '{"Rank":3}')]
    sent = ['{"Rank":1}', '{ "Rank":1 }', '{"Rank":2}', '{"Rank":2}', "no quote"]
    relayed = spark.createDataFrame([(p, i, v.encode()) for p, i, v in landed], "path string, position int, value binary")
    messages = spark.createDataFrame([(v.encode(),) for v in sent] + [(None,), (b'{"Rank":3}\xff',)], "value binary")
    assert sorted(map(tuple, relay_audit(relayed, messages).collect())) == [("b", 1, 1, 0), ("b", 2, 1, 2), ("b", 3, 1, 0)]


def test_audit_of_stored_files(spark, odd):
    landed = [(r["path"], r["position"], canonical_json(r["value"].decode())) for r in jobs.snapshot_relay(spark, odd).collect()]
    values = []
    for r in jobs.messages(spark, odd).select("value").collect():
        try:
            values.append(canonical_json(r["value"].decode()))
        except (AttributeError, UnicodeDecodeError):
            pass
    own, arrived = Counter(q for *_, q in landed), Counter(values)
    want = sorted((p, i, own[q], arrived[q]) for p, i, q in landed if own[q] != arrived[q])
    assert sorted(map(tuple, jobs.relay_audit(spark, odd).collect())) == want


@pytest.mark.parametrize("end", ["last", "missing", "loop"])
def test_long_crawls(spark, end):
    n, url = 300, "http://example.net/{}".format
    pages = spark.createDataFrame([("c", i, url(i)) for i in range(1, n + 1)] + [("d", 2, url(2))], "crawl_id string, page_no int, url string")
    links = [("c", i, url(i + 1) + "#top") for i in range(1, n)] + {"last": [], "missing": [("c", n, url("x"))], "loop": [("c", n, url(120))]}[end]
    links = spark.createDataFrame(links, "crawl_id string, page_no int, next_url string")
    assert [tuple(r) for r in crawl_chain(pages, links).collect()] == [("c", n, n, end)]


def test_page_stored_under_two_urls(spark):
    from datetime import datetime

    rows = [("c", 1, u, datetime(2026, 3, 2), "") for u in ("http://a/1", "http://a/1#x", "http://a/2", "http://a/1")]
    stored = spark.createDataFrame(rows, "crawl_id string, page_no int, url string, fetched_at timestamp, html string")
    assert sorted(map(tuple, distinct_page_urls(stored).collect())) == [("c", "http://a/1", 1), ("c", "http://a/2", 1)]
