"""One unusable value must neither end a job nor hide the good rows beside it.  All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quoteflow.operators.analytics import change_check
from quoteflow.operators.pages import read_snapshots, resolve_link, write_snapshots
from quoteflow.operators.snapshots import market_dominance
from quoteflow.plans import jobs


def test_a_copy_without_symbol_does_not_hide_the_others(spark, odd):
    quotes = {r["symbol"]: r["quotes"] for r in jobs.symbol_dimension(spark, odd).collect()}
    assert (quotes["TCF"], quotes["WJRKT"]) == (630, 173)


def test_a_total_of_zero_has_no_shares(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [("a", start, "AAA", True, 0.0, 0.0), ("b", start, "BBB", True, 1.0, 4.0)]
    snapshots = spark.createDataFrame(rows, "node string, start_time timestamp, top_symbol string, complete boolean, top_cap double, total_cap double")
    assert {r["node"]: r["share"] for r in market_dominance(snapshots).collect()} == {"a": None, "b": 0.25}


def test_a_base_price_of_zero_gives_no_observed_change(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    rows = [("1", "AAA", day(2), "0", None), ("2", "AAA", day(3), "5", "1"), ("3", "BBB", day(2), "4", None), ("4", "BBB", day(3), "5", "20")]
    quotes = spark.createDataFrame(rows, "quote_id string, symbol string, event_time timestamp, price string, change_24h string")
    quotes = quotes.withColumns({c: F.col(c).cast("decimal(38,12)") for c in ("price", "change_24h")})
    assert {r["quote_id"]: r["gap"] for r in change_check(quotes).collect()} == {"2": None, "4": 5.0}


def test_links_keep_their_fragment_and_malformed_ones_are_null():
    page = "https://example.net/list?page=1"
    assert resolve_link(page, "#") == page + "#"
    assert resolve_link(page, "/next#top") == "https://example.net/next#top"
    assert resolve_link(page, "http://[x") is None and resolve_link(None, "/a") is None


def test_snapshots_of_crawls_that_start_with_an_underscore_are_read_back(spark, tmp_path):
    docs = spark.createDataFrame([("l", "_a", 1, "[]"), ("l", "b.c", 2, '[{"Rank":"1"}]')], "label string, crawl_id string, page_no int, value string")
    write_snapshots(docs, os.fspath(tmp_path)).collect()
    got = read_snapshots(spark, os.fspath(tmp_path)).orderBy("page_no")
    assert [tuple(r) for r in got.select("crawl_id", "page_no", "label", "quotes").collect()] == [("_a", 1, "l", 0), ("b.c", 2, "l", 1)]


def test_snapshot_labels_read_no_page_content(spark, odd):
    plan = jobs.snapshot_label(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan
