"""Streams give the same result as the batch jobs, survive restarts and keep files once."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import analytics as an
from quoteflow.operators import landing as land
from quoteflow.operators import messages as msg
from quoteflow.sources.messages import read_messages, stream_messages
from quoteflow.sources.tables import table_path
from quoteflow.streaming.quotes import dedupe_stream, hourly_ohlc_stream, latest_quote_stream
from quoteflow.streaming.relay import batch_counts, relay_waiting, start_relay


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _scratch():
    return tempfile.mkdtemp(prefix="quoteflow-test-")


@pytest.fixture(scope="module")
def dump(spark, odd):
    """The odd topic dump split into a few Parquet files, so a stream sees several batches."""
    d = os.path.join(_scratch(), "topic")
    spark.read.parquet(table_path(odd, "quote_messages")).repartition(4).write.parquet(d)
    return d


def test_stateful_streams_equal_batch(spark, dump):
    s = stream_messages(spark, dump_path=dump, max_files_per_trigger=1)
    quotes_stream = dedupe_stream(s, delay="3650 days")
    batch_quotes = msg.quotes(read_messages(spark, dump))

    q = latest_quote_stream(quotes_stream).writeStream.outputMode("update").format("memory").queryName("latest_t").trigger(availableNow=True).start()
    q.awaitTermination(300)
    # Update mode emits a row each time a symbol changes; the last emitted row per symbol wins.
    got = spark.table("latest_t").groupBy("symbol").agg(F.max(F.struct("event_time", "quote_id")).alias("m")).select("symbol", "m.quote_id")
    want = an.latest_quote_per_symbol(batch_quotes).select("symbol", "quote_id")
    assert _same(got, want)

    s2 = stream_messages(spark, dump_path=dump, max_files_per_trigger=1)
    q = hourly_ohlc_stream(dedupe_stream(s2, delay="3650 days")).writeStream.outputMode("append").format("memory").queryName("ohlc_t").trigger(availableNow=True).start()
    q.awaitTermination(300)
    got = spark.table("ohlc_t")
    want = an.hourly_ohlc(batch_quotes)
    # With a watermark delay longer than any lateness, nothing is dropped; windows still open at
    # the end of input are not emitted in append mode, so compare the emitted ones.
    assert got.count() <= want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0


# Made-up snapshot files for the test, including broken ones.
def _landing(root):
    good = [{"Rank": "1", "Name": "AAA", "Symbol": "AAA", "Price": "$1.00", "uuid": "5a3f8c00-15c7-11f1-8000-0242ac120002"},
            {"Rank": 2, "Name": "BBB", "Extra": None},
            {"Name": "no rank"},
            "not an object"]
    files = {
        "crawler-1/20260302_091428.json": json.dumps(good, indent=4),
        "crawler-1/20260302_091500.json": "[]",
        "crawler-1/20260302_091600.json": "[{\"Rank\": \"1\"",  # cut short
        "crawler-1/output.json": "[][]",
        "crawler-1/notes.txt": "hello",
        "crawler-2/20260302_091700.json.part": "[",
        "crawler-2/20260302_091800.json": "﻿[]",
    }
    for name, text in files.items():
        p = os.path.join(root, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8") as f:
            f.write(text)
    return files


def test_relay_once_rejects_and_cleanup(spark):
    root = _scratch()
    landing_dir = os.path.join(root, "landing")
    _landing(landing_dir)
    dump, ck = os.path.join(root, "topic"), os.path.join(root, "ck")
    q = start_relay(spark, landing_dir + "/*", ck, dump_path=dump, available_now=True, cleanup="delete")
    q.awaitTermination(300)
    progress = [p for p in q.recentProgress if p.get("observedMetrics")]
    delivered = sum(int(p["observedMetrics"]["delivery"]["delivered"]) for p in progress)
    sent = spark.read.parquet(dump)
    assert sent.count() == delivered == 2
    assert sorted(r.key for r in sent.collect()) == [b"1", b"2"]
    values = [json.loads(r.value) for r in sent.orderBy("key").collect()]
    assert values[1] == {"Rank": 2, "Name": "BBB", "Extra": None}
    rejects = spark.read.parquet(os.path.join(ck, "rejects"))
    reasons = sorted((os.path.basename(r.path), r.position, r.reason) for r in rejects.collect())
    assert reasons == [
        ("20260302_091428.json", 3, "no_rank"),
        ("20260302_091428.json", 4, "not_object"),
        ("20260302_091600.json", None, "not_array"),
        ("20260302_091800.json", None, "not_array"),
    ]
    # A restart with the same files relays nothing again; a new file goes through, and the files
    # relayed by the earlier batch are cleaned up only now.
    with open(os.path.join(landing_dir, "crawler-2", "20260302_092000.json"), "w") as f:
        f.write('[{"Rank": "5"}]')
    q = start_relay(spark, landing_dir + "/*", ck, dump_path=dump, available_now=True, cleanup="delete")
    q.awaitTermination(300)
    assert spark.read.parquet(dump).count() == 3
    left = {os.path.relpath(os.path.join(d, f), landing_dir) for d, _, fs in os.walk(landing_dir) for f in fs}
    assert "crawler-1/output.json" in left and "crawler-1/notes.txt" in left
    assert "crawler-1/20260302_091600.json" in left  # rejected files stay
    assert "crawler-1/20260302_091428.json" not in left and "crawler-1/20260302_091500.json" not in left


def test_relay_takes_names_with_an_underscore_once(spark):
    root = _scratch()
    folder, checkpoint, dump = os.path.join(root, "landing"), os.path.join(root, "ck"), os.path.join(root, "topic")
    land_file = lambda name, text: (os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True), open(f"{folder}/{name}", "w").write(text))
    land_file("a/_1.json", '[{"Rank": "1"}, {}]')
    land_file("a/b/.2.json", '[{"Rank": 2.50}]')
    land_file("a/_bad.json", "[")
    counts = [tuple(r) for r in relay_waiting(spark, folder, checkpoint, dump_path=dump).collect()]
    assert counts == [(0, 2, 1)]
    # Older than what was relayed, and still new.
    land_file("_c/_3.json", '[{"Rank": "3"}]')
    os.utime(f"{folder}/_c/_3.json", (1, 1))
    assert [tuple(r) for r in relay_waiting(spark, folder, checkpoint, dump_path=dump).collect()] == [(1, 1, 0)]
    assert relay_waiting(spark, folder, checkpoint, dump_path=dump).count() == 0
    assert sorted(r.key for r in spark.read.parquet(dump).collect()) == [b"1", b"2.50", b"3"]
    rejects = spark.read.parquet(f"{checkpoint}/rejects").collect()
    assert sorted((os.path.basename(r.path), r.reason) for r in rejects) == [("_1.json", "no_rank"), ("_bad.json", "not_array")]


def test_relay_in_small_batches(spark):
    root = _scratch()
    folder, checkpoint, dump = os.path.join(root, "landing"), os.path.join(root, "ck"), os.path.join(root, "topic")
    os.makedirs(folder)
    for i in range(5):
        with open(f"{folder}/{i}.json", "w") as f:
            f.write(f'[{{"Rank": "{i}"}}]')
    query = start_relay(spark, folder, checkpoint, dump_path=dump, max_files_per_trigger=2, trigger="0 seconds")
    while sum(delivered for _, delivered, _ in batch_counts(query)) < 5 and query.isActive:
        query.awaitTermination(1)
    query.stop()
    assert [delivered for _, delivered, _ in batch_counts(query)] == [2, 2, 1]
    assert sorted(r.key for r in spark.read.parquet(dump).collect()) == [b"%d" % i for i in range(5)]


def test_batch_relay_matches_stream_rules(spark):
    root = _scratch()
    files = _landing(root)
    df = spark.createDataFrame([(k, v) for k, v in files.items()], "path string, content string")
    outcome = {r.path: (r.outcome, r.messages) for r in land.consume_once(df).collect()}
    assert outcome == {
        "crawler-1/20260302_091428.json": ("relayed", 2),
        "crawler-1/20260302_091500.json": ("relayed", 0),
        "crawler-1/20260302_091600.json": ("rejected", 0),
        "crawler-1/output.json": ("skipped", 0),
        "crawler-1/notes.txt": ("skipped", 0),
        "crawler-2/20260302_091700.json.part": ("skipped", 0),
        "crawler-2/20260302_091800.json": ("rejected", 0),
    }
    counts = {r.path: (r.delivered, r.refused, r.file_ok) for r in land.delivery_counts(land.split_candidates(df)).collect()}
    assert counts["crawler-1/20260302_091428.json"] == (2, 2, True)
    assert counts["crawler-1/20260302_091500.json"] == (0, 0, True)
    assert counts["crawler-1/20260302_091600.json"] == (0, 0, False)
    scan = land.snapshot_scan(land.split_candidates(df))
    assert scan.where(F.col("Rank") == "2").count() == 1
    sink = land.message_sink_rows(scan)
    assert sink.count() == 2


def test_relay_archive_cleanup(spark):
    root = _scratch()
    landing_dir = os.path.join(root, "landing")
    _landing(landing_dir)
    archive = os.path.join(root, "archive")
    ck, dump = os.path.join(root, "ck"), os.path.join(root, "topic")
    for extra in (None, "crawler-2/20260302_092000.json"):
        if extra:
            with open(os.path.join(landing_dir, extra), "w") as f:
                f.write('[{"Rank": "5"}]')
        q = start_relay(spark, landing_dir + "/*", ck, dump_path=dump, available_now=True, cleanup="archive", archive_dir=archive)
        q.awaitTermination(300)
    moved = {os.path.basename(f) for _, _, fs in os.walk(archive) for f in fs}
    assert {"20260302_091428.json", "20260302_091500.json"} <= moved
    assert "20260302_091600.json" not in moved and "output.json" not in moved
    assert os.path.exists(os.path.join(landing_dir, "crawler-1", "20260302_091600.json"))
