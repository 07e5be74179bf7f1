"""Stored pages reach the lake: extract -> snapshot files -> relay -> topic -> lake."""

import os
import tempfile

from pyspark.sql import functions as F

from quoteflow.operators import pages as pg
from quoteflow.plans import jobs
from quoteflow.schema import LAKE_SCHEMA
from quoteflow.sources.messages import stream_messages
from quoteflow.streaming.lake import start_lake_ingest
from quoteflow.streaming.relay import start_relay


def test_pages_to_lake(spark, odd):
    root = tempfile.mkdtemp(prefix="quoteflow-test-")
    landing, topic, lake = (os.path.join(root, d) for d in ("landing", "topic", "lake"))
    kept = pg.with_minted_uuid(jobs.first_n_per_crawl(spark, odd)).cache()
    written = pg.write_snapshots(pg.snapshot_documents(kept), landing).collect()
    pages_with_rows = kept.select("crawl_id", "page_no").distinct().count()
    assert len(written) == pages_with_rows

    back = pg.read_snapshots(spark, landing)
    per_page = kept.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).cast("int").alias("quotes"))
    assert back.select("crawl_id", "page_no", "quotes").exceptAll(per_page).count() == 0
    assert back.count() == pages_with_rows

    q = start_relay(spark, landing + "/*", os.path.join(root, "ck-relay"), dump_path=topic, available_now=True)
    q.awaitTermination(300)
    q = start_lake_ingest(stream_messages(spark, dump_path=topic), lake, os.path.join(root, "ck-lake"), available_now=True)
    q.awaitTermination(300)
    rows = spark.read.schema(LAKE_SCHEMA).json(lake)
    # Every kept row with a rank reaches the lake once, stamped with its page's fetch time.
    ranked = kept.where(F.col("Rank").isNotNull())
    assert rows.count() == ranked.count()
    want = ranked.select("uuid", F.date_format("fetched_at", "yyyy-MM-dd").alias("dates"), F.date_format("fetched_at", "HH:mm:ss").alias("hours"))
    assert rows.select("uuid", "dates", "hours").exceptAll(want).count() == 0
