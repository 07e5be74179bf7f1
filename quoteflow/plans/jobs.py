"""Named jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, reads what it needs from ``<folder>/<table>.parquet`` and
returns a DataFrame.  The stored tables are:

* ``quote_messages``  a dump of the quote topic (Kafka source columns)
* ``stream_batches``  the offset log of an earlier run of the lake job
* ``snapshot_files``  a listing of the landing folders (path, modified_at, size_bytes, content)
* ``quote_pages``     stored ranking pages (crawl_id, page_no, url, fetched_at, html)
* ``quote_history``   the history table written so far
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import analytics as an
from quoteflow.operators import history as hist
from quoteflow.operators import landing as land
from quoteflow.operators import market as mk
from quoteflow.operators import messages as msg
from quoteflow.operators import offsets as offs
from quoteflow.operators import pages as pg
from quoteflow.operators import quality as qual
from quoteflow.operators import snapshots as snap
from quoteflow.plans import lake as lk
from quoteflow.session import work_folder
from quoteflow.sources.messages import read_messages
from quoteflow.sources.tables import read_table, table_path


# ---------------------------------------------------------------- inputs


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records of the quote topic."""
    return read_messages(spark, table_path(folder, "quote_messages"))


def landing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folders as (path, content) rows."""
    return read_table(spark, folder, "snapshot_files").select("path", "content")


def landing_split(spark: SparkSession, folder: str) -> DataFrame:
    return land.split_candidates(landing(spark, folder))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages, one per (crawl_id, page_no)."""
    return pg.distinct_pages(read_table(spark, folder, "quote_pages", ["crawl_id", "page_no"]))


def history_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_numbers(history(spark, folder))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_history")


def quotes(spark: SparkSession, folder: str, values: list[str] = msg.TYPED_VALUES) -> DataFrame:
    """De-duplicated typed quotes with their time and the typed ``values``."""
    return msg.quotes(messages(spark, folder), values)


def store_quotes(spark: SparkSession, folder: str, path: str) -> None:
    """Write the de-duplicated typed quotes once as Parquet, partitioned by UTC day, so that the
    analytics can read them (with day filters pruning whole folders) instead of re-deriving them
    from the topic.  Each day goes to few tasks, and so to few files; a large day is split over more."""
    from quoteflow.functions.timefmt import utc_day

    rows = quotes(spark, folder).withColumn("day", utc_day(F.col("event_time"))).hint("rebalance", "day")
    rows.write.mode("errorifexists").partitionBy("day").parquet(path)


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The stored quote table written by :func:`store_quotes`."""
    return spark.read.parquet(path)


def quotes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the de-duplicated typed quotes in a new work folder and read them back."""
    path = work_folder(spark, "quotes")
    store_quotes(spark, folder, path)
    return read_quotes(spark, path)


# ---------------------------------------------------------------- topic and messages


def message_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the quote topic once, with its broker columns."""
    return messages(spark, folder)


def decode_message(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_message(messages(spark, folder))


def uuid_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    from quoteflow.functions.uuid import uuid_timestamp as ut

    rows = msg.parse_payload_rows(messages(spark, folder))
    return rows.select("partition", "offset", "uuid", ut(F.col("uuid")).alias("event_time"))


def date_time_columns(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    from quoteflow.functions.timefmt import format_in_zone
    from quoteflow.functions.uuid import uuid_timestamp as ut

    rows = msg.parse_payload_rows(messages(spark, folder))
    et = ut(F.col("uuid"))
    return rows.select(
        "partition", "offset", format_in_zone(et, "yyyy-MM-dd", zone).alias("dates"), format_in_zone(et, "HH:mm:ss", zone).alias("hours")
    )


def encode_payload(spark: SparkSession, folder: str) -> DataFrame:
    from quoteflow.functions.payload import encode_json, iso_utc_micros
    from quoteflow.functions.uuid import uuid_timestamp as ut
    from quoteflow.schema import QUOTE_FIELDS

    rows = msg.parse_payload_rows(messages(spark, folder))
    body = F.struct(*[F.col(f"`{f}`").alias(f) for f in QUOTE_FIELDS], iso_utc_micros(ut(F.col("uuid"))).alias("event_time"))
    return rows.select("partition", "offset", encode_json(body, keep_nulls=True).alias("json"))


def open_history_row(spark: SparkSession, folder: str) -> DataFrame:
    from quoteflow.functions.uuid import uuid_timestamp as ut

    rows = msg.parse_payload_rows(messages(spark, folder))
    return rows.select("partition", "offset", *[c.alias(n) for n, c in hist.open_history_columns(ut(F.col("uuid"))).items()])


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return msg.parse_rejects(messages(spark, folder))


def typed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return msg.typed_quotes(messages(spark, folder))


def field_quality(spark: SparkSession, folder: str) -> DataFrame:
    return qual.field_quality(messages(spark, folder))


def name_symbol_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return qual.name_symbol_mismatch(messages(spark, folder))


def key_rank_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return msg.key_rank_mismatch(messages(spark, folder))


def heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qual.heavy_keys(msg.decode_message(messages(spark, folder)))


def dedupe_resent(spark: SparkSession, folder: str) -> DataFrame:
    return quotes(spark, folder, []).select("quote_id", "partition", "offset", "copies")


def stream_dedupe_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the streaming de-duplication (see ``quoteflow.streaming.dedupe``): one row per
    quote identity; on a stream the state is bounded by an event-time watermark."""
    rows = msg.typed_quote_rows(messages(spark, folder)).dropDuplicates(["quote_id"])
    return rows.where(F.col("event_time").isNotNull()).select("quote_id", "partition", "offset", "symbol", "event_time")


def late_quotes(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    return an.late_quotes(quotes(spark, folder), limit_seconds)


def uuid_node_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.uuid_node_summary(quotes(spark, folder))


def arrival_rate(spark: SparkSession, folder: str) -> DataFrame:
    return offs.arrival_rate(messages(spark, folder))


def partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    return offs.partition_lag(messages(spark, folder), read_table(spark, folder, "stream_batches"))


def offset_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    return offs.offset_log_audit(read_table(spark, folder, "stream_batches"))


# ---------------------------------------------------------------- analytics


def market_cap_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_cap_hourly(quotes(spark, folder))


def market_index(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return mk.market_index(quotes(spark, folder), n)


def price_alerts(spark: SparkSession, folder: str, limit: str = "5") -> DataFrame:
    return mk.price_alerts(quotes(spark, folder), limit)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return mk.max_drawdown(quotes(spark, folder, ["symbol", "price"]))


def latest_quote_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return an.latest_quote_per_symbol(quotes(spark, folder, ["symbol", "rank", "price", "market_cap", "change_24h"]))


def hourly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return an.hourly_ohlc(quotes(spark, folder))


def sliding_price_average(spark: SparkSession, folder: str) -> DataFrame:
    return an.sliding_price_average(quotes(spark, folder))


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return an.activity_sessions(quotes(spark, folder))


def rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    return an.rank_moves(quotes(spark, folder))


def top_movers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_movers_daily(quotes(spark, folder, ["symbol", "change_24h"]))


def volume_to_cap(spark: SparkSession, folder: str) -> DataFrame:
    return an.volume_to_cap(quotes(spark, folder))


def stable_peg_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return an.stable_peg_deviation(quotes(spark, folder))


def volatility_daily(spark: SparkSession, folder: str) -> DataFrame:
    return an.volatility_daily(quotes(spark, folder))


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return an.return_correlation(an.hourly_ohlc(quotes(spark, folder)))


def approx_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_distinct_symbols(quotes(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_price_quantiles(quotes(spark, folder, ["symbol", "price"]))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return an.price_outliers(quotes(spark, folder))


def change_check(spark: SparkSession, folder: str) -> DataFrame:
    return an.change_check(quotes(spark, folder))


def snapshot_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return snap.snapshot_rebuild(quotes(spark, folder)).drop("total_cap", "top_cap")


def market_dominance(spark: SparkSession, folder: str) -> DataFrame:
    return snap.market_dominance(snap.snapshot_rebuild(quotes(spark, folder)))


def entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    return snap.entries_exits(quotes(spark, folder))


def crawler_outages(spark: SparkSession, folder: str, limit_minutes: int = 10) -> DataFrame:
    return snap.crawler_outages(snap.snapshot_rebuild(quotes(spark, folder)), limit_minutes)


# ---------------------------------------------------------------- history table


def history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """History rows made from every distinct message, with the table's column names."""
    return hist.as_history_table(msg.history_ingest_columns(msg.with_payload(messages(spark, folder))))


def history_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    merged, _ = hist.scd2_merge(history(spark, folder), history_ingest(spark, folder))
    return merged


def history_merge_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, rejects = hist.scd2_merge(history(spark, folder), history_ingest(spark, folder))
    return rejects


def history_current(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_current(history(spark, folder))


def history_as_of(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    at = at or dt.datetime(2026, 2, 28, 12, 0, 0)
    instant = F.timestamp_micros(F.lit(int((at.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))))
    return hist.history_as_of(history(spark, folder), instant)


def history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_duplicates(history(spark, folder))


def symbol_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return hist.symbol_dimension(quotes(spark, folder), history(spark, folder))


# ---------------------------------------------------------------- landing folders and relay


def file_name_filter(spark: SparkSession, folder: str) -> DataFrame:
    return land.file_name_filter(landing(spark, folder))


def snapshot_relay(spark: SparkSession, folder: str) -> DataFrame:
    return land.snapshot_relay(landing_split(spark, folder))


def bad_input_isolation(spark: SparkSession, folder: str) -> DataFrame:
    return land.relay_rejects(landing_split(spark, folder))


def delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    return land.delivery_counts(landing_split(spark, folder))


def relay_audit(spark: SparkSession, folder: str) -> DataFrame:
    return land.relay_audit(snapshot_relay(spark, folder), messages(spark, folder))


def consume_once(spark: SparkSession, folder: str) -> DataFrame:
    return land.consume_once(landing(spark, folder))


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    return land.snapshot_scan(landing_split(spark, folder))


def message_sink(spark: SparkSession, folder: str) -> DataFrame:
    return land.message_sink_rows(snapshot_scan(spark, folder))


def snapshot_zone_offset(spark: SparkSession, folder: str) -> DataFrame:
    return land.snapshot_zone_offset(snapshot_scan(spark, folder))


# ---------------------------------------------------------------- stored pages


def page_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pg.page_rows(pages(spark, folder))


def html_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pg.html_rows(page_rows(spark, folder))


def next_page_links(spark: SparkSession, folder: str) -> DataFrame:
    return pg.next_page_links(pages(spark, folder))


def distinct_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    return pg.distinct_page_urls(read_table(spark, folder, "quote_pages", ["crawl_id", "page_no"]))


def crawl_chain(spark: SparkSession, folder: str) -> DataFrame:
    p = pages(spark, folder)
    return pg.crawl_chain(p, pg.next_page_links(p))


def snapshot_label(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    first = read_table(spark, folder, "quote_pages").groupBy("crawl_id", "page_no").agg(F.min("fetched_at").alias("fetched_at"))
    return pg.snapshot_labels(first, zone)


def first_n_per_crawl(spark: SparkSession, folder: str) -> DataFrame:
    return pg.first_n_per_crawl(pg.default_missing(page_rows(spark, folder)))


def mint_time_uuid(spark: SparkSession, folder: str) -> DataFrame:
    return pg.with_minted_uuid(first_n_per_crawl(spark, folder)).select("crawl_id", "page_no", "row_pos", "uuid")


def snapshot_sink(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Write each page's kept quotes as one snapshot file and read the files back."""
    kept = pg.with_minted_uuid(first_n_per_crawl(spark, folder))
    out = work_folder(spark, "snapshots")
    pg.write_snapshots(pg.snapshot_documents(kept, zone), out).write.format("noop").mode("overwrite").save()
    return pg.read_snapshots(spark, out)


def crawl_extract_report(spark: SparkSession, folder: str) -> DataFrame:
    p = pages(spark, folder)
    return pg.crawl_extract_report(p, pg.page_rows(p))


# ---------------------------------------------------------------- lake and catalog


def _write_lake(spark: SparkSession, folder: str) -> str:
    """Write the lake from the topic dump into a new work folder; returns its path."""
    path = work_folder(spark, "lake")
    lk.write_lake(lk.lake_rows(messages(spark, folder)), path)
    return path


def lake_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lake from the topic dump and read it back with the explicit schema."""
    from quoteflow.schema import LAKE_SCHEMA

    return spark.read.schema(LAKE_SCHEMA).json(_write_lake(spark, folder))


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned quote rows that the console preview prints, as a batch."""
    return lk.lake_rows(messages(spark, folder))


def lake_catalog_sql(spark: SparkSession, folder: str, table: str = "quote_lake") -> DataFrame:
    lk.publish_lake(spark, table, _write_lake(spark, folder))
    return lk.daily_arrivals(spark, table)


def infer_lake_schema(spark: SparkSession, folder: str) -> DataFrame:
    return lk.infer_lake_schema(spark, _write_lake(spark, folder))


def register_lake_table(spark: SparkSession, folder: str, table: str = "quote_lake") -> DataFrame:
    return lk.publish_lake(spark, table, _write_lake(spark, folder))
