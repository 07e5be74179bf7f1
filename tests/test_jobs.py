"""Every named job runs on the small table with odd rows and returns its documented columns."""

import pytest

from quoteflow.plans import jobs

COLUMNS = {
    "snapshot_relay": ["path", "position", "key", "value"],
    "history_scd2_merge": ["rank", "name", "symbol", "price", "market_cap", "volume", "change_1h", "change_24h", "change_7d", "uuid", "dates", "hours", "start_date", "end_date", "is_current"],
    "lake_catalog_sql": ["dates", "quotes", "symbols", "first_time", "last_time"],
    "message_source": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "message_sink": ["path", "position", "key", "value", "topic"],
    "console_preview": ["Rank", "Name", "Symbol", "Price", "Market Cap", "Volume", "Change (1h)", "Change (24h)", "Change (7d)", "uuid", "dates", "hours"],
    "consume_once": ["path", "outcome", "messages"],
    "delivery_counts": ["path", "delivered", "refused", "file_ok"],
    "html_rows": ["crawl_id", "page_no", "row_pos", "cells"],
    "next_page_links": ["crawl_id", "page_no", "url", "href", "next_url"],
    "distinct_page_urls": ["crawl_id", "page_url", "requests"],
    "crawl_chain": ["crawl_id", "pages_reached", "last_page_no", "end"],
    "snapshot_label": ["crawl_id", "page_no", "label"],
    "mint_time_uuid": ["crawl_id", "page_no", "row_pos", "uuid"],
    "snapshot_sink": ["crawl_id", "page_no", "label", "quotes"],
    "file_name_filter": ["path", "name", "candidate"],
    "decode_message": ["partition", "offset", "key", "value"],
    "uuid_timestamp": ["partition", "offset", "uuid", "event_time"],
    "date_time_columns": ["partition", "offset", "dates", "hours"],
    "encode_payload": ["partition", "offset", "json"],
    "open_history_row": ["partition", "offset", "StartDate", "EndDate", "is_current"],
    "parse_rejects": ["topic", "partition", "offset", "reason", "key", "value"],
    "bad_input_isolation": ["path", "position", "reason"],
    "typed_quotes": ["partition", "offset", "symbol", "rank", "price", "market_cap", "volume", "change_1h", "change_24h", "change_7d", "event_time"],
    "field_quality": ["field", "rows", "nulls", "na", "blank", "padded", "long"],
    "name_symbol_mismatch": ["symbol", "name", "quotes"],
    "key_rank_mismatch": ["partition", "offset", "key", "Rank"],
    "dedupe_resent": ["quote_id", "partition", "offset", "copies"],
    "late_quotes": ["quote_id", "symbol", "event_time", "timestamp", "delay_seconds"],
    "snapshot_zone_offset": ["path", "folder", "offset_minutes"],
    "uuid_node_summary": ["node", "quotes", "symbols", "first_time", "last_time"],
    "history_duplicates": ["uuid", "copies", "variants"],
    "change_check": ["quote_id", "symbol", "event_time", "reported_24h", "observed_24h", "gap"],
    "snapshot_rebuild": ["node", "start_time", "end_time", "quotes", "ranks", "top_symbol", "complete"],
    "latest_quote_per_symbol": ["symbol", "quote_id", "event_time", "rank", "price", "market_cap", "change_24h"],
    "hourly_ohlc": ["symbol", "hour_start", "open", "high", "low", "close", "quotes"],
    "sliding_price_average": ["symbol", "window_start", "window_end", "avg_price", "quotes"],
    "activity_sessions": ["symbol", "first_time", "last_time", "quotes"],
    "rank_moves": ["quote_id", "symbol", "event_time", "rank", "prev_rank", "move"],
    "top_movers_daily": ["day", "side", "pos", "symbol", "change_24h"],
    "market_dominance": ["node", "start_time", "top_symbol", "share", "total_cap"],
    "volume_to_cap": ["symbol", "day", "turnover", "quotes"],
    "stable_peg_deviation": ["symbol", "day", "max_deviation", "quotes"],
    "history_current": ["symbol", "uuid", "price", "start_date", "open_rows"],
    "history_as_of": ["symbol", "uuid", "price", "market_cap", "start_date"],
    "infer_lake_schema": ["position", "field", "type"],
    "register_lake_table": ["position", "field", "type"],
    "partition_lag": ["partition", "committed_end", "log_end", "lag", "oldest_pending"],
    "offset_log_audit": ["topic", "partition", "batch_id", "problem"],
    "arrival_rate": ["partition", "minute", "messages", "bytes", "bad"],
    "entries_exits": ["node", "start_time", "symbol", "change"],
    "crawl_extract_report": ["crawl_id", "pages", "empty_pages", "rows", "kept", "missing"],
    "volatility_daily": ["symbol", "day", "vol", "returns"],
    "return_correlation": ["symbol_a", "symbol_b", "corr", "hours"],
    "approx_distinct_symbols": ["day", "symbols_est", "quotes"],
    "approx_price_quantiles": ["symbol", "day", "p50", "p90", "quotes"],
    "heavy_keys": ["key", "messages_est"],
    "price_outliers": ["quote_id", "symbol", "event_time", "price", "reference", "ratio"],
    "crawler_outages": ["node", "gap_start", "gap_end", "minutes"],
    "symbol_dimension": ["symbol", "names", "first_seen", "last_seen", "quotes", "best_rank"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.columns == COLUMNS[name]
    df.collect()


def test_keys_are_unique(spark, odd):
    for name, key in [
        ("dedupe_resent", ["quote_id"]),
        ("typed_quotes", ["partition", "offset"]),
        ("message_source", ["topic", "partition", "offset"]),
        ("html_rows", ["crawl_id", "page_no", "row_pos"]),
        ("history_scd2_merge", ["uuid"]),
        ("snapshot_rebuild", ["node", "start_time"]),
        ("latest_quote_per_symbol", ["symbol"]),
        ("crawl_chain", ["crawl_id"]),
    ]:
        df = getattr(jobs, name)(spark, odd)
        assert df.count() == df.select(*key).distinct().count(), name
