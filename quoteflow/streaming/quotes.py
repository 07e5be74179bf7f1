"""Stateful quote streams: de-duplication, latest quote per symbol, hourly bars, arrival rates, price alerts.

Each keeps bounded state: identities and windows are dropped once the event-time watermark has
passed them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal, localcontext

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quoteflow.operators.analytics import ohlc_window_aggregates
from quoteflow.operators.market import EXACT, PRICE, alerts_after, of_assets
from quoteflow.operators.messages import reject_reason, typed_quote_rows, with_payload, with_value_kind


def dedupe_stream(messages: DataFrame, delay: str = "2 days") -> DataFrame:
    """Typed quotes with resends dropped: the first copy of each UUID seen, while the watermark on
    event time (delay ``delay``) has not passed it.  Quotes later than the watermark are dropped."""
    typed = typed_quote_rows(messages).where(F.col("event_time").isNotNull())
    return (
        typed.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["quote_id"])
        .withColumn("node", F.substring("quote_id", 21, 12))
    )


def latest_quote_stream(quotes: DataFrame) -> DataFrame:
    """Newest quote per symbol, for update mode: the table holds one row per symbol."""
    latest = F.max(F.struct("event_time", "quote_id", "rank", "price", "market_cap", "change_24h"))
    return (
        quotes.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(latest.alias("l"))
        .select("symbol", "l.quote_id", "l.event_time", "l.rank", "l.price", "l.market_cap", "l.change_24h")
    )


def hourly_ohlc_stream(quotes: DataFrame, delay: str | None = None) -> DataFrame:
    """Hourly bars per symbol, for append mode: each hour is written once the watermark closes it.

    ``quotes`` from :func:`dedupe_stream` already carry a watermark on ``event_time``; give
    ``delay`` only for an input without one.  Quotes later than the watermark are dropped (the
    late-quote report lists them).
    """
    rows = quotes.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    if delay is not None:
        rows = rows.withWatermark("event_time", delay)
    return (
        rows.groupBy("symbol", F.window("event_time", "1 hour").alias("w"))
        .agg(*ohlc_window_aggregates())
        .select("symbol", F.col("w.start").alias("hour_start"), "open", "high", "low", "close", "quotes")
    )


def arrival_rate_stream(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Messages, bytes and rejected messages per partition and broker-time minute (update mode).

    Messages read with ``dedupe_delay`` already carry a watermark on ``timestamp``; give ``delay`` for an
    input without one, so that the state of past minutes is dropped.
    """
    if delay is not None:
        messages = messages.withWatermark("timestamp", delay)
    parsed = with_value_kind(with_payload(messages))
    return (
        parsed.groupBy("partition", F.window("timestamp", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
            F.count(reject_reason(parsed)).alias("bad"),
        )
        .select("partition", F.col("w.start").alias("minute"), "messages", "bytes", "bad")
    )


def price_alerts_stream(quotes: DataFrame, limit: str = "5") -> DataFrame:
    """:func:`quoteflow.operators.market.price_alerts` as a stream, for append mode.

    ``quotes`` need a watermark on ``event_time``, as from :func:`dedupe_stream`.  Each asset's state holds its base and
    the quotes that the watermark has not passed; those wait, because an earlier quote may still come.
    """
    share = Decimal(limit)

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        base, waiting = (state.get[0], json.loads(state.get[1])) if state.exists else (None, [])
        for pdf in batches:
            waiting += [[int(at), quote_id, str(price)] for at, quote_id, price in zip(pdf["at"], pdf["quote_id"], pdf["price"])]
        passed = state.getCurrentWatermarkMs()
        waiting.sort()
        ready = [row for row in waiting if row[0] <= passed * 1000]
        waiting = waiting[len(ready) :]
        if ready:
            prices = [Decimal(price) for *_, price in ready]
            base = prices[0] if base is None else Decimal(base)
            with localcontext(EXACT):
                hits = alerts_after(prices, base, share)
            bases = [base, *(prices[i] for i in hits)]
            rows = [(ready[i][1], key[0], ready[i][0], b, prices[i]) for i, b in zip(hits, bases)]
            base = bases[-1]
            if rows:
                yield pd.DataFrame(rows, columns=["quote_id", "symbol", "at", "base_price", "price"])
        state.update((None if base is None else str(base), json.dumps(waiting)))
        if waiting:
            state.setTimeoutTimestamp(max(waiting[0][0] // 1000, passed + 1))

    rows = of_assets(quotes).where(F.col("price") > 0)
    rows = rows.select("symbol", "event_time", "quote_id", "price", F.unix_micros("event_time").alias("at"))
    found = rows.groupBy("symbol").applyInPandasWithState(
        follow,
        f"quote_id string, symbol string, at long, base_price {PRICE}, price {PRICE}",
        "base string, waiting string",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    move = (F.col("price").cast("double") / F.col("base_price").cast("double") - 1) * 100
    return found.select("quote_id", "symbol", F.timestamp_micros("at").alias("event_time"), "base_price", "price", move.alias("move"))
