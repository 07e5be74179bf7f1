"""From raw topic records to parsed, typed and de-duplicated quotes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import text as tx
from quoteflow.functions.payload import json_text_kind, parse_payload, utf8_text
from quoteflow.functions.uuid import GREGORIAN_OFFSET_TICKS, quote_id, uuid_hex, uuid_ticks, uuid_timestamp
from quoteflow.schema import PRICE_TYPE, QUOTE_FIELDS


# DuckDB statement over `quote_messages`: every record of the topic once, broker columns unchanged.
MESSAGE_SOURCE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM quote_messages
WHERE topic = 'current_coin_prices_topic'
"""

# DuckDB statement of every message's typed values, identity and broker time (beside this module).
TYPED_ROWS_SQL = Path(__file__).with_name("typed_rows.sql").read_text(encoding="utf-8")

# DuckDB statement: the numeric view of every message.
TYPED_QUOTES_SQL = f"""
SELECT "partition", "offset", symbol, rank, price, market_cap, volume, change_1h, change_24h, change_7d, event_time
FROM ({TYPED_ROWS_SQL}) t
"""

# DuckDB statement: de-duplicated typed quotes, the first delivered copy of each identity.
QUOTES_SQL = f"""
SELECT * EXCLUDE (k), substr(quote_id, 21, 12) AS node
FROM (SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY "timestamp", "partition", "offset") AS k,
             count(*) OVER (PARTITION BY quote_id) AS copies
      FROM ({TYPED_ROWS_SQL}) r
      WHERE event_time IS NOT NULL) d
WHERE k = 1
"""

# DuckDB statement over `quote_messages`: key and value of every message as UTF-8 text.
DECODE_MESSAGE_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
      WHERE topic = 'current_coin_prices_topic') m
"""

# DuckDB statement over `quote_messages`: messages carrying no usable quote, first reason found.
PARSE_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     t AS (SELECT *, try(decode(value)) AS v FROM m),
     u AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
                          THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                                   json_extract_string(v, '$.uuid'), '^urn:', ''), '^uuid:', ''),
                                   '^[{]+|[}]+$', '', 'g'), '-', '', 'g') END AS nd
           FROM t),
     r AS (SELECT topic, "partition", "offset", key, value,
                  CASE WHEN value IS NULL THEN 'null_value'
                       WHEN octet_length(value) = 0 THEN 'empty'
                       WHEN NOT coalesce(json_valid(v), false) THEN 'bad_json'
                       WHEN json_type(v) <> 'OBJECT' THEN 'not_object'
                       WHEN NOT coalesce(regexp_full_match(nd, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}'), false)
                            THEN 'no_event_time'
                  END AS reason
           FROM u)
SELECT topic, "partition", "offset", reason, key, value FROM r WHERE reason IS NOT NULL
"""

# DuckDB statement over `quote_messages`: messages whose key text and parsed Rank differ.
KEY_RANK_MISMATCH_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     p AS (SELECT "partition", "offset", decode(key) AS key,
                  try(json_extract_string(decode(value), '$.Rank')) AS "Rank"
           FROM m)
SELECT "partition", "offset", key, "Rank" FROM p WHERE key IS DISTINCT FROM "Rank"
"""

# DuckDB statement over `quote_messages`: keys carrying at least 5% of the messages.
HEAVY_KEYS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     c AS (SELECT decode(key) AS key, count(*) AS messages_est FROM m GROUP BY 1)
SELECT key, messages_est FROM c WHERE messages_est >= 0.05 * (SELECT sum(messages_est) FROM c)
"""

# DuckDB statement over `quote_messages`: each message's event time from the UUID in its value.
UUID_TIMESTAMP_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     p AS (SELECT "partition", "offset", try(json_extract_string(decode(value), '$.uuid')) AS uuid FROM m),
     n AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(uuid, '^urn:', ''), '^uuid:', ''),
                                    '^[{]+|[}]+$', '', 'g'), '-', '', 'g') AS nd FROM p)
SELECT "partition", "offset", uuid,
       CASE WHEN regexp_full_match(nd, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}')
            THEN make_timestamp((('0x' || substr(nd, 14, 3) || substr(nd, 9, 4) || substr(nd, 1, 8))::BIGINT
                                 - 122192928000000000) // 10)
       END AS event_time
FROM n
"""

# DuckDB statement over `quote_messages`: event date and time of day (UTC) of each message.
DATE_TIME_COLUMNS_SQL = f"""
SELECT "partition", "offset", strftime(event_time, '%Y-%m-%d') AS dates, strftime(event_time, '%H:%M:%S') AS hours
FROM ({UUID_TIMESTAMP_SQL}) t
"""

# DuckDB statement over `quote_messages`: the open validity columns of each message's history row.
OPEN_HISTORY_ROW_SQL = f"""
SELECT "partition", "offset", strftime(event_time, '%Y-%m-%d %H:%M:%S') AS "StartDate", ' ' AS "EndDate",
       'Y' AS is_current
FROM ({UUID_TIMESTAMP_SQL}) t
"""

# DuckDB statement over `quote_messages`: one row per quote identity, the first delivered copy.
DEDUPE_RESENT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     p AS (SELECT "partition", "offset", "timestamp",
                  regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                      try(json_extract_string(decode(value), '$.uuid')), '^urn:', ''), '^uuid:', ''),
                      '^[{]+|[}]+$', '', 'g'), '-', '', 'g') AS nd
           FROM m),
     q AS (SELECT lower(nd) AS quote_id, "partition", "offset", "timestamp" FROM p
           WHERE regexp_full_match(nd, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}'))
SELECT quote_id,
       arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       count(*) AS copies
FROM q GROUP BY quote_id
"""


def keyed_messages(quote_rows: DataFrame, topic: str | None = None) -> DataFrame:
    """Quote rows (the ten fields as columns) as topic records: ``key`` is the Rank as UTF-8 text,
    ``value`` the quote as a UTF-8 JSON object; NULL fields are written as ``null``."""
    from quoteflow.functions.payload import encode_json, quote_struct
    from quoteflow.schema import DEFAULT_TOPIC

    return quote_rows.select(
        F.encode(F.col("Rank"), "UTF-8").alias("key"),
        F.encode(encode_json(quote_struct(), keep_nulls=True), "UTF-8").alias("value"),
        F.lit(topic or DEFAULT_TOPIC).alias("topic"),
    )


def decode_message(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; the broker columns other than the message id are dropped."""
    return messages.select(
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text`` and ``q``, the value parsed against the quote schema."""
    return messages.withColumns(
        {
            "key_text": utf8_text(F.col("key")),
            "value_text": utf8_text(F.col("value")),
        }
    ).withColumn("q", parse_payload(F.col("value_text")))


def flatten_payload(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ten quote fields as columns (after ``keep`` columns)."""
    keep = keep or []
    return parsed.select(*keep, *[F.col("q").getField(f).alias(f) for f in QUOTE_FIELDS])


def parse_payload_rows(messages: DataFrame) -> DataFrame:
    """One row per message: ``partition``, ``offset`` and the ten parsed quote fields."""
    return flatten_payload(with_payload(messages), ["partition", "offset"])


def with_value_kind(parsed: DataFrame) -> DataFrame:
    """Add ``value_kind``: NULL, 'empty', 'bad', 'object', 'array' or 'scalar' (strict JSON)."""
    kind = F.when(F.col("value").isNull(), F.lit(None)).when(F.length("value") == 0, F.lit("empty")).otherwise(
        json_text_kind(F.col("value_text"))
    )
    return parsed.withColumn("value_kind", kind)


def reject_reason(parsed_with_kind: DataFrame) -> F.Column:
    """First reason a message carries no usable quote, or NULL for a good message."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value_kind") == "empty", F.lit("empty"))
        .when(F.col("value_kind") == "bad", F.lit("bad_json"))
        .when(F.col("value_kind") != "object", F.lit("not_object"))
        .when(uuid_timestamp(F.col("q.uuid")).isNull(), F.lit("no_event_time"))
    )


def parse_rejects(messages: DataFrame) -> DataFrame:
    """Messages that carry no usable quote, with the first reason found; bytes kept unchanged."""
    parsed = with_value_kind(with_payload(messages))
    return parsed.select(
        "topic", "partition", "offset", reject_reason(parsed).alias("reason"), "key", "value"
    ).where(F.col("reason").isNotNull())


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_time`` recovered from the quote's version-1 UUID."""
    return parsed.withColumn("event_time", uuid_timestamp(F.col("q.uuid")))


def typed_columns() -> dict[str, F.Column]:
    """Typed view of the parsed quote ``q``: trimmed text, integer rank, exact decimals."""
    q = F.col("q")
    return {
        "symbol": tx.trim_ws(q.getField("Symbol")),
        "name": tx.trim_ws(q.getField("Name")),
        "rank": tx.parse_rank(q.getField("Rank")),
        "price": tx.parse_price(q.getField("Price")),
        "market_cap": tx.parse_market_cap(q.getField("Market Cap")),
        "volume": tx.parse_money(q.getField("Volume")),
        "change_1h": tx.parse_percent(q.getField("Change (1h)")),
        "change_24h": tx.parse_percent(q.getField("Change (24h)")),
        "change_7d": tx.parse_percent(q.getField("Change (7d)")),
        "event_time": uuid_timestamp(q.getField("uuid")),
        "quote_id": quote_id(q.getField("uuid")),
    }


def _typed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Typed values in two projections: the cleaned texts first, then the parses of them.

    Spark keeps the projections apart because the cleaned texts are used several times, so each
    regular expression runs once per field instead of once per use.
    """
    q = F.col("q")
    clean = parsed.select(
        *keep,
        tx.trim_ws(q.getField("Symbol")).alias("symbol"),
        tx.trim_ws(q.getField("Name")).alias("name"),
        tx.trim_ws(q.getField("Rank")).alias("_rank"),
        tx.money_digits(q.getField("Price")).alias("_price"),
        tx.money_digits(q.getField("Market Cap")).alias("_cap"),
        tx.money_digits(q.getField("Volume")).alias("_volume"),
        tx.trim_ws(q.getField("Change (1h)")).alias("_c1"),
        tx.trim_ws(q.getField("Change (24h)")).alias("_c24"),
        tx.trim_ws(q.getField("Change (7d)")).alias("_c7"),
        uuid_hex(q.getField("uuid")).alias("_uh"),
    )
    ticks = uuid_ticks(F.col("_uh")) - F.lit(GREGORIAN_OFFSET_TICKS)
    micros = F.floor(ticks.cast("decimal(20,0)") / F.lit(10)).cast("bigint")
    return clean.select(
        *keep,
        "symbol",
        "name",
        tx.rank_from_trimmed(F.col("_rank")).alias("rank"),
        tx.money_from_digits(F.col("_price"), PRICE_TYPE).alias("price"),
        tx.cap_from_digits(F.col("_cap")).alias("market_cap"),
        tx.money_from_digits(F.col("_volume")).alias("volume"),
        tx.percent_from_trimmed(F.col("_c1")).alias("change_1h"),
        tx.percent_from_trimmed(F.col("_c24")).alias("change_24h"),
        tx.percent_from_trimmed(F.col("_c7")).alias("change_7d"),
        F.timestamp_micros(micros).alias("event_time"),
        F.lower(F.col("_uh")).alias("quote_id"),
    )


TYPED_VALUES = [
    "symbol",
    "name",
    "rank",
    "price",
    "market_cap",
    "volume",
    "change_1h",
    "change_24h",
    "change_7d",
    "event_time",
]


def typed_quote_rows(messages: DataFrame) -> DataFrame:
    """Every message with its typed quote values, id columns and broker time."""
    return _typed(with_payload(messages), ["topic", "partition", "offset", "timestamp"])


def typed_quotes(messages: DataFrame) -> DataFrame:
    """Numeric view of every message: rank, money with suffixes expanded, percents, event time."""
    return typed_quote_rows(messages).select("partition", "offset", *[c for c in TYPED_VALUES if c != "name"])


def dedupe_resent(typed_rows: DataFrame, values: list[str] = TYPED_VALUES) -> DataFrame:
    """One row per quote identity (UUID), keeping the first delivered copy and its ``values``.

    The kept copy has the earliest broker timestamp, ties by partition then offset; ``copies``
    counts the messages with that identity.  It is a single hash aggregation with map-side partial
    aggregation, so resends of one quote never gather more than their own copies.  Values that aren't
    named are neither parsed nor shuffled.
    """
    kept = [v for v in TYPED_VALUES if v in {*values, "event_time"}]
    first = F.min(F.struct("timestamp", "partition", "offset", *kept)).alias("first")
    return (
        typed_rows.groupBy("quote_id")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        # Not before the aggregation: Spark would move the filter below the parsing and parse every message twice.
        .where(F.col("first.event_time").isNotNull())
        .select("quote_id", "first.*", "copies")
        .withColumn("node", F.substring("quote_id", 21, 12))
    )


def quotes(messages: DataFrame, values: list[str] = TYPED_VALUES) -> DataFrame:
    """De-duplicated typed quotes (the basis of the analytics jobs), with the typed ``values`` that a job needs."""
    return dedupe_resent(typed_quote_rows(messages), values)


def lake_columns(parsed: DataFrame, zone: str = "UTC", more: dict[str, F.Column] | None = None) -> DataFrame:
    """The lake row: ten quote fields, ``dates`` and ``hours`` of the event time in ``zone``, and
    Price, Market Cap and Volume scrubbed of every character outside [a-zA-Z0-9 ].  ``more`` columns, which may use
    ``event_time``, follow."""
    from quoteflow.functions.timefmt import format_in_zone

    et = F.col("event_time")
    cols = []
    for f in QUOTE_FIELDS:
        c = F.col("q").getField(f)
        if f in ("Price", "Market Cap", "Volume"):
            c = tx.scrub(c)
        cols.append(c.alias(f))
    return with_event_time(parsed).select(
        *cols,
        format_in_zone(et, "yyyy-MM-dd", zone).alias("dates"),
        format_in_zone(et, "HH:mm:ss", zone).alias("hours"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )


def history_ingest_columns(parsed: DataFrame, zone: str = "UTC") -> DataFrame:
    """A history row per message: the lake row plus an open validity period."""
    from quoteflow.operators.history import open_history_columns

    return lake_columns(parsed, zone, open_history_columns(F.col("event_time")))


def key_rank_mismatch(messages: DataFrame) -> DataFrame:
    """Messages whose decoded key and parsed Rank differ as text (NULL differs from any text)."""
    parsed = with_payload(messages)
    return parsed.select(
        "partition", "offset", F.col("key_text").alias("key"), F.col("q.Rank").alias("Rank")
    ).where(~F.col("key").eqNullSafe(F.col("Rank")))
