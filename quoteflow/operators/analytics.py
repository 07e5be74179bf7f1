"""Time-series analytics over de-duplicated typed quotes.

Every function takes the output of :func:`quoteflow.operators.messages.quotes` (one row per quote
identity with typed values, ``event_time``, ``quote_id`` and ``node``).  Aggregations are hash
aggregations with map-side partial aggregation; ordered look-backs go through
:mod:`quoteflow.operators.ordered` so a hot symbol is spread over its hours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.timefmt import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_micros,
    utc_day,
    utc_hour_start,
)
from quoteflow.operators.messages import QUOTES_SQL
from quoteflow.operators.ordered import label_runs, lower_median, with_last_seen, with_previous
from quoteflow.session import materialize

ORDER = ["event_time", "quote_id"]

# DuckDB statements of some results, over de-duplicated typed quotes (`QUOTES_SQL`).
HOURLY_OHLC_SQL = f"""
SELECT symbol, date_trunc('hour', event_time) AS hour_start,
       arg_min(price, (event_time, quote_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, quote_id)) AS close, count(*) AS quotes
FROM ({QUOTES_SQL}) q
WHERE symbol IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

LATEST_QUOTE_PER_SYMBOL_SQL = f"""
SELECT symbol, l.quote_id, l.event_time, l.rank, l.price, l.market_cap, l.change_24h
FROM (SELECT symbol,
             arg_max({{'quote_id': quote_id, 'event_time': event_time, 'rank': rank, 'price': price,
                      'market_cap': market_cap, 'change_24h': change_24h}}, (event_time, quote_id)) AS l
      FROM ({QUOTES_SQL}) q WHERE symbol IS NOT NULL GROUP BY symbol) t
"""

RANK_MOVES_SQL = f"""
SELECT quote_id, symbol, event_time, rank, prev_rank, prev_rank - rank AS move
FROM (SELECT *, lag(rank) OVER (PARTITION BY symbol ORDER BY event_time, quote_id) AS prev_rank
      FROM ({QUOTES_SQL}) q WHERE symbol IS NOT NULL AND rank IS NOT NULL) t
"""

ACTIVITY_SESSIONS_SQL = f"""
WITH q AS (SELECT symbol, event_time, quote_id FROM ({QUOTES_SQL}) x WHERE symbol IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                           OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM q WINDOW w AS (PARTITION BY symbol ORDER BY event_time, quote_id)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY symbol ORDER BY event_time, quote_id) AS sid FROM g)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS quotes
FROM n GROUP BY symbol, sid
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH l AS (SELECT CAST(event_time AS DATE) AS day, symbol, arg_max(change_24h, (event_time, quote_id)) AS change_24h
           FROM ({QUOTES_SQL}) q WHERE symbol IS NOT NULL AND change_24h IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY change_24h DESC, symbol) AS g,
                     row_number() OVER (PARTITION BY day ORDER BY change_24h ASC, symbol) AS o FROM l)
SELECT day, 'gainers' AS side, CAST(g AS INTEGER) AS pos, symbol, change_24h FROM r WHERE g <= 5
UNION ALL
SELECT day, 'losers', CAST(o AS INTEGER), symbol, change_24h FROM r WHERE o <= 5
"""

LATE_QUOTES_SQL = f"""
SELECT quote_id, symbol, event_time, "timestamp",
       CAST(floor(epoch_us("timestamp" - event_time) / 1000000) AS BIGINT) AS delay_seconds
FROM ({QUOTES_SQL}) q
WHERE "timestamp" - event_time > INTERVAL 1 HOUR
"""

UUID_NODE_SUMMARY_SQL = f"""
SELECT node, count(*) AS quotes, count(DISTINCT symbol) AS symbols, min(event_time) AS first_time,
       max(event_time) AS last_time
FROM ({QUOTES_SQL}) q GROUP BY node
"""

STABLE_PEG_DEVIATION_SQL = f"""
WITH q AS (SELECT symbol, event_time, price FROM ({QUOTES_SQL}) x WHERE symbol IS NOT NULL AND price IS NOT NULL),
     m AS (SELECT symbol FROM q GROUP BY symbol
           HAVING quantile_disc(price, 0.5) BETWEEN 0.98 AND 1.02)
SELECT symbol, CAST(event_time AS DATE) AS day, CAST(max(abs(price - 1)) AS DECIMAL(38, 12)) AS max_deviation,
       count(*) AS quotes
FROM q WHERE symbol IN (SELECT symbol FROM m) GROUP BY 1, 2
"""


def _with_symbol(q: DataFrame) -> DataFrame:
    return q.where(F.col("symbol").isNotNull())


def _hour_bucket(df: DataFrame, ts: str = "event_time", out: str = "_hb") -> DataFrame:
    return df.withColumn(out, floor_micros(F.col(ts), MICROS_PER_HOUR))


def hourly_ohlc(q: DataFrame) -> DataFrame:
    """Open, high, low, close and count of prices per symbol and UTC hour.

    Open is the earliest quote (ties: smallest quote_id), close the latest (ties: largest).
    """
    rows = _with_symbol(q).where(F.col("price").isNotNull())
    point = F.struct("event_time", "quote_id", "price")
    return rows.groupBy("symbol", utc_hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.min(point).getField("price").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(point).getField("price").alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def ohlc_window_aggregates() -> list:
    point = F.struct("event_time", "quote_id", "price")
    return [
        F.min(point).getField("price").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(point).getField("price").alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    ]


def sliding_price_average(q: DataFrame, length: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Mean price per symbol over windows of ``length`` starting every ``slide`` (epoch aligned)."""
    rows = _with_symbol(q).where(F.col("price").isNotNull())
    return (
        rows.groupBy("symbol", F.window("event_time", length, slide).alias("w"))
        .agg(F.avg("price").cast("double").alias("avg_price"), F.count(F.lit(1)).alias("quotes"))
        .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_price", "quotes")
    )


def activity_sessions(q: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Per symbol, runs of quotes whose consecutive gaps are at most ``silence_minutes``."""
    rows = _with_symbol(q).select("symbol", "event_time", "quote_id")
    labelled = label_runs(rows, ["symbol"], silence_minutes * MICROS_PER_MINUTE, ORDER, "session")
    return labelled.groupBy("symbol", "session").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("quotes")
    ).select("symbol", "first_time", "last_time", "quotes")


def rank_moves(q: DataFrame) -> DataFrame:
    """Each quote's previous rank for the same symbol and how far it moved (positive = climbed)."""
    rows = _with_symbol(q).where(F.col("rank").isNotNull()).select("quote_id", "symbol", "event_time", "rank")
    rows = with_previous(_hour_bucket(rows), ["symbol"], "_hb", ORDER, ["rank"], out="_p")
    return rows.select(
        "quote_id",
        "symbol",
        "event_time",
        "rank",
        F.col("_p.rank").alias("prev_rank"),
        (F.col("_p.rank") - F.col("rank")).alias("move"),
    )


def volatility_daily(q: DataFrame) -> DataFrame:
    """Sample standard deviation of log returns between consecutive quotes, per symbol and UTC day."""
    rows = (
        _with_symbol(q)
        .where(F.col("price") > 0)
        .select("quote_id", "symbol", "event_time", "price", utc_day(F.col("event_time")).alias("day"))
    )
    rows = with_previous(_hour_bucket(rows), ["symbol", "day"], "_hb", ORDER, ["price"], out="_p")
    ret = F.log(F.col("price").cast("double") / F.col("_p.price").cast("double"))
    return (
        rows.where(F.col("_p").isNotNull())
        .groupBy("symbol", "day")
        .agg(F.stddev_samp(ret).alias("vol"), F.count(F.lit(1)).alias("returns"))
        .where(F.col("returns") >= 2)
    )


def top_movers_daily(q: DataFrame, n: int = 5) -> DataFrame:
    """Per UTC day, the ``n`` symbols with the largest and smallest reported 24 h change.

    Each symbol counts with its last quote of the day.  Ranking runs per day over one row per
    symbol, and Spark pushes the ``pos <= n`` limit into the window.
    """
    rows = _with_symbol(q).where(F.col("change_24h").isNotNull())
    last = (
        rows.groupBy(utc_day(F.col("event_time")).alias("day"), "symbol")
        .agg(F.max(F.struct("event_time", "quote_id", "change_24h")).getField("change_24h").alias("change_24h"))
    )
    # Both rankings read this short table, instead of deriving all quotes once each.
    last = materialize(last)
    up = Window.partitionBy("day").orderBy(F.col("change_24h").desc(), F.col("symbol"))
    down = Window.partitionBy("day").orderBy(F.col("change_24h").asc(), F.col("symbol"))
    gainers = last.withColumn("pos", F.row_number().over(up)).where(F.col("pos") <= n).withColumn("side", F.lit("gainers"))
    losers = last.withColumn("pos", F.row_number().over(down)).where(F.col("pos") <= n).withColumn("side", F.lit("losers"))
    cols = ["day", "side", F.col("pos").cast("int").alias("pos"), "symbol", "change_24h"]
    return gainers.select(*cols).unionByName(losers.select(*cols))


def volume_to_cap(q: DataFrame) -> DataFrame:
    """Mean ratio of 24 h volume to market cap per symbol and UTC day."""
    rows = _with_symbol(q).where(F.col("volume").isNotNull() & (F.col("market_cap") > 0))
    ratio = F.col("volume").cast("double") / F.col("market_cap").cast("double")
    return rows.groupBy("symbol", utc_day(F.col("event_time")).alias("day")).agg(
        F.avg(ratio).alias("turnover"), F.count(F.lit(1)).alias("quotes")
    )


def stable_peg_deviation(q: DataFrame, low: str = "0.98", high: str = "1.02") -> DataFrame:
    """Symbols whose lower-median price lies in [low, high], with their worst daily |price - 1|."""
    rows = materialize(_with_symbol(q).where(F.col("price").isNotNull()).select("symbol", "event_time", "price"))
    med = lower_median(rows, ["symbol"], "price")
    pegged = med.where(F.col("median").between(F.lit(low).cast("decimal(38,12)"), F.lit(high).cast("decimal(38,12)"))).select("symbol")
    # decimal(37,12) operands keep all twelve fraction digits in the difference.
    dev = F.abs(F.col("price").cast("decimal(37,12)") - F.lit(1).cast("decimal(37,12)")).cast("decimal(38,12)")
    return (
        rows.join(pegged, "symbol", "left_semi")
        .groupBy("symbol", utc_day(F.col("event_time")).alias("day"))
        .agg(F.max(dev).alias("max_deviation"), F.count(F.lit(1)).alias("quotes"))
    )


def price_outliers(q: DataFrame, min_quotes: int = 5, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Quotes whose price is more than ``high`` or less than ``low`` times the lower median of
    the same symbol's prices in that UTC hour (hours with at least ``min_quotes`` quotes)."""
    rows = materialize(
        _with_symbol(q)
        .where(F.col("price") > 0)
        .select("quote_id", "symbol", "event_time", "price", utc_hour_start(F.col("event_time")).alias("hour"))
    )
    ref = lower_median(rows, ["symbol", "hour"], "price", out="reference").where(F.col("n") >= min_quotes).drop("n")
    ratio = F.col("price").cast("double") / F.col("reference").cast("double")
    return (
        rows.join(ref, ["symbol", "hour"])
        .withColumn("ratio", ratio)
        .where((F.col("ratio") > high) | (F.col("ratio") < low))
        .select("quote_id", "symbol", "event_time", "price", "reference", "ratio")
    )


def approx_distinct_symbols(q: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct symbols and the exact quote count."""
    return (
        _with_symbol(q)
        .groupBy(utc_day(F.col("event_time")).alias("day"))
        .agg(F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols_est"), F.count(F.lit(1)).alias("quotes"))
    )


def approx_price_quantiles(q: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and UTC day, approximate median and 90th percentile of price (values that occur)."""
    rows = _with_symbol(q).where(F.col("price").isNotNull())
    pct = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy)
    return (
        rows.groupBy("symbol", utc_day(F.col("event_time")).alias("day"))
        .agg(pct.alias("_p"), F.count(F.lit(1)).alias("quotes"))
        .select("symbol", "day", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), "quotes")
    )


def late_quotes(q: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Quotes whose broker time is more than ``limit_seconds`` after their event time."""
    delay = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return q.where(delay > F.lit(limit_seconds * MICROS_PER_SECOND)).select(
        "quote_id",
        "symbol",
        "event_time",
        "timestamp",
        F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("delay_seconds"),
    )


def uuid_node_summary(q: DataFrame) -> DataFrame:
    """Per UUID node (the minting host): quotes, distinct symbols, first and last event time."""
    return q.groupBy("node").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def latest_quote_per_symbol(q: DataFrame) -> DataFrame:
    """Newest quote of every symbol by event time (ties: largest quote_id)."""
    latest = F.max(F.struct("event_time", "quote_id", "rank", "price", "market_cap", "change_24h"))
    return (
        _with_symbol(q)
        .groupBy("symbol")
        .agg(latest.alias("l"))
        .select("symbol", "l.quote_id", "l.event_time", "l.rank", "l.price", "l.market_cap", "l.change_24h")
    )


def change_check(q: DataFrame, lookback_hours: int = 24, tolerance_hours: int = 1) -> DataFrame:
    """Reported 24 h change next to the change observed against the same symbol's price a day earlier.

    The base is the latest quote with a price at or before ``event_time - 24h`` and no more than
    one hour before that (ties: smallest quote_id).  This is an as-of join done as one ordered
    pass: base rows and probes are unioned per symbol, and each probe takes the last base seen.
    """
    lb = lookback_hours * MICROS_PER_HOUR
    q = materialize(_with_symbol(q).select("quote_id", "symbol", "event_time", "price", "change_24h"))
    base = (
        _with_symbol(q)
        .where(F.col("price").isNotNull())
        .groupBy("symbol", "event_time")
        .agg(F.min(F.struct("quote_id", "price")).alias("b"))
        .select(
            "symbol",
            F.col("event_time").alias("_t"),
            F.lit(0).alias("_tag"),
            F.struct(F.col("event_time").alias("bt"), F.col("b.quote_id").alias("bq"), F.col("b.price").alias("bp")).alias("_base"),
        )
    )
    probes = _with_symbol(q).where(F.col("price").isNotNull() & F.col("change_24h").isNotNull())
    day_before = F.timestamp_micros(F.unix_micros("event_time") - F.lit(lb))
    both = base.unionByName(probes.withColumns({"_t": day_before, "_tag": F.lit(1)}), allowMissingColumns=True)
    both = _hour_bucket(both, "_t")
    seen = with_last_seen(both, ["symbol"], "_hb", ["_t", "_tag"], "_base", "_seen").where(F.col("_tag") == 1)
    earliest = F.unix_micros("_t") - F.lit(tolerance_hours * MICROS_PER_HOUR)
    matched = seen.where(F.col("_seen").isNotNull() & (F.unix_micros(F.col("_seen.bt")) >= earliest))
    # A base price of zero gives no observed change.
    observed = (F.try_divide(F.col("price").cast("double"), F.col("_seen.bp").cast("double")) - 1.0) * 100.0
    return (
        matched.select(
            "quote_id",
            "symbol",
            "event_time",
            F.col("change_24h").cast("double").alias("reported_24h"),
            observed.alias("observed_24h"),
        )
        .withColumn("gap", F.col("observed_24h") - F.col("reported_24h"))
    )


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("sx", T.DoubleType()),
        T.StructField("sy", T.DoubleType()),
        T.StructField("sxx", T.DoubleType()),
        T.StructField("syy", T.DoubleType()),
        T.StructField("sxy", T.DoubleType()),
    ]
)


def _pair_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Co-moment sums over the hours of a day for every symbol pair that has one symbol in each of two tiles."""
    tiles = dict(zip(pdf["symbol"], pdf["tile"]))
    across = pdf["tile_a"].iloc[0] != pdf["tile_b"].iloc[0]
    wide = pdf.pivot_table(index="hour", columns="symbol", values="r", aggfunc="first")
    names = np.array(sorted(wide.columns))
    wide = wide[names]
    x = wide.to_numpy(dtype=float)
    m = ~np.isnan(x)
    x = np.where(m, x, 0.0)
    mf = m.astype(float)
    n = mf.T @ mf
    sx = x.T @ mf  # sum of a's returns over hours where b is present
    sxx = (x * x).T @ mf
    sxy = x.T @ x
    ia, ib = np.triu_indices(len(names), k=1)
    keep = n[ia, ib] > 0
    if across:
        tile = np.array([tiles[s] for s in names])
        keep &= tile[ia] != tile[ib]
    ia, ib = ia[keep], ib[keep]
    return pd.DataFrame(
        {
            "symbol_a": names[ia],
            "symbol_b": names[ib],
            "n": n[ia, ib].astype("int64"),
            "sx": sx[ia, ib],
            "sy": sx[ib, ia],
            "sxx": sxx[ia, ib],
            "syy": sxx[ib, ia],
            "sxy": sxy[ia, ib],
        }
    )


def hourly_returns(ohlc: DataFrame) -> DataFrame:
    """ln(close(h) / close(h - 1 hour)) per symbol, where both hours exist with positive closes."""
    cur = materialize(ohlc.select("symbol", "hour_start", "close").where(F.col("close") > 0))
    prev = cur.select("symbol", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.col("close").alias("prev_close"))
    return cur.join(prev, ["symbol", "hour_start"]).select(
        "symbol", F.col("hour_start").alias("hour"), F.log(F.col("close").cast("double") / F.col("prev_close").cast("double")).alias("r")
    )


def return_correlation(ohlc: DataFrame, min_hours: int = 24, tile_symbols: int = 500) -> DataFrame:
    """Pearson correlation of hourly returns for every symbol pair with ``min_hours`` common hours.

    Symbols are dealt into tiles of about ``tile_symbols``, and returns are grouped by UTC day and pair of
    tiles; inside a group the co-moment sums of all pairs come from a few matrix products, whose size
    depends neither on the number of symbols nor on the data volume.  The sums are then added up per pair by Spark.
    """
    ret = hourly_returns(ohlc).withColumn("_day", utc_day(F.col("hour")))
    tiles = ret.select("symbol").distinct().count() // tile_symbols + 1
    ret = ret.withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(tiles)))
    ret = ret.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    sums = (
        ret.withColumns({"tile_a": F.least("tile", "other"), "tile_b": F.greatest("tile", "other")})
        .groupBy("_day", "tile_a", "tile_b")
        .applyInPandas(_pair_moments, _PAIR_SCHEMA)
        .groupBy("symbol_a", "symbol_b")
        .agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
        .where(F.col("n") >= min_hours)
    )
    n, sx, sy, sxx, syy, sxy = (F.col(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"])
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    # A side whose returns are all equal has zero variance; the sums carry rounding error, so
    # "zero" is judged relative to the size of the sums.
    eps = F.lit(1e-12)
    corr = F.when((vx > eps * n * sxx) & (vy > eps * n * syy), cov / F.sqrt(vx * vy))
    return sums.select("symbol_a", "symbol_b", corr.alias("corr"), n.alias("hours"))
