"""Rebuilding the crawler's snapshots from the quote stream, and what they show.

A crawler host stamps every quote of one page with UUIDs a few milliseconds apart, and the node
field of the UUID names the host.  Per node, a new snapshot starts where the gap to the previous
quote exceeds one second.  Nodes are few, so the ordered pass is split by hour (see
:mod:`quoteflow.operators.ordered`) rather than run as one window per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import MICROS_PER_DAY, MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_micros
from quoteflow.operators.messages import QUOTES_SQL
from quoteflow.operators.ordered import label_runs, with_previous
from quoteflow.session import materialize

# DuckDB statement: snapshots rebuilt per UUID node from gaps above one second.
SNAPSHOT_REBUILD_SQL = f"""
WITH q AS (SELECT node, quote_id, event_time, symbol, rank FROM ({QUOTES_SQL}) x),
     g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                           OR event_time - lag(event_time) OVER w > INTERVAL 1 SECOND THEN 1 ELSE 0 END AS s
           FROM q WINDOW w AS (PARTITION BY node ORDER BY event_time, quote_id)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY node ORDER BY event_time, quote_id) AS sid FROM g),
     a AS (SELECT node, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS quotes,
                  count(DISTINCT rank) AS ranks, count(rank) AS ranked, min(rank) AS lo, max(rank) AS hi,
                  min(symbol) FILTER (WHERE rank = 1) AS top_lo, max(symbol) FILTER (WHERE rank = 1) AS top_hi,
                  count(*) FILTER (WHERE rank = 1 AND symbol IS NULL) AS top_null
           FROM n GROUP BY node, sid)
SELECT node, start_time, end_time, quotes, ranks,
       CASE WHEN top_lo = top_hi AND top_null = 0 THEN top_lo END AS top_symbol,
       coalesce(ranked = quotes AND ranks = quotes AND lo = 1 AND hi = quotes, false) AS complete
FROM a
"""

# DuckDB statement: symbols entering or leaving between consecutive complete snapshots of a node
# that have the same depth.
ENTRIES_EXITS_SQL = f"""
WITH q AS (SELECT node, quote_id, event_time, symbol, rank FROM ({QUOTES_SQL}) x),
     g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                           OR event_time - lag(event_time) OVER w > INTERVAL 1 SECOND THEN 1 ELSE 0 END AS s
           FROM q WINDOW w AS (PARTITION BY node ORDER BY event_time, quote_id)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY node ORDER BY event_time, quote_id) AS sid FROM g),
     l AS (SELECT *, min(event_time) OVER (PARTITION BY node, sid) AS start_time FROM n),
     s AS (SELECT * FROM ({SNAPSHOT_REBUILD_SQL}) r WHERE complete),
     p AS (SELECT node, start_time,
                  lag(start_time) OVER (PARTITION BY node, quotes ORDER BY start_time) AS prev_start FROM s),
     mem AS (SELECT DISTINCT node, start_time, symbol FROM l WHERE symbol IS NOT NULL),
     cur AS (SELECT p.node, p.start_time, p.prev_start, m.symbol FROM p JOIN mem m USING (node, start_time)
             WHERE p.prev_start IS NOT NULL),
     prv AS (SELECT p.node, p.start_time, p.prev_start, m.symbol FROM p
             JOIN mem m ON m.node = p.node AND m.start_time = p.prev_start WHERE p.prev_start IS NOT NULL)
SELECT node, start_time, symbol, 'entered' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv) a
UNION ALL
SELECT node, start_time, symbol, 'left' FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur) b
"""

# DuckDB statement: gaps of more than ten minutes between consecutive snapshots of a node.
CRAWLER_OUTAGES_SQL = f"""
WITH s AS ({SNAPSHOT_REBUILD_SQL}),
     p AS (SELECT node, start_time, lag(start_time) OVER w AS prev_start, lag(end_time) OVER w AS prev_end
           FROM s WINDOW w AS (PARTITION BY node ORDER BY start_time))
SELECT node, prev_end AS gap_start, start_time AS gap_end,
       CAST(floor(epoch_us(start_time - prev_start) / 60000000) AS BIGINT) AS minutes
FROM p WHERE prev_start IS NOT NULL AND start_time - prev_start > INTERVAL 10 MINUTE
"""


def quotes_with_snapshot(q: DataFrame, gap_seconds: int = 1) -> DataFrame:
    """Each quote with ``start_time``, the first event time of the snapshot it belongs to."""
    rows = q.select("node", "quote_id", "event_time", "symbol", "rank", "market_cap")
    return label_runs(rows, ["node"], gap_seconds * MICROS_PER_SECOND, ["event_time", "quote_id"], "start_time")


def snapshot_rebuild(q: DataFrame, gap_seconds: int = 1) -> DataFrame:
    """One row per rebuilt snapshot, with whether its ranks are exactly 1..quotes.

    Adds ``total_cap`` (NULL when any market cap is missing) and ``top_cap`` for market-share use.
    """
    return snapshot_stats(quotes_with_snapshot(q, gap_seconds))


def snapshot_stats(labelled: DataFrame) -> DataFrame:
    """Per-snapshot statistics of quotes labelled by :func:`quotes_with_snapshot`."""
    is_top = F.col("rank") == 1
    agg = labelled.groupBy("node", "start_time").agg(
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("rank").alias("ranks"),
        F.count("rank").alias("_ranked"),
        F.min("rank").alias("_min_rank"),
        F.max("rank").alias("_max_rank"),
        F.min(F.when(is_top, F.col("symbol"))).alias("_top_lo"),
        F.max(F.when(is_top, F.col("symbol"))).alias("_top_hi"),
        F.count(F.when(is_top, F.lit(1))).alias("_tops"),
        F.count(F.when(is_top & F.col("symbol").isNull(), F.lit(1))).alias("_top_null"),
        F.sum("market_cap").alias("_cap_sum"),
        F.count("market_cap").alias("_caps"),
        F.max(F.when(is_top, F.col("market_cap"))).alias("top_cap"),
    )
    complete = (
        (F.col("_ranked") == F.col("quotes"))
        & (F.col("ranks") == F.col("quotes"))
        & (F.col("_min_rank") == 1)
        & (F.col("_max_rank") == F.col("quotes"))
    )
    top_symbol = F.when((F.col("_top_lo") == F.col("_top_hi")) & (F.col("_top_null") == 0), F.col("_top_lo"))
    return agg.select(
        "node",
        "start_time",
        "end_time",
        "quotes",
        "ranks",
        top_symbol.alias("top_symbol"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.when(F.col("_caps") == F.col("quotes"), F.col("_cap_sum")).cast("decimal(38,2)").alias("total_cap"),
        "top_cap",
    )


def market_dominance(snapshots: DataFrame) -> DataFrame:
    """Share of the rank-1 asset's market cap in each complete snapshot with all caps known; NULL where
    they add up to zero."""
    s = snapshots.where(F.col("complete") & F.col("total_cap").isNotNull())
    share = F.try_divide(F.col("top_cap").cast("double"), F.col("total_cap").cast("double"))
    return s.select("node", "start_time", "top_symbol", share.alias("share"), "total_cap")


def crawler_outages(snapshots: DataFrame, limit_minutes: int = 10) -> DataFrame:
    """Per node, pairs of consecutive snapshots whose start times differ by more than the limit."""
    s = snapshots.select("node", "start_time", "end_time").withColumn("_db", floor_micros(F.col("start_time"), MICROS_PER_DAY))
    s = with_previous(s, ["node"], "_db", ["start_time"], ["end_time"], out="_p")
    diff = F.unix_micros("start_time") - F.unix_micros(F.col("_p.start_time"))
    return s.where(F.col("_p").isNotNull() & (diff > F.lit(limit_minutes * MICROS_PER_MINUTE))).select(
        "node",
        F.col("_p.end_time").alias("gap_start"),
        F.col("start_time").alias("gap_end"),
        F.floor(diff / F.lit(MICROS_PER_MINUTE)).cast("bigint").alias("minutes"),
    )


def entries_exits(q: DataFrame, gap_seconds: int = 1) -> DataFrame:
    """Symbols entering or leaving between consecutive complete snapshots of the same depth.

    Per node and depth (number of quotes), each complete snapshot is compared with the previous
    one; set differences are anti-joins on (node, snapshot, symbol).  The labelled quotes are
    written once and read by both the snapshot statistics and the membership sets.
    """
    labelled = materialize(quotes_with_snapshot(q, gap_seconds))
    snapshots = snapshot_stats(labelled)
    complete = snapshots.where(F.col("complete")).select("node", "start_time", "quotes")
    complete = complete.withColumn("_db", floor_micros(F.col("start_time"), MICROS_PER_DAY))
    paired = with_previous(complete, ["node", "quotes"], "_db", ["start_time"], [], out="_p").where(F.col("_p").isNotNull())
    pairs = paired.select("node", "start_time", F.col("_p.start_time").alias("prev_start"))
    members = (
        labelled
        .where(F.col("symbol").isNotNull())
        .select("node", "start_time", "symbol")
        .distinct()
    )
    cur = pairs.join(members, ["node", "start_time"])
    prev = pairs.join(members.withColumnRenamed("start_time", "prev_start"), ["node", "prev_start"])
    entered = cur.join(prev, ["node", "start_time", "prev_start", "symbol"], "left_anti").withColumn("change", F.lit("entered"))
    left = prev.join(cur, ["node", "start_time", "prev_start", "symbol"], "left_anti").withColumn("change", F.lit("left"))
    cols = ["node", "start_time", "symbol", "change"]
    return entered.select(*cols).unionByName(left.select(*cols))
