"""Data-quality profiles of the quote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import text as tx
from quoteflow.operators.messages import with_payload, with_value_kind
from quoteflow.schema import MISSING, QUOTE_FIELDS


# DuckDB class of Unicode white space (the same set the jobs trim).
_WS_SQL = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_FIELD_PROFILE_SQL = r"""
SELECT 'FIELD' AS field, count(*) AS rows,
       count(*) FILTER (WHERE x IS NULL) AS nulls,
       count(*) FILTER (WHERE x = 'N/A') AS na,
       count(*) FILTER (WHERE regexp_full_match(x, 'WS*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(x, 'WS*')
                        AND (regexp_matches(x, '^WS') OR regexp_matches(x, 'WS$'))) AS padded,
       count(*) FILTER (WHERE length(x) > 64) AS long
FROM (SELECT json_extract_string(j, 'PATH') AS x FROM o) t
"""

# DuckDB statement over `quote_messages`: per quote field, how many values are missing, N/A,
# blank, padded or overlong, among messages whose value is a JSON object.
FIELD_QUALITY_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     o AS (SELECT v AS j FROM (SELECT try(decode(value)) AS v FROM m) y
           WHERE json_valid(v) AND json_type(v) = 'OBJECT')
""" + "UNION ALL".join(
    _FIELD_PROFILE_SQL.replace("FIELD", f).replace("PATH", f'$."{f}"').replace("WS", _WS_SQL) for f in QUOTE_FIELDS
)

# DuckDB statement over `quote_messages`: distinct (symbol, name) pairs that differ after trimming.
NAME_SYMBOL_MISMATCH_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM quote_messages
           WHERE topic = 'current_coin_prices_topic'),
     o AS (SELECT json_extract_string(v, '$.Symbol') AS s, json_extract_string(v, '$.Name') AS n
           FROM (SELECT try(decode(value)) AS v FROM m) y
           WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
     t AS (SELECT regexp_replace(s, '^WS+|WS+$', '', 'g') AS symbol, regexp_replace(n, '^WS+|WS+$', '', 'g') AS name
           FROM o WHERE s IS NOT NULL AND n IS NOT NULL AND s <> 'N/A' AND n <> 'N/A')
SELECT symbol, name, count(*) AS quotes FROM t WHERE symbol <> name GROUP BY 1, 2
""".replace("WS", _WS_SQL)


def field_quality(messages: DataFrame, long_chars: int = 64) -> DataFrame:
    """Per quote field (ten rows): how many values are NULL, ``N/A``, blank, padded or overlong,
    among messages whose value is a JSON object.  One pass computes all fifty counts, which are
    then unpivoted."""
    parsed = with_value_kind(with_payload(messages)).where(F.col("value_kind") == "object")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(QUOTE_FIELDS):
        c = F.col("q").getField(f)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(c == F.lit(MISSING), 1)).alias(f"a{i}"),
            F.count(F.when(tx.is_blank(c), 1)).alias(f"b{i}"),
            F.count(F.when(tx.is_padded(c), 1)).alias(f"p{i}"),
            F.count(F.when(F.length(c) > long_chars, 1)).alias(f"l{i}"),
        ]
    wide = parsed.agg(*aggs)
    per_field = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"a{i}").alias("na"),
                    F.col(f"b{i}").alias("blank"),
                    F.col(f"p{i}").alias("padded"),
                    F.col(f"l{i}").alias("long"),
                )
                for i, f in enumerate(QUOTE_FIELDS)
            ]
        )
    )
    return wide.select("rows", per_field.alias("s")).select("s.field", "rows", "s.nulls", "s.na", "s.blank", "s.padded", "s.long")


def name_symbol_mismatch(messages: DataFrame) -> DataFrame:
    """Distinct (symbol, name) pairs whose trimmed texts differ, with how many messages carry them."""
    parsed = with_payload(messages)
    sym = tx.trim_ws(F.col("q.Symbol"))
    name = tx.trim_ws(F.col("q.Name"))
    ok = (
        F.col("q.Symbol").isNotNull()
        & F.col("q.Name").isNotNull()
        & (F.col("q.Symbol") != F.lit(MISSING))
        & (F.col("q.Name") != F.lit(MISSING))
    )
    return (
        parsed.where(ok)
        .select(sym.alias("symbol"), name.alias("name"))
        .where(F.col("symbol") != F.col("name"))
        .groupBy("symbol", "name")
        .agg(F.count(F.lit(1)).alias("quotes"))
    )


def heavy_keys(decoded: DataFrame, share: float = 0.05) -> DataFrame:
    """Message keys carrying at least ``share`` of all messages, with their counts.

    Keys are counted with map-side partial aggregation, so each task holds one counter per
    distinct key it sees and spills beyond memory.  The message total is the sum of these counts, a
    scalar subquery that is evaluated once and used as a constant in the filter.  NULL keys are a key of their
    own.
    """
    counts = decoded.groupBy("key").agg(F.count(F.lit(1)).alias("messages_est"))
    total = counts.agg(F.sum("messages_est"))
    return counts.where(F.col("messages_est") >= total.scalar() * F.lit(share)).select("key", "messages_est")
