"""Landing folders of snapshot files: which files are snapshots, what they hold, what to relay.

The input is one row per file with ``path`` and ``content`` (text), from :mod:`quoteflow.sources.landing` or from a
stored listing of the folders.  Each file is
split once by a strict JSON check (see :mod:`quoteflow.functions.payload`); everything after the
split is native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.payload import json_array_elements, json_value, parse_payload, quote_struct, encode_json
from quoteflow.functions.timefmt import MICROS_PER_MINUTE, stamp_to_instant
from quoteflow.functions.uuid import uuid_timestamp
from quoteflow.schema import DEFAULT_TOPIC, QUOTE_FIELDS
from quoteflow.session import materialize

SNAPSHOT_SUFFIX, SKIPPED_NAME = ".json", "output.json"


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def folder_of(path: Column) -> Column:
    """The path without its last segment."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def is_candidate(name: Column) -> Column:
    """A snapshot candidate by name alone: ends in ``.json`` (case-sensitive), not ``output.json``."""
    return name.endswith(SNAPSHOT_SUFFIX) & (name != F.lit(SKIPPED_NAME))


# DuckDB statement over the `snapshot_files` listing: which files are snapshot candidates by name.
FILE_NAME_FILTER_SQL = """
SELECT path,
       regexp_extract(path, '[^/]*$') AS name,
       (regexp_extract(path, '[^/]*$') LIKE '%.json' AND regexp_extract(path, '[^/]*$') <> 'output.json') AS candidate
FROM snapshot_files
"""


# DuckDB common part: candidate files, whether each is one JSON array, and its elements.
_LANDING_ELEMENTS_SQL = """
WITH f AS (SELECT path, content, regexp_extract(path, '[^/]*$') AS name FROM snapshot_files),
     c AS (SELECT path, content FROM f WHERE name LIKE '%.json' AND name <> 'output.json'),
     r AS (SELECT path, content,
                  coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' END, false) AS ok
           FROM c),
     i AS (SELECT path, content, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS i FROM r WHERE ok),
     e AS (SELECT path, CAST(i + 1 AS INTEGER) AS position, json_extract(content, '$[' || i || ']') AS el FROM i),
     k AS (SELECT path, position,
                  json_type(el) = 'OBJECT' AS obj,
                  json_type(el) = 'OBJECT' AND coalesce(json_type(json_extract(el, '$.Rank')), 'NULL') <> 'NULL' AS sent
           FROM e)
"""

# DuckDB statement over `snapshot_files`: quote rows of readable snapshot files (object elements).
SNAPSHOT_SCAN_SQL = _LANDING_ELEMENTS_SQL + """
SELECT path, position,
       json_extract_string(el, '$.Rank') AS "Rank", json_extract_string(el, '$.Name') AS "Name",
       json_extract_string(el, '$.Symbol') AS "Symbol", json_extract_string(el, '$.Price') AS "Price",
       json_extract_string(el, '$."Market Cap"') AS "Market Cap", json_extract_string(el, '$.Volume') AS "Volume",
       json_extract_string(el, '$."Change (1h)"') AS "Change (1h)",
       json_extract_string(el, '$."Change (24h)"') AS "Change (24h)",
       json_extract_string(el, '$."Change (7d)"') AS "Change (7d)", json_extract_string(el, '$.uuid') AS uuid
FROM e WHERE json_type(el) = 'OBJECT'
"""

# DuckDB statement over `snapshot_files`: everything the relay refuses, with the reason.
BAD_INPUT_ISOLATION_SQL = _LANDING_ELEMENTS_SQL + """
SELECT path, CAST(NULL AS INTEGER) AS position, 'not_array' AS reason FROM r WHERE NOT ok
UNION ALL
SELECT path, position, CASE WHEN NOT obj THEN 'not_object' ELSE 'no_rank' END FROM k WHERE NOT sent
"""

# DuckDB statement over `snapshot_files`: delivered and refused elements per candidate file.
DELIVERY_COUNTS_SQL = _LANDING_ELEMENTS_SQL + """
SELECT r.path,
       count(k.path) FILTER (WHERE k.sent)::BIGINT AS delivered,
       count(k.path) FILTER (WHERE NOT k.sent)::BIGINT AS refused,
       r.ok AS file_ok
FROM r LEFT JOIN k ON r.path = k.path
GROUP BY r.path, r.ok
"""

# DuckDB statement over `snapshot_files`: each landing file's outcome and messages sent.
CONSUME_ONCE_SQL = _LANDING_ELEMENTS_SQL + """
SELECT f.path,
       CASE WHEN r.path IS NULL THEN 'skipped' WHEN NOT r.ok THEN 'rejected' ELSE 'relayed' END AS outcome,
       coalesce((SELECT count(*) FROM k WHERE k.path = f.path AND k.sent), 0)::BIGINT AS messages
FROM f LEFT JOIN r ON f.path = r.path
"""


# DuckDB statement over `snapshot_files`: crawler clock offset from file names and first UUIDs.
SNAPSHOT_ZONE_OFFSET_SQL = _LANDING_ELEMENTS_SQL + """
, u AS (SELECT path, regexp_extract(path, '[^/]*$') AS name,
               regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                   json_extract_string(content, '$[0].uuid'), '^urn:', ''), '^uuid:', ''),
                   '^[{]+|[}]+$', '', 'g'), '-', '', 'g') AS nd
        FROM r WHERE ok AND json_type(json_extract(content, '$[0]')) = 'OBJECT'),
  t AS (SELECT path, name, try_strptime(regexp_extract(name, '^([0-9]{8}_[0-9]{6})[.]json$', 1), '%Y%m%d_%H%M%S') AS wall,
               CASE WHEN regexp_full_match(nd, '[0-9a-fA-F]{12}1[0-9a-fA-F]{19}')
                    THEN make_timestamp((('0x' || substr(nd, 14, 3) || substr(nd, 9, 4) || substr(nd, 1, 8))::BIGINT
                                         - 122192928000000000) // 10)
               END AS et
        FROM u)
SELECT path, regexp_replace(path, '/?[^/]*$', '') AS folder,
       CAST(round(epoch_us(wall - et) / 60000000.0 / 15) * 15 AS INTEGER) AS offset_minutes
FROM t WHERE wall IS NOT NULL AND et IS NOT NULL
"""


def file_name_filter(files: DataFrame) -> DataFrame:
    """Each file with its name and whether it is a snapshot candidate."""
    name = file_name(F.col("path"))
    return files.select("path", name.alias("name"), is_candidate(name).alias("candidate"))


def split_candidates(files: DataFrame) -> DataFrame:
    """Candidate files with ``elements``: the array's elements, or NULL when unreadable."""
    cand = files.where(is_candidate(file_name(F.col("path"))))
    return cand.select("path", json_array_elements(F.col("content")).alias("elements"))


def snapshot_elements(split: DataFrame) -> DataFrame:
    """One row per array element of readable files: ``path``, 1-based ``position``, ``raw``,
    ``obj`` (is an object) and ``rank`` (Rank as written, NULL when missing or null)."""
    return split.where(F.col("elements").isNotNull()).select(
        "path", F.posexplode("elements").alias("_pos", "e")
    ).select("path", (F.col("_pos") + 1).cast("int").alias("position"), "e.raw", "e.obj", "e.rank")


def snapshot_relay(split: DataFrame) -> DataFrame:
    """One keyed message per object element with a non-null Rank.

    ``key`` is the Rank as UTF-8 text; ``value`` is the element itself as written (its own field
    names and values, nulls kept), as UTF-8 bytes.
    """
    e = snapshot_elements(split)
    return e.where(F.col("obj") & F.col("rank").isNotNull()).select(
        "path", "position", F.encode(F.col("rank"), "UTF-8").alias("key"), F.encode(F.col("raw"), "UTF-8").alias("value")
    )


def relay_rejects(split: DataFrame) -> DataFrame:
    """What the relay refused: whole files that are not one JSON array (``not_array``), elements
    that are not objects (``not_object``) and objects without a non-null Rank (``no_rank``)."""
    reject = lambda position, reason: F.struct(position.cast("int").alias("position"), reason.alias("reason"))
    fault = lambda e: F.when(~e.obj, F.lit("not_object")).when(e.rank.isNull(), F.lit("no_rank"))
    elements = F.filter(F.transform("elements", lambda e, i: reject(i + 1, fault(e))), lambda r: r.reason.isNotNull())
    whole = F.array(reject(F.lit(None), F.lit("not_array")))
    rejects = F.when(F.col("elements").isNull(), whole).otherwise(elements)
    return split.select("path", F.explode(rejects).alias("r")).select("path", "r.position", "r.reason")


def _sent(elements: Column) -> Column:
    """Number of relayable elements (objects with a non-null Rank) in an element array."""
    return F.aggregate(elements, F.lit(0).cast("bigint"), lambda acc, e: acc + F.when(e.obj & e.rank.isNotNull(), 1).otherwise(0))


def delivery_counts(split: DataFrame) -> DataFrame:
    """Per candidate file: messages delivered, elements refused, and whether the file was readable."""
    sent = _sent(F.col("elements"))
    return split.select(
        "path",
        F.coalesce(sent, F.lit(0).cast("bigint")).alias("delivered"),
        F.coalesce(F.size("elements").cast("bigint") - sent, F.lit(0).cast("bigint")).alias("refused"),
        F.col("elements").isNotNull().alias("file_ok"),
    )


def relay_audit(relayed: DataFrame, messages: DataFrame) -> DataFrame:
    """Quotes that the relay should have sent (:func:`snapshot_relay`) but lost or sent more than once.

    A message carries a quote if its value is the same JSON value.  Equal quotes share their messages: ``landed`` says how
    many landed, ``arrived`` how many messages carry one of them, and rows where both agree are left out."""
    # Bytes that aren't UTF-8 are no JSON.
    value = F.col("value").cast("string")
    quote = json_value(F.when(F.is_valid_utf8(value), value)).alias("quote")
    quotes = materialize(relayed.select("path", "position", quote))
    arrived = messages.select(quote).groupBy("quote").agg(F.count("*").alias("arrived"))
    counts = quotes.groupBy("quote").agg(F.count("*").alias("landed")).join(arrived, "quote", "left").fillna(0, ["arrived"])
    return quotes.join(counts.where("landed <> arrived"), "quote").select("path", "position", "landed", "arrived")


def consume_once(files: DataFrame) -> DataFrame:
    """Outcome per landing file: ``skipped`` (not a candidate), ``rejected`` (unreadable) or
    ``relayed``, with the number of messages sent for it."""
    name = file_name(F.col("path"))
    cand = is_candidate(name)
    files = files.withColumn("elements", F.when(cand, json_array_elements(F.col("content"))))
    sent = _sent(F.col("elements"))
    return files.select(
        "path",
        F.when(~cand, F.lit("skipped")).when(F.col("elements").isNull(), F.lit("rejected")).otherwise(F.lit("relayed")).alias("outcome"),
        F.coalesce(sent, F.lit(0).cast("bigint")).alias("messages"),
    )


def snapshot_scan(split: DataFrame) -> DataFrame:
    """Quote rows of readable snapshot files: ``path``, ``position`` and the ten quote fields.

    Object elements only; a number field keeps the text it was written with.
    """
    e = snapshot_elements(split).where(F.col("obj"))
    return e.select("path", "position", parse_payload(F.col("raw")).alias("q")).select(
        "path", "position", *[F.col("q").getField(f).alias(f) for f in QUOTE_FIELDS]
    )


def message_sink_rows(scan: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages for quote rows with a rank: key = Rank bytes, value = the ten fields as JSON."""
    return scan.where(F.col("Rank").isNotNull()).select(
        "path",
        "position",
        F.encode(F.col("Rank"), "UTF-8").alias("key"),
        F.encode(encode_json(quote_struct(), keep_nulls=True), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def snapshot_zone_offset(scan: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Clock offset of the crawler that named each file, from the file name and the UUID time of
    its first quote, rounded to the nearest ``step_minutes``."""
    name = file_name(F.col("path"))
    first = scan.where(F.col("position") == 1).select(
        "path", name.alias("_name"), uuid_timestamp(F.col("uuid")).alias("_et")
    )
    stamp = F.regexp_extract(F.col("_name"), r"^([0-9]{8}_[0-9]{6})\.json$", 1)
    named = first.where((stamp != "") & F.col("_et").isNotNull()).withColumn(
        "_wall", stamp_to_instant(stamp, "UTC")
    ).where(F.col("_wall").isNotNull())
    diff_minutes = (F.unix_micros("_wall") - F.unix_micros("_et")) / F.lit(MICROS_PER_MINUTE)
    offset = (F.round(diff_minutes / F.lit(step_minutes), 0) * F.lit(step_minutes)).cast("int")
    return named.select("path", folder_of(F.col("path")).alias("folder"), offset.alias("offset_minutes"))
