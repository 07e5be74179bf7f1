"""Message jobs against plain Python readings of the same records (small table with odd rows)."""

import datetime as dt
import math
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from quoteflow.plans import jobs
from quoteflow.schema import QUOTE_FIELDS
from quoteflow.sources.tables import table_path

EPOCH = dt.datetime(1970, 1, 1)


def _strict(text):
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)), parse_int=str, parse_float=str)
    except ValueError:
        raise


@pytest.fixture(scope="module")
def records(odd):
    t = pq.read_table(table_path(odd, "quote_messages")).to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if r["topic"] == "current_coin_prices_topic" and k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _fields(value):
    """The ten fields as the permissive parser reads them: text, numbers as written, else NULL."""
    if value is None:
        return None
    try:
        obj = _strict(value.decode("utf-8", errors="replace"))
    except ValueError:
        return {f: None for f in QUOTE_FIELDS}
    if not isinstance(obj, dict):
        return {f: None for f in QUOTE_FIELDS}
    out = {}
    for f in QUOTE_FIELDS:
        v = obj.get(f)
        out[f] = v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))
    return out


def _event_time(u):
    if u is None:
        return None
    s = u
    s = s[4:] if s.startswith("urn:") else s
    s = s[5:] if s.startswith("uuid:") else s
    s = s.strip("{}").replace("-", "")
    if not re.fullmatch(r"[0-9a-fA-F]{12}1[0-9a-fA-F]{19}", s):
        return None
    ticks = int(s[13:16] + s[8:12] + s[0:8], 16)
    return EPOCH + dt.timedelta(microseconds=(ticks - 122192928000000000) // 10)


def _reason(r):
    v = r["value"]
    if v is None:
        return "null_value"
    if len(v) == 0:
        return "empty"
    try:
        obj = _strict(v.decode("utf-8", errors="replace"))
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "not_object"
    if _event_time(_fields(v)["uuid"]) is None:
        return "no_event_time"
    return None


def test_uuid_timestamp(spark, odd, records):
    got = {(r.partition, r.offset): r.event_time for r in jobs.uuid_timestamp(spark, odd).collect()}
    want = {(r["partition"], r["offset"]): _event_time((_fields(r["value"]) or {}).get("uuid")) for r in records}
    assert got == want


def test_parse_rejects(spark, odd, records):
    got = {(r.partition, r.offset): r.reason for r in jobs.parse_rejects(spark, odd).collect()}
    want = {(r["partition"], r["offset"]): _reason(r) for r in records if _reason(r)}
    assert got == want


def test_key_rank_mismatch(spark, odd, records):
    got = {(r.partition, r.offset) for r in jobs.key_rank_mismatch(spark, odd).collect()}
    want = set()
    for r in records:
        key = None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
        rank = (_fields(r["value"]) or {}).get("Rank")
        if key != rank:
            want.add((r["partition"], r["offset"]))
    assert got == want


def _money(text, suffix_ok, scale):
    if text is None:
        return None
    t = text.strip()
    t = t[1:] if t.startswith("$") else t
    t = t.lstrip(" ").replace(",", "")
    mult = 0
    if suffix_ok and t[-1:] in ("K", "M", "B", "T"):
        mult = {"K": 3, "M": 6, "B": 9, "T": 12}[t[-1]]
        t = t[:-1]
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", t) or not re.search(r"[0-9]", t):
        return None
    return (Decimal(t).scaleb(mult)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def _pct(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", t) or not re.search(r"[0-9]", t):
        return None
    return Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def test_typed_quotes(spark, odd, records):
    got = {(r.partition, r.offset): r for r in jobs.typed_quotes(spark, odd).collect()}
    assert len(got) == len(records)
    for r in records:
        f = _fields(r["value"]) or {k: None for k in QUOTE_FIELDS}
        g = got[(r["partition"], r["offset"])]
        rank = f["Rank"].strip() if f["Rank"] is not None else None
        assert g.rank == (int(rank) if rank is not None and re.fullmatch(r"[0-9]+", rank) else None)
        assert g.symbol == (f["Symbol"].strip() if f["Symbol"] is not None else None)
        assert g.price == _money(f["Price"], False, 12)
        assert g.market_cap == _money(f["Market Cap"], True, 2)
        assert g.volume == _money(f["Volume"], False, 2)
        assert g.change_24h == _pct(f["Change (24h)"])
        assert g.event_time == _event_time(f["uuid"])


def test_field_quality(spark, odd, records):
    got = {r.field: r for r in jobs.field_quality(spark, odd).collect()}
    objs = []
    for r in records:
        if r["value"] is None or len(r["value"]) == 0:
            continue
        try:
            o = _strict(r["value"].decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if isinstance(o, dict):
            objs.append(_fields(r["value"]))
    for f in QUOTE_FIELDS:
        vals = [o[f] for o in objs]
        g = got[f]
        assert g.rows == len(objs)
        assert g.nulls == sum(v is None for v in vals)
        assert g.na == sum(v == "N/A" for v in vals)
        assert g.blank == sum(v is not None and v.strip() == "" for v in vals)
        assert g.padded == sum(v is not None and v.strip() != "" and v != v.strip() for v in vals)
        assert g.long == sum(v is not None and len(v) > 64 for v in vals)


def test_encode_payload_round_trip(spark, odd, records):
    got = {(r.partition, r.offset): r.json for r in jobs.encode_payload(spark, odd).collect()}
    for r in records:
        f = _fields(r["value"]) or {k: None for k in QUOTE_FIELDS}
        obj = json.loads(got[(r["partition"], r["offset"])])
        assert set(obj) == set(QUOTE_FIELDS) | {"event_time"}
        assert {k: obj[k] for k in QUOTE_FIELDS} == f
        et = _event_time(f["uuid"])
        assert obj["event_time"] == (None if et is None else et.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00")


def test_decode_and_name_symbol(spark, odd, records):
    got = {(r.partition, r.offset): (r.key, r.value) for r in jobs.decode_message(spark, odd).collect()}
    for r in records:
        want = tuple(None if b is None else b.decode("utf-8", errors="replace") for b in (r["key"], r["value"]))
        assert got[(r["partition"], r["offset"])] == want
    pairs = {}
    for r in records:
        f = _fields(r["value"])
        if not f or f["Name"] is None or f["Symbol"] is None or "N/A" in (f["Name"], f["Symbol"]):
            continue
        s, n = f["Symbol"].strip(), f["Name"].strip()
        if s != n:
            pairs[(s, n)] = pairs.get((s, n), 0) + 1
    assert {(r.symbol, r.name): r.quotes for r in jobs.name_symbol_mismatch(spark, odd).collect()} == pairs


def test_late_quotes_and_nodes(spark, odd):
    q = jobs.quotes(spark, odd).toPandas()
    late = {r.quote_id: r.delay_seconds for r in jobs.late_quotes(spark, odd).collect()}
    want = {}
    for r in q.itertuples():
        d = r.timestamp - r.event_time
        if d > dt.timedelta(hours=1):
            want[r.quote_id] = int(d.total_seconds() // 1) if d.microseconds == 0 else int(d // dt.timedelta(seconds=1))
    assert late == want
    nodes = {r.node: (r.quotes, r.symbols) for r in jobs.uuid_node_summary(spark, odd).collect()}
    for node, g in q.groupby("node"):
        assert nodes[node] == (len(g), g.symbol.dropna().nunique())


def test_snapshot_zone_offset(spark, odd):
    files = pq.read_table(table_path(odd, "snapshot_files"), columns=["path", "content"]).to_pylist()
    got = {r.path: (r.folder, r.offset_minutes) for r in jobs.snapshot_zone_offset(spark, odd).collect()}
    want = {}
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        m = re.fullmatch(r"([0-9]{8}_[0-9]{6})\.json", name)
        if not m:
            continue
        try:
            arr = json.loads(f["content"])
        except ValueError:
            continue
        if f["content"][:1] == "﻿" or not isinstance(arr, list) or not arr or not isinstance(arr[0], dict):
            continue
        u = arr[0].get("uuid")
        et = _event_time(u if isinstance(u, str) else None)
        try:
            wall = dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")
        except ValueError:
            continue
        if et is None:
            continue
        minutes = (wall - et).total_seconds() / 60
        q = minutes / 15
        rounded = math.floor(q + 0.5) if q >= 0 else -math.floor(-q + 0.5)
        want[f["path"]] = (f["path"].rsplit("/", 1)[0], int(rounded * 15))
    assert got == want
