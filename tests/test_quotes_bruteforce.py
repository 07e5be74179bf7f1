"""Distributed quote jobs against plain sequential versions, on the small table with odd rows."""

import math

import pandas as pd
import pytest

from quoteflow.operators import analytics as an
from quoteflow.operators import messages as msg
from quoteflow.operators import snapshots as snap
from quoteflow.sources.messages import read_messages
from quoteflow.sources.tables import table_path


@pytest.fixture(scope="module")
def frames(spark, odd):
    m = read_messages(spark, table_path(odd, "quote_messages"))
    typed = msg.typed_quote_rows(m)
    q = msg.dedupe_resent(typed).cache()
    return m, typed.toPandas(), q, q.toPandas()


def _brute_dedupe(typed):
    t = typed[typed.event_time.notna()].sort_values(["timestamp", "partition", "offset"])
    first = t.groupby("quote_id", as_index=False).first()
    first["copies"] = t.groupby("quote_id").size().values
    return first


def test_dedupe_matches_and_laws(frames):
    _, typed, _, got = frames
    want = _brute_dedupe(typed)
    assert got.quote_id.is_unique
    assert got.copies.sum() == typed.event_time.notna().sum()
    merged = want.merge(got, on="quote_id", suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    assert (merged.partition_w == merged.partition_g).all() and (merged.offset_w == merged.offset_g).all()
    assert (merged.copies_w == merged.copies_g).all()


def test_hourly_ohlc(frames):
    _, _, q, qp = frames
    got = an.hourly_ohlc(q).toPandas()
    rows = qp[qp.symbol.notna() & qp.price.notna()].copy()
    rows["hour_start"] = rows.event_time.dt.floor("h")
    want = []
    for (s, h), g in rows.groupby(["symbol", "hour_start"]):
        g = g.sort_values(["event_time", "quote_id"])
        want.append((s, h, g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1], len(g)))
    want = pd.DataFrame(want, columns=got.columns)
    key = ["symbol", "hour_start"]
    a = got.sort_values(key).reset_index(drop=True)
    b = want.sort_values(key).reset_index(drop=True)
    assert a.equals(b.astype(a.dtypes.to_dict()))


def test_rank_moves(frames):
    _, _, q, qp = frames
    got = an.rank_moves(q).toPandas().set_index("quote_id")
    rows = qp[qp.symbol.notna() & qp["rank"].notna()].sort_values(["symbol", "event_time", "quote_id"])
    rows["prev"] = rows.groupby("symbol")["rank"].shift()
    assert len(got) == len(rows)
    for r in rows.itertuples():
        g = got.loc[r.quote_id]
        if pd.isna(r.prev):
            assert pd.isna(g.prev_rank) and pd.isna(g.move)
        else:
            assert g.prev_rank == r.prev and g.move == r.prev - r.rank


def test_activity_sessions(frames):
    _, _, q, qp = frames
    got = an.activity_sessions(q).toPandas()
    rows = qp[qp.symbol.notna()].sort_values(["symbol", "event_time", "quote_id"])
    want = []
    for s, g in rows.groupby("symbol"):
        times = list(g.event_time)
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > pd.Timedelta(minutes=30):
                want.append((s, times[start], times[i - 1], i - start))
                start = i
    want = pd.DataFrame(want, columns=["symbol", "first_time", "last_time", "quotes"])
    key = ["symbol", "first_time"]
    a = got.sort_values(key).reset_index(drop=True)
    b = want.sort_values(key).reset_index(drop=True)
    assert a.equals(b.astype(a.dtypes.to_dict()))


def test_snapshot_rebuild(frames):
    _, _, q, qp = frames
    got = snap.snapshot_rebuild(q).toPandas()
    want = []
    for node, g in qp.sort_values(["node", "event_time", "quote_id"]).groupby("node"):
        rows = g.to_dict("records")
        cur = [rows[0]]
        for prev, r in zip(rows, rows[1:]):
            if r["event_time"] - prev["event_time"] > pd.Timedelta(seconds=1):
                want.append((node, cur))
                cur = []
            cur.append(r)
        want.append((node, cur))
    assert len(got) == len(want)
    idx = got.set_index(["node", "start_time"])
    for node, rows in want:
        g = idx.loc[(node, rows[0]["event_time"])]
        ranks = [r["rank"] for r in rows]
        known = [int(x) for x in ranks if not pd.isna(x)]
        complete = len(known) == len(rows) and sorted(known) == list(range(1, len(rows) + 1))
        assert g.quotes == len(rows) and g.end_time == rows[-1]["event_time"]
        assert g.ranks == len(set(known)) and bool(g.complete) == complete
        tops = {r["symbol"] for r in rows if not pd.isna(r["rank"]) and r["rank"] == 1}
        want_top = next(iter(tops)) if len(tops) == 1 and None not in tops else None
        assert (g.top_symbol if isinstance(g.top_symbol, str) else None) == want_top


def test_change_check(frames):
    _, _, q, qp = frames
    got = an.change_check(q).toPandas().set_index("quote_id")
    base = qp[qp.symbol.notna() & qp.price.notna()]
    probes = qp[qp.symbol.notna() & qp.price.notna() & qp.change_24h.notna()]
    count = 0
    for p in probes.itertuples():
        hi = p.event_time - pd.Timedelta(hours=24)
        lo = hi - pd.Timedelta(hours=1)
        c = base[(base.symbol == p.symbol) & (base.event_time <= hi) & (base.event_time >= lo)]
        if c.empty:
            assert p.quote_id not in got.index
            continue
        c = c.sort_values(["event_time", "quote_id"], ascending=[False, True]).iloc[0]
        obs = (float(p.price) / float(c.price) - 1) * 100
        g = got.loc[p.quote_id]
        assert math.isclose(g.observed_24h, obs, rel_tol=1e-9, abs_tol=1e-9)
        count += 1
    assert count == len(got)


def test_price_outliers(frames):
    _, _, q, qp = frames
    got = an.price_outliers(q).toPandas()
    rows = qp[qp.symbol.notna() & (qp.price > 0)].copy()
    rows["hour"] = rows.event_time.dt.floor("h")
    want = set()
    for _, g in rows.groupby(["symbol", "hour"]):
        if len(g) < 5:
            continue
        prices = sorted(g.price)
        ref = prices[(len(prices) + 1) // 2 - 1]
        for r in g.itertuples():
            ratio = float(r.price) / float(ref)
            if ratio > 2 or ratio < 0.5:
                want.add(r.quote_id)
    assert set(got.quote_id) == want


def test_top_movers(frames):
    _, _, q, qp = frames
    got = an.top_movers_daily(q).toPandas()
    rows = qp[qp.symbol.notna() & qp.change_24h.notna()].copy()
    rows["day"] = rows.event_time.dt.date
    last = rows.sort_values(["event_time", "quote_id"]).groupby(["day", "symbol"], as_index=False).last()
    for day, g in last.groupby("day"):
        gain = g.sort_values(["change_24h", "symbol"], ascending=[False, True]).symbol.head(5).tolist()
        lose = g.sort_values(["change_24h", "symbol"], ascending=[True, True]).symbol.head(5).tolist()
        gd = got[(got.day == day)]
        assert gd[gd.side == "gainers"].sort_values("pos").symbol.tolist() == gain
        assert gd[gd.side == "losers"].sort_values("pos").symbol.tolist() == lose


def test_crawl_chain_walk(spark, odd):
    from quoteflow.plans import jobs

    pages = jobs.pages(spark, odd).select("crawl_id", "page_no", "url").toPandas()
    links = jobs.next_page_links(spark, odd).toPandas()
    got = {r.crawl_id: (r.pages_reached, r.last_page_no, r.end) for r in jobs.crawl_chain(spark, odd).collect()}
    nxt = {(r.crawl_id, r.page_no): r.next_url.split("#")[0] for r in links.itertuples()}
    by_url = {}
    for r in pages.sort_values("page_no").itertuples():
        by_url.setdefault((r.crawl_id, r.url), r.page_no)
    want = {}
    for crawl in pages[pages.page_no == 1].crawl_id.unique():
        cur, seen = 1, [1]
        while True:
            if (crawl, cur) not in nxt:
                want[crawl] = (len(seen), cur, "last")
                break
            succ = by_url.get((crawl, nxt[(crawl, cur)]))
            if succ is None:
                want[crawl] = (len(seen), cur, "missing")
                break
            if succ in seen:
                want[crawl] = (len(seen), cur, "loop")
                break
            cur = succ
            seen.append(succ)
    assert got == want


def test_stored_quote_table(spark, odd, frames):
    from pyspark.sql import functions as F

    from quoteflow.operators import analytics as an
    from quoteflow.plans import jobs

    _, _, q, _ = frames
    stored = jobs.quotes_table(spark, odd)
    assert stored.drop("day").exceptAll(q.select(*[c for c in stored.columns if c != "day"])).count() == 0
    assert stored.count() == q.count()
    one_day = stored.where(F.col("day") == stored.agg(F.min("day")).first()[0])
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
    assert an.hourly_ohlc(stored).exceptAll(an.hourly_ohlc(q)).count() == 0
