"""More analytics against plain pandas versions on the small table with odd rows."""

import math

import numpy as np
import pandas as pd
import pytest

from quoteflow.operators import analytics as an
from quoteflow.operators import messages as msg
from quoteflow.operators import snapshots as snap
from quoteflow.sources.messages import read_messages
from quoteflow.sources.tables import table_path


@pytest.fixture(scope="module")
def qq(spark, odd):
    q = msg.quotes(read_messages(spark, table_path(odd, "quote_messages"))).cache()
    return q, q.toPandas()


def _day(ts):
    return ts.dt.date


def test_volatility(qq):
    q, qp = qq
    got = {(r.symbol, r.day): (r.vol, r.returns) for r in an.volatility_daily(q).collect()}
    rows = qp[qp.symbol.notna() & (qp.price > 0)].copy()
    rows["day"] = _day(rows.event_time)
    want = {}
    for (s, d), g in rows.sort_values(["event_time", "quote_id"]).groupby(["symbol", "day"]):
        p = g.price.astype(float).to_numpy()
        r = np.log(p[1:] / p[:-1])
        if len(r) >= 2:
            want[(s, d)] = (float(np.std(r, ddof=1)), len(r))
    assert set(got) == set(want)
    for k, (v, n) in want.items():
        assert got[k][1] == n and math.isclose(got[k][0], v, rel_tol=1e-9, abs_tol=1e-12)


def test_sliding_average_and_turnover(qq):
    q, qp = qq
    got = {(r.symbol, r.window_start): (r.avg_price, r.quotes) for r in an.sliding_price_average(q).collect()}
    rows = qp[qp.symbol.notna() & qp.price.notna()]
    want = {}
    for r in rows.itertuples():
        base = r.event_time.floor("15min")
        for k in range(4):
            s = base - pd.Timedelta(minutes=15 * k)
            want.setdefault((r.symbol, s.to_pydatetime()), []).append(float(r.price))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][1] == len(v) and math.isclose(got[k][0], sum(v) / len(v), rel_tol=1e-9)
    turn = {(r.symbol, r.day): (r.turnover, r.quotes) for r in an.volume_to_cap(q).collect()}
    t = qp[qp.symbol.notna() & qp.volume.notna() & (qp.market_cap > 0)].copy()
    t["day"] = _day(t.event_time)
    t["ratio"] = t.volume.astype(float) / t.market_cap.astype(float)
    for (s, d), g in t.groupby(["symbol", "day"]):
        assert turn[(s, d)][1] == len(g) and math.isclose(turn[(s, d)][0], g.ratio.mean(), rel_tol=1e-9)
    assert len(turn) == t.groupby(["symbol", "day"]).ngroups


def test_peg_and_quantiles(qq):
    q, qp = qq
    rows = qp[qp.symbol.notna() & qp.price.notna()].copy()
    rows["day"] = _day(rows.event_time)
    pegged = set()
    for s, g in rows.groupby("symbol"):
        p = sorted(g.price)
        med = p[(len(p) + 1) // 2 - 1]
        if 0.98 <= float(med) <= 1.02:
            pegged.add(s)
    got = {(r.symbol, r.day): (r.max_deviation, r.quotes) for r in an.stable_peg_deviation(q).collect()}
    assert {s for s, _ in got} == pegged
    for (s, d), g in rows[rows.symbol.isin(pegged)].groupby(["symbol", "day"]):
        assert got[(s, d)] == (max(abs(x - 1) for x in g.price), len(g))
    quant = {(r.symbol, r.day): r for r in an.approx_price_quantiles(q).collect()}
    for (s, d), g in rows.groupby(["symbol", "day"]):
        p = sorted(float(x) for x in g.price)
        n = len(p)
        r = quant[(s, d)]
        assert r.quotes == n
        for value, frac in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, x in enumerate(p) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_and_heavy_keys(spark, odd, qq):
    from quoteflow.plans import jobs

    q, qp = qq
    rows = qp[qp.symbol.notna()].copy()
    rows["day"] = _day(rows.event_time)
    est = {r.day: (r.symbols_est, r.quotes) for r in an.approx_distinct_symbols(q).collect()}
    for d, g in rows.groupby("day"):
        exact = g.symbol.nunique()
        assert abs(est[d][0] - exact) <= 0.1 * exact and est[d][1] == len(g)
    dec = jobs.decode_message(spark, odd).toPandas()
    n = len(dec)
    counts = dec.key.value_counts(dropna=False)
    got = {r.key: r.messages_est for r in jobs.heavy_keys(spark, odd).collect()}
    for k, c in counts.items():
        key = None if (k is None or (isinstance(k, float) and math.isnan(k))) else k
        if c >= 0.05 * n:
            assert key in got and abs(got[key] - c) <= 0.01 * n
        if c < 0.04 * n:
            assert key not in got


def test_correlation_matches_pandas(qq):
    q, _ = qq
    ohlc = an.hourly_ohlc(q).toPandas()
    got = {(r.symbol_a, r.symbol_b): (r.corr, r.hours) for r in an.return_correlation(an.hourly_ohlc(q)).collect()}
    ohlc = ohlc[ohlc.close > 0]
    close = ohlc.pivot_table(index="hour_start", columns="symbol", values="close", aggfunc="first").astype(float)
    full = close.reindex(pd.date_range(close.index.min(), close.index.max(), freq="h"))
    ret = np.log(full / full.shift(1))
    names = sorted(ret.columns)
    want = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = ret[[a, b]].dropna()
            if len(both) >= 24:
                x, y = both[a].to_numpy(), both[b].to_numpy()
                c = None if np.std(x) == 0 or np.std(y) == 0 else float(np.corrcoef(x, y)[0, 1])
                want[(a, b)] = (c, len(both))
    assert set(got) == set(want)
    for k, (c, h) in want.items():
        assert got[k][1] == h
        if c is None:
            assert got[k][0] is None
        else:
            assert math.isclose(got[k][0], c, rel_tol=1e-6, abs_tol=1e-9)


def test_correlation_is_the_same_for_any_size_of_tiles(qq):
    ohlc = an.hourly_ohlc(qq[0])
    whole, tiled = (
        {(r.symbol_a, r.symbol_b): (r.corr, r.hours) for r in an.return_correlation(ohlc, 3, size).collect()} for size in (10_000, 7)
    )
    assert whole and whole.keys() == tiled.keys()
    for pair, (corr, hours) in whole.items():
        assert tiled[pair][1] == hours and (corr is None) == (tiled[pair][0] is None)
        assert corr is None or tiled[pair][0] == pytest.approx(corr, abs=1e-6)


def test_outages_dominance_entries(qq):
    q, qp = qq
    s = snap.snapshot_rebuild(q).toPandas().sort_values(["node", "start_time"])
    out = {(r.node, r.gap_start): r.minutes for r in snap.crawler_outages(snap.snapshot_rebuild(q)).collect()}
    want = {}
    for node, g in s.groupby("node"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            d = g.start_time[i] - g.start_time[i - 1]
            if d > pd.Timedelta(minutes=10):
                want[(node, g.end_time[i - 1].to_pydatetime())] = int(d // pd.Timedelta(minutes=1))
    assert out == want
    dom = snap.market_dominance(snap.snapshot_rebuild(q)).toPandas()
    assert (dom.share > 0).all() and (dom.share <= 1).all()
    ee = snap.entries_exits(q).toPandas()
    assert set(ee.change) <= {"entered", "left"}
