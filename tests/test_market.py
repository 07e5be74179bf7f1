"""Market-wide jobs and each asset's larger moves against plain sequential versions."""

import random
import tracemalloc
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from quoteflow.operators import market as mk
from quoteflow.operators import messages as msg
from quoteflow.sources.messages import read_messages
from quoteflow.sources.tables import table_path

SCHEMA = "symbol string, event_time timestamp, quote_id string, price decimal(38,12), market_cap decimal(38,2)"


@pytest.fixture(scope="module", params=["stored", "made up"])
def quotes(request, spark, odd):
    if request.param == "stored":
        rows = msg.quotes(read_messages(spark, table_path(odd, "quote_messages")))
        rows = rows.select("symbol", "event_time", "quote_id", "price", "market_cap").persist()
    else:
        # Walks of large steps with equal times and prices, gaps of days, and prices of many digits.
        r, out = random.Random(4), []
        for symbol in ["A", "B", "a", "C", "N/A", None, "flat", "once"]:
            price, at = Decimal("12345678901234567890.123456789012" if symbol == "C" else "20"), datetime(2026, 3, 2, 21)
            for i in range(1 if symbol == "once" else 150):
                at += timedelta(minutes=r.choice([0, 1, 7, 30, 200, 2000]) if i % 40 else 3000)
                if symbol != "flat":
                    price = (price * r.choice([95, 97, 100, 100, 103, 105]) / 100).quantize(Decimal("1e-12"), context=mk.EXACT)
                cap = r.choice([None, Decimal(0), Decimal(r.randint(1, 9)) / 100, Decimal("99999999999999999999.25")])
                out.append((symbol, at, f"{r.getrandbits(32):08x}-{i}", r.choice([price] * 9 + [None, Decimal(0)]), cap))
        r.shuffle(out)
        rows = spark.createDataFrame(out, SCHEMA).repartition(5).persist()
    return rows, [r for r in rows.collect() if r["symbol"] not in (None, "N/A")]


def by_symbol(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["event_time"], r["quote_id"])):
        out[r["symbol"]].append(r)
    return out


def close(a, b):
    return abs(a - b) <= 1e-9 * max(1, abs(b))


def test_price_alerts(quotes):
    df, rows = quotes
    want = {}
    for symbol, own in by_symbol(r for r in rows if r["price"]).items():
        base = own[0]["price"]
        for r in own[1:]:
            if abs(Fraction(r["price"]) - Fraction(base)) * 100 >= 5 * Fraction(base):
                want[r["quote_id"]] = (symbol, r["event_time"], base, r["price"])
                base = r["price"]
    got = {r["quote_id"]: r for r in mk.price_alerts(df).collect()}
    assert {k: (r["symbol"], r["event_time"], r["base_price"], r["price"]) for k, r in got.items()} == want and want
    assert all(close(r["move"], float(Fraction(r["price"]) / Fraction(r["base_price"]) - 1) * 100) for r in got.values())


def test_max_drawdown(quotes):
    df, rows = quotes
    want = {}
    for symbol, own in by_symbol(r for r in rows if r["price"]).items():
        falls = [
            (Fraction(t["price"]) / Fraction(p["price"]), j, i)
            for j, t in enumerate(own) for i, p in enumerate(own[:j]) if t["price"] < p["price"]
        ]
        if falls:
            ratio, j, i = min(falls)
            peak, trough = own[i], own[j]
            back = next((r["event_time"] for r in own[j + 1 :] if r["price"] >= peak["price"]), None)
            want[symbol] = (peak["event_time"], peak["price"], trough["event_time"], trough["price"], back), float(1 - ratio) * 100
    got = {r["symbol"]: r for r in mk.max_drawdown(df).collect()}
    assert {k: tuple(r)[2:] for k, r in got.items()} == {k: v for k, (v, _) in want.items()} and want
    assert all(close(r["drawdown"], want[k][1]) for k, r in got.items())


def peak_kb(run):
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / 1000


def test_exits_of_a_slice():
    """A slice of any size passes by price by price, and tells what becomes of any base."""
    r = random.Random(1)
    for n in (1, 2, 40, 400):
        prices = [Decimal(r.randint(80, 125)) / r.choice([1, 1, 3]) for _ in range(n)]
        effect = mk.exits(iter(prices), Decimal(5))
        for base in map(Decimal, range(20, 140)):
            hits = mk.alerts_after(prices, base, Decimal(5))
            end = next((end for price, end in effect if mk.moved(price, base, Decimal(5))), base)
            assert end == (prices[hits[-1]] if hits else base)
    assert peak_kb(lambda: mk.exits((Decimal(100 + i % 7) for i in range(20_000)), Decimal(5))) < 100


def test_deepest_fall_of_a_slice():
    quotes = lambda: ({"at": i, "quote_id": str(i), "price": Decimal(100 - i % 7)} for i in range(20_000))
    assert peak_kb(lambda: mk.deepest(quotes())) < 100
    assert (fall := mk.deepest(quotes()))["peak_at"] == 0 and fall["trough_at"] == 6


def test_market_cap_hourly(quotes):
    df, rows = quotes
    hours, caps, want = defaultdict(list), {}, []
    for r in sorted((r for r in rows if r["market_cap"] is not None), key=lambda r: (r["event_time"], r["quote_id"])):
        hours[r["event_time"].replace(minute=0, second=0, microsecond=0)].append(r)
    for hour, own in sorted(hours.items()):
        caps |= {r["symbol"]: r["market_cap"] for r in own}
        want.append((hour, sum(map(Fraction, caps.values())), len(caps), len({r["symbol"] for r in own})))
    got = sorted((r["hour_start"], Fraction(r["total_cap"]), r["symbols"], r["quoted"]) for r in mk.market_cap_hourly(df).collect())
    assert got == want


@pytest.mark.parametrize("n", [2, 20])
def test_market_index(quotes, n):
    df, rows = quotes
    days, last, want, basket, value = defaultdict(list), {}, [], None, 1000.0
    for r in sorted((r for r in rows if r["price"] and r["market_cap"]), key=lambda r: (r["event_time"], r["quote_id"])):
        days[r["event_time"].date()].append(r)
    for day, own in sorted(days.items()):
        last |= {r["symbol"]: r for r in own}
        if basket:
            total = sum(Fraction(r["market_cap"]) for r in basket)
            value *= float(sum(Fraction(r["market_cap"]) * Fraction(last[r["symbol"]]["price"]) / Fraction(r["price"]) for r in basket) / total)
        basket = sorted(last.values(), key=lambda r: (-r["market_cap"], r["symbol"]))[:n]
        want.append((day, value, len(basket), sum(Fraction(r["market_cap"]) for r in basket)))
    got = sorted(map(tuple, mk.market_index(df, n).collect()))
    assert [(d, a, Fraction(c)) for d, _, a, c in got] == [(d, a, c) for d, _, a, c in want]
    assert all(close(g[1], w[1]) for g, w in zip(got, want)) and isinstance(got[0][0], date)


def test_without_quotes(quotes):
    df = quotes[0].where("false")
    for job in (mk.price_alerts, mk.max_drawdown, mk.market_cap_hourly, mk.market_index):
        assert job(df).count() == 0


def test_price_alerts_survive_restarts(quotes, spark, tmp_path):
    """Three runs of one stream, with late quotes in the second, give what the batch job gives."""
    from quoteflow.streaming.quotes import price_alerts_stream

    df, rows = quotes
    day = timedelta(days=1)
    rows = sorted((tuple(r) for r in rows), key=lambda r: (r[1] + day * (hash(r[2]) % 3), r[2]))
    end = [("A", datetime(2030, 1, 1), "end", Decimal(1), None)]
    for part in (rows[: len(rows) // 2], rows[len(rows) // 2 :], end):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in").withWatermark("event_time", "60 days")
        query = price_alerts_stream(stream).writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
        query.format("parquet").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out")
    want = mk.price_alerts(df)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
