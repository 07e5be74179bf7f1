"""The market as a whole, and each asset's larger moves.

Every function takes de-duplicated typed quotes (:func:`quoteflow.operators.messages.quotes`).  Quotes without a symbol,
or with the symbol ``N/A``, belong to no asset and are left out.

Steps that depend on what happened to an asset before run on *slices*, its quotes of one hour.  A first pass says what each
slice does to whatever enters it, a pass over these short statements finds what does enter it, and a second
pass over the slices gives the results.  So an asset with very many quotes is spread over its hours.  The passes take
quotes one after another (:func:`quoteflow.operators.ordered.in_order`), so a slice may hold any number of them.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from decimal import Context, Decimal, localcontext
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import MICROS_PER_HOUR, floor_micros, utc_day, utc_hour_start
from quoteflow.operators.ordered import in_order
from quoteflow.session import materialize

#: Enough digits for products of two prices.
EXACT = Context(prec=100)
PRICE = "decimal(38,12)"
FALL = f"drawdown double, peak_at long, peak_price {PRICE}, trough_at long, trough_id string, trough_price {PRICE}"


def of_assets(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("symbol").isNotNull() & (F.col("symbol") != "N/A"))


def priced(quotes: DataFrame) -> DataFrame:
    """``symbol, hour, given, at, quote_id, price`` of the quotes with a price above zero.

    ``at`` is the time in microseconds since 1970 and ``hour`` that in hours.  ``given`` is 1; a row with 0, which comes first
    in its slice, stands for what happened before."""
    rows = of_assets(quotes).where(F.col("price") > 0)
    hour = floor_micros(F.col("event_time"), MICROS_PER_HOUR).alias("hour")
    return materialize(rows.select("symbol", hour, F.lit(1).alias("given"), F.unix_micros("event_time").alias("at"), "quote_id", "price"))


def market_cap_hourly(quotes: DataFrame) -> DataFrame:
    """For each UTC hour with a market cap: the sum of all assets' latest ones, their number, and how many were quoted
    in the hour itself.

    Each asset adds its change since it was last quoted to its hour, and the changes add up over the hours."""
    rows = of_assets(quotes).where(F.col("market_cap").isNotNull())
    hour = utc_hour_start(F.col("event_time")).alias("hour_start")
    last = rows.groupBy("symbol", hour).agg(F.max(F.struct("event_time", "quote_id", "market_cap"))["market_cap"].alias("cap"))
    before = F.lag("cap").over(Window.partitionBy("symbol").orderBy("hour_start"))
    zero = F.lit(0).cast("decimal(38,2)")
    changes = last.select("hour_start", (F.col("cap") - F.coalesce(before, zero)).alias("change"), before.isNull().cast("long").alias("new"))
    hours = changes.groupBy("hour_start").agg(F.sum("change").alias("change"), F.sum("new").alias("new"), F.count("*").alias("quoted"))
    # One row per hour, so the running totals are a short list.
    so_far = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("change").over(so_far).cast("decimal(38,2)").alias("total_cap")
    return hours.select("hour_start", total, F.sum("new").over(so_far).alias("symbols"), "quoted")


def market_index(quotes: DataFrame, n: int = 20, start: float = 1000.0) -> DataFrame:
    """A daily index over the ``n`` assets with the largest market cap at the end of the previous day.

    Assets keep their last price and market cap until quoted again.  The index moves by the mean price change of the
    previous day's basket, weighted by market cap.  ``basket_cap`` is the exact sum over the day's own basket of ``assets``.
    """
    rows = of_assets(quotes).where((F.col("price") > 0) & (F.col("market_cap") > 0))
    last = F.max(F.struct("event_time", "quote_id", "price", "market_cap")).alias("last")
    closes = materialize(rows.groupBy(utc_day(F.col("event_time")).alias("day"), "symbol").agg(last))
    days = closes.select("day").distinct().withColumn("next", F.lead("day").over(Window.orderBy("day")))
    # A close holds for every listed day before the asset's next one.
    until = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    held = closes.select("symbol", F.col("day").alias("since"), until.alias("until"), "last.price", "last.market_cap")
    end = F.coalesce(F.date_sub("until", 1), F.lit(closes.agg(F.max("day")).first()[0]).cast("date"))
    held = held.select(F.explode(F.sequence("since", end)).alias("day"), "symbol", "price", "market_cap")
    held = materialize(held.join(days.select("day"), "day"))
    largest = Window.partitionBy("day").orderBy(F.desc("market_cap"), "symbol")
    basket = held.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= n).drop("place").join(days, "day")
    sizes = basket.groupBy("day").agg(F.count("*").alias("assets"), F.sum("market_cap").cast("decimal(38,2)").alias("basket_cap"))
    now = held.select(F.col("day").alias("next"), "symbol", F.col("price").alias("now"))
    weight = F.col("market_cap").cast("double")
    gain = F.sum(weight * F.col("now").cast("double") / F.col("price").cast("double")) / F.sum(weight)
    gains = basket.join(now, ["next", "symbol"]).groupBy(F.col("next").alias("day")).agg(gain.alias("gain"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.lit(start) * F.product(F.coalesce("gain", F.lit(1.0))).over(so_far)
    return sizes.join(gains, "day", "left").select("day", value.alias("index_value"), "assets", "basket_cap")


def moved(price: Decimal, base: Decimal, limit: Decimal) -> bool:
    return abs(price - base) * 100 >= limit * base


def alerts_after(prices: Sequence[Decimal], base: Decimal | None, limit: Decimal) -> list[int]:
    """Places of the prices that raise an alert, each of which becomes the next base."""
    out = []
    for i, price in enumerate(prices):
        if base is None:
            base = price
        elif moved(price, base, limit):
            out.append(i)
            base = price
    return out


def exits(prices: Iterable[Decimal], limit: Decimal) -> list[tuple[Decimal, Decimal]]:
    """What a slice does to any base: pairs of a price and the base in force at the end if that price raises the slice's
    first alert.

    Only prices above or below all before them can be the first to move far enough from a base.  Each of them starts as a
    base of its own; those that a later price moves away from become one.
    """
    firsts: list[Decimal] = []
    bases: list[Decimal] = []  # in force now, ascending
    starts: dict[Decimal, list[int]] = {}  # the places in ``firsts`` that led to each
    low = high = None
    for price in prices:
        left = []
        # The bases farthest from a price are the lowest and the highest.
        while bases and moved(price, bases[-1], limit):
            left.append(bases.pop())
        below = 0
        while below < len(bases) and moved(price, bases[below], limit):
            below += 1
        left += bases[:below]
        del bases[:below]
        first = low is None or price < low or price > high
        if not (left or first):
            continue
        if price not in starts:
            insort(bases, price)
        led = starts.pop(price, [])
        for base in left:
            more = starts.pop(base)
            led, more = (led, more) if len(led) >= len(more) else (more, led)
            led += more
        if first:
            led.append(len(firsts))
            firsts.append(price)
            low, high = min(price, low or price), max(price, high or price)
        starts[price] = led
    ends = {i: base for base, led in starts.items() for i in led}
    return [(price, ends[i]) for i, price in enumerate(firsts)]


def price_alerts(quotes: DataFrame, limit: str = "5") -> DataFrame:
    """Quotes whose price differs from the asset's base by at least ``limit`` percent of it.

    The base is the price of the asset's last alert, and before that its first price.
    """
    share = Decimal(limit)
    rows = priced(quotes)
    sliced, by_time = ["symbol", "hour"], ["given", "at", "quote_id", "price"]

    def effects(rows: Iterator[tuple]) -> Iterator[tuple]:
        with localcontext(EXACT):
            for (symbol, hour), own in groupby(rows, itemgetter(0, 1)):
                for place, (price, base) in enumerate(exits((price for *_, price in own), share)):
                    yield symbol, hour, place, price, base

    def entering(rows: Iterator[tuple]) -> Iterator[tuple]:
        with localcontext(EXACT):
            for symbol, own in groupby(rows, itemgetter(0)):
                base = None
                for hour, effect in groupby(own, itemgetter(1)):
                    if base is not None:
                        yield symbol, hour, 0, 0, "", base
                    base = next((end for *_, price, end in effect if base is None or moved(price, base, share)), base)

    def raised(rows: Iterator[tuple]) -> Iterator[tuple]:
        with localcontext(EXACT):
            for (symbol, _), own in groupby(rows, itemgetter(0, 1)):
                base = next(own)[-1]
                for *_, at, quote_id, price in own:
                    if moved(price, base, share):
                        yield quote_id, symbol, at, base, price
                        base = price

    effect = in_order(rows, sliced, by_time, effects, f"symbol string, hour long, place int, price {PRICE}, base {PRICE}")
    bases = in_order(effect, ["symbol"], ["hour", "place"], entering, rows.schema)
    found = in_order(rows.union(bases), sliced, by_time, raised, f"quote_id string, symbol string, at long, base_price {PRICE}, price {PRICE}")
    move = (F.col("price").cast("double") / F.col("base_price").cast("double") - 1) * 100
    return found.select("quote_id", "symbol", F.timestamp_micros("at").alias("event_time"), "base_price", "price", move.alias("move"))


def deeper(a: dict, b: dict | None) -> bool:
    """Whether fall ``a`` is larger than ``b``; of equal ones, the earlier trough and then the earlier peak counts."""
    if b is None:
        return True
    x, y = a["trough_price"] * b["peak_price"], b["trough_price"] * a["peak_price"]
    return x < y or x == y and (a["trough_at"], a["trough_id"], a["peak_at"]) < (b["trough_at"], b["trough_id"], b["peak_at"])


def deepest(quotes: Iterable[dict]) -> dict | None:
    """The largest fall among quotes in order of time."""
    best = peak = None
    for q in quotes:
        if peak is None or q["price"] > peak["price"]:
            peak = q
        elif q["price"] < peak["price"]:
            fall = {
                "drawdown": float((peak["price"] - q["price"]) * 100 / peak["price"]),
                "peak_at": peak["at"], "peak_price": peak["price"],
                "trough_at": q["at"], "trough_id": q["quote_id"], "trough_price": q["price"],
            }
            best = fall if deeper(fall, best) else best
    return best


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Each asset's largest fall in percent, from a peak to a later trough, and when the peak's price was next reached."""
    rows = priced(quotes)
    # The first of the highest prices: the least in falling order of price.
    top = rows.groupBy("symbol", "hour").agg(F.min(F.struct((-F.col("price")).alias("below"), "at")).alias("top"))
    before = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = top.withColumn("top", F.min("top").over(before)).where("top IS NOT NULL")
    peaks = peaks.select("symbol", "hour", F.lit(0).alias("given"), "top.at", F.lit("").alias("quote_id"), (-F.col("top.below")).alias("price"))

    def fall(rows: Iterator[tuple]) -> Iterator[tuple]:
        with localcontext(EXACT):
            for (symbol, _), own in groupby(rows, itemgetter(0, 1)):
                if found := deepest({"at": at, "quote_id": quote_id, "price": price} for *_, at, quote_id, price in own):
                    yield symbol, *found.values()

    def largest(rows: Iterator[tuple]) -> Iterator[tuple]:
        with localcontext(EXACT):
            for symbol, own in groupby(rows, itemgetter(0)):
                best = None
                for _, *values in own:
                    found = dict(zip(names, values))
                    best = found if deeper(found, best) else best
                yield symbol, *best.values()

    schema = f"symbol string, {FALL}"
    names = [field.split()[0] for field in FALL.split(", ")]
    falls = in_order(rows.union(peaks), ["symbol", "hour"], ["given", "at", "quote_id", "price"], fall, schema)
    falls = materialize(in_order(falls, ["symbol"], ["trough_at"], largest, schema))
    after = F.struct("at", "quote_id") > F.struct(F.col("trough_at").alias("at"), F.col("trough_id").alias("quote_id"))
    back = rows.join(falls, "symbol").where(after & (F.col("price") >= F.col("peak_price"))).groupBy("symbol").agg(F.min("at").alias("back_at"))
    return falls.join(back, "symbol", "left").select(
        "symbol",
        "drawdown",
        F.timestamp_micros("peak_at").alias("peak_time"),
        "peak_price",
        F.timestamp_micros("trough_at").alias("trough_time"),
        "trough_price",
        F.timestamp_micros("back_at").alias("recovered_at"),
    )
