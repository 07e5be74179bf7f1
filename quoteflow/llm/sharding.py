"""Shards along a Hilbert curve through several metadata columns.

Rows that are close on the curve are close in every dimension, so each shard, and each file within it,
covers a small box of the metadata space and readers that filter on any of the columns skip most files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import documents, identity
from quoteflow.session import materialize

#: Cells per dimension, as a power of two.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates below 2^bits.

    From the highest bit down, each coordinate bit either inverts the lower bits of the first coordinate or
    exchanges them with its own; the Gray code of the result, read across the dimensions, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            on = (x[i] >> bit & 1).astype(bool)
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | row >> bit & 1
    return index


def number_cuts(rows: DataFrame, number: Column) -> list[float]:
    marks = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    return rows.agg(F.percentile_approx(number, marks)).first()[0] or []


def text_cuts(rows: DataFrame, value: Column) -> list[bytes]:
    """The values, whole, at which the sorted rows pass another of 2^BITS equal parts."""
    counts = rows.select(value.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    counts = counts.repartitionByRange("value").sortWithinPartitions("value")
    counts = materialize(counts.withColumn("part", F.spark_partition_id()))
    starts, total = {}, 0
    for part, n in sorted(counts.groupBy("part").agg(F.sum("n")).collect()):
        starts[part] = total
        total += n

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for pdf in batches:
            if len(pdf):
                before = starts[int(pdf["part"].iloc[0])] if before is None else before
                ends = before + pdf["n"].cumsum()
                yield pdf.loc[ends * (1 << BITS) // total > (ends - pdf["n"]) * (1 << BITS) // total, ["value"]]
                before = int(ends.iloc[-1])

    return [bytes(r["value"]) for r in counts.mapInPandas(passing, "value binary").collect()]


def cell(rows: DataFrame, dimension: str) -> Column:
    """The cell of a column's value, in the order of its values.  NULL comes first."""
    column, kind = F.col(f"`{dimension}`"), dict(rows.dtypes)[dimension]
    if kind in ("string", "binary"):
        value = column.cast("binary")
        cuts = text_cuts(rows, value)
    else:
        value = F.coalesce(column.cast("timestamp" if kind == "date" else kind).cast("double"), F.lit(float("-inf")))
        cuts = number_cuts(rows, value)
    return sum((F.coalesce(value > F.lit(cut), F.lit(False)).cast("int") for cut in sorted(set(cuts))), F.lit(0))


def hilbert_shards(rows: DataFrame, dimensions: list[str], order: list[Column], shards: int = 8) -> DataFrame:
    """All columns of ``rows`` with ``curve, shard, slot``, which replace columns of those names.

    Each dimension is cut into cells at its quantiles.  Rows are sorted by curve position and then by
    ``order``, which should tell rows apart, and cut into ``shards`` runs whose lengths differ by one at
    most; ``slot`` counts from 0 in each.  Many equal rows are dealt out like any others.
    """
    cells = [cell(rows, d) for d in dimensions]

    @F.pandas_udf("long")
    def curve(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells, 1), BITS))

    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("curve", "shard", "slot")]
    keyed = rows.select(F.struct(*kept).alias("row"), curve(*cells).alias("curve"), F.struct(*order).alias("order"))
    keyed = keyed.repartitionByRange("curve", "order").sortWithinPartitions("curve", "order")
    # The id holds the partition in its upper bits and the place within it below.
    placed = materialize(keyed.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(c["count"] for c in counts)]).tolist()
    total = starts[-1]
    first = placed.sparkSession.createDataFrame([(c["part"], s) for c, s in zip(counts, starts)], "part long, first long")
    ranked = placed.join(F.broadcast(first), part == first.part)
    rank = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)
    ranked = ranked.select("row", "curve", rank.alias("rank"), F.expr(f"({shards} * (first + (place & {(1 << 33) - 1}))) div {max(1, total)}").alias("shard"))
    begin = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.select("row.*", "curve", F.col("shard").cast("int").alias("shard"), (F.col("rank") - begin).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder per shard, its files in curve order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the documents by language, source and length, equal in rows.

    Shards are cut by rank, so there is no shard that a row would take if one more were added."""
    rows = documents(spark, folder).select(
        "doc_id",
        "lang",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        identity().alias("id"),
    )
    sharded = hilbert_shards(rows, ["lang", "source", "size"], [F.col("id"), F.col("text_crc32")])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
