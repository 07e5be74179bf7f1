"""Shared pieces of the corpus operators: row identity, size-derived block counts, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.session import materialize, work_folder
from quoteflow.sources.tables import table_path

#: Text held by one grouped Python call.
BLOCK_BYTES = 4 << 20
#: Bits of a filter, 1 MB, and of the parts that it is built in.
FILTER_BITS = 1 << 23
PART = 1 << 13
#: Texts that :func:`lean` hands on at a time.
FEW_TEXTS = 256


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def identity(doc_id: str = "doc_id", text: str = "text") -> Column:
    """``doc_id`` as a key that is never NULL: rows without an id come after all ids, in an order
    drawn from their text, so that they spread over tasks like any others."""
    unnamed = F.shiftrightunsigned(F.xxhash64(F.col(text)), 2) + F.lit(1 << 62)
    return F.coalesce(F.col(doc_id).cast("long"), unnamed)


def row_hash(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that only rows with the same id and the same text share."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text))


def row_key(docs: DataFrame) -> Column:
    """A key like :func:`row_hash`, but the id itself, which takes less room, if no two texts share one."""
    text = F.xxhash64("text")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a < b")
    return F.coalesce(F.col("doc_id").cast("long"), row_hash()) if shared.isEmpty() else row_hash()


def in_fold(folds: int, doc_id: str = "doc_id") -> Column:
    """Whether crc32 of the id's decimal text is divisible by ``folds``: the held-out rows."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def shipped[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """A function that gives tasks the model.  Only its fields are broadcast, which must be plain values or arrays, so
    executors need no copy of this package."""
    fields, kind = spark.sparkContext.broadcast(vars(model)), type(model)

    def rebuilt() -> T:
        out = object.__new__(kind)
        vars(out).update(fields.value)
        return out

    return rebuilt


def tidy(run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``run``, a task's work on its batches, followed by giving unused memory back to the system.

    Python workers outlive their tasks.  While they wait for the next one, they would keep that memory from Spark.
    """

    def tidied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Other pools hold on to what is free.
        pa.set_memory_pool(pa.system_memory_pool())
        # What the last task still held at its end, such as its model, is free by now.
        pa.system_memory_pool().release_unused()
        yield from run(batches)
        pa.system_memory_pool().release_unused()

    return tidied


def lean[T: (pd.DataFrame, pd.Series)](run: Callable[[Iterator[T]], Iterator]) -> Callable[[Iterator[T]], Iterator]:
    """:func:`tidy` for work on texts, which reach ``run`` a few at a time.

    Spark's batches have ten thousand rows.  What is made of so many texts, such as hashes of all their words, would
    take several times the room of the texts themselves.
    """

    def few(batches: Iterator[T]) -> Iterator[T]:
        for batch in batches:
            for at in range(0, len(batch), FEW_TEXTS):
                yield batch.iloc[at : at + FEW_TEXTS].reset_index(drop=True)

    return tidy(lambda batches: run(few(batches)))


def blocks_for(docs: DataFrame, block_bytes: int = BLOCK_BYTES, text: str = "text") -> int:
    """How many blocks of about ``block_bytes`` the texts fill."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // block_bytes) + 1


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint folder, and read from there: for large
    tables of short values, which a checkpoint would hold at many times their size."""
    path = work_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bitmap of the lowest bits of the only column, ``h``, built in parts on the executors.  Its size is
    fixed: a full filter lets every value pass and so costs time, never results."""
    slot = F.pmod("h", F.lit(FILTER_BITS))

    def part(pdf: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(PART, bool)
        marks[pdf["slot"].to_numpy() % PART] = True
        return pd.DataFrame({"part": [pdf["part"].iloc[0]], "bits": [np.packbits(marks).tobytes()]})

    parts = values.select(slot.alias("slot")).distinct().withColumn("part", F.floor(F.col("slot") / PART))
    bits = np.zeros((FILTER_BITS // PART, PART // 8), np.uint8)
    for row in parts.groupBy("part").applyInPandas(part, "part long, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(bits.ravel()).astype(bool)


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; ``component`` is the smallest id
    reachable.

    Alternates two star steps: every larger neighbour is hung on the smallest neighbour, then every
    node and its smaller neighbours are hung on the smallest of them, until nothing changes.  Each
    step is a partial aggregation and a join, so a node with very many links is never gathered.
    """
    pair = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = materialize(links.where("a <> b").select(*pair("a", "b")).distinct())
    digest = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    seen = edges.agg(*digest).first()
    while seen[0]:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(*pair("b", "m")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").select(*pair("b", "m")).where("a <> b")
        edges = materialize(hung.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(*digest).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
