"""Find documents that contain passages of benchmark items.

A window of ten consecutive item words is contained in a document only if each of its words is.  So each
window is joined through one necessary word, the rarest in the corpus; the few documents that have it are
checked around that position, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import FILTER_BITS, bit_filter, documents, lean, row_hash
from quoteflow.llm.hashing import U, word_hashes
from quoteflow.sources.tables import table_path

#: ASCII digits and letters and all bytes of other characters belong to words; A-Z are lower-cased.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def hashed_words(text: bytes | None) -> np.ndarray:
    return word_hashes(split_words(text))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words``: the hashed words of each distinct window of an item; a shorter item is one."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for item, text in zip(pdf["item_id"], pdf["text"]):
                h = hashed_words(text).view(np.int64)
                if len(h):
                    size = min(window, len(h))
                    rows = np.unique(np.lib.stride_tricks.sliding_window_view(h, size), axis=0)
                    yield pd.DataFrame({"item_id": [item] * len(rows), "words": list(rows)})

    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(lean(cut), "item_id string, words array<long>")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, id, n_words, n_hit, items`` for each row of ``docs (doc_id, text)``; ``id`` is its :func:`row_hash`.

    ``n_hit`` counts the words inside any occurrence of a window of ``items (item_id, text)``; ``items`` lists,
    sorted as strings, the ids of the items with such a window.  NULL and empty texts have no words.
    An item without words is never found; one without an id marks words but isn't listed.
    """
    windows = item_windows(items, window)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", row_hash().alias("id"), F.col("text").cast("binary").alias("text")
    )
    known = texts.sparkSession.sparkContext.broadcast(bit_filter(windows.select(F.explode("words").alias("h"))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            h = np.concatenate([np.zeros(0, U), *map(hashed_words, pdf["text"])])
            h, n = np.unique(h[known.value[h & U(FILTER_BITS - 1)]], return_counts=True)
            yield pd.DataFrame({"h": h.view(np.int64), "n": n})

    frequency = texts.select("text").mapInPandas(lean(count), "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    ranked = windows.select("item_id", "words", F.posexplode("words").alias("at", "h")).join(frequency, "h", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "h", "at")).alias("rarest")
    keyed = ranked.groupBy("item_id", "words").agg(rarest).where("rarest.n > 0")
    keyed = keyed.select("item_id", "words", F.col("rarest.h").alias("h"), F.col("rarest.at").alias("offset"))
    sought = texts.sparkSession.sparkContext.broadcast(bit_filter(keyed.select("h")))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes, places = [], []
            for text in pdf["text"]:
                h = hashed_words(text)
                at = np.flatnonzero(sought.value[h & U(FILTER_BITS - 1)])
                near = np.zeros(len(h) + 2 * window - 2, np.int64)
                near[window - 1 : window - 1 + len(h)] = h.view(np.int64)
                sizes.append(len(h))
                places.append([{"h": near[i + window - 1], "at": i, "near": near[i : i + 2 * window - 1]} for i in at])
            yield pd.DataFrame({"row": pdf["row"], "doc_id": pdf["doc_id"], "id": pdf["id"], "n_words": sizes, "places": places})

    place = "array<struct<h: long, at: long, near: array<long>>>"
    rows = texts.mapInPandas(lean(look), f"row long, doc_id long, id long, n_words long, places {place}")
    rows = rows.select("row", "doc_id", "id", "n_words", F.explode_outer("places").alias("place"))
    # A document without such a word keeps its row under a key of its own.
    rows = rows.withColumn("h", F.coalesce("place.h", F.xxhash64("row")))
    same = F.expr(f"slice(place.near, {window} - offset, size(words)) = words")
    hits = rows.join(keyed, (rows.h == keyed.h) & same, "left")
    first = F.col("place.at") - F.col("offset")
    span = F.when(F.col("words").isNotNull(), F.struct(first.alias("a"), (first + F.size("words") - 1).alias("b")))
    found = hits.groupBy("row", "doc_id", "id", "n_words").agg(
        F.collect_set(span).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.a, s.b))))
    return found.select("doc_id", "id", "n_words", F.size(covered).cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no window with the items, with all their columns."""
    hit = benchmark_overlap(docs, items, window).where("n_hit > 0").select("id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_hash().alias("id"))
    return rows.join(hit, "id", "left_anti").select("row.*")


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = benchmark_overlap(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
