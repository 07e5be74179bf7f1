"""Similarity join of documents on their sets of word n-grams.

Two sets of Jaccard similarity t or more differ in at most (1 - t) / t times the smaller set's size.  A
size band therefore bounds the difference d, and if the hash space is cut into d + 1 ranges, two such
sets agree completely on at least one range.  A *tile* holds the documents of one size band that agree on
one range.  Inside tiles, bitmap signatures bound the overlap from above, and the pairs left are compared
exactly as sorted arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import FILTER_BITS, bit_filter, components, documents, lean, row_key
from quoteflow.llm.hashing import U, mixed, window_hashes, word_hashes
from quoteflow.session import materialize

#: Bands grow by this factor; a wider band means more ranges for its small sets, a narrower one more sets in two bands.
BAND = 1.5
#: Bits of a signature.
BITS = 1024
#: Members of one tile that are compared with each other at once.
SIDE = 1024
#: Sets compared with one that all of them are paired with, in one go.
TOGETHER = 256


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams, A-Z lower-cased; with fewer words, of all words."""
    words = word_hashes((text or b"").lower().split())
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def tiles(x: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tiles of a sorted set: for its size band, and for each larger one where a partner can be."""
    keys, apart = [], (100 - percent) / percent
    band = int(math.log(len(x)) / math.log(BAND) + 1e-9)
    for b in count(band):
        least = math.ceil(BAND**b - 1e-6)
        if b > band and 100 * len(x) < percent * least:
            break
        ranges = int(BAND ** (b + 1) * apart * (1 + 2 * math.exp(-1 / apart)) + 1e-6) + 1
        edges = np.array([(i << 64) // ranges for i in range(ranges)], U)
        cuts = np.append(np.searchsorted(x, edges), len(x))
        sums = np.append(U(0), np.cumsum(mixed(x, 3)))
        part = sums[cuts[1:]] - sums[cuts[:-1]]
        key = mixed(part + mixed(np.arange(ranges, dtype=U), 100 + b))
        # Partners agree on all ranges but len(x) * apart.  If that is more than are empty, they agree on one
        # with members, and the empty ones, which many sets share, aren't needed.
        full = cuts[1:] > cuts[:-1]
        keys.append(key[full] if ranges - int(len(x) * apart + 1e-6) > ranges - full.sum() else key)
    return np.concatenate(keys)


def signature(x: np.ndarray, bits: int = BITS) -> np.ndarray:
    """One bit per hash bucket: whether an odd number of the set's members fall into it.  Two signatures
    differ in no more bits than the sets differ in members."""
    return np.packbits(np.bincount((x & U(bits - 1)).astype(np.int64), minlength=bits) & 1)


def wide_signature(x: np.ndarray) -> np.ndarray:
    """A signature with at least two bits for each member, so that it tells large sets apart, too."""
    return signature(x, max(BITS, 1 << (2 * len(x) - 1).bit_length()))


def may_be_similar(n1: int, b1: bytes, n2: int, b2: bytes, percent: int) -> bool:
    """:func:`close` for wide signatures, of which the longer one is folded to the length of the other."""
    x, y = np.frombuffer(b1, U), np.frombuffer(b2, U)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(b.reshape(-1, size)) for b in (x, y))
    return bool(close(np.array(n1), x, np.array(n2), y, percent))


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct values reach the similarity, exactly."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def close(n1: np.ndarray, b1: np.ndarray, n2: np.ndarray, b2: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and signatures (as 64-bit words in the last axis) allow the similarity."""
    differ = np.bitwise_count(b1 ^ b2).sum(-1, dtype=np.int64)
    overlap = (n1 + n2 - np.maximum(differ, abs(n1 - n2))) // 2
    return 100 * overlap >= percent * (n1 + n2 - overlap)


def as_words(bits: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bits), U).reshape(-1, BITS // 64)


def passing(ids: DataFrame) -> Callable[[pd.Series], np.ndarray]:
    """A test for the values of the column ``id``, which may let some others pass."""
    known = ids.sparkSession.sparkContext.broadcast(bit_filter(ids.select(F.col("id").alias("h"))))
    return lambda values: known.value[values.to_numpy() & (FILTER_BITS - 1)]


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts reach the similarity.  Only the sets of texts in a pair move."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = passing(ids)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[wanted(pdf["id"])]
            found = [shingles(t, size) for t in pdf["text"]]
            wide = [wide_signature(x).tobytes() for x in found]
            yield pd.DataFrame({"id": pdf["id"], "n": [len(x) for x in found], "wide": wide, "grams": [x.tobytes() for x in found]})

    grams = texts.mapInPandas(lean(sets), "id long, n long, wide binary, grams binary").join(ids, "id", "left_semi")
    grams = materialize(grams.groupBy("id").agg(*[F.min(c).alias(c) for c in ("n", "wide", "grams")]))

    @F.pandas_udf("boolean")
    def may_link(n1: pd.Series, b1: pd.Series, n2: pd.Series, b2: pd.Series) -> pd.Series:
        return pd.Series([may_be_similar(*pair, percent) for pair in zip(n1, b1, n2, b2)], dtype=bool)

    # Whole sets are many times larger than their signatures, so they move only for the pairs that pass this.
    marks = grams.select("id", "n", "wide")
    pairs = pairs.join(marks.toDF("a", "n1", "b1"), "a").join(marks.toDF("b", "n2", "b2"), "b")
    pairs = materialize(pairs.where(may_link("n1", "b1", "n2", "b2")).select("a", "b"))
    grams = grams.select("id", "grams")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None
        for batch in batches:
            found = []
            for a, b, x in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["grams"]):
                x = np.frombuffer(x.as_buffer(), U)
                if a is None:
                    head = x.copy()
                elif similar(x, head, percent):
                    found.append((a, b))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["a", "b"], dtype=np.int64))

    # The set of b comes before those of its partners, once for each TOGETHER of them, and they pass by one at a time.
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    part = F.pmod(F.xxhash64("a"), F.col("parts")).alias("part")
    dealt = pairs.join(parts, "b").select("a", "b", part)
    heads = dealt.select(F.lit(None).cast("long").alias("a"), "b", "part").distinct()
    rows = dealt.withColumn("id", F.col("a")).union(heads.withColumn("id", F.col("b"))).join(grams, "id")
    rows = rows.drop("id").repartition("b", "part").sortWithinPartitions("b", "part", "a")
    return rows.mapInArrow(compare, "a long, b long")


def smallest(doc_id: str, key: str) -> tuple[Column, Column]:
    """``least, first``: the smallest id of a group and the key of a row that has it; any row's if all ids are NULL."""
    return F.min(doc_id).alias("least"), F.coalesce(F.min_by(key, doc_id), F.min(key)).alias("first")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: Column | None = None) -> DataFrame:
    """Link documents whose sets of distinct ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100, and return ``doc_id, id, n_shingles, component, first`` for each row.

    ``component`` is the smallest ``doc_id`` reachable through links, NULL if there is none, and ``first`` the
    ``id`` of a row that has it.  ``id`` is ``key``, by default :func:`row_key`, which tells texts of one
    ``doc_id`` apart.  Words are runs of characters other than ASCII white space with A-Z
    lower-cased; a text with fewer words than ``size`` has its whole sequence as one n-gram; without words it has an
    empty set and no links.

    Equal sets are folded first.  Then each tile compares its members with one of them, which joins most
    large groups of near copies at a cost in proportion to their size.  Only members of a tile that are still apart are compared with each other, in squares
    of bounded size, so no link is lost and no group is expanded into all its pairs.
    """
    key = row_key(docs) if key is None else key
    texts = docs.select("doc_id", key.alias("id"), F.col("text").cast("binary").alias("text"))

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sets = [shingles(t, size) for t in pdf.pop("text")]
            sums = np.array([[mixed(x, k).sum(dtype=U) for k in (1, 2)] for x in sets], U).reshape(-1, 2).view(np.int64)
            yield pdf.assign(n=[len(x) for x in sets], s1=sums[:, 0], s2=sums[:, 1], bits=[signature(x).tobytes() for x in sets])

    sets = materialize(texts.mapInPandas(lean(fingerprint), "doc_id long, id long, n long, s1 long, s2 long, bits binary"))
    texts = texts.drop("doc_id")
    heads = materialize(sets.where("n > 0").groupBy("s1", "s2", "n").agg(F.min("id").alias("id"), *smallest("doc_id", "id")))
    # A copy that passes this test as well is linked to its head like any other document.
    first = passing(heads.select("id"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[first(pdf["id"])]
            sets = [(i, x) for i, x in zip(pdf["id"], (shingles(t, size) for t in pdf["text"])) if len(x)]
            yield pd.DataFrame([(i, tiles(x, percent).view(np.int64)) for i, x in sets], columns=["id", "tiles"])

    # Most tiles have one member and end here.  Both uses of the members share this one shuffle.
    members = texts.mapInPandas(lean(place), "id long, tiles array<long>").select(F.explode("tiles").alias("tile"), "id")
    members = members.where("tile IS NOT NULL").repartition("tile")
    # All tiles of one group of near copies mostly choose the same member.
    who = F.bit_xor(F.xxhash64("id")).alias("x"), F.sum(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 31))).alias("y")
    shared = members.groupBy("tile").agg(F.count("*").alias("k"), F.min("id").alias("b"), *who).where("k > 1")
    # Near copies agree on many ranges; of the tiles with the same members, one says all.
    shared = shared.groupBy("k", "b", "x", "y").agg(F.min("tile").alias("tile")).drop("x", "y")
    met = materialize(members.join(shared, "tile"))
    facts = sets.select("id", "n", "bits").dropDuplicates(["id"])

    @F.pandas_udf("boolean")
    def may_link(n1: pd.Series, b1: pd.Series, n2: pd.Series, b2: pd.Series) -> pd.Series:
        return pd.Series(close(n1.to_numpy(), as_words(b1), n2.to_numpy(), as_words(b2), percent))

    pairs = met.where("id <> b").select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
    pairs = pairs.join(facts.toDF("a", "n1", "b1"), "a").join(facts.toDF("b", "n2", "b2"), "b")
    links = materialize(verified(materialize(pairs.where(may_link("n1", "b1", "n2", "b2")).select("a", "b")), texts, size, percent))
    joined = materialize(components(links))

    # Members of a tile other than the one all were compared with, where they are not all joined yet.
    rest = met.where("k > 2 AND id <> b").join(joined, "id", "left")
    rest = rest.select("tile", "k", "id", F.coalesce("component", "id").alias("component"))
    apart = rest.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = rest.join(apart.select("tile"), "tile", "left_semi").join(facts, "id")
    sides = F.ceil(F.col("k") / SIDE).cast("int")
    side = F.pmod(F.xxhash64("id"), sides).cast("int")
    rest = rest.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
    square = F.xxhash64("tile", F.least("side", "other"), F.greatest("side", "other"))
    rest = rest.select(square.alias("square"), "id", "component", "n", "bits")
    waiting = rest.count()
    groups = waiting // (64 * SIDE) + 1

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("square", ignore_index=True)
        key, ids, parts, n = (pdf[c].to_numpy() for c in ("square", "id", "component", "n"))
        bits = as_words(pdf["bits"])
        cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        found = [np.zeros((0, 2), np.int64)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            for row in range(i, j - 1):
                rest = slice(row + 1, j)
                ok = (parts[rest] != parts[row]) & close(n[row], bits[row], n[rest], bits[rest], percent)
                if ok.any():
                    hits = ids[rest][ok]
                    found.append(np.stack([np.maximum(hits, ids[row]), np.minimum(hits, ids[row])], 1))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    if waiting:
        bucket = F.pmod(F.xxhash64("square", F.lit(7)), F.lit(groups)).alias("bucket")
        more = rest.select(bucket, "*").groupBy("bucket").applyInPandas(compare, "a long, b long").distinct()
        more = verified(materialize(more), texts, size, percent)
        joined = materialize(components(links.union(more)))
    groups = joined.join(heads, "id").groupBy("component").agg(*smallest("least", "first"))
    groups = joined.join(groups, "component").select("id", F.struct("least", "first").alias("group"))
    named = heads.join(groups, "id", "left").select("s1", "s2", "n", F.coalesce("group", F.struct("least", "first")).alias("group"))
    alone = F.struct(F.col("doc_id").alias("least"), F.col("id").alias("first"))
    rows = sets.join(named, ["s1", "s2", "n"], "left").withColumn("group", F.coalesce("group", alone))
    return rows.select("doc_id", "id", F.col("n").alias("n_shingles"), F.col("group.least").alias("component"), "group.first")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of :func:`similar_groups`, that of the smallest id, with all its columns."""
    key = row_key(docs)
    kept = similar_groups(docs, size, percent, key).where("id = first").select("id").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("id"))
    return rows.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word n-grams agree to nine tenths."""
    groups = similar_groups(documents(spark, folder), size=3, percent=90)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
