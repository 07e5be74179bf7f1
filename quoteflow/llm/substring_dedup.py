"""Removal of passages that occur earlier in the corpus.

Hashing every window of every text and shuffling the hashes would move several times the corpus.
Instead only windows that start at *cover positions* are hashed first: positions whose remainder
modulo ``PERIOD`` is in ``COVER``.  Any two positions can be shifted by the same amount, less than the
period, onto cover positions, so two equal passages of ``window`` words share an aligned *anchor* of
``window - PERIOD + 1`` words.  Anchors that occur once rule out most of the text; around the others the
full windows are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import BLOCK_BYTES, blocks_for, documents, identity
from quoteflow.llm.hashing import U, found, window_hashes, word_hashes

#: {0, 1, 3} holds two members of every difference modulo 7.
PERIOD, COVER = 7, (0, 1, 3)
PIECE = "piece int, block int, data binary"
SIGN = U(1 << 63)


class Block:
    """The words of some documents one after another, in the order in which passages count as earlier."""

    def __init__(self, rows: pd.DataFrame, window: int):
        self.rows = rows.sort_values(["id", "text"], na_position="first", ignore_index=True)
        self.words: list[bytes] = []
        sizes = []
        for text in self.rows["text"]:
            words = (text or b"").split()
            self.words += words
            sizes.append(len(words))
        self.ends = np.cumsum(np.array(sizes, np.int64))
        self.begins = self.ends - sizes
        self.hashes = word_hashes(self.words)
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.window = window

    def starts(self, size: int) -> np.ndarray:
        """Where a run of ``size`` words of one document starts."""
        at = np.arange(max(0, len(self.words) - size + 1))
        return at[at + size <= self.ends[self.owner[at]]] if len(at) else at

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the runs that start at cover positions; the lowest bit is free."""
        size = self.window - PERIOD + 1
        at = self.starts(size)
        at = at[np.isin((at - self.begins[self.owner[at]]) % PERIOD, COVER)]
        return at, window_hashes(self.hashes, size)[at] & ~U(1)

    def windows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128-bit hashes of the full windows at these positions."""
        return window_hashes(self.hashes, self.window, 1)[at], window_hashes(self.hashes, self.window, 2)[at]


def dealt(hashes: np.ndarray, pieces: int) -> np.ndarray:
    """Where each of ``pieces`` equal hash ranges begins in the sorted hashes, and the end."""
    edges = [min(-(-(i << 64) // pieces), (1 << 64) - 1) for i in range(pieces)]
    return np.append(np.searchsorted(hashes, np.array(edges, U)), len(hashes))


def sent(block: int, hashes: np.ndarray, data: np.ndarray, pieces: int) -> pd.DataFrame:
    """The rows of ``data``, which are in order of their hashes, as one row per hash range."""
    cuts = dealt(hashes, pieces)
    full = np.flatnonzero(np.diff(cuts))
    return pd.DataFrame(
        {"piece": full.astype(np.int32), "block": np.int32(block), "data": [data[cuts[i] : cuts[i + 1]].tobytes() for i in full]}
    )


def returned(rows: pd.DataFrame, data: list[np.ndarray], chosen: np.ndarray) -> pd.DataFrame:
    """The chosen rows of the concatenated data, back to the blocks that they came from."""
    cuts = np.cumsum([0, *map(len, data)])
    out = [(b, d[c].tobytes()) for b, d, c in ((b, d, chosen[i:j]) for b, d, i, j in zip(rows["block"], data, cuts, cuts[1:])) if c.any()]
    return pd.DataFrame({"block": np.array([b for b, _ in out], np.int32), "data": [d for _, d in out]})


def gathered(rows: pd.DataFrame, width: int) -> np.ndarray:
    """All data that came back to one block."""
    return np.concatenate([np.zeros((0, width), U), *(np.frombuffer(d, U).reshape(-1, width) for d in rows["data"])])


def shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one range of anchor hashes, those that occur more than once in the corpus.  A set lowest bit
    says that the anchor already repeats within its block."""
    data = [np.frombuffer(d, U) for d in rows["data"]]
    hashes = np.concatenate(data)
    order = np.argsort(hashes)
    bare = hashes[order] & ~U(1)
    same = bare[1:] == bare[:-1]
    twice = (hashes[order] & U(1)).astype(bool)
    twice[1:] |= same
    twice[:-1] |= same
    chosen = np.zeros(len(hashes), bool)
    chosen[order] = twice
    return returned(rows, data, chosen)


def earlier_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one range of windows (two hashes and the smallest id of the block), those that a block with a
    smaller id also holds."""
    data = [np.frombuffer(d, U).reshape(-1, 3) for d in rows["data"]]
    every = np.concatenate(data)
    order = np.lexsort((every[:, 2], every[:, 1], every[:, 0]))
    h = every[order]
    new = np.append(True, (h[1:, :2] != h[:-1, :2]).any(1))
    smallest = h[np.maximum.accumulate(np.where(new, np.arange(len(h)), 0)), 2]
    chosen = np.zeros(len(every), bool)
    chosen[order] = h[:, 2] > smallest
    return returned(rows, [d[:, :2] for d in data], chosen)


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also starts earlier in the corpus, in a
    document with a smaller id or earlier in the same one.

    Returns ``doc_id, n_words, n_removed, kept_text``: the words left, joined by one space.  Words are
    runs of characters other than ASCII white space; a NULL or empty text has none.  Runs are judged on
    the input, not on what is left.  Rows without an id come last; rows that share an id are ordered by
    text, so of repeated rows the first stays whole.

    The texts are dealt into blocks by id once.  A block sends each distinct anchor, and later each
    distinct window, once, so a passage that a third of all rows hold stays small everywhere.
    """
    if window < 2 * PERIOD:
        raise ValueError(f"window must be at least {2 * PERIOD} words")
    blocks = blocks_for(docs)
    pieces = blocks * BLOCK_BYTES // (16 << 20) + 1
    rows = docs.select(identity().alias("id"), "doc_id", F.col("text").cast("binary").alias("text"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def send_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
        _, hashes = Block(pdf, window).anchors()
        hashes, counts = np.unique(hashes, return_counts=True)
        hashes |= (counts > 1).astype(U)
        return sent(pdf["block"].iloc[0], hashes, hashes, pieces)

    def send_windows(key: tuple, pdf: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf) or not len(shared):
            return pd.DataFrame({"piece": [], "block": [], "data": []})
        block = Block(pdf, window)
        at, hashes = block.anchors()
        hits = np.zeros(len(block.words) + 1, np.int64)
        hits[at[found(np.unique(gathered(shared, 1)[:, 0] & ~U(1)), hashes) >= 0] + 1] = 1
        hits = np.cumsum(hits)
        starts = block.starts(window)
        starts = starts[hits[starts + PERIOD] > hits[starts]]
        first, second = block.windows(starts)
        order = np.argsort(first, kind="stable")
        first, second, starts = first[order], second[order], starts[order]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)]
        ids = block.rows["id"].to_numpy(np.int64)[block.owner[starts[new]]].view(U) ^ SIGN
        return sent(key[0], first[new], np.stack([first[new], second[new], ids], 1), pieces)

    def cut(pdf: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        if not len(pdf):
            return pd.DataFrame({"doc_id": [], "n_words": [], "n_removed": [], "kept_text": []})
        block = Block(pdf, window)
        starts = block.starts(window)
        first, second = block.windows(starts)
        elsewhere = gathered(earlier, 2)
        elsewhere = elsewhere[np.argsort(elsewhere[:, 0])]
        at = found(elsewhere[:, 0], first)
        later = (at >= 0) & (elsewhere[at, 1] == second) if len(elsewhere) else np.zeros(len(first), bool)
        order = np.argsort(first, kind="stable")
        same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
        later[order[1:][same]] = True
        change = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(change, starts[later], 1)
        np.add.at(change, starts[later] + window, -1)
        stays = np.cumsum(change)[:-1] == 0
        left = np.append(0, np.cumsum(stays))
        kept = [
            b" ".join(block.words[i:j] if n == j - i else [w for w, s in zip(block.words[i:j], stays[i:j]) if s]).decode()
            for i, j, n in zip(block.begins, block.ends, left[block.ends] - left[block.begins])
        ]
        n = block.ends - block.begins
        return pd.DataFrame(
            {"doc_id": block.rows["doc_id"], "n_words": n, "n_removed": n - left[block.ends] + left[block.begins], "kept_text": kept}
        )

    by_block = rows.groupBy("block")
    anchors = by_block.applyInPandas(send_anchors, PIECE)
    shared = anchors.groupBy("piece").applyInPandas(shared_anchors, "block int, data binary")
    windows = by_block.cogroup(shared.groupBy("block")).applyInPandas(send_windows, PIECE)
    earlier = windows.groupBy("piece").applyInPandas(earlier_windows, "block int, data binary")
    out = "doc_id long, n_words long, n_removed long, kept_text string"
    return by_block.cogroup(earlier.groupBy("block")).applyInPandas(cut, out)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words, with a digest of what is left."""
    kept = repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
