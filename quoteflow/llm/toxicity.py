"""Toxicity classifier: a convolution over hashed word embeddings with several filter widths and max
pooling, trained in numpy, with thresholds calibrated by language."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import FILTER_BITS, bit_filter, documents, in_fold, lean, shipped
from quoteflow.llm.decontamination import split_words
from quoteflow.llm.hashing import U, mixed, word_hashes
from quoteflow.sources.tables import table_path

#: Hash buckets of words, numbers per word, filter widths in words, filters of each width.
BUCKETS, DIM, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 8
MASK, STEM = U(BUCKETS - 1), 4
#: Fitting reads at most so many labelled documents of each class, drawn by a hash of their id.
SAMPLE = 4000
EPOCHS, BATCH, RATE, DECAY = 10, 32, 0.1, 1e-3
#: The common threshold counts as much as so many texts of a class in a language, besides those fitted.
ENOUGH = 10
#: Thresholds are set on counts of texts by logit, in bins of this width up to this size.
WIDTH, MOST = 1 / 64, 64

Tables = list[list[np.ndarray]]


def word_buckets(text: bytes | None) -> np.ndarray:
    """Two buckets for each word: of the word and of its first bytes, which inflected forms share.  A word's
    embedding is the sum of both."""
    words = split_words(text)
    return np.stack([word_hashes(words) & MASK, mixed(word_hashes([w[:STEM] for w in words])) & MASK], 1).astype(np.int32)


def responses(ids: np.ndarray, sizes: np.ndarray, tables: Tables) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each filter width's responses along all texts, where each text begins, and the line of words.

    A response is the sum of two table rows for each word under the filter.  The tables' last row is
    silence, which separates the texts.
    """
    gap = max(WIDTHS) - 1
    ends = np.cumsum(sizes + gap)
    line = np.full((ends[-1] + gap, 2), len(tables[0][0]) - 1)
    line[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)) * gap, sizes)] = ids
    under = [line[i : i + ends[-1]].T for i in range(gap + 1)]
    found = [sum(t[first] + t[second] for t, (first, second) in zip(places, under)) for places in tables]
    return found, ends - sizes - gap, line


def digest(words: np.ndarray) -> bytes:
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def threshold(counts: pd.DataFrame, clean: float) -> float:
    """The middle of the widest gap between two scores that separates the classes with the fewest errors,
    where each error on a clean text counts ``clean`` times.  ``counts`` has ``toxic, bin, n``."""
    n = counts.pivot_table(index="bin", columns="toxic", values="n", aggfunc="sum", fill_value=0)
    x = n.index.to_numpy() * WIDTH
    x = np.concatenate([[x[0] - 2], x, [x[-1] + 2]])
    errors = np.append(0, np.cumsum(n[1].to_numpy())) + np.append(clean * np.cumsum(n[0].to_numpy()[::-1])[::-1], 0)
    gaps = np.where(errors == errors.min(), np.diff(x), -1)
    return float(x[gaps.argmax()] + x[gaps.argmax() + 1]) / 2


class TextConvolution:
    """Scores texts, given as word buckets, between 0 and 1; 0.5 is the threshold of their language."""

    def __init__(self) -> None:
        rng = np.random.default_rng(1)
        self.words = np.append(rng.normal(0, 0.1, (BUCKETS, DIM)), np.zeros((1, DIM)), 0)
        self.filters = [rng.normal(0, 0.3, (w, DIM, FILTERS)) for w in WIDTHS]
        self.out = np.abs(rng.normal(0, 0.3, len(WIDTHS) * FILTERS))
        self.bias = np.full(1, -1.0)
        self.squares: dict[str, np.ndarray] = {}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, languages: list[str]) -> TextConvolution:
        """AdaGrad steps on the texts.  :meth:`calibrate` then sets the thresholds, on others."""
        rng = np.random.default_rng(2)
        train = np.arange(len(texts))
        for _ in range(EPOCHS):
            rng.shuffle(train)
            for at in range(0, len(train), BATCH):
                batch = train[at : at + BATCH]
                self._learn([texts[i] for i in batch], labels[batch])
        names = sorted(set(languages))
        counts = np.full((BUCKETS + 1, len(names)), 0.1)
        for text, language in zip(texts, languages):
            counts[:, names.index(language)] += np.bincount(text.ravel(), minlength=BUCKETS + 1)
        self.guess = np.log(counts / counts.sum(0)).astype(np.float32)
        self.tables: Tables = [[(self.words @ place).astype(np.float32) for place in f] for f in self.filters]
        self.thresholds = np.zeros(len(names))
        del self.squares
        return self

    def _learn(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """One step: a text's error reaches only the words where each filter responds most."""
        used, ids = np.unique(np.concatenate([*texts, [[BUCKETS] * 2]]), return_inverse=True)
        words = self.words[used]
        sizes = np.array([len(t) for t in texts])
        found, begins, line = responses(ids.reshape(-1, 2)[:-1], sizes, [[words @ place for place in f] for f in self.filters])
        ends = np.append(begins[1:], len(found[0]))
        where = np.concatenate([[i + r[i:j].argmax(0) for i, j in zip(begins, ends)] for r in found], 1)
        top = np.concatenate([r[where[:, k * FILTERS : (k + 1) * FILTERS], np.arange(FILTERS)] for k, r in enumerate(found)], 1)
        active = np.maximum(top, 0)
        error = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - labels) / len(labels)
        back = np.outer(error, self.out) * (top > 0)
        change = np.zeros_like(words)
        for k, f in enumerate(self.filters):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            grad = DECAY * f
            for i in range(len(f)):
                for hit in np.moveaxis(line[where[:, part] + i], 2, 0):
                    grad[i] += np.einsum("tfd,tf->df", words[hit], back[:, part])
                    np.add.at(change, hit, back[:, part, None] * f[i].T)
            self._step(f"filters {k}", f, grad)
        change[-1] = 0
        self._step("out", self.out, error @ active + DECAY * self.out)
        self._step("bias", self.bias, error.sum(keepdims=True))
        moved = change.any(1)
        self._step("words", self.words, change[moved] + DECAY * words[moved] / len(labels), used[moved])

    def _step(self, name: str, value: np.ndarray, grad: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        squares = self.squares.setdefault(name, np.full(value.shape, 1e-6))
        squares[rows] += grad**2
        value[rows] -= RATE * grad / np.sqrt(squares[rows])

    def calibrate(self, counts: pd.DataFrame, clean: float) -> None:
        """A threshold for each language, which is guessed from the words, from ``counts (language, toxic, bin, n)``."""
        if counts["toxic"].nunique() < 2:
            return
        common = self.thresholds[:] = threshold(counts, clean)
        for k, own in counts.groupby("language"):
            sizes = own.groupby("toxic")["n"].sum()
            if len(sizes) == 2:
                n = sizes.min()
                self.thresholds[k] = (n * threshold(own, clean) + ENOUGH * common) / (n + ENOUGH)

    def bins(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's guessed language and the bin of its logit."""
        logits, spoken = self._logits(texts)
        return spoken, np.rint(np.clip(logits, -MOST, MOST) / WIDTH).astype(np.int64)

    def _logits(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated logits and the guessed languages."""
        ids, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        found, begins, line = responses(ids, sizes, self.tables)
        top = np.concatenate([np.maximum.reduceat(r, begins) for r in found], 1)
        spoken = np.add.reduceat(self.guess[line[: len(found[0]), 0]], begins).argmax(1)
        return np.maximum(top, 0) @ self.out + self.bias, spoken

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        logits, spoken = self._logits(texts)
        return 1 / (1 + np.exp(np.clip(self.thresholds[spoken] - logits, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> TextConvolution | None:
    """Learn ``toxic`` (0 or 1) of ``labels (doc_id, toxic)`` from the texts of ``docs (doc_id, text, lang)``.

    The model is fitted on at most ``sample`` labelled documents of each class, drawn by a hash of their id, whose
    texts are used whole.  All other labelled documents are then scored and set the thresholds.  Without labelled
    documents of both classes there is nothing to learn, and so no model.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    drawn = drawn[0].union(drawn[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["words"] = [word_buckets(t).tobytes() for t in pdf.pop("text")]
            yield pdf

    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("binary").alias("text"))
    # At most 2 * sample rows of two numbers.
    rows = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "lang", "text")
    rows = rows.mapInPandas(lean(buckets), "doc_id long, toxic int, lang string, words binary").toPandas()
    rows = rows.drop_duplicates("words").sort_values("doc_id")
    if rows["toxic"].nunique() < 2:
        return None
    # A fifth stays out, so that small corpora have texts for the thresholds, too.
    rows = rows.iloc[np.random.default_rng(2).permutation(len(rows))[len(rows) // 5 :]]
    words = [np.frombuffer(w, np.int32).reshape(-1, 2) for w in rows["words"]]
    model = TextConvolution().fit(words, rows["toxic"].to_numpy(), list(rows["lang"]))
    counts = binned(texts, labels, model, {digest(w) for w in words})
    # How many labelled texts of each class one counted text stands for.
    share = labels.groupBy("toxic").count().toPandas().set_index("toxic")["count"] / counts.groupby("toxic")["n"].sum()
    model.calibrate(counts, share.get(0, 1) / share.get(1, 1))
    return model


def binned(texts: DataFrame, labels: DataFrame, model: TextConvolution, fitted: set[bytes]) -> pd.DataFrame:
    """``language, toxic, bin, n``: how many labelled texts, other than those fitted and their copies, have each logit."""
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    trained = shipped(texts.sparkSession, model)
    held = texts.sparkSession.sparkContext.broadcast((fitted, bit_filter(labels.select(F.col("doc_id").cast("long").alias("h")))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, (fitted, known) = trained(), held.value
        for pdf in batches:
            pdf = pdf[known[pdf["doc_id"].to_numpy(np.int64) & (FILTER_BITS - 1)]]
            rows = [(i, w) for i, w in zip(pdf["doc_id"], map(word_buckets, pdf["text"])) if digest(w) not in fitted]
            if rows:
                language, bins = model.bins([w for _, w in rows])
                yield pd.DataFrame({"doc_id": [i for i, _ in rows], "language": language, "bin": bins})

    placed = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(lean(place), "doc_id long, language int, bin long")
    # Its size depends on the languages and bins alone.
    return placed.join(labels, "doc_id").groupBy("language", "toxic", "bin").agg(F.count("*").alias("n")).toPandas()


def score_toxicity(docs: DataFrame, model: TextConvolution | None) -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, between 0 and 1, from ``text`` alone; 0.5 is the threshold.
    NULL and empty texts get the score of a text without words.  Without a model, nothing is toxic."""
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    trained = shipped(docs.sparkSession, model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = trained()
        for texts in batches:
            yield pd.Series(model.score([word_buckets(t) for t in texts]))

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return lean(score)(batches)

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("binary")))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from the labels of the four fifths that aren't held out."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    model = fit_toxicity(docs.where(~in_fold(5)), labels.where(~in_fold(5)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold(5).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
