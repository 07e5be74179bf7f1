"""Language identification for texts that may mix languages.

Each learned language is a distribution over hashed byte trigrams.  A text is a mixture of them:
expectation-maximisation estimates the shares, and a language joins the text's set only if it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import documents, in_fold, shipped

#: Hash buckets of trigrams; with MAX_LANGUAGES this bounds the model at 64 MB.
BUCKETS = 1 << 15
MAX_LANGUAGES = 512
#: ASCII characters other than letters separate words.
PLAIN = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Neighbouring trigrams overlap, so three of them weigh as one observation.
OVERLAP = 3


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the byte trigrams of the lower-cased words, with one space around each."""
    plain = b" " + b" ".join((text or "").lower().encode().translate(PLAIN).split()) + b" "
    b = np.frombuffer(plain, np.uint8).astype(np.uint32)
    code = b[:-2] << 16 | b[1:-1] << 8 | b[2:] if len(b) > 2 else np.zeros(0, np.uint32)
    return (code * np.uint32(2654435761)) >> np.uint32(17)


class LanguageModel:
    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        table = np.stack([counts[k] for k in self.names], 1) + 0.1
        self.log = np.log(table / table.sum(0)).astype(np.float32)

    def shares(self, text: str) -> dict[str, float]:
        """The text's languages with their shares, largest first; empty if it has no letter."""
        if not re.search(r"[^\W\d_]", text) or not any(map(str.isalpha, text)):
            return {}
        grams, n = np.unique(trigrams(text), return_counts=True)
        if not len(grams):
            return {self.names[0]: 1 / len(self.names)}
        log = self.log[grams]
        likelihood = n @ log
        chosen = [int(likelihood.argmax())]
        best, share = likelihood[chosen[0]], np.ones(1)
        p = np.exp(log)
        while len(chosen) < len(self.names):
            trials = []
            for k in set(range(len(self.names))) - set(chosen):
                s, q = np.append(share * 0.7, 0.3), p[:, [*chosen, k]]
                for _ in range(12):
                    joint = q * s
                    total = joint.sum(1)
                    s = (n / total) @ joint / n.sum()
                trials.append((n @ np.log(q @ s), k, s))
            value, k, s = max(trials, key=lambda t: t[0])
            if value - best < OVERLAP * (2 + np.log(n.sum())) + 0.02 * n.sum():
                break
            chosen, best, share = [*chosen, k], value, s
        if len(chosen) == 1:
            share = share / np.exp((likelihood - likelihood.max()) / OVERLAP).sum()
        return {self.names[chosen[i]]: float(min(1, share[i])) for i in np.argsort(-share)}


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from every row of ``docs (text, lang)`` that has both; without any there is no model."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for pdf in batches:
            for lang, text in zip(pdf["lang"], pdf["text"]):
                totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    sums = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    tables = sums.groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
    counts = {}
    for row in tables.limit(MAX_LANGUAGES + 1).toLocalIterator():
        counts[row["lang"]] = np.zeros(BUCKETS)
        counts[row["lang"]][row["bucket"]] = row["n"]
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn from")
    return LanguageModel(counts) if counts else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` and ``languages``: the languages of ``text`` with their shares, largest first.

    The share of a text in a single language says how sure that
    language is.  Texts that are NULL or have no letter have an empty list, and so have all texts without a model.
    """
    if model is None:
        return docs.withColumn("languages", F.array().cast("array<struct<lang: string, share: double>>"))
    trained = shipped(docs.sparkSession, model)

    @F.pandas_udf("array<struct<lang: string, share: double>>")
    def languages(texts: pd.Series) -> pd.Series:
        model = trained()
        return pd.Series([[{"lang": k, "share": v} for k, v in model.shares(t or "").items()] for t in texts])

    return docs.withColumn("languages", languages("text"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from the four fifths that aren't held out."""
    docs = documents(spark, folder)
    named = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~in_fold(5))))
    first = F.try_element_at("languages", F.lit(1))
    return named.select(
        "doc_id",
        in_fold(5).alias("held_out"),
        F.coalesce(first["lang"], F.lit("und")).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"),
    )
