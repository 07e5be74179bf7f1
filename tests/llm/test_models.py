"""Models learned from small made-up or stored texts, measured on texts that they haven't seen."""

import math
import os
import subprocess
import sys
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteflow.llm.corpus import FEW_TEXTS, in_fold, lean, tidy
from quoteflow.llm.language_id import fit_languages, identify_languages, language_report
from quoteflow.llm.lm_score import REACH, RUNS, fit_mixer, guesses, score_texts, split, tallied, topic_of
from quoteflow.llm.toxicity import fit_toxicity, score_toxicity


def test_languages_of_texts_that_were_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_report(spark, folder).join(stored, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_mixed_texts_have_shares_and_texts_without_letters_none(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(stored)
    one, two = (stored.where(F.col("lang") == k).orderBy("doc_id").first()["text"][:600] for k in ("en", "fr"))
    rows = [(1, one + " " + two), (2, None), (3, ""), (4, "12 !?"), (5, "é")]
    got = {r["doc_id"]: r["languages"] for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {s["lang"] for s in got[1]} == {"en", "fr"} and abs(sum(s["share"] for s in got[1]) - 1) < 1e-6
    assert got[2] == got[3] == got[4] == [] and got[5]


def test_toxic_texts_are_told_from_clean_ones(spark, docs, nothing):
    # Made up: "grobl" and its forms stand for abuse.
    text = F.concat_ws(" ", *[F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(300))) for k in range(30)])
    rows = spark.range(1500).withColumn("toxic", (F.col("id") % 4 == 0).cast("int"))
    abuse = F.concat(F.lit(" groblo"), F.pmod(F.xxhash64("id"), F.lit(9)), F.lit(" "))
    rows = rows.select(F.col("id").alias("doc_id"), "toxic", F.lit("en").alias("lang"), F.when(F.col("toxic") == 1, F.concat(text, abuse, text)).otherwise(text).alias("text"))
    model = fit_toxicity(rows.where(~in_fold(5)), rows.where(~in_fold(5)))
    held = score_toxicity(rows.where(in_fold(5)), model).collect()
    assert sum((r["toxicity"] >= 0.5) == r["toxic"] for r in held) > 0.95 * len(held)
    odd = [r["toxicity"] for r in score_toxicity(docs, model).collect()]
    assert len(odd) == docs.count() and all(0 <= s <= 1 for s in odd)
    assert not score_toxicity(nothing, model).count()


def test_rare_languages_have_thresholds_of_their_own(spark):
    # Made up: "grobl" stands for abuse, and each language has its own words.  Few texts of two languages are fitted.
    rows = spark.range(4000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic", "CASE id div 2 % 25 WHEN 0 THEN 'fr' WHEN 1 THEN 'it' ELSE 'en' END AS lang")
    words = F.concat_ws(" ", *[F.concat("lang", F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(99))) for k in range(30)])
    rows = rows.withColumn("text", F.when(F.col("toxic") == 1, F.concat(words, F.lit(" grobl"))).otherwise(words))
    assert len(set(fit_toxicity(rows, rows, sample=300).thresholds)) == 3


def test_text_scores(docs, texts, nothing):
    rows = score_texts(docs.withColumn("held_out", in_fold(10))).collect()
    split = lambda t: [*(t or "").lower().split(), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in texts if not held(i) for w in split(t))
    total, types = sum(counts.values()), len(counts)
    want = [
        (i, held(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (types + 1))) for x in w), 4))
        for i, w in ((i, split(t)) for i, t in texts)
    ]
    got = [(*tuple(r)[:5], round(r["base_score"], 4)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r["score"] < 0 for r in rows)
    assert not score_texts(nothing.withColumn("held_out", F.lit(False))).count()


def test_words_are_counted_by_topic():
    # Made up: few words in many mixtures.
    texts = [(b" ".join(b"w%d" % (i * k % 7) for k in range(i % 9)) or None, i % 4 == 0) for i in range(60)]
    want = Counter()
    for text, held_out in texts:
        for word in [*split(text), b"\n"]:
            want[topic_of(Counter(split(text))), word] += not held_out
    for at_once in (1, 50, 10**6):
        parts = list(tallied(texts, at_once))
        got = pd.concat(parts).groupby(["topic", "word"])["n"].sum()
        assert got.to_dict() == dict(want) and (len(parts) > 1) == (at_once < 100)


def test_a_task_leaves_its_worker_without_unused_memory():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def run(batches):
        texts = [bytes(2000) for _ in range(100_000)]
        kept.append(bytes(2000))
        during.append(held())
        yield from batches

    kept, during = [], []
    assert list(tidy(run)(iter([1, 2]))) == [1, 2]
    assert held() < during[0] - 150


@pytest.mark.parametrize("kind", [pd.DataFrame, pd.Series])
def test_long_texts_reach_python_a_few_at_a_time(kind):
    batches = [kind(np.arange(n)) for n in (0, 10_000, 3)]
    parts = list(lean(lambda parts: parts)(iter(batches)))
    assert max(map(len, parts)) <= FEW_TEXTS and all(part.index[0] == 0 for part in parts)
    assert pd.concat(parts).to_numpy().ravel().tolist() == [*range(10_000), *range(3)]


def test_guesses_follow_the_running_text():
    words = np.random.default_rng(3).integers(0, 4, 300).astype(np.uint64)
    right, p = guesses(words)
    tried = {}
    run = 0
    for i, word in enumerate(words):
        said = None
        for k, size in enumerate(REACH):
            earlier = [j for j in range(size, i) if i >= size and (words[j - size : j] == words[i - size : i]).all()]
            said = (k, words[earlier[-1]]) if earlier else said
        assert right[i] == (said is not None and said[1] == word) and (p[i] > 0) == (said is not None)
        if said:
            step = sum(run >= r for r in RUNS)
            hits, n = tried.get((said[0], step), (0, 0))
            assumed = [0.1, *RUNS][step]
            assert math.isclose(p[i], (hits + assumed) / (n + assumed + 1))
            tried[said[0], step] = hits + right[i], n + 1
        run = run + 1 if right[i] else 0
    assert [len(x) for x in guesses(words[:1])] == [1, 1]


def test_texts_are_guessed_together_as_they_are_alone():
    r = np.random.default_rng(4)
    texts = [r.integers(0, 4, n).astype(np.uint64) for n in (1, 300, 1, 2, 40, 3, 500)]
    together = guesses(np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    for got, alone in zip(together, zip(*map(guesses, texts))):
        assert np.array_equal(got, np.concatenate(alone))


def test_a_text_scores_better_than_its_words_shuffled(spark):
    # Made up: twelve lines, written twice, and the same words in another order.
    words = [f"w{k * k % 97}" for k in range(120)] * 2
    mixed = [words[k * 77 % 240] for k in range(240)]
    assert sorted(words) == sorted(mixed)
    rows = spark.createDataFrame([(1, " ".join(words), False), (2, " ".join(mixed), False)], "doc_id long, text string, held_out boolean")
    got = {r["doc_id"]: r for r in score_texts(rows).collect()}
    assert got[1]["score"] > got[2]["score"] and got[1]["bits_per_byte"] < got[2]["bits_per_byte"]


def test_large_counts_weigh_the_same_in_one_task_and_in_several(spark):
    rows = [(b"a", 1, 5_000_000), (b"b", 1, 1_000_000), (b"a", 2, 100_000), (b"b", 2, 900_000)]
    words = spark.createDataFrame(rows, "word binary, topic int, n long").repartitionByRange(2, "topic")
    (one, _), (several, _) = fit_mixer(words), fit_mixer(words, per_task=2)
    assert np.array_equal(one.counts, several.counts)


def test_scores_beat_word_counts_on_texts_that_were_held_out(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    rows = score_texts(stored.select("doc_id", "text", in_fold(10).alias("held_out"))).where("held_out")
    score, base = rows.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_pipeline_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "tokens", "decoded"]
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.select("doc_id").distinct().count() == out.count()


def test_models_without_anything_to_learn(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        assert {r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, known)).collect()} == {0.0}
    assert {len(r["languages"]) for r in identify_languages(docs, fit_languages(nothing)).collect()} == {0}


def test_executors_need_no_copy_of_the_package(odd, tmp_path):
    """Workers start in an empty folder, and only the program itself knows where the package is."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    program = f"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from quoteflow.llm.language_id import language_report
from quoteflow.llm.lm_score import lm_report
from quoteflow.llm.toxicity import toxicity_report
print("rows", [report(spark, {odd!r}).count() for report in (toxicity_report, language_report, lm_report)])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "rows" in done.stdout, done.stderr[-3000:]
