"""Round trips and direct readings of formats, shards, tokens and benchmark passages."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.bpe import BpeAutomaton, encode_texts, tokenizer_definition
from quoteflow.llm.chat_format import format_conversations, read_loss, read_turns
from quoteflow.llm.decontamination import benchmark_overlap, drop_contaminated
from quoteflow.llm.sharding import hilbert_index, hilbert_shards, write_shards


def test_tokens_equal_the_library(docs, texts, nothing):
    definition = tokenizer_definition()
    library, ours = Tokenizer.from_str(definition), BpeAutomaton(definition)
    r = random.Random(1)
    # Made up: letters that merge with themselves, odd white space, capitals that change length, special tokens.
    alphabets = ["ab", "aaab", "theinrsto", "abcdefghijklmnopqrstuvwxyz'", " \t\x0b\x1c\x85\xa0 ab1İΣſßÉ́è京😀१"]
    lines = ["".join(r.choices(r.choice(alphabets), k=r.randint(0, 24))) + r.choice(["", "<|endoftext|>"]) for _ in range(5000)]
    for line, want in zip(lines, library.encode_batch(lines, add_special_tokens=False)):
        got = ours.encode(line)
        assert np.frombuffer(got, "<u4").tolist() == want.ids, line
        assert ours.decode(got) == library.decode(want.ids, skip_special_tokens=False)
    rows = encode_texts(docs.withColumn("coded", F.lit(1)), definition).select("text", "tokens", "coded").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row["tokens"], "<u4").tolist() == library.encode(row["text"] or "", add_special_tokens=False).ids
    assert not encode_texts(nothing, definition).count()


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some with the template's control strings.
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST] <\\s> <\\\\/s>"),
        (1, 0, "user", "<s>user\nhi</s>"),
        (2, 0, "a\nb\\n</s>", "é 😀"),
        (2, 1, "assistant", ""),
        (2, 1, "assistant", None),
        (3, None, None, None),
        (None, 0, "assistant", "x"),
    ] + [(4, i, "assistant", f"<s>{i}") for i in range(500)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    want = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (str(t[0]), t[1] is not None, t[1] or 0, t[2] or "", t[3] is not None, t[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
        rows = format_conversations(frame).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert {r["conv_id"]: read_turns(r["text"]) for r in rows} == want and len(rows) == len(want)
    assert all(read_loss(r["text"], r["loss"]) == "".join(t for role, t in want[r["conv_id"]] if role == "assistant") for r in rows)
    assert not format_conversations(frame.where("false")).count()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[index.argsort()], axis=0)).sum(1) == 1).all()


def test_texts_that_begin_alike_have_cells_of_their_own(spark):
    # Made-up sources, the last without a name.
    names = ["common_crawl_1", "common_crawl_2", "common_crawl_2é", None]
    rows = spark.createDataFrame([(k, names[k % 4]) for k in range(400)], "id long, source string")
    found = {(r["curve"], r["source"]) for r in hilbert_shards(rows, ["source"], [F.col("id")], 4).collect()}
    curves = dict((source, curve) for curve, source in found)
    assert len(found) == 4 and curves["common_crawl_1"] < curves["common_crawl_2"] < curves["common_crawl_2é"]
    assert curves[None] <= curves["common_crawl_1"]


def test_shards_are_equal_and_gapless(docs, texts, nothing, tmp_path):
    sharded = hilbert_shards(docs, ["doc_id", "source", "text"], [F.col("doc_id"), F.col("text")], 5)
    slots = {}
    for r in sharded.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    write_shards(sharded, str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == len(texts)
    assert not hilbert_shards(nothing, ["source"], [F.col("doc_id")]).count()


def test_passages_of_items_are_found(spark, docs, texts, nothing):
    source = dict(t for t in texts if t[0] is not None)
    words = source[60].split()
    items = [(1, " ".join(words[8:25])), (2, " ".join(words[5:12])), (12, source[3][:60] + "!"), (3, None), (4, ","), (5, "never seen"), (None, " ".join(words[12:22])), (6, "X")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in texts:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            windows = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(item)
        want.append((i, len(w), len(hit), sorted(str(f) for f in found if f is not None)))
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap(docs, frame).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[2] for w in want)
    clean = drop_contaminated(docs, frame)
    assert clean.columns == docs.columns and clean.count() == sum(not w[2] for w in want)
    assert not benchmark_overlap(nothing, frame).count() and drop_contaminated(docs, frame.where("false")).count() == len(texts)
