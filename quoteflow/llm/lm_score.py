"""Score texts by a mixture of bit predictors.

A text is read as its lower-cased words, each with a closing space, and an end mark.  Every bit of every byte is
predicted from counts under several hashed contexts: the last bytes of the word, all its bytes so far, and the
text's topic, which is its most frequent word.  The predictions are combined in the logistic domain by
weights that depend on how often the contexts were seen, and then refined by what came true for such combined
predictions.

None of these contexts but the topic crosses a word's start, so a word's spelling costs the same bits wherever it
occurs under a topic, and is scored once for all texts.  The running text adds one more bit before a word: whether it
is the word that followed the same words earlier in this text.  Its predictor learns online, as the text goes on, and
a word guessed right isn't spelled.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.corpus import blocks_for, documents, identity, in_fold, shipped, stored, tidy
from quoteflow.llm.hashing import BYTES, U, found, mixed, powers, window_hashes, word_hashes

#: Bytes of context (-1: the whole word so far), whether the topic counts, and table size as a power of two.
CONTEXTS = ((2, False, 18), (3, True, 20), (4, False, 20), (-1, False, 22), (-1, True, 22))
OFFSETS = np.cumsum([0, *(1 << bits for *_, bits in CONTEXTS)])
TOPICS = 251
#: Table slots in one shuffled row.
SEGMENT = 1 << 12
#: Steps of how often a context was seen, and of combined predictions in the final table.
SEEN, STEPS = np.array([1, 3, 10, 40, 200]), 33
GATES = (len(SEEN) + 1) ** 2
#: The end of a text: white space, so no word.
END = b"\n"
#: Words counted or scored, and learned from, at once: few enough for their arrays to stay in the processor's cache.
MANY, FEW = 10_000, 5_000
RATE = 0.05
#: Text scored by one grouped call.  The more texts share their words' scores, the fewer scores are shuffled.
SCORED_BYTES = 16 << 20
#: Bytes of texts whose words are looked up at once.
TOGETHER = 1 << 18
#: Words before a guessed word, and steps of how many guesses in a row were right before it.
REACH, RUNS = (1, 3), np.array([1, 2, 4, 8, 16])


class Letters:
    """The distinct ways in which the bytes of some words, with their closing spaces, follow what is before them.

    Words share beginnings, so there are fewer of these than bytes.
    """

    def __init__(self, words: pd.DataFrame):
        texts = [bytes(w) for w in words["word"]]
        text = np.frombuffer(b"".join(w if w == END else w + b" " for w in texts), np.uint8)
        sizes = np.array([len(w) + (w != END) for w in texts])
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        topic = mixed(words["topic"].to_numpy().astype(U))[self.owner]
        at, begins = np.arange(len(text)), (np.cumsum(sizes) - sizes)[self.owner]
        power, inverse = powers(len(text) + 1)
        sums = np.append(U(0), np.cumsum(BYTES[text] * power[:-1]))
        way = mixed((sums[1:] - sums[begins]) * inverse[begins] + topic)
        _, first, self.way = np.unique(way, return_index=True, return_inverse=True)
        self.byte, at, begins, topic = text[first], at[first], begins[first], topic[first]
        self.contexts = []
        for k, (size, by_topic, _) in enumerate(CONTEXTS):
            start = begins if size < 0 else np.maximum(begins, at - size)
            # A context that reaches the word's start differs from the same bytes further on.
            context = (sums[at] - sums[start]) * inverse[start] + (start == begins).astype(U)
            self.contexts.append(mixed(context + topic if by_topic else context, k))

    def weights(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(self.way, counts[self.owner], len(self.byte))

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each bit from the highest, and every predictor's table slot given the bits before it."""
        node = np.ones(len(self.byte), U)
        for shift in range(7, -1, -1):
            bit = self.byte >> np.uint8(shift) & np.uint8(1)
            before = node * U(0x9E3779B97F4A7C15)
            slots = [
                ((context ^ before) * U(0xD6E8FEB86659FD93) >> U(64 - size)).astype(np.int64) + offset
                for context, (*_, size), offset in zip(self.contexts, CONTEXTS, OFFSETS)
            ]
            yield bit, np.stack(slots)
            node = node << U(1) | bit


class ContextMixer:
    """Counts of zeros and ones by table slot, gated weights, and the table of refinements."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.weights = np.full((GATES, len(CONTEXTS)), 0.3, np.float32)
        self.refined = np.zeros((GATES, STEPS, 2))

    def combined(self, slots: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predictions in the logistic domain, the gate of each bit, and the combined prediction.  ``known`` are
        the bits themselves if they are part of the counts: one occurrence of each is left out."""
        # Both counts of a slot lie together and are fetched as one.
        whole = np.uint32 if self.counts.dtype == np.float16 else U
        pair = self.counts.view(whole).ravel()[slots].view(self.counts.dtype).reshape(*slots.shape, 2).astype(np.float32)
        zeros, ones = pair[..., 0], pair[..., 1]
        if known is not None:
            zeros, ones = np.maximum(zeros - (1 - known), 0), np.maximum(ones - known, 0)
        said = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))
        gate = np.searchsorted(SEEN, zeros[-1] + ones[-1], side="right") * (len(SEEN) + 1)
        gate += np.searchsorted(SEEN, zeros[-2] + ones[-2], side="right")
        return said, gate, np.clip((said * self.weights[gate].T).sum(0), -15, 15)

    def learn(self, words: pd.DataFrame) -> None:
        """One online step for each bit position of some words, weighted by their counts."""
        letters = Letters(words)
        weight = letters.weights(words["n"].to_numpy()).astype(np.float32)
        for bit, slots in letters.bits():
            said, gate, x = self.combined(slots, bit)
            cell = (gate * STEPS + step(x)) * 2 + bit
            self.refined += np.bincount(cell, weight, self.refined.size).reshape(self.refined.shape)
            error = (bit - 1 / (1 + np.exp(-x))) * weight
            total = np.bincount(gate, weight, GATES) + 1
            for k in range(len(CONTEXTS)):
                self.weights[:, k] += RATE * np.bincount(gate, error * said[k], GATES) / total

    def log10(self, words: pd.DataFrame) -> np.ndarray:
        """The log10 probability of each word with its closing space, under its topic."""
        letters = Letters(words)
        total = np.zeros(len(letters.byte))
        for bit, slots in letters.bits():
            _, gate, x = self.combined(slots)
            p = 1 / (1 + np.exp(-x.astype(np.float64)))
            seen = self.refined[gate, step(x)]
            # The refinement's share grows with what it has seen; p counts as twenty observations.
            p = np.clip((seen[:, 1] + 20 * p) / (seen.sum(1) + 20), 1e-7, 1 - 1e-7)
            total += np.log10(np.where(bit, p, 1 - p))
        return np.bincount(letters.owner, total[letters.way], len(words))


def halved(counts: np.ndarray) -> np.ndarray:
    """Counts of zeros and ones in half precision, which keeps small ones exactly; pairs of large ones shrink
    together."""
    most = np.maximum(counts.max(1, keepdims=True), 65_000)
    return (counts * (65_000 / most)).astype(np.float16)


def step(x: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(x, -8, 8) + 8) * ((STEPS - 1) / 16)).astype(np.int64)


def split(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def topic_of(words: Counter[bytes]) -> int:
    """A hash of the most frequent word that starts with a letter, the last in byte order if there are several."""
    for most in sorted(set(words.values()), reverse=True):
        named = [w for w, n in words.items() if n == most and (w[:1].isalpha() or w[0] > 127)]
        if named:
            return zlib.crc32(max(named)) % TOPICS
    return zlib.crc32(b"") % TOPICS


def by_value(hashes: np.ndarray) -> np.ndarray:
    """Indexes that bring equal hashes together, in their order.

    The index takes the place of each hash's lowest bits, so plain numbers are sorted, which is several times faster
    than sorting indexes.
    """
    low = U((1 << len(hashes).bit_length()) - 1)
    return (np.sort(hashes & ~low | np.arange(len(hashes), dtype=U)) & low).astype(np.int64)


def guesses(words: np.ndarray, text: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each word of some texts, as hashes: whether it is the one that followed the same words when they last
    occurred in its text, the most words of ``REACH`` that did, and how probable that was; 0 if they are new.

    The probability comes from the guesses before it in the text that had as many words and as long a run of right ones.
    ``text`` numbers each word's text, in rising order; by default there is one.
    """
    n = len(words)
    text = np.zeros(n, np.int64) if text is None else text
    reach, said, at = np.zeros(n, np.int64), np.zeros(n, U), np.arange(n)
    for k, size in enumerate(REACH, 1):
        before = window_hashes(words[:-1], size)
        order = by_value(before)
        now, last = order[1:] + size, order[:-1]
        again = (before[order[1:]] == before[last]) & (text[now] == text[last])
        now, last = now[again], last[again] + size
        reach[now], said[now] = k, words[last]
    # A text's first word is never guessed, so no run reaches into the next text.
    right = (reach > 0) & (said == words)
    run = np.append(0, (at - np.maximum.accumulate(np.where(right, 0, at)))[:-1])
    steps = np.searchsorted(RUNS, np.arange(RUNS[-1] + 1), side="right")[np.minimum(run, RUNS[-1])]
    gate = (text * (len(REACH) + 1) + reach) * (len(RUNS) + 1) + steps
    order = by_value(gate.astype(U) << U(n.bit_length()))
    gate = gate[order]
    first = np.flatnonzero(np.append(True, gate[1:] != gate[:-1]))
    begins = np.repeat(first, np.diff(np.append(first, n)))
    hits = np.append(0, np.cumsum(right[order]))
    # A run of right guesses counts as so many observations, and one wrong guess is always assumed.
    assumed = np.append(0.1, RUNS)[steps[order]]
    p = np.empty(n)
    p[order] = (hits[:-1] - hits[begins] + assumed) / (at - begins + assumed + 1)
    return right, np.where(reach > 0, p, 0)


def tallied(texts: Iterable[tuple[bytes | None, bool]], at_once: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """``topic, word, n``: how often the words and end marks of some texts occur under each topic, held-out texts not
    counted.  Each time ``at_once`` words are read, their counts are handed on."""
    seen: defaultdict[tuple[int, bool], Counter[bytes]] = defaultdict(Counter)
    read = 0

    def rows() -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"topic": t, "word": list(c), "n": 0 if held_out else list(c.values())}) for (t, held_out), c in seen.items()])

    for text, held_out in texts:
        words = split(text)
        seen[topic_of(Counter(words)), held_out].update([*words, END])
        read += len(words)
        if read > at_once:
            yield rows()
            seen.clear()
            read = 0
    if seen:
        yield rows()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, topic, n, everywhere, first``: how often each word, or the end mark, occurs under a topic and
    in all, in rows that aren't ``held_out``; ``first`` marks one row of each word."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return tallied(row for pdf in batches for row in zip(pdf["text"], pdf["held_out"]))

    word = Window.partitionBy("word")
    counts = docs.select("text", "held_out").mapInPandas(tidy(counted), "topic int, word binary, n long").repartition("word")
    counts = counts.groupBy("word", "topic").agg(F.sum("n").alias("n"))
    return counts.select("*", F.sum("n").over(word).alias("everywhere"), (F.min("topic").over(word) == F.col("topic")).alias("first"))


def regrouped(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``size``."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        for at in range(0, len(pdf), size):
            held.append(pdf.iloc[at : at + size])
            if sum(map(len, held)) >= size:
                yield pd.concat(held, ignore_index=True)
                held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def summed(rows: DataFrame, *by: str, last: bool = False) -> DataFrame:
    """Add up the count tables of each group, as whole counts; the ``last`` sums are scaled to half precision."""
    kept = [c for c in rows.columns if c != "data"]

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(d, np.int64) for d in pdf["data"])
        return pdf[kept].head(1).assign(data=[(halved(total.reshape(-1, 2)) if last else total).tobytes()])

    return rows.groupBy(*by).applyInPandas(add, rows.schema)


def fit_mixer(words: DataFrame, per_task: int = 1_000_000) -> tuple[ContextMixer, Callable[[], ContextMixer]]:
    """Learn from every row of ``words (word, topic, n)`` with n > 0, about ``per_task`` in each task.

    First all tasks count bits under hashed contexts in tables of a fixed size, which are added up in
    segments; then each task adapts the weights on its words, and the results are averaged.  Returns the model and a
    function that gives it to tasks, which have its count table already.
    """
    known = words.where("n > 0").select("word", "topic", "n")
    tasks = known.count() // per_task + 1
    # Few large tasks: each sends a table, whatever its number of words.
    known = known.coalesce(tasks)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, salt, total = np.zeros(2 * OFFSETS[-1], np.uint32), 0, 0
        for pdf in regrouped(batches, MANY):
            letters = Letters(pdf)
            salt = int(letters.contexts[-1][0] & U(63))
            total += int(pdf["n"].sum())
            if total >= 1 << 32 and table.dtype != np.int64:
                table = table.astype(np.int64)
            weight = letters.weights(pdf["n"].to_numpy()).astype(table.dtype)
            for bit, slots in letters.bits():
                for row in slots:
                    np.add.at(table, row * 2 + bit, weight)
        segments = table.reshape(-1, 2 * SEGMENT)
        used = np.flatnonzero(segments.any(1))
        for at in range(0, len(used), 256):
            part = used[at : at + 256]
            yield pd.DataFrame({"segment": part, "salt": salt, "data": [segments[i].astype(np.int64).tobytes() for i in part]})

    counted = known.sortWithinPartitions("word").mapInPandas(tidy(count), "segment long, salt long, data binary")
    table = np.zeros((OFFSETS[-1] // SEGMENT, 2 * SEGMENT), np.float16)
    # The table has a fixed size: 2 * OFFSETS[-1] numbers of 2 bytes.
    counted = summed(counted, "segment", "salt") if tasks > 64 else counted
    # Only whole sums are scaled, so it doesn't matter how the words are dealt over tasks.
    for row in summed(counted, "segment", last=True).collect():
        table[row["segment"]] = np.frombuffer(row["data"], np.float16)
    model = ContextMixer(table.reshape(-1, 2))
    counted = shipped(words.sparkSession, model)

    def adapt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, total = ContextMixer(counted().counts), 0.0
        for pdf in regrouped(batches, FEW):
            mixer.learn(pdf)
            total += float(pdf["n"].sum())
        if total:
            data = np.concatenate([[total], total * mixer.weights.ravel().astype(np.float64), mixer.refined.ravel()])
            yield pd.DataFrame({"at": np.arange(len(data)), "x": data})

    # In no order of meaning, but with words of one beginning together, which share most of their bits.
    shuffled = known.sortWithinPartitions(F.xxhash64(F.substring("word", 1, 3)), "word")
    sums = shuffled.mapInPandas(tidy(adapt), "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    if len(sums):
        x, cut = sums.sort_values("at")["x"].to_numpy(), 1 + model.weights.size
        model.weights = (x[1:cut] / x[0]).reshape(model.weights.shape).astype(np.float32)
        model.refined = x[cut:].reshape(model.refined.shape)
    weights, refined = model.weights, model.refined

    def trained() -> ContextMixer:
        mixer = counted()
        mixer.weights, mixer.refined = weights, refined
        return mixer

    return model, trained


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for each row of
    ``docs (doc_id, text, held_out)``; the models learn from the rows that aren't held out.

    ``score`` is the mixture's log10 probability of the text, the naming of its topic included, and ``bits_per_byte``
    the same in bits over the text's bytes and its end mark.  ``base_score`` is
    that of a unigram model with 0.1 added to each count.  Tokens are the words and one end mark, so a NULL or
    empty text has one token.
    """
    blocks = blocks_for(docs, SCORED_BYTES)
    rows = docs.select(identity().alias("id"), "doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    words = stored(vocabulary(rows))
    known = F.count(F.when(F.col("first") & (F.col("everywhere") > 0), 1))
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), known).first()
    _, trained = fit_mixer(words)

    def under(topics: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mixed(words.view(U) + topics.astype(U))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = trained()
        for pdf in regrouped(batches, MANY):
            key = under(pdf["topic"].to_numpy(), word_hashes([bytes(w).strip() for w in pdf["word"]]))
            yield pdf[["everywhere"]].assign(key=key.view(np.int64), score=mixer.log10(pdf))

    def distinct(pdf: pd.DataFrame) -> pd.DataFrame:
        words = defaultdict(set)
        for text in pdf["text"]:
            seen = Counter(split(text))
            words[topic_of(seen)].update(seen, [b""])
        parts = [pd.DataFrame({"key": under(np.array(t), word_hashes(list(w))).view(np.int64)}) for t, w in words.items()]
        return pd.concat(parts).assign(block=pdf["block"].iloc[0])

    def score(pdf: pd.DataFrame, weighed: pd.DataFrame) -> pd.DataFrame:
        key = weighed["key"].to_numpy().view(U)
        order = np.argsort(key)
        key, n, cost = key[order], weighed["everywhere"].to_numpy()[order], weighed["score"].to_numpy(np.float64)[order]
        base = np.log10((n + 0.1) / (tokens + 0.1 * (types + 1)))
        out = []
        # Short texts share the fixed cost of array operations.
        size = np.array([len(t or b"") for t in pdf["text"]])
        for _, texts in pdf["text"].groupby(np.cumsum(size) // TOGETHER):
            words = [[*split(t), b""] for t in texts]
            sizes = np.array([len(w) for w in words])
            topics = np.array([topic_of(Counter(w[:-1])) for w in words])
            hashes = word_hashes(list(chain.from_iterable(words)))
            wanted = under(np.repeat(topics, sizes), hashes)
            # Sorted keys are found faster, because neighbours lie close together.
            order = by_value(wanted)
            at = np.empty_like(order)
            at[order] = found(key, wanted[order])
            right, p = guesses(hashes, np.repeat(np.arange(len(words)), sizes))
            seen, plain = n[at] > 0, base[at]
            total = np.where(right, np.log10(np.where(right, p, 1)), np.log10(1 - p) + cost[at])
            for text, end, length in zip(texts, np.cumsum(sizes), sizes):
                own = slice(end - length, end)
                score = total[own].sum() - np.log10(TOPICS)
                bits = -score * np.log2(10) / (len(text or b"") + 1)
                out.append((length, int(seen[own].sum()), tokens, plain[own].sum(), score, bits))
        out = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])
        return pd.concat([pdf[["doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    by_block = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")
    weighed = words.select("topic", "word", "everywhere").sortWithinPartitions("word")
    weighed = weighed.mapInPandas(tidy(weigh), "key long, everywhere long, score float")
    # Words meet by a 64-bit hash of topic and word, which takes less room than both.
    needed = by_block.applyInPandas(distinct, "block int, key long").join(weighed, "key")
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return by_block.cogroup(needed.groupBy("block")).applyInPandas(score, result)


def lm_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of the documents under models of the nine tenths that aren't held out."""
    return score_texts(documents(spark, folder).select("doc_id", "text", in_fold(10).alias("held_out")))
