"""Byte-pair encoding by an automaton, and decoding.

The automaton reads tokens.  At first each byte may follow each other.  Every merge adds a gadget, in order of
rank: the merged token is entered from wherever its left part was entered and leaves to wherever its right part
led, and the way from the left part to the right one is cut.  In the end exactly the sequences that
byte-pair encoding gives have a path.  Since a gadget never changes older arcs but the one it cuts, an arc is
found by following the parts of the two tokens back to the gadgets that made them, and no table of all
pairs is needed.  Each prefix of a word has one path, so a word is read once from left to right.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import documents, lean

#: Words, and arcs, that one Python worker remembers.
REMEMBERED = 500_000
START = -1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable Latin-1,
    else the next free one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class BpeAutomaton:
    """Encodes and decodes like the byte-level tokenizer with word ends that ``definition``, the content of a
    tokenizer's JSON file, describes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not split["invert"] or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a lower-casing byte-level BPE tokenizer with word ends")
        vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.labels = [""] * (1 + max(*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])))
        for label, token in vocabulary.items():
            self.labels[token] = label
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for label, token in self.special.items():
            self.labels[token] = label
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))

        size = len(self.labels)
        self.left, self.right, self.made = [START] * size, [START] * size, [START] * size
        self.cut: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            u, v, w = vocabulary[first], vocabulary[second], vocabulary[first + second]
            if self.made[w] == START:
                self.left[w], self.right[w], self.made[w] = u, v, rank
            self.cut.setdefault(u << 24 | v, rank)
        self._spell(vocabulary)
        self.known = Remembered(self)
        self.arcs: dict[int, bool] = {}

    def _spell(self, vocabulary: dict[str, int]) -> None:
        """Transitions from byte to byte within tokens, and the token that ends at each node."""
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.step: dict[int, int] = {}
        self.inner, self.final = [START], [START]
        for label, token in vocabulary.items():
            last = label.endswith(self.suffix) and label != self.suffix
            node = 0
            for letter in label[: -len(self.suffix)] if last else label:
                key = node << 8 | byte[letter]
                node = self.step.setdefault(key, len(self.inner))
                if node == len(self.inner):
                    self.inner.append(START)
                    self.final.append(START)
            (self.final if last else self.inner)[node] = token

    def follows(self, x: int, y: int) -> bool:
        """Whether there is an arc for ``y`` after ``x``."""
        left, right, made, cut = self.left, self.right, self.made, self.cut
        time = len(cut)
        while True:
            if cut.get(x << 24 | y, time) < time:
                return False
            if made[x] == made[y] == START:
                return True
            if made[y] >= made[x]:
                # A gadget is entered after its own cut, which matters for a token merged with itself.
                time, y = made[y] + 1, left[y]
            else:
                time, x = made[x], right[x]

    def encode_word(self, word: bytes) -> list[int]:
        size = len(word)
        token, back = [START] * (size + 1), [0] * (size + 1)
        step, arcs = self.step, self.arcs
        if len(arcs) >= REMEMBERED:
            arcs.clear()
        for begin in range(size):
            node, before = 0, token[begin]
            for end in range(begin + 1, size + 1):
                node = step.get(node << 8 | word[end - 1])
                if node is None:
                    break
                if token[end] == START:
                    new = self.final[node] if end == size else self.inner[node]
                    if new != START:
                        if begin:
                            arc = before << 24 | new
                            open_ = arcs.get(arc)
                            if open_ is None:
                                open_ = arcs[arc] = self.follows(before, new)
                            if not open_:
                                continue
                        token[end], back[end] = new, begin
        path = []
        while size:
            path.append(token[size])
            size = back[size]
        return path[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text, four little-endian bytes each."""
        ids = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                ids.append(packed([self.special[part]]))
            else:
                # Lower-casing goes letter by letter: a capital sigma that ends a word becomes an ordinary one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids += map(self.known.__getitem__, plain.split(" "))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs, with one space between them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


class Remembered(dict):
    """Encoded stretches without spaces, computed when first asked for."""

    def __init__(self, automaton: BpeAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, text: str) -> bytes:
        words = self.automaton.pieces.findall(text)
        if words == [text]:
            ids = packed(self.automaton.encode_word(text.encode()))
        else:
            ids = b"".join([self[w] for w in words])
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = ids
        return ids


_built: dict[int, BpeAutomaton] = {}


def automaton(definition: str) -> BpeAutomaton:
    """The automaton of a definition, built once in each Python process."""
    key = hash(definition)
    if key not in _built:
        _built[key] = BpeAutomaton(definition)
    return _built[key]


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """All columns of ``docs`` with ``tokens``, the ids of ``text`` as four little-endian bytes each, and
    ``decoded``, the text that these ids stand for.  NULL and empty texts have no tokens.

    Both come from one Python step, which remembers the words that it has met.
    """
    held = docs.sparkSession.sparkContext.broadcast(definition)

    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = automaton(held.value)
        for texts in batches:
            tokens = [bpe.encode(t or "") for t in texts]
            yield pd.DataFrame({"tokens": tokens, "decoded": [bpe.decode(t) for t in tokens]})

    @F.pandas_udf("struct<tokens: binary, decoded: string>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return lean(code)(batches)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("tokens", "decoded")]
    return docs.select(F.struct(*kept).alias("row"), coded("text").alias("coded")).select("row.*", "coded.*")


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents, with digests of the ids and of the text that they decode to."""
    encoded = encode_texts(documents(spark, folder).select("doc_id", "text"), tokenizer_definition())
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
