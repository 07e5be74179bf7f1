"""Format conversations as training texts with a loss mask, and read them back.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  Control strings inside roles and texts
get a backslash after their first character, and one more if they have some already, so every text
can be recovered.  Texts are put together by column: from the lengths of all headers and contents follow their
places in one buffer, into which whole columns are copied at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of the template and of common chat models.
CONTROL = r"/?(?:s>|INST\]|SYS>>)"
ESCAPE = (rf"([<\[])(\\*{CONTROL})", r"\1\\\2")
UNESCAPE = re.compile(rf"([<\[])\\(\\*{CONTROL})")
TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.S)
END = np.frombuffer(b"</s>", np.uint8)
FORMATTED = "conv_id long, text string, loss array<struct<start: long, end: long>>"


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, begins and lengths of a column of texts without NULLs."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[:-1], np.diff(offsets)


def scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> None:
    """Copy each piece of ``data`` to its place in ``out``."""
    run = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(at, lengths) + run] = data[np.repeat(begins, lengths) + run]


def assembled(turns: pa.Table) -> pa.RecordBatch:
    """One text for each run of rows with one ``conv_id``; the loss covers the assistant's texts."""
    text = lambda name: pc.fill_null(turns[name].combine_chunks().cast(pa.string()), "")
    conv = turns["conv_id"].combine_chunks()
    # A role ends at the first line break, so its own are written as \n.
    role = pc.replace_substring(pc.replace_substring(text("role"), "\\", "\\\\"), "\n", "\\n")
    header = pc.binary_join_element_wise("<s>", pc.replace_substring_regex(role, *ESCAPE), "\n", "")
    headers, contents = pieces(header), pieces(pc.replace_substring_regex(text("text"), *ESCAPE))
    ends = np.cumsum(headers[2] + contents[2] + len(END))
    begins = ends - headers[2] - contents[2] - len(END)
    out = np.empty(ends[-1], np.uint8)
    scatter(out, begins, *headers)
    scatter(out, begins + headers[2], *contents)
    out[(ends - len(END))[:, None] + np.arange(len(END))] = END

    ids, missing = pc.fill_null(conv, 0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])))
    offsets = np.append(begins[first], ends[-1])
    learned = np.flatnonzero(pc.equal(text("role"), "assistant").to_numpy(zero_copy_only=False))
    base = offsets[np.searchsorted(first, learned, side="right") - 1]
    start = begins[learned] + headers[2][learned] - base
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(start + contents[2][learned])], ["start", "end"])
    counts = np.searchsorted(learned, np.append(first, len(ids))).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), texts, pa.ListArray.from_arrays(counts, spans)], ["conv_id", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, loss`` for each conversation of ``turns (conv_id, turn, role, text)``.

    Turns come in the order of ``turn``, NULL first; equal numbers by role and text.  NULL roles and texts are
    empty, and rows without ``conv_id`` make one conversation.  ``loss`` lists the byte ranges of ``text`` that
    hold what the assistant says, still escaped.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            turns = pa.Table.from_batches([batch]) if batch is not None else None
            turns = pa.concat_tables([t for t in (held, turns) if t is not None]) if held is not None or turns is not None else None
            if turns is None or not turns.num_rows:
                continue
            cut = turns.num_rows
            if batch is not None:  # the last conversation may go on in the next batch
                last = turns["conv_id"][-1]
                same = pc.is_null(turns["conv_id"]) if not last.is_valid else pc.fill_null(pc.equal(turns["conv_id"], last), False)
                cut = pc.index(same, True).as_py()
            held = turns.slice(cut)
            if cut:
                yield assembled(turns.slice(0, cut))

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(assemble, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    plain = lambda s: UNESCAPE.sub(r"\1\2", s)
    line = lambda s: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(s))
    return [(line(role), plain(content)) for role, content in TURN.findall(text)]


def read_loss(text: str, loss: list) -> str:
    """What the assistant says, from the text's bytes under the loss mask."""
    data = text.encode()
    return "".join(UNESCAPE.sub(r"\1\2", data[s["start"] : s["end"]].decode()) for s in loss)


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns and the text under the loss mask."""

    @F.pandas_udf("struct<n_turns: long, turns: string, loss: string>")
    def back(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        turns = [read_turns(t) for t in texts]
        joined = ["".join(f"{role}\n{content}\n" for role, content in t) for t in turns]
        return pd.DataFrame({"n_turns": [len(t) for t in turns], "turns": joined, "loss": [read_loss(t, s) for t, s in zip(texts, losses)]})

    return formatted.select("conv_id", "text", back("text", "loss").alias("back")).select(
        "conv_id",
        "back.n_turns",
        F.sha2("back.turns", 256).alias("turns_sha256"),
        F.length("back.loss").cast("long").alias("loss_chars"),
        F.sha2("back.loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
