"""A content-addressed manifest of a dataset: one digest stands for all rows, and short proofs tie each row to it.

Rows are the leaves of one binary hash tree per group, and the groups' roots, in turn, of the tree above them.  The
manifest keeps, for every node, its digest and those of its children, in *segments*: subtrees of a few levels that one
task can hold.  A proof starts at the root and follows the binary digits of the row's rank down through the segments,
picking up the child that it does not enter at each step; read backwards, these fold the row's digest into the root's.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.corpus import documents, in_fold
from quoteflow.session import materialize

#: Levels of a segment, so that it has at most 2^LEVELS nodes at its lower edge.
LEVELS = 9
STEPS = "array<struct<before:string,after:string>>"
SEGMENT = "tree string, at long, n long, digest string, records array<struct<digest:string,children:array<string>>>"


class Forest(NamedTuple):
    """Hash trees by ``tree``.  ``leaves`` are ``tree, rank, n, digest, row``.  ``segments`` come from the leaves up: of
    the ``n`` that lie side by side in a tree, each has its place ``at``, the digest of its top, and its records."""

    leaves: DataFrame
    segments: list[DataFrame]

    def roots(self) -> DataFrame:
        tops = [s.where("n = 1").select("tree", "digest") for s in self.segments]
        return union(tops)

    def records(self) -> DataFrame:
        """``digest, children`` of every inner node, as one table to keep beside the data."""
        rows = union([s.select(F.explode("records").alias("r")) for s in self.segments])
        return rows.select("r.digest", "r.children").distinct()


def union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def digest(*values: Column) -> Column:
    """The SHA-256, in lower-case hex, of some values: each as ``-`` if NULL, else its length in UTF-8 bytes, a colon
    and itself, so that no two lists of values read the same."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def ranked(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves (tree, digest, row)`` with the ``rank`` of each in its tree, from 0, and the tree's size ``n``.

    Leaves are dealt by ranges of their order, so a tree of any size spreads over the tasks."""
    keyed = leaves.withColumn("order", F.struct(*order, "digest"))
    sorted_rows = keyed.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order").drop("order")
    # The id holds the partition in its upper bits and the place within it below.
    placed = materialize(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.count("*").alias("k"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("k").over(tree.orderBy("part")) - F.col("k")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("k").over(tree).alias("n"))
    return placed.join(runs, ["tree", "part"]).select("tree", (F.col("place") + F.col("shift")).alias("rank"), "n", "digest", "row")


def raised(pdf: pd.DataFrame) -> pd.DataFrame:
    """The segment over some neighbouring nodes; the root's goes as far as it must, all others ``LEVELS`` up."""
    pdf = pdf.sort_values("rank")
    nodes, records, level = pdf["digest"].tolist(), [], 0
    width = int(pdf["n"].iloc[0]) + (1 << LEVELS) - 1 >> LEVELS
    while len(nodes) > 1 or width > 1 and level < LEVELS:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records += [{"digest": d, "children": run} for d, run in zip(nodes, runs)]
        level += 1
    first = pdf.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "at": first["rank"] >> LEVELS, "n": width, "digest": nodes, "records": [records]})


def hash_trees(leaves: DataFrame, order: list[Column]) -> Forest:
    """Build a tree over the leaves of each ``tree``, sorted by ``order`` and then by digest."""
    leaves = ranked(leaves, order)
    nodes, segments = leaves.select("tree", "rank", "n", "digest"), []
    while not segments or not nodes.isEmpty():
        made = nodes.groupBy("tree", F.shiftright("rank", LEVELS).alias("at")).applyInPandas(raised, SEGMENT)
        segments.append(materialize(made))
        nodes = segments[-1].where("n > 1").select("tree", F.col("at").alias("rank"), "n", "digest")
    return Forest(leaves, segments)


def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment, the way from its top down to every node asked for, read backwards."""
    for batch in batches:
        for i in range(batch.num_rows):
            top = batch["digest"][i].as_py()
            children = {r["digest"]: r["children"] for r in batch["records"][i].as_py()}
            height, node = 0, top
            while node in children:
                node, height = children[node][0], height + 1
            asked = batch["asked"].slice(i, 1).flatten()
            before, after = [], []
            for rank in asked.field("rank").to_pylist():
                node, left, right = top, [], []
                for level in range(height - 1, -1, -1):
                    digit, run = rank >> level & 1, children[node]
                    left.append("".join(run[:digit]))
                    right.append("".join(run[digit + 1 :]))
                    node = run[digit]
                before += left[::-1]
                after += right[::-1]
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            ends = pa.array(range(0, height * len(asked) + 1, height) if height else [0] * (len(asked) + 1), pa.int32())
            again = pa.array([i] * len(asked), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["tree"].take(again), asked.field("rank"), asked.field("row"), pa.ListArray.from_arrays(ends, steps), batch["above"].take(again)],
                ["tree", "rank", "row", "steps", "above"],
            )


def proofs(forest: Forest, tops: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``tree, rank, row, steps`` for the leaves in ``wanted (tree, rank, row)``, by default all.

    ``steps`` lead from the leaf to the tree's root, and on by the steps that ``tops (tree, steps)`` has for the tree.
    Requests that share the upper part of their way follow it once.
    """
    asked = [(forest.leaves if wanted is None else wanted).select("tree", "rank", "row")]
    for _ in forest.segments[1:]:
        upper = asked[-1].select("tree", F.shiftright("rank", LEVELS).alias("rank")).distinct()
        asked.append(upper.withColumn("row", F.lit(None).cast("string")))
    found = None
    for segments, requests in zip(reversed(forest.segments), reversed(asked)):
        opened = segments.where("n = 1").join(tops, "tree").select("tree", "at", F.col("steps").alias("above"))
        if found is not None:
            opened = opened.union(found.select("tree", "rank", "steps"))
        groups = requests.groupBy("tree", F.shiftright("rank", LEVELS).alias("at")).agg(F.collect_list(F.struct("rank", "row")).alias("asked"))
        met = groups.join(segments.drop("n"), ["tree", "at"]).join(opened, ["tree", "at"])
        way = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))
        result = T.StructType().add("tree", "string").add("rank", "long").add(requests.schema["row"])
        ways = met.mapInArrow(descend, result.add("steps", way).add("above", way))
        found = ways.select("tree", "rank", "row", F.concat("steps", "above").alias("steps"))
    return found


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its steps lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def dataset_proofs(rows: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """All columns of ``rows`` with ``leaf, subroot, root, steps``, which replace columns of those names.

    ``leaf`` is each row's digest.  A tree per value of ``group`` (NULL comes first) holds its rows by ascending
    ``order``, equal ones by digest, and ends in ``subroot``; the subroots are the leaves of the tree that ends in
    ``root``.  ``steps`` lead from the leaf to the root.  Repeated rows are leaves of their own.  Without rows there is no
    root, and the result is empty.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("leaf", "subroot", "root", "steps")]
    # NULL becomes the only text without a leading dot, and so the first.
    tree = F.coalesce(F.concat(F.lit("."), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), leaf.alias("digest"), F.struct(*kept).alias("row"))
    below = hash_trees(materialize(leaves), [F.col(f"row.`{order}`")])
    subroots = below.roots().select(F.lit("").alias("tree"), "digest", F.struct("tree", "digest").alias("row"))
    above = hash_trees(subroots, [F.col("row.tree")])
    start = above.roots().select("tree", F.array().cast(STEPS).alias("steps"))
    tops = proofs(above, start).select("row.tree", F.col("row.digest").alias("subroot"), "steps")
    tops = materialize(tops.withColumn("root", folded(F.col("subroot"), F.col("steps"))))
    asked = below.leaves.select("tree", "rank", F.struct("digest", "row").alias("row"))
    found = proofs(below, tops.select("tree", "steps"), asked).join(tops.drop("steps"), "tree")
    return found.select("row.row.*", F.col("row.digest").alias("leaf"), "subroot", "root", "steps")


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, checked against rows in which one in seven counts a character too many."""
    sealed = lambda n_chars: digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(in_fold(7), sealed(F.col("n_chars") + 1)).alias("changed")
    docs = documents(spark, folder).select("doc_id", "lang", sealed(F.col("n_chars")).alias("digest"), changed)
    found = dataset_proofs(docs, F.col("digest"), "lang", "doc_id")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    found = found.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("steps")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )

