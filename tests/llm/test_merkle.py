"""The manifest's roots and proofs against trees built in plain Python."""

from binascii import crc32
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import merkle
from quoteflow.llm.merkle import dataset_proofs, digest, folded, hash_trees, manifest_report


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def sealed(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root and, for each leaf, the runs that it passes on its way up with its place in them."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for leaf, place in enumerate(at):
            ways[leaf].append((runs[place // 2], place % 2))
        at = [place // 2 for place in at]
        nodes = [h(*run) for run in runs]
    return nodes[0], ways


def fold(leaf, way):
    for run, place in way:
        leaf = h(*run[:place], leaf, *run[place + 1 :])
    return leaf


def expected(rows):
    """``doc_id`` to the report's row, from ``(doc_id, source, lang, n_chars, text)`` without repeated ids."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted(r for r in rows if r[2] == x) for x in langs}
    trees = {x: tree([sealed(*r) for r in g]) for x, g in groups.items()}
    root, upper = tree([trees[x][0] for x in langs])
    out = {}
    for lang, top in zip(langs, upper):
        for r, way in zip(groups[lang], trees[lang][1]):
            changed = crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None
            leaf, way = sealed(*r), way + top
            proof = h(*(x for run, place in way for k, x in enumerate(run) if k != place))
            again = fold(sealed(*r[:3], r[3] + 1, r[4]) if changed else leaf, way)
            out[r[0]] = (leaf, trees[lang][0], root, proof, again, again == root)
    return out


@pytest.mark.parametrize("levels", [3, 9])
def test_report_equals_plain_trees(spark, odd, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    got = {r[0]: tuple(r[1:]) for r in manifest_report(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    assert got == expected([tuple(r) for r in rows])
    assert {v[-1] for v in got.values()} == {True, False}


def test_odd_rows_and_clashing_names(spark, docs, texts):
    rows = docs.withColumns({"leaf": F.lit(1), "tree": F.lit(2), "digest": F.lit(3), "rank": F.lit(4), "steps": F.lit(5)})
    found = dataset_proofs(rows, digest(F.col("doc_id"), F.col("text")), "lang", "doc_id")
    assert set(found.columns) == set(rows.columns) | {"leaf", "subroot", "root"}
    got = found.withColumn("again", folded(F.col("leaf"), F.col("steps"))).collect()
    assert sorted(r["leaf"] for r in got) == sorted(sealed(*t) for t in texts)
    assert all(r["again"] == r["root"] and r["digest"] == 3 for r in got)
    assert len({r["root"] for r in got}) == 1


def test_no_rows(spark, nothing):
    assert dataset_proofs(nothing, digest(F.col("text")), "lang", "doc_id").count() == 0


def test_records_lead_from_root_to_all_leaves(spark):
    leaves = spark.range(21).select(F.lit("x").alias("tree"), digest(F.col("id")).alias("digest"), F.col("id").alias("row"))
    forest = hash_trees(leaves, [F.col("row")])
    children = {r["digest"]: r["children"] for r in forest.records().collect()}
    nodes = [forest.roots().first()["digest"]]
    while nodes[0] in children:
        nodes = [child for node in nodes for child in children[node]]
    assert nodes == [sealed(i) for i in range(21)]
