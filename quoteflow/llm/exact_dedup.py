"""Exact de-duplication: group by a 128-bit content hash, compare the bytes inside each group, keep the
smallest id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.corpus import documents

#: The result as DuckDB SQL, for tables whose ids are unique and not NULL.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> list[Column]:
    """128 bits: the text's 64-bit hash under two seeds."""
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]


def exact_duplicates(docs: DataFrame, hashes: Callable[[Column], list[Column]] = content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by hash and then by their bytes, so two texts of one hash stay apart.  The
    grouping folds copies before the shuffle: a text held by a third of all rows arrives once from
    each task.  Documents then find their group by hash and SHA-256 through narrow rows.

    NULL texts equal empty ones.  A NULL id comes after all others: such a row is kept only if no
    copy has an id (``keep_id`` is then NULL).  Of rows that repeat both id and text, one is kept.
    """
    base = docs.select(F.col("doc_id"), normalised().alias("norm"))
    base = base.select("doc_id", "norm", *[h.alias(f"h{i}") for i, h in enumerate(hashes(F.col("norm")))])
    key = [c for c in base.columns if c[0] == "h"]
    groups = (
        base.groupBy(*key, "norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(*key, F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = base.select("doc_id", *key, F.sha2("norm", 256).alias("text_sha256"))
    rows = rows.groupBy("doc_id", *key, "text_sha256").agg(F.count("*").cast("int").alias("copies"))
    return (
        rows.join(groups, [*key, "text_sha256"])
        .select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that :func:`exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("id"),
        F.sha2(normalised(), 256).alias("sha"),
    )
    same = rows.id.eqNullSafe(kept.id) & (rows.sha == kept.sha)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "sha"]).select("row.*")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies up to white space, and which of them stays."""
    return exact_duplicates(documents(spark, folder))
