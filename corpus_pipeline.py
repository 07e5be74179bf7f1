"""Prepare a text corpus for training: drop toxic documents, copies, near copies and benchmark passages, then
tokenize what is left.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables that the stage learns from or compares
with, and returns the rows of ``docs`` that it keeps, with their columns.  The last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.bpe import encode_texts, tokenizer_definition
from quoteflow.llm.corpus import documents
from quoteflow.llm.decontamination import drop_contaminated
from quoteflow.llm.exact_dedup import drop_exact_duplicates
from quoteflow.llm.ngram_join import drop_near_duplicates
from quoteflow.llm.toxicity import fit_toxicity, score_toxicity
from quoteflow.session import work_folder
from quoteflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the folder's labels, takes for clean."""
    model = fit_toxicity(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score_toxicity(rows, model).where("toxicity < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents that are equal up to white space."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more on five-word n-grams."""
    return drop_near_duplicates(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the documents' token ids and the text that they decode to."""
    return encode_texts(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents.  Each result is written to the shared checkpoint folder and
    read again, so a lost executor costs no more than its tasks."""
    docs = documents(spark, folder)
    target = work_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{target}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
