"""Stored tables in a folder of Parquet files (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, keys: list[str] | None = None) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan.

    With ``keys``, rows are distributed by them, so that a following aggregation or window on those
    keys needs no shuffle of its own, and the per-row work in between runs in as many tasks.
    """
    rows = spark.read.parquet(table_path(folder, name))
    return rows.repartition(*keys) if keys else rows
