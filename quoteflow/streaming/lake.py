"""Lake ingest: the quote topic to cleaned JSON lines, and a console preview of the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteflow.plans.lake import lake_rows


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_lake_ingest(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    zone: str = "UTC",
    partition_by_date: bool = False,
) -> StreamingQuery:
    """Append cleaned quotes from a message stream to ``path`` as JSON lines.

    The file sink with a checkpoint is exactly-once: a restart resumes after the last committed
    batch.  ``partition_by_date`` writes ``dates=`` folders so date filters prune files.
    """
    w = lake_rows(messages, zone).writeStream.format("json").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by_date:
        w = w.partitionBy("dates")
    return _trigger(w, trigger, available_now).start(path)


def start_console_preview(
    messages: DataFrame,
    *,
    rows: int = 20,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    zone: str = "UTC",
) -> StreamingQuery:
    """Print each micro-batch of cleaned quotes for a person to read (no checkpoint is kept)."""
    w = lake_rows(messages, zone).writeStream.format("console").option("numRows", rows).option("truncate", False)
    return _trigger(w, trigger, available_now).start()
