"""Relay: landing folders of snapshot files to keyed messages on the quote topic.

Each micro-batch splits its new files once, then writes three outputs keyed by the batch id, so
a replayed batch overwrites its own earlier output instead of adding to it:

* the messages (to Kafka, or to a Parquet dump of the topic when no broker is used),
* the rejects table (unreadable files, non-object elements, rank-less quotes),
* the list of relayed files.

Per-batch delivery counts are attached with ``observe`` and appear in the query progress
(``observedMetrics["delivery"]``), from where :func:`batch_counts` reads them.  Cleanup is opt-in: with ``cleanup="delete"`` or ``"archive"``
the files relayed by batch N are removed at the start of batch N + 1, that is only after batch N
committed; skipped and rejected files are never touched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.landing import _sent, relay_rejects, snapshot_relay, split_candidates
from quoteflow.schema import DEFAULT_TOPIC
from quoteflow.sources.files import exists, resolve
from quoteflow.sources.landing import stream_landing


def _remove_files(paths, mode: str, archive_dir: str | None):
    """Executor-side cleanup of one partition of relayed files (delete, or move under the archive)."""
    for row in paths:
        fs, src = resolve(row.path)
        if not exists(fs, src):
            continue
        if mode == "delete":
            fs.delete_file(src)
        else:
            afs, base = resolve(archive_dir)
            dst = f"{base.rstrip('/')}/{src.lstrip('/')}"
            afs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
            if afs.type_name == fs.type_name:
                fs.move(src, dst)
            else:
                with fs.open_input_stream(src) as inp, afs.open_output_stream(dst) as out:
                    out.write(inp.read())
                fs.delete_file(src)


def start_relay(
    spark: SparkSession,
    landing_path: str,
    checkpoint: str,
    *,
    dump_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    rejects_path: str | None = None,
    max_files_per_trigger: int | None = None,
    cleanup: str | None = None,
    archive_dir: str | None = None,
    trigger: str | None = "2 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start relaying new snapshot files from the folders below ``landing_path`` to ``topic``.

    With ``available_now``, all files waiting are one batch, whatever ``max_files_per_trigger`` says, and the query ends.
    """
    if cleanup not in (None, "delete", "archive"):
        raise ValueError("cleanup must be None, 'delete' or 'archive'")
    if cleanup == "archive" and not archive_dir:
        raise ValueError("archive cleanup needs archive_dir")
    if not (dump_path or bootstrap_servers):
        raise ValueError("give dump_path or bootstrap_servers")
    rejects_path = rejects_path or f"{checkpoint.rstrip('/')}/rejects"
    relayed_log = f"{checkpoint.rstrip('/')}/relayed"

    # Spark asks this source for its end once in a run over what is available, so that must be the end of all files.
    most = None if available_now else max_files_per_trigger
    files = stream_landing(spark, landing_path, f"{checkpoint.rstrip('/')}/listed", max_files_per_trigger=most)
    split = split_candidates(files)
    sent = _sent(F.col("elements"))
    observed = split.observe(
        "delivery",
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("elements").isNull(), 1)).alias("rejected_files"),
        F.coalesce(F.sum(sent), F.lit(0)).alias("delivered"),
        F.coalesce(F.sum(F.size("elements") - sent), F.lit(0)).alias("refused"),
    )

    def clean_previous(batch_id: int) -> None:
        if not cleanup or batch_id == 0:
            return
        prev = f"{relayed_log}/batch_id={batch_id - 1}"
        try:
            done = spark.read.parquet(prev)
        except AnalysisException as e:
            # The batch before relayed nothing that was logged; any other error is one.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        mode, archive = cleanup, archive_dir
        done.foreachPartition(lambda rows: _remove_files(rows, mode, archive))

    def relay_batch(batch: DataFrame, batch_id: int) -> None:
        clean_previous(batch_id)
        batch = batch.persist()
        messages = snapshot_relay(batch).withColumn("topic", F.lit(topic))
        if bootstrap_servers:
            messages.select("key", "value", "topic").write.format("kafka").option(
                "kafka.bootstrap.servers", bootstrap_servers
            ).save()
        else:
            messages.withColumn("timestamp", F.current_timestamp()).write.mode("overwrite").parquet(
                f"{dump_path.rstrip('/')}/batch_id={batch_id}"
            )
        relay_rejects(batch).write.mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/batch_id={batch_id}")
        batch.where(F.col("elements").isNotNull()).select("path").write.mode("overwrite").parquet(
            f"{relayed_log}/batch_id={batch_id}"
        )
        batch.unpersist()

    w = observed.writeStream.foreachBatch(relay_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def batch_counts(query: StreamingQuery) -> list[tuple[int, int, int]]:
    """``(batch_id, delivered, refused)`` for each batch in the query's recent progress that took files."""
    taken = [(p["batchId"], p["observedMetrics"].get("delivery")) for p in query.recentProgress if p["numInputRows"]]
    return [(batch_id, counts["delivered"], counts["refused"]) for batch_id, counts in taken if counts]


def relay_waiting(spark: SparkSession, landing_path: str, checkpoint: str, **target: str) -> DataFrame:
    """Relay the files that wait in the landing folders, as one batch, and return ``batch_id, delivered, refused``: how
    many quote messages it sent and how many elements of readable files it refused.  Without new files there is no row.

    ``target`` is that of :func:`start_relay`.
    """
    query = start_relay(spark, landing_path, checkpoint, available_now=True, **target)
    query.awaitTermination()
    return spark.createDataFrame(batch_counts(query), "batch_id long, delivered long, refused long")
