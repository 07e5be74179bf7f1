"""The quote topic as a batch or a stream.

A deployment reads the topic with Spark's Kafka source.  Where no broker is reachable, the same
records can be read from a dump of the topic: Parquet files with the Kafka source's seven columns.
Both paths give the same DataFrame shape, so every downstream job is transport-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schema import DEFAULT_TOPIC, MESSAGE_ID, MESSAGE_SCHEMA

# Columns of the Kafka source, in order.
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_message_dump(spark: SparkSession, path: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic from a Parquet dump of the topic (batch).

    The topic predicate is pushed to the Parquet scan.  Rows are distributed by their identity, which
    the removal of repeated records needs anyway.
    """
    scan = spark.read.schema(MESSAGE_SCHEMA).parquet(path).where(F.col("topic") == F.lit(topic))
    return scan.repartition(*MESSAGE_ID)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message, identified by (topic, partition, offset).

    A dump made of overlapping exports repeats whole records; a resend by the producer is a new
    record at another offset and is kept.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def read_messages(spark: SparkSession, path: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct records of ``topic`` from a dump, from the earliest offset."""
    return distinct_messages(read_message_dump(spark, path, topic))


def stream_messages(
    spark: SparkSession,
    *,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    dump_path: str | None = None,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_delay: str | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, as a streaming DataFrame.

    With ``bootstrap_servers`` this is Spark's Kafka source (``subscribe``, ``startingOffsets =
    earliest``, ``maxOffsetsPerTrigger`` as given).  With ``dump_path`` the records come from a
    Parquet dump read as a file stream.  A dump made of overlapping exports repeats records; with
    ``dedupe_delay`` such copies are dropped with state bounded by a watermark on the broker time
    (copies share it), which also drops records arriving later than the delay.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for k, v in (extra_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if not dump_path:
        raise ValueError("give bootstrap_servers or dump_path")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(dump_path).where(F.col("topic") == F.lit(topic))
    if dedupe_delay is None:
        return stream
    return stream.withWatermark("timestamp", dedupe_delay).dropDuplicates(MESSAGE_ID + ["timestamp"])
