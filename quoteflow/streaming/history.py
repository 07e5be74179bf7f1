"""History sink: the quote stream appended to a relational table over JDBC, each batch once.

Spark has no streaming JDBC sink, so each micro-batch is written with ``foreachBatch``, which may deliver a batch again.
A batch first goes to a staging table.  One transaction then copies it into the history table and notes the run and batch
in a ledger table, unless the ledger has them already.  So no row is ever deleted, and the history table needs no columns
besides its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.history import as_history_table
from quoteflow.operators.messages import history_ingest_columns, with_payload


def history_rows(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """History rows (fifteen string columns) from a message stream or batch."""
    return as_history_table(history_ingest_columns(with_payload(messages), zone))


def run_id(checkpoint: str) -> str:
    """Names the run that a checkpoint folder belongs to, across its restarts."""
    return hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()


def commit_once(connection, table: str, staging: str, ledger: str, columns: list[str], run: str, batch_id: int) -> bool:
    """In one transaction of a JDBC connection, append the staged rows unless the ledger says that they were appended
    before.  Table names may be qualified by a schema.  Returns whether rows were appended."""
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    names = ", ".join(f"{quote}{c}{quote}" for c in columns)
    run_name, batch_name = (f"{quote}{c}{quote}" for c in ("run_id", "batch_id"))

    def prepared(sql: str):
        statement = connection.prepareStatement(sql)
        statement.setString(1, run)
        statement.setLong(2, batch_id)
        return statement

    connection.setAutoCommit(False)
    try:
        known = prepared(f"SELECT 1 FROM {ledger} WHERE {run_name} = ? AND {batch_name} = ?").executeQuery().next()
        if not known:
            connection.prepareStatement(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}").executeUpdate()
            prepared(f"INSERT INTO {ledger} ({run_name}, {batch_name}) VALUES (?, ?)").executeUpdate()
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    return not known


def _connect(spark: SparkSession, url: str, props: dict[str, str]):
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            info.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, info)


def write_history_batch(batch: DataFrame, batch_id: int, url: str, table: str, props: dict[str, str], run: str) -> None:
    """Append ``batch`` to the JDBC table, once for each run and batch id.  Missing tables are created."""
    spark = batch.sparkSession
    staging, ledger = f"{table}_staging_{run[:8]}", f"{table}_batches"
    batch.limit(0).write.jdbc(url, table, mode="append", properties=props)
    noted = spark.createDataFrame([], "run_id string, batch_id long").write
    noted.option("createTableColumnTypes", "run_id VARCHAR(32)").jdbc(url, ledger, mode="append", properties=props)
    batch.write.jdbc(url, staging, mode="overwrite", properties=props)
    connection = _connect(spark, url, props)
    try:
        commit_once(connection, table, staging, ledger, batch.columns, run, batch_id)
    finally:
        connection.close()


def start_history_sink(
    messages: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    *,
    properties: dict[str, str] | None = None,
    trigger: str | None = None,
    available_now: bool = False,
    zone: str = "UTC",
) -> StreamingQuery:
    """Append the history rows of a message stream to ``table`` at ``url``, each batch once."""
    props, run = dict(properties or {}), run_id(checkpoint)
    w = history_rows(messages, zone).writeStream.foreachBatch(
        lambda df, bid: write_history_batch(df, bid, url, table, props, run)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()
