"""Ingest raw purchase messages into the landing table, quarantining bad ones.

The same function, ``process_batch``, handles a batch backfill and each
micro-batch of the stream: it classifies messages once (cached for the two
writes), appends the good events to the landing table as ingest batch
``batch_id`` and writes the rejected ones to the quarantine table under
``batch_id=N``. Both writes replace their own partitions, so when Spark
replays a micro-batch after a failure nothing is doubled; the checkpoint
records which input files each batch read, so nothing is lost either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.messages import classify_messages, landed_rows, quarantined_rows
from salescope.schemas import MESSAGE_SCHEMA
from salescope.sources import landing

QUARANTINE_COLUMNS = "message_id STRING, publish_time TIMESTAMP, delivery_attempt INT, raw STRING, reason STRING"

Transform = Callable[[DataFrame], DataFrame]


def write_quarantine(bad: DataFrame, path: str, batch_id: int) -> None:
    """Rejected messages of one batch, replacing that batch's earlier output."""
    (
        bad.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table, also when no message was ever rejected."""
    return spark.read.schema(f"{QUARANTINE_COLUMNS}, batch_id BIGINT").parquet(path).select("message_id", "publish_time", "delivery_attempt", "raw", "reason")


def process_batch(
    messages: DataFrame,
    batch_id: int,
    landing_path: str,
    quarantine_path: str,
    transform: Transform | None = None,
) -> None:
    """Classify, optionally transform, and write one batch of messages."""
    classified = classify_messages(messages).persist()
    try:
        good = landed_rows(classified)
        if transform is not None:
            good = transform(good)
        landing.write_batch(good, landing_path, batch_id)
        write_quarantine(quarantined_rows(classified), quarantine_path, batch_id)
    finally:
        classified.unpersist()


def message_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw messages as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_ingest(
    messages: DataFrame,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    transform: Transform | None = None,
    trigger: dict | None = None,
):
    """Start the continuous ingest of a message stream; returns the query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``).
    """
    spark = messages.sparkSession
    landing.create_landing_table(spark, landing_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, landing_path, quarantine_path, transform)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def backfill_days(
    spark: SparkSession,
    messages: DataFrame,
    days: list[str],
    landing_path: str,
    quarantine_path: str | None = None,
    batch_id: int = -1,
    transform: Transform | None = None,
) -> None:
    """Re-ingest the messages whose UTC event date is in ``days``, replacing those days.

    The first ingest has quarantined the rejected messages already, so they
    are not written again; ``quarantine_path`` may name a table for them when
    the messages were never ingested. A rerun replaces the same partitions
    and so changes nothing.
    """
    classified = classify_messages(messages).persist()
    try:
        good = landed_rows(classified)
        if transform is not None:
            good = transform(good)
        wanted = good.filter(F.col("event_date").isin([F.to_date(F.lit(d)) for d in days]))
        landing.replace_days(spark, wanted, landing_path, days, batch_id)
        if quarantine_path:
            write_quarantine(quarantined_rows(classified), quarantine_path, batch_id)
    finally:
        classified.unpersist()


def start_message_export(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Continuously write landed events as JSON messages (one per line) for replay.

    The text file sink commits each micro-batch through its metadata log, so
    a restart neither repeats nor drops messages.
    """
    from salescope.operators.export import event_messages

    writer = event_messages(events).select("message").writeStream.format("text").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start(path)


def raw_message_stream(spark: SparkSession, fmt: str, path: str | None = None, options: dict | None = None) -> DataFrame:
    """Raw purchase messages from any streaming source, in the message layout.

    ``parquet`` reads message tables dropped into ``path``; ``text`` reads
    one message body per line (no broker metadata); ``kafka`` (when its
    connector is on the classpath) maps the record key, timestamp and value.
    Every variant yields ``message_id, publish_time, delivery_attempt, data``.
    """
    options = options or {}
    if fmt == "parquet":
        return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(path)
    if fmt == "text":
        lines = spark.readStream.options(**options).text(path)
        return lines.select(
            F.lit(None).cast("string").alias("message_id"), F.current_timestamp().alias("publish_time"),
            F.lit(1).alias("delivery_attempt"), F.col("value").alias("data"),
        )
    if fmt == "kafka":
        records = spark.readStream.format("kafka").options(**options).load()
        return records.select(
            F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
            F.col("timestamp").alias("publish_time"), F.lit(1).alias("delivery_attempt"),
            F.col("value").cast("string").alias("data"),
        )
    raise ValueError(f"unsupported message source format: {fmt}")
