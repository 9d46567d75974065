"""Continuously maintained sales aggregates over the landed event stream.

Two sink patterns keep every job exactly-once across restarts:

* **Keyed totals** (minute series, daily game revenue, sliding windows,
  dead-letter counts): a stateful streaming aggregate in ``update`` mode.
  Each micro-batch writes only the keys whose totals changed, into its own
  ``batch_id=N`` partition with dynamic overwrite, so a replayed batch
  replaces its files. Readers keep, per key, the row of the highest batch.
  Writes stay proportional to what changed, not to the whole result.
* **Minute partials** (sliding last-hour breakdowns): stateless; each
  micro-batch writes its partial sums per event minute and key under
  ``day=D/batch_id=N``. A reader prunes to the days of the window, applies
  the hour cutoff and sums, so the window slides even when no data arrives
  and late rows count in their own minute.

Without a watermark, state keeps every key so that arbitrarily late rows
still count; pass ``watermark`` to bound state on long runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.curated import as_timestamp
from salescope.schemas import LANDING_SCHEMA
from salescope.operators.live import VIEW_KEYS
from salescope.sources import landing


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Landed purchase events as a stream of Parquet files in ``folder``, in arrival order."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(batch: DataFrame, batch_id: int, path: str, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under its own ``batch_id`` partition; a repeated batch replaces its files."""
    # Rebalancing by the partition columns gives few files per partition and
    # batch, and splits a partition that holds most of the batch over tasks.
    clustered = batch.hint("rebalance", *partitions) if partitions else batch
    (
        clustered.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def start_keyed_totals(aggregated: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Run a streaming aggregate in update mode, writing changed keys per batch."""
    # The table exists from the start, also if no row ever arrives.
    empty = aggregated.sparkSession.createDataFrame([], aggregated.schema)
    empty.withColumn("batch_id", F.lit(-1).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_latest_totals(spark: SparkSession, path: str, keys: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Current totals: per key, the values written by the latest batch.

    ``schema`` is that of the streamed aggregate; with it, a table without
    rows reads as empty.
    """
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])) if schema else spark.read
    df = reader.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _totals(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue"))


def _with_watermark(events: DataFrame, watermark: str | None) -> DataFrame:
    return events.withWatermark("event_ts", watermark) if watermark else events


def minute_series(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Purchases and revenue per event minute (UTC), all rows with a timestamp."""
    rows = _with_watermark(events, watermark).filter(F.col("event_ts").isNotNull()).select(
        "event_ts", F.col("payload.total_price").alias("total_price")
    )
    return _totals(rows, F.date_trunc("minute", "event_ts").alias("minute"))


def daily_game_revenue(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Purchases and revenue per UTC day and game."""
    rows = _with_watermark(events, watermark).filter(F.col("event_ts").isNotNull()).select(
        "event_ts", F.col("payload.game_id").alias("game_id"), F.col("payload.total_price").alias("total_price")
    )
    return _totals(rows, F.to_date("event_ts").alias("event_date"), F.col("game_id"))


def sliding_game_windows(
    events: DataFrame, length: str = "60 minutes", slide: str = "15 minutes", watermark: str | None = None
) -> DataFrame:
    """Purchases and revenue per game over sliding windows aligned to UTC multiples of ``slide``."""
    rows = _with_watermark(events, watermark).filter(
        F.col("event_ts").isNotNull() & F.col("payload.game_id").isNotNull()
    ).select("event_ts", F.col("payload.game_id").alias("game_id"), F.col("payload.total_price").alias("total_price"))
    out = _totals(rows, F.col("game_id"), F.window("event_ts", length, slide).alias("w"))
    return out.select(
        "game_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "purchases", "revenue"
    )


def minute_partials(batch: DataFrame) -> DataFrame:
    """Partial sums of one micro-batch per event minute, view and key."""
    rows = batch.filter(F.col("event_ts").isNotNull()).select(
        F.date_trunc("minute", "event_ts").alias("minute"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(f"payload.{c}").alias("key")) for v, c in VIEW_KEYS.items()])).alias("k"),
        F.col("payload.total_price").alias("total_price"),
    )
    out = _totals(rows, F.col("minute"), F.col("k.view").alias("view"), F.col("k.key").alias("key"))
    return out.withColumn("day", F.to_date("minute"))


def start_minute_partials(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Write each micro-batch's minute partials under its own batch partition."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(minute_partials(batch), batch_id, path, ("day",))

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_breakdowns(spark: SparkSession, path: str, as_of: str | dt.datetime, minutes: int = 60, events: DataFrame | None = None) -> DataFrame:
    """Last-hour ``(view, key, purchases, revenue)`` from minute partials.

    Partials are partitioned by event day, so only the days the window
    touches are listed and read. When ``as_of`` lies within a minute, the
    window begins within one too; the rows of that minute come from
    ``events``, the landed purchases, which are then required.
    """
    moment = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if events is None and (moment.second or moment.microsecond):
        raise ValueError("as_of is not a whole minute: pass the landed events for the window's first minute")
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    partials = spark.read.parquet(path).filter((F.col("day") >= F.to_date(cutoff)) & (F.col("minute") >= cutoff))
    if events is not None:
        next_minute = F.date_trunc("minute", cutoff) + F.expr("INTERVAL 1 MINUTE")
        first = events.filter((F.col("event_ts") >= cutoff) & (F.col("event_ts") < next_minute) & (F.date_trunc("minute", cutoff) < cutoff))
        partials = partials.select("view", "key", "purchases", "revenue").unionByName(minute_partials(first).select("view", "key", "purchases", "revenue"))
    return partials.groupBy("view", "key").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


def start_enriched_append(enriched: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append enriched rows to a Parquet file sink (exactly-once via its commit log)."""
    writer = enriched.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start(path)


def compact_partials(spark: SparkSession, path: str, days: list[str], staging: str, batch_id: int = -1, before_batch: int | None = None) -> None:
    """Merge the minute partials of ``days`` into one batch per day, sums unchanged.

    The days' partials are summed per minute, view and key into ``staging``
    (a new folder) and replace the batches they come from. Batches that land
    meanwhile stay; ``before_batch`` is the stream's current one, if it runs.
    Readers see the same totals before and after.
    """
    name = "partials_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (minute TIMESTAMP, view STRING, key STRING, purchases BIGINT, "
        f"revenue DOUBLE, day DATE, batch_id BIGINT) USING parquet PARTITIONED BY (day, batch_id) "
        f"LOCATION '{path}' OPTIONS ('partitionOverwriteMode' 'static')"
    )
    rows, copied = landing.finished_batches(spark.read.parquet(path), "day", "batch_id", days, before_batch)
    merged = rows.groupBy("minute", "view", "key", "day").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    merged = merged.select("minute", "view", "key", "purchases", "revenue", "day")
    merged.write.mode("errorifexists").parquet(staging)
    stored = spark.read.schema(merged.schema).parquet(staging).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    landing.swap_batches(spark, name, "day", "batch_id", copied, stored)
