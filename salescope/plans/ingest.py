"""Ingest jobs: stream the purchase topic into the landing table, quarantine,
backfill chosen days, and report ingest health and payload quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.messages import classify_messages, landed_json_rows, quarantined_rows
from salescope.operators import export, quality
from salescope.operators.curated import curated_from_json_payload, curated_purchases
from salescope.session import new_run_dir, use_utc
from salescope.sources import landing, tables
from salescope.streaming import ingest

BACKFILL_DAYS = ["2025-03-30", "2025-03-31"]


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.message_stream(spark, tables.stream_path(tables_dir, "purchase_messages"))


def ingest_purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole message topic as a stream and return the landing table."""
    use_utc(spark)
    run = new_run_dir(spark, "ingest")
    query = ingest.start_ingest(
        _message_stream(spark, tables_dir), f"{run}/landing", f"{run}/quarantine", f"{run}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return landing.read_landing(spark, f"{run}/landing")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with raw text and reason, written to and read from the error table."""
    use_utc(spark)
    run = new_run_dir(spark, "quarantine")
    bad = quarantined_rows(classify_messages(tables.purchase_messages(spark, tables_dir)))
    ingest.write_quarantine(bad, f"{run}/quarantine", 0)
    return ingest.read_quarantine(spark, f"{run}/quarantine")


def backfill_landing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the backlog, then backfill two days twice; return those days' rows.

    The landing table first receives every message through the regular
    batch ingest; the backfill then replaces the chosen days, and its
    second run must leave them unchanged.
    """
    use_utc(spark)
    run = new_run_dir(spark, "backfill")
    land, quarantine = f"{run}/landing", f"{run}/quarantine"
    messages = tables.purchase_messages(spark, tables_dir)
    landing.create_landing_table(spark, land)
    ingest.process_batch(messages, 0, land, quarantine)
    for _ in range(2):
        ingest.backfill_days(spark, messages, BACKFILL_DAYS, land, batch_id=-1)
    days = [F.to_date(F.lit(d)) for d in BACKFILL_DAYS]
    return landing.read_landing(spark, land).filter(F.col("event_date").isin(days))


def landing_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the backlog in daily loads, compact the last two event days, return the landing table.

    Each publish day is one ingest batch, so late messages add batches to
    earlier event days. Compaction rewrites each chosen day as one batch;
    the returned rows equal those of a single ingest.
    """
    use_utc(spark)
    run = new_run_dir(spark, "compaction")
    land = f"{run}/landing"
    messages = tables.purchase_messages(spark, tables_dir).withColumn("_load", F.to_date("publish_time"))
    days = [r["_load"] for r in messages.select("_load").distinct().collect()]
    loads = sorted(d for d in days if d is not None) + ([None] if None in days else [])
    landing.create_landing_table(spark, land)
    for batch_id, day in enumerate(loads):
        load = F.col("_load").isNull() if day is None else F.col("_load") == F.lit(day)
        ingest.process_batch(messages.filter(load).drop("_load"), batch_id, land, f"{run}/quarantine")
    landing.compact_days(spark, land, BACKFILL_DAYS, f"{run}/staging", batch_id=-2)
    return landing.read_landing(spark, land)


def curated_json_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated view over a landing table that keeps payloads as JSON, published as ``curated_json_purchases``."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'json-landing')}/landing"
    rows = landed_json_rows(classify_messages(tables.purchase_messages(spark, tables_dir)))
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    curated = curated_from_json_payload(spark.read.schema(rows.schema).parquet(path))
    curated.createOrReplaceTempView("curated_json_purchases")
    return curated


def ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.ingest_health(classify_messages(tables.purchase_messages(spark, tables_dir)))


def payload_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.payload_checks(tables.purchase_events(spark, tables_dir))


def purchase_event_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row as one JSON message, also written to a text sink."""
    use_utc(spark)
    messages = export.event_messages(tables.purchase_events(spark, tables_dir))
    export.write_messages(messages, f"{new_run_dir(spark, 'export')}/messages")
    return messages


def purchase_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return export.envelope(curated_purchases(tables.purchase_events(spark, tables_dir)))


def daily_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the daily rollup partitioned by date, re-run the last two days, read back."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'rollup')}/daily_sales"
    curated = curated_purchases(tables.purchase_events(spark, tables_dir))
    export.materialize_daily_rollup(curated, path)
    export.materialize_daily_rollup(curated, path, BACKFILL_DAYS)
    return spark.read.parquet(path).select("event_date", "game_id", "platform", "region", "purchases", "units", "revenue")


# DuckDB statements stating what the jobs above return.

PAYLOAD_CHECKS_SQL = """
WITH t AS (SELECT count(*) AS total FROM purchase_events),
c AS (
  SELECT 'null:event_id' AS check, count(*) FILTER (WHERE event_id IS NULL) AS failed FROM purchase_events
  UNION ALL SELECT 'null:source', count(*) FILTER (WHERE source IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:entity_id', count(*) FILTER (WHERE entity_id IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:event_date', count(*) FILTER (WHERE event_date IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.type', count(*) FILTER (WHERE payload.type IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.game_id', count(*) FILTER (WHERE payload.game_id IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.game_name', count(*) FILTER (WHERE payload.game_name IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.platform', count(*) FILTER (WHERE payload.platform IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.genre', count(*) FILTER (WHERE payload.genre IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.publisher', count(*) FILTER (WHERE payload.publisher IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.unit_price', count(*) FILTER (WHERE payload.unit_price IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.quantity', count(*) FILTER (WHERE payload.quantity IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.total_price', count(*) FILTER (WHERE payload.total_price IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.currency', count(*) FILTER (WHERE payload.currency IS NULL) FROM purchase_events
  UNION ALL SELECT 'null:payload.region', count(*) FILTER (WHERE payload.region IS NULL) FROM purchase_events
  UNION ALL SELECT 'payload_missing', count(*) FILTER (WHERE payload IS NULL) FROM purchase_events
  UNION ALL SELECT 'type_not_purchase', count(*) FILTER (WHERE payload.type IS NOT NULL AND payload.type <> 'purchase') FROM purchase_events
  UNION ALL SELECT 'quantity_below_one', count(*) FILTER (WHERE payload.quantity < 1) FROM purchase_events
  UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE payload.unit_price < 0 OR payload.total_price < 0) FROM purchase_events
  UNION ALL SELECT 'total_mismatch', count(*) FILTER (WHERE abs(payload.total_price - round(payload.unit_price * payload.quantity, 2)) > 0.005) FROM purchase_events
  UNION ALL SELECT 'event_date_mismatch', count(*) FILTER (WHERE event_date <> CAST(event_ts AS DATE)) FROM purchase_events
  UNION ALL SELECT 'duplicate_event_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM purchase_events GROUP BY event_id HAVING count(*) > 1)
)
SELECT c.check, CAST(c.failed AS BIGINT) AS failed, (SELECT total FROM t) AS total FROM c
"""

PURCHASE_ENVELOPE_SQL = """
SELECT event_id, 'envelope_backfill' AS source, event_ts, entity_id, CAST(event_ts AS DATE) AS event_date,
  struct_pack(type := 'purchase', game_id := payload.game_id, game_name := payload.game_name,
    platform := payload.platform, genre := payload.genre, publisher := payload.publisher,
    unit_price := payload.unit_price, quantity := payload.quantity,
    total_price := CAST(round(CAST(CAST(payload.unit_price AS VARCHAR) AS DECIMAL(30, 10)) * payload.quantity, 2) AS DOUBLE),
    currency := payload.currency, region := payload.region) AS payload
FROM purchase_events
"""

DAILY_SALES_ROLLUP_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, payload.game_id AS game_id, payload.platform AS platform,
  payload.region AS region, count(*) AS purchases, sum(payload.quantity) AS units, sum(payload.total_price) AS revenue
FROM purchase_events WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
