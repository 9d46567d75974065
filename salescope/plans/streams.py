"""Streaming jobs run to completion over the stored history (``availableNow``).

Each job starts its stream with a fresh checkpoint below
``spark.checkpoint.dir``, processes every file present, and returns the
result table read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.messages import classify_messages, quarantined_rows
from salescope.operators import enrich, quality
from salescope.operators.curated import curated_purchases
from salescope.plans.dashboard import DASHBOARD_AS_OF
from salescope.plans.models import FORECAST_TEST, game_days, save_demand_model
from salescope.session import new_run_dir, use_utc
from salescope.sources import landing, tables
from salescope.streaming import ingest, live, scoring, unique

ONCE = {"availableNow": True}
SCORING_LAST_DAY = "2025-03-31"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return live.event_stream(spark, tables.stream_path(tables_dir, "purchase_events"))


def _run_totals(spark: SparkSession, name: str, aggregated: DataFrame, keys: list[str]) -> DataFrame:
    run = new_run_dir(spark, name)
    live.start_keyed_totals(aggregated, f"{run}/totals", f"{run}/checkpoint", ONCE).awaitTermination()
    return live.read_latest_totals(spark, f"{run}/totals", keys, aggregated.schema)


def live_minute_series_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_totals(spark, "minute-series", live.minute_series(_events(spark, tables_dir)), ["minute"])
    return out.select("minute", "purchases", "revenue")


def stream_daily_game_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_totals(spark, "daily-game", live.daily_game_revenue(_events(spark, tables_dir)), ["event_date", "game_id"])
    return out.select("event_date", "game_id", "purchases", "revenue")


def stream_rolling_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    agg = live.sliding_game_windows(_events(spark, tables_dir))
    out = _run_totals(spark, "rolling", agg, ["game_id", "window_start", "window_end"])
    return out.select("game_id", "window_start", "window_end", "purchases", "revenue")


def stream_dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    messages = ingest.message_stream(spark, tables.stream_path(tables_dir, "purchase_messages"))
    counts = quality.dead_letter_counts(quarantined_rows(classify_messages(messages)))
    out = _run_totals(spark, "dead-letters", counts, ["hour", "reason"])
    return out.select("hour", "reason", "messages")


def live_breakdowns_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "breakdowns")
    live.start_minute_partials(_events(spark, tables_dir), f"{run}/partials", f"{run}/checkpoint", ONCE).awaitTermination()
    return live.read_breakdowns(spark, f"{run}/partials", DASHBOARD_AS_OF, 60).select("view", "key", "purchases", "revenue")


def stream_enrich_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-static join of landed events with the per-appid catalog labels."""
    events = _events(spark, tables_dir)
    catalog = tables.game_catalog(spark, tables_dir)
    # The static side is computed once and cached, not once per micro-batch.
    labels = enrich.catalog_labels(catalog).persist()
    enriched = enrich.enrich_purchases(curated_purchases(events), catalog, labels=labels)
    run = new_run_dir(spark, "enrich-stream")
    live.start_enriched_append(enriched, f"{run}/enriched", f"{run}/checkpoint", ONCE).awaitTermination()
    labels.unpersist()
    return spark.read.parquet(f"{run}/enriched").select(*enrich.ENRICHED_COLUMNS)


def stream_unique_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases without redelivered copies, so that revenue is not counted twice."""
    run = new_run_dir(spark, "unique")
    unique.start_unique_purchases(_events(spark, tables_dir), f"{run}/landing", f"{run}/checkpoint", ONCE).awaitTermination()
    return landing.read_landing(spark, f"{run}/landing")


def stream_demand_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live next-day forecasts: the saved demand model on purchases as they arrive, with each game's latest signals."""
    model_path = save_demand_model(spark, game_days(spark, tables_dir))
    run = new_run_dir(spark, "demand-scoring")
    scoring.start_demand_scoring(
        _events(spark, tables_dir), tables.catalog_signals(spark, tables_dir), model_path, f"{run}/demand", f"{run}/checkpoint",
        FORECAST_TEST[0], SCORING_LAST_DAY, ONCE).awaitTermination()
    return scoring.read_predictions(spark, f"{run}/demand").select("appid", "day", "signal_date", "units", "prediction")


# DuckDB statements stating what the jobs above return once every row is read.

LIVE_MINUTE_SERIES_STREAM_SQL = """
SELECT date_trunc('minute', event_ts) AS minute, count(*) AS purchases, sum(payload.total_price) AS revenue
FROM purchase_events WHERE event_ts IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_GAME_REVENUE_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, payload.game_id AS game_id, count(*) AS purchases,
       sum(payload.total_price) AS revenue
FROM purchase_events WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_ROLLING_DEMAND_SQL = """
WITH r AS (
  SELECT payload.game_id AS game_id, event_ts, payload.total_price AS total_price,
         time_bucket(INTERVAL 15 MINUTES, event_ts) AS b
  FROM purchase_events WHERE event_ts IS NOT NULL AND payload.game_id IS NOT NULL
), w AS (
  SELECT game_id, total_price,
         unnest([b, b - INTERVAL 15 MINUTES, b - INTERVAL 30 MINUTES, b - INTERVAL 45 MINUTES]) AS window_start
  FROM r
)
SELECT game_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end, count(*) AS purchases,
       sum(total_price) AS revenue
FROM w GROUP BY 1, 2, 3
"""

LIVE_BREAKDOWNS_STREAM_SQL = """
WITH w AS (
  SELECT payload.game_name AS game_name, payload.platform AS platform, payload.region AS region,
         payload.total_price AS total_price
  FROM purchase_events WHERE event_ts >= TIMESTAMPTZ '2025-03-31 21:00:00+00'
)
SELECT 'game' AS view, game_name AS key, count(*) AS purchases, sum(total_price) AS revenue FROM w GROUP BY 2
UNION ALL SELECT 'platform', platform, count(*), sum(total_price) FROM w GROUP BY 2
UNION ALL SELECT 'region', region, count(*), sum(total_price) FROM w GROUP BY 2
"""

STREAM_UNIQUE_PURCHASES_SQL = """
SELECT DISTINCT event_id, source, event_ts, entity_id, CAST(event_ts AS DATE) AS event_date, payload FROM purchase_events
"""
