"""Jobs behind the live sales dashboard and the curated purchase view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import curated, live
from salescope.session import use_utc
from salescope.sources import tables

# The dashboard's reference instant for replays of the stored history.
DASHBOARD_AS_OF = "2025-03-31 22:00:00"


def curated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated view over the landing table, published as ``purchases_curated``."""
    use_utc(spark)
    out = curated.curated_purchases(tables.purchase_events(spark, tables_dir))
    out.createOrReplaceTempView(live.LIVE_VIEW_NAMES["curated"])
    return out


def curated_stored_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated columns keeping the stored partition date."""
    use_utc(spark)
    return curated.curated_stored_date(tables.purchase_events(spark, tables_dir))


def live_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four last-hour views in long form, after publishing them as views."""
    use_utc(spark)
    landing = tables.purchase_events(spark, tables_dir)
    live.register_views(spark, landing, DASHBOARD_AS_OF)
    return live.dashboard_views(curated.curated_purchases(landing), DASHBOARD_AS_OF)


def last_hour_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return live.scorecards(curated.curated_purchases(tables.purchase_events(spark, tables_dir)), DASHBOARD_AS_OF)


def filtered_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by game for the first week of March, PC and Mac, region EU."""
    use_utc(spark)
    return live.filtered_breakdown(
        curated.curated_purchases(tables.purchase_events(spark, tables_dir)),
        by="game_name",
        start="2025-03-01 00:00:00",
        end="2025-03-08 00:00:00",
        filters={"platform": ["PC", "Mac"], "region": ["EU"]},
    )


def latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return live.latest_events(tables.purchase_events(spark, tables_dir), 20)


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their own names (session time zone UTC).

CURATED_PURCHASES_SQL = """
SELECT event_id, source, event_ts, CAST(event_ts AS DATE) AS event_date, entity_id AS buyer_id,
       payload.game_id AS game_id, payload.game_name AS game_name, payload.platform AS platform,
       payload.genre AS genre, payload.publisher AS publisher, payload.unit_price AS unit_price,
       payload.quantity AS quantity, payload.total_price AS total_price,
       payload.currency AS currency, payload.region AS region
FROM purchase_events
"""

CURATED_STORED_DATE_SQL = CURATED_PURCHASES_SQL.replace(
    "CAST(event_ts AS DATE) AS event_date", "event_date"
)

LIVE_DASHBOARD_SQL = """
WITH w AS (
  SELECT event_ts, payload.game_name AS game_name, payload.platform AS platform,
         payload.region AS region, payload.total_price AS total_price
  FROM purchase_events
  WHERE event_ts >= TIMESTAMPTZ '2025-03-31 21:00:00+00'
), k AS (
  SELECT 'minute' AS view, strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS key, total_price FROM w
  UNION ALL SELECT 'game', game_name, total_price FROM w
  UNION ALL SELECT 'platform', platform, total_price FROM w
  UNION ALL SELECT 'region', region, total_price FROM w
), g AS (
  SELECT view, key, count(*) AS purchases, sum(total_price) AS revenue FROM k GROUP BY view, key
)
SELECT view, key, purchases, revenue,
       CASE WHEN view = 'minute' THEN NULL
            ELSE row_number() OVER (PARTITION BY view ORDER BY revenue DESC NULLS LAST, key ASC NULLS LAST)
       END AS rank
FROM g
"""

LAST_HOUR_SCORECARDS_SQL = """
SELECT count(*) AS purchases, sum(payload.total_price) AS revenue
FROM purchase_events WHERE event_ts >= TIMESTAMPTZ '2025-03-31 21:00:00+00'
"""

FILTERED_BREAKDOWN_SQL = """
SELECT payload.game_name AS game_name, count(*) AS purchases, sum(payload.total_price) AS revenue
FROM purchase_events
WHERE event_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-03-08 00:00:00+00'
  AND payload.platform IN ('PC', 'Mac') AND payload.region = 'EU'
GROUP BY 1
"""

LATEST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_ts DESC, event_id ASC, event_date ASC NULLS FIRST) AS INTEGER) AS position,
       event_id, source, payload.game_name AS game_name, payload.total_price AS total_price, event_ts, event_date
FROM purchase_events WHERE event_ts IS NOT NULL
ORDER BY event_ts DESC, event_id ASC, event_date ASC NULLS FIRST
LIMIT 20
"""
