"""Sales KPI jobs: enrichment, label traction, growth, pricing and demand signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import catalog as cat, running
from salescope.operators import demand, enrich
from salescope.operators.curated import curated_purchases
from salescope.session import use_utc
from salescope.sources import tables

# Fixed periods of the stored history that the KPI jobs report on.
CONVERSION_WEEK = ("2025-03-25 00:00:00", "2025-04-01 00:00:00")
TRAINING_PERIOD = ("2025-02-01 00:00:00", "2025-03-16 00:00:00")
GAME_DAY_RANGE = ("2025-02-01", "2025-03-31")


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return curated_purchases(tables.purchase_events(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_purchases(_curated(spark, tables_dir), tables.game_catalog(spark, tables_dir))


def enrich_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(spark, tables_dir)


def genre_traction(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = enrich.label_traction(_enriched(spark, tables_dir), "genres", "day")
    return out.select(F.col("period").alias("day"), F.col("label").alias("genre"), "purchases", "units", "revenue")


def genre_traction_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, units and revenue per catalog genre and UTC hour, for intraday dashboards."""
    out = enrich.label_traction(_enriched(spark, tables_dir), "genres", "hour")
    return out.select(F.col("period").alias("hour"), F.col("label").alias("genre"), "purchases", "units", "revenue")


def category_traction_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = enrich.label_traction(_enriched(spark, tables_dir), "categories", "week")
    return out.select(F.col("period").alias("week"), F.col("label").alias("category"), "purchases", "units", "revenue")


def _genre_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    weekly = enrich.weekly_label_revenue(_enriched(spark, tables_dir), "genres")
    return enrich.label_growth(weekly).select(
        F.col("label").alias("genre"), "week", "purchases", "revenue", "prev_revenue", "growth"
    )


def genre_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _genre_growth(spark, tables_dir)


def trend_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    growth = _genre_growth(spark, tables_dir).withColumnRenamed("genre", "label")
    return enrich.trend_ranking(growth, 10).select("week", F.col("label").alias("genre"), "growth", "rank")


def weighted_price_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = enrich.weighted_price(_enriched(spark, tables_dir), "genres")
    return out.select(F.col("label").alias("genre"), "purchases", "units", "revenue", "avg_price")


def conversion_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.conversion_proxy(
        tables.game_catalog(spark, tables_dir), _curated(spark, tables_dir), *CONVERSION_WEEK
    )


def popularity_bucket_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _curated(spark, tables_dir)
    buckets = cat.popularity_buckets(tables.game_catalog(spark, tables_dir))
    return demand.bucket_demand(buckets, curated).select("day", "bucket", "games", "purchases", "units", "revenue")


def genre_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = enrich.catalog_labels(tables.game_catalog(spark, tables_dir), ["genres"])
    out = demand.target_encoding(labels, _curated(spark, tables_dir), *TRAINING_PERIOD, label="genres")
    return out.select(F.col("label").alias("genre"), "games", "target_mean", "encoding")


def rolling_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.rolling_demand(_curated(spark, tables_dir))


def discount_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return demand.discount_delta(demand.daily_signals(tables.catalog_signals(spark, tables_dir)))


def interest_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = demand.peak_statistics(tables.catalog_signals(spark, tables_dir))
    days = tables.catalog_signals(spark, tables_dir).agg(
        F.date_sub(F.min("snapshot_date"), 2).alias("first"), F.date_add(F.max("snapshot_date"), 2).alias("last")).first()
    nearby = demand.between_days(_curated(spark, tables_dir), days["first"], days["last"])
    return demand.interest_spikes(stats, demand.daily_purchases(nearby))


def game_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _curated(spark, tables_dir)
    return demand.game_day_features(tables.catalog_signals(spark, tables_dir), curated, *GAME_DAY_RANGE)


def discount_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _curated(spark, tables_dir)
    return demand.discount_uplift(tables.catalog_signals(spark, tables_dir), curated, *GAME_DAY_RANGE)


def promotion_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated = _curated(spark, tables_dir)
    return demand.promotion_before_after(tables.promotions(spark, tables_dir), curated, 7)


def purchase_signal_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the price, discount and interest its game showed at the time."""
    return demand.signal_context(_curated(spark, tables_dir), tables.catalog_signals(spark, tables_dir))


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of first-time buyers and their purchases in later weeks."""
    return demand.buyer_retention(_curated(spark, tables_dir))


def buyer_spend_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All buyers by what they spend, and how much of the revenue the best ones bring."""
    return running.spend_ranking(_curated(spark, tables_dir))


def next_game_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which game buyers buy next after each game, for featured lists and promotions."""
    return demand.next_games(_curated(spark, tables_dir))


# DuckDB statements stating what the jobs above return.

NEXT_GAME_BOUGHT_SQL = """
WITH p AS (
  SELECT entity_id AS buyer, payload.game_id AS next_game_id,
         lag(payload.game_id) OVER (PARTITION BY entity_id ORDER BY event_ts, event_id, payload.game_id) AS game_id
  FROM purchase_events WHERE entity_id IS NOT NULL AND payload.game_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT game_id, next_game_id, count(*) AS transitions, count(DISTINCT buyer) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY game_id) AS share
FROM p WHERE game_id <> next_game_id GROUP BY 1, 2
"""

PURCHASE_SIGNAL_CONTEXT_SQL = """
WITH s AS (
  SELECT CAST(appid AS VARCHAR) AS game_id, snapshot_date AS signal_date,
         max(price) FILTER (WHERE NOT isnan(price)) AS shown_price, max(discount) AS discount, max(peak_ccu) AS peak_ccu,
         max(nullif(num_reviews_recent, -1)) AS num_reviews_recent, max(nullif(pct_pos_recent, -1)) AS pct_pos_recent
  FROM catalog_signals GROUP BY 1, 2
), e AS (
  SELECT event_id, event_ts, payload.game_id AS game_id, payload.quantity AS quantity, payload.total_price AS total_price,
         CAST(event_ts AS DATE) AS day
  FROM purchase_events
)
SELECT e.event_id, e.event_ts, e.game_id, e.quantity, e.total_price, s.signal_date, s.shown_price, s.discount, s.peak_ccu,
       s.num_reviews_recent, s.pct_pos_recent
FROM e ASOF LEFT JOIN s ON e.game_id = s.game_id AND e.day >= s.signal_date
"""

BUYER_RETENTION_SQL = """
WITH p AS (
  SELECT entity_id AS buyer, CAST(date_trunc('week', event_ts) AS DATE) AS week, payload.total_price AS total_price
  FROM purchase_events WHERE event_ts IS NOT NULL AND entity_id IS NOT NULL
), c AS (SELECT buyer, min(week) AS cohort_week FROM p GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(DISTINCT buyer) AS buyers, cohort_size,
       count(DISTINCT buyer) / cohort_size AS retention, sum(total_price) AS revenue
FROM p JOIN c USING (buyer) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

_CURATED = """curated AS (
  SELECT event_ts, CAST(event_ts AS DATE) AS day, payload.game_id AS game_id, payload.quantity AS quantity,
         payload.total_price AS total_price, payload.unit_price AS unit_price
  FROM purchase_events)"""

ROLLING_DEMAND_SQL = f"""
WITH {_CURATED},
h AS (
  SELECT game_id, date_trunc('hour', event_ts) AS hour, count(*) AS purchases_1h, coalesce(sum(total_price), 0) AS revenue_1h
  FROM curated WHERE event_ts IS NOT NULL AND game_id IS NOT NULL GROUP BY 1, 2
)
SELECT game_id, hour, purchases_1h, revenue_1h,
  CAST(sum(purchases_1h) OVER (PARTITION BY game_id ORDER BY hour RANGE BETWEEN INTERVAL 5 HOURS PRECEDING AND CURRENT ROW) AS BIGINT) AS purchases_6h,
  sum(revenue_1h) OVER (PARTITION BY game_id ORDER BY hour RANGE BETWEEN INTERVAL 5 HOURS PRECEDING AND CURRENT ROW) AS revenue_6h,
  CAST(sum(purchases_1h) OVER (PARTITION BY game_id ORDER BY hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS BIGINT) AS purchases_24h,
  sum(revenue_1h) OVER (PARTITION BY game_id ORDER BY hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS revenue_24h
FROM h
"""

DISCOUNT_DELTA_SQL = """
WITH d AS (SELECT appid, snapshot_date, max(discount) AS discount FROM catalog_signals GROUP BY 1, 2)
SELECT appid, snapshot_date, discount,
  lag(discount) OVER (PARTITION BY appid ORDER BY snapshot_date) AS prev_discount,
  discount - lag(discount) OVER (PARTITION BY appid ORDER BY snapshot_date) AS delta
FROM d
"""

_PEAK_STATS = """stats AS (
  SELECT appid, snapshot_date, peak_ccu,
    avg(peak_ccu) OVER w AS trailing_mean, stddev_samp(peak_ccu) OVER w AS trailing_sd, count(peak_ccu) OVER w AS trailing_n
  FROM (SELECT appid, snapshot_date, max(peak_ccu) AS peak_ccu FROM catalog_signals GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY appid ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

INTEREST_SPIKES_SQL = f"""
WITH {_CURATED}, {_PEAK_STATS},
spikes AS (SELECT * FROM stats WHERE peak_ccu IS NOT NULL AND trailing_n >= 2 AND peak_ccu > trailing_mean + 2 * trailing_sd)
SELECT s.appid, s.snapshot_date, s.peak_ccu, s.trailing_mean, s.trailing_sd,
  (SELECT count(*) FROM curated c WHERE c.game_id = CAST(s.appid AS VARCHAR) AND c.day BETWEEN s.snapshot_date - 2 AND s.snapshot_date - 1) AS purchases_before,
  (SELECT count(*) FROM curated c WHERE c.game_id = CAST(s.appid AS VARCHAR) AND c.day BETWEEN s.snapshot_date + 1 AND s.snapshot_date + 2) AS purchases_after
FROM spikes s
"""

GAME_DAY_FEATURES_SQL = f"""
WITH {_CURATED},
sig AS (
  SELECT appid, snapshot_date AS day, max(discount) AS discount,
    max(CASE WHEN peak_ccu <> -1 THEN peak_ccu END) AS peak_ccu,
    max(CASE WHEN num_reviews_recent <> -1 THEN num_reviews_recent END) AS num_reviews_recent,
    max(CASE WHEN pct_pos_recent <> -1 THEN pct_pos_recent END) AS pct_pos_recent
  FROM catalog_signals GROUP BY 1, 2
),
sigd AS (SELECT *, discount - lag(discount) OVER (PARTITION BY appid ORDER BY day) AS discount_delta FROM sig),
units AS (
  SELECT game_id, day, coalesce(sum(quantity), 0) AS units, count(*) AS purchases
  FROM curated WHERE event_ts IS NOT NULL GROUP BY 1, 2
)
SELECT g.appid, g.day,
  CAST(coalesce(u.units, 0) AS BIGINT) AS units, CAST(coalesce(u.purchases, 0) AS BIGINT) AS purchases,
  CAST(CASE WHEN g.day > DATE '2025-02-01' THEN coalesce((SELECT units FROM units x WHERE x.game_id = CAST(g.appid AS VARCHAR) AND x.day = g.day - 1), 0) END AS BIGINT) AS units_prev_1d,
  CAST(coalesce((SELECT sum(units) FROM units x WHERE x.game_id = CAST(g.appid AS VARCHAR) AND x.day BETWEEN g.day - 7 AND g.day - 1 AND x.day >= DATE '2025-02-01'), 0) AS BIGINT) AS units_prev_7d,
  g.discount, g.discount_delta, g.peak_ccu, g.num_reviews_recent, g.pct_pos_recent,
  CAST(CASE WHEN g.day < DATE '2025-03-31' THEN coalesce((SELECT units FROM units x WHERE x.game_id = CAST(g.appid AS VARCHAR) AND x.day = g.day + 1), 0) END AS BIGINT) AS target_units_next_1d
FROM sigd g LEFT JOIN units u ON u.game_id = CAST(g.appid AS VARCHAR) AND u.day = g.day
WHERE g.day BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
"""

DISCOUNT_UPLIFT_SQL = f"""
WITH {_CURATED},
days AS (SELECT appid, snapshot_date AS day, max(discount) AS discount FROM catalog_signals
         WHERE snapshot_date BETWEEN DATE '2025-02-01' AND DATE '2025-03-31' GROUP BY 1, 2),
units AS (SELECT game_id, day, sum(quantity) AS units FROM curated WHERE event_ts IS NOT NULL GROUP BY 1, 2),
per AS (SELECT d.appid, d.discount, coalesce(u.units, 0) AS units FROM days d
        LEFT JOIN units u ON u.game_id = CAST(d.appid AS VARCHAR) AND u.day = d.day),
agg AS (
  SELECT appid, count(*) FILTER (WHERE discount > 0) AS discounted_days, count(*) FILTER (WHERE discount = 0) AS baseline_days,
    avg(units) FILTER (WHERE discount > 0) AS mean_units_discounted, avg(units) FILTER (WHERE discount = 0) AS mean_units_baseline
  FROM per GROUP BY appid
)
SELECT *, CASE WHEN mean_units_baseline <> 0 THEN mean_units_discounted / mean_units_baseline - 1 END AS uplift FROM agg
"""

PROMOTION_BEFORE_AFTER_SQL = f"""
WITH {_CURATED},
agg AS (
  SELECT p.promo_id, p.appid,
    count(c.event_ts) FILTER (WHERE c.event_ts >= p.starts_at - INTERVAL 7 DAYS AND c.event_ts < p.starts_at) AS before_purchases,
    coalesce(sum(c.total_price) FILTER (WHERE c.event_ts >= p.starts_at - INTERVAL 7 DAYS AND c.event_ts < p.starts_at), 0) AS before_revenue,
    count(c.event_ts) FILTER (WHERE c.event_ts >= p.starts_at AND c.event_ts < p.starts_at + INTERVAL 7 DAYS) AS after_purchases,
    coalesce(sum(c.total_price) FILTER (WHERE c.event_ts >= p.starts_at AND c.event_ts < p.starts_at + INTERVAL 7 DAYS), 0) AS after_revenue
  FROM promotions p LEFT JOIN curated c ON c.game_id = CAST(p.appid AS VARCHAR)
  GROUP BY p.promo_id, p.appid
)
SELECT *, CASE WHEN before_revenue <> 0 THEN after_revenue / before_revenue - 1 END AS revenue_change FROM agg
"""

CONVERSION_PROXY_SQL = f"""
WITH {_CURATED},
g AS (SELECT appid, max(CASE WHEN num_reviews_recent <> -1 THEN num_reviews_recent END) AS num_reviews_recent,
             max(CASE WHEN peak_ccu <> -1 THEN peak_ccu END) AS peak_ccu FROM game_catalog GROUP BY appid),
s AS (SELECT game_id, count(*) AS purchases FROM curated
      WHERE event_ts >= TIMESTAMPTZ '2025-03-25 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY 1)
SELECT g.appid, CAST(coalesce(s.purchases, 0) AS BIGINT) AS purchases, g.num_reviews_recent, g.peak_ccu,
  CASE WHEN g.num_reviews_recent <> 0 THEN coalesce(s.purchases, 0) / g.num_reviews_recent END AS purchases_per_recent_review,
  CASE WHEN g.peak_ccu <> 0 THEN coalesce(s.purchases, 0) / g.peak_ccu END AS purchases_per_peak_ccu
FROM g LEFT JOIN s ON s.game_id = CAST(g.appid AS VARCHAR)
"""

POPULARITY_BUCKET_DEMAND_SQL = f"""
WITH {_CURATED},
g AS (SELECT appid, max(peak_ccu) AS popularity FROM game_catalog GROUP BY appid),
e AS (
  SELECT appid, popularity,
    (SELECT quantile_cont(popularity, 0.25) FROM g WHERE popularity IS NOT NULL) AS p25,
    (SELECT quantile_cont(popularity, 0.5) FROM g WHERE popularity IS NOT NULL) AS p50,
    (SELECT quantile_cont(popularity, 0.75) FROM g WHERE popularity IS NOT NULL) AS p75
  FROM g
),
b AS (SELECT appid, CAST(CASE WHEN popularity IS NULL THEN NULL WHEN popularity <= p25 THEN 1 WHEN popularity <= p50 THEN 2
       WHEN popularity <= p75 THEN 3 ELSE 4 END AS INTEGER) AS bucket FROM e)
SELECT c.day, b.bucket, count(DISTINCT b.appid) AS games, count(*) AS purchases, sum(c.quantity) AS units, sum(c.total_price) AS revenue
FROM curated c JOIN b ON c.game_id = CAST(b.appid AS VARCHAR)
WHERE c.event_ts IS NOT NULL
GROUP BY 1, 2
"""

BUYER_SPEND_RANKING_SQL = """
WITH b AS (
  SELECT entity_id AS buyer_id, count(*) AS purchases,
         sum(coalesce(CAST(round(TRY_CAST(CAST(payload.total_price AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DECIMAL(24, 2)), 0)) AS spent
  FROM purchase_events WHERE entity_id IS NOT NULL GROUP BY 1
)
SELECT buyer_id, purchases, CAST(spent AS DOUBLE) AS spent, rank() OVER (ORDER BY spent DESC) AS spend_rank,
       CAST(sum(spent) OVER (ORDER BY spent DESC RANGE UNBOUNDED PRECEDING) AS DOUBLE) / nullif(CAST(sum(spent) OVER () AS DOUBLE), 0) AS revenue_share
FROM b
"""
