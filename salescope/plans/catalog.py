"""Catalog jobs: cleaning, features and profiling of the game catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import catalog as cat
from salescope.operators import profile
from salescope.session import use_utc
from salescope.sources import tables

RELEASE_AS_OF = "2025-03-31"
COMPARED_SNAPSHOTS = ("2025-03-03", "2025-03-31")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.game_catalog(spark, tables_dir)


def catalog_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and discount changes, added and removed games between two archived snapshots."""
    return cat.snapshot_changes(tables.catalog_history(spark, tables_dir), *COMPARED_SNAPSHOTS)


CATALOG_HISTORY_DIFF_SQL = """
WITH g AS (
  SELECT snapshot_date, appid, max(price) FILTER (WHERE NOT isnan(price)) AS price, max(discount) AS discount
  FROM catalog_history GROUP BY 1, 2
), o AS (SELECT * FROM g WHERE snapshot_date = DATE '2025-03-03'), n AS (SELECT * FROM g WHERE snapshot_date = DATE '2025-03-31')
SELECT coalesce(o.appid, n.appid) AS appid,
       CASE WHEN o.appid IS NULL THEN 'added' WHEN n.appid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.price AS old_price, n.price AS new_price, n.price - o.price AS price_change,
       o.discount AS old_discount, n.discount AS new_discount, n.discount - o.discount AS discount_change
FROM o FULL JOIN n ON o.appid = n.appid
WHERE o.appid IS NULL OR n.appid IS NULL OR o.price IS DISTINCT FROM n.price OR o.discount IS DISTINCT FROM n.discount
"""


def catalog_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history of every game: one row for as long as its price and discount stay the same."""
    return cat.price_periods(tables.catalog_history(spark, tables_dir))


CATALOG_PRICE_PERIODS_SQL = """
WITH d AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM catalog_history)
), g AS (
  SELECT appid, snapshot_date, max(price) FILTER (WHERE NOT isnan(price)) AS price, max(discount) AS discount
  FROM catalog_history GROUP BY 1, 2
), r AS (
  SELECT *, i - row_number() OVER (PARTITION BY appid, price, discount ORDER BY i) AS run FROM g JOIN d USING (snapshot_date)
)
SELECT appid, min(snapshot_date) AS valid_from, nullif(max(coalesce(next_date, DATE '9999-01-01')), DATE '9999-01-01') AS valid_to, price, discount, count(*) AS snapshots
FROM r GROUP BY appid, price, discount, run
"""


def parse_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.parse_list_columns(_catalog(spark, tables_dir))


def clean_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.clean_sentinels(_catalog(spark, tables_dir))


def release_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.release_features(_catalog(spark, tables_dir), RELEASE_AS_OF)


def catalog_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_flags(_catalog(spark, tables_dir))


def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.log_features(_catalog(spark, tables_dir))


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.ratio_features(_catalog(spark, tables_dir))


def winsorize_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.winsorize(_catalog(spark, tables_dir), "price", 0.01, 0.99)


def catalog_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_normalize(_catalog(spark, tables_dir))


def catalog_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_checks(_catalog(spark, tables_dir))


def popularity_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.popularity_buckets(_catalog(spark, tables_dir))


def top_catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_labels(_catalog(spark, tables_dir), ["genres", "categories"], 20).select(
        "column", "label", "count", "rank"
    )


def genre_vocabulary(catalog: DataFrame, k: int = 20) -> list[str]:
    """The ``k`` most frequent genre labels, most frequent first (at most k strings)."""
    top = profile.top_labels(catalog, ["genres"], k).orderBy("rank").select("label")
    return [r.label for r in top.collect()]


def genre_multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _catalog(spark, tables_dir)
    return cat.multi_hot(catalog, "genres", genre_vocabulary(catalog))


def catalog_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histograms(_catalog(spark, tables_dir))


def catalog_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(_catalog(spark, tables_dir))


def approx_numeric_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_numeric_describe(_catalog(spark, tables_dir))


def catalog_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model-ready row per appid from cleaned fields, flags, logs, ratios and genres."""
    catalog = _catalog(spark, tables_dir)
    vocabulary = genre_vocabulary(catalog)
    games = cat.one_row_per_appid(catalog)
    release = cat.release_features(games, RELEASE_AS_OF)
    flags = games.select(
        "appid",
        *cat.flag_columns(),
        cat.log1p_feature("price").alias("log_price"),
        cat.log1p_feature("peak_ccu").alias("log_peak_ccu"),
        cat.log1p_feature("num_reviews_total").alias("log_num_reviews_total"),
        *cat.ratio_columns(),
    )
    genres = cat.multi_hot(games, "genres", vocabulary)
    return (
        flags.join(release, "appid").join(genres, "appid")
        .select(
            "appid", "is_f2p", "has_discount", "has_user_score", "has_metacritic", "discount_bucket",
            "release_year", "game_age_days", "log_price", "log_peak_ccu", "log_num_reviews_total",
            "positive_ratio", "recent_review_share", "price_per_hour", "genre_flags",
        )
    )


# DuckDB statements stating what the jobs above return.

CLEAN_SENTINELS_SQL = """
SELECT appid,
  CASE WHEN required_age <> -1 THEN required_age END AS required_age,
  CASE WHEN user_score <> 0 THEN user_score END AS user_score,
  CASE WHEN pct_pos_total <> -1 THEN pct_pos_total END AS pct_pos_total,
  CASE WHEN num_reviews_total <> -1 THEN num_reviews_total END AS num_reviews_total,
  CASE WHEN pct_pos_recent <> -1 THEN pct_pos_recent END AS pct_pos_recent,
  CASE WHEN num_reviews_recent <> -1 THEN num_reviews_recent END AS num_reviews_recent,
  coalesce(required_age = -1, true) AS required_age_missing,
  coalesce(user_score = 0, true) AS user_score_missing,
  coalesce(pct_pos_total = -1, true) AS pct_pos_total_missing,
  coalesce(num_reviews_total = -1, true) AS num_reviews_total_missing,
  coalesce(pct_pos_recent = -1, true) AS pct_pos_recent_missing,
  coalesce(num_reviews_recent = -1, true) AS num_reviews_recent_missing
FROM game_catalog
"""

RELEASE_FEATURES_SQL = """
WITH d AS (
  SELECT appid, coalesce(
    CASE WHEN regexp_full_match(trim(release_date), '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(trim(release_date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(release_date), '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \\d{1,2}, \\d{4}') THEN CAST(try_strptime(trim(release_date), '%b %d, %Y') AS DATE) END
  ) AS release_day
  FROM game_catalog
)
SELECT appid, release_day, CAST(year(release_day) AS INTEGER) AS release_year,
       CAST(DATE '2025-03-31' - release_day AS INTEGER) AS game_age_days
FROM d
"""

CATALOG_FLAGS_SQL = """
SELECT appid, price = 0 AS is_f2p, discount > 0 AS has_discount, user_score > 0 AS has_user_score,
  metacritic_score > 0 AS has_metacritic,
  CASE WHEN discount = 0 THEN '0' WHEN discount BETWEEN 1 AND 25 THEN '1-25'
       WHEN discount BETWEEN 26 AND 50 THEN '26-50' WHEN discount BETWEEN 51 AND 75 THEN '51-75'
       WHEN discount BETWEEN 76 AND 100 THEN '76-100' END AS discount_bucket
FROM game_catalog
"""

LOG_FEATURES_SQL = """
SELECT appid,
  CASE WHEN price >= 0 THEN ln(1 + price) END AS log_price,
  CASE WHEN peak_ccu >= 0 THEN ln(1 + peak_ccu) END AS log_peak_ccu,
  CASE WHEN dlc_count >= 0 THEN ln(1 + dlc_count) END AS log_dlc_count,
  CASE WHEN num_reviews_total >= 0 THEN ln(1 + num_reviews_total) END AS log_num_reviews_total,
  CASE WHEN num_reviews_recent >= 0 THEN ln(1 + num_reviews_recent) END AS log_num_reviews_recent
FROM game_catalog
"""

RATIO_FEATURES_SQL = """
WITH c AS (
  SELECT appid, positive, negative, price, median_playtime_forever,
    CASE WHEN num_reviews_total <> -1 THEN num_reviews_total END AS total,
    CASE WHEN num_reviews_recent <> -1 THEN num_reviews_recent END AS recent
  FROM game_catalog
)
SELECT appid,
  CASE WHEN positive + negative <> 0 THEN positive / (positive + negative) END AS positive_ratio,
  CASE WHEN total <> 0 THEN recent / total END AS recent_review_share,
  CASE WHEN price > 0 AND median_playtime_forever > 0 THEN price / (median_playtime_forever / 60.0) END AS price_per_hour
FROM c
"""

WINSORIZE_PRICE_SQL = """
WITH c AS (
  SELECT appid, price,
    (SELECT quantile_cont(price, 0.01) FROM game_catalog WHERE price IS NOT NULL) AS lo,
    (SELECT quantile_cont(price, 0.99) FROM game_catalog WHERE price IS NOT NULL) AS hi
  FROM game_catalog
)
SELECT appid, price,
  CASE WHEN price IS NULL THEN NULL WHEN price < lo THEN lo WHEN price > hi THEN hi ELSE price END AS price_clipped,
  lo, hi
FROM c
"""

POPULARITY_BUCKETS_SQL = """
WITH g AS (SELECT appid, max(peak_ccu) AS popularity FROM game_catalog GROUP BY appid),
e AS (
  SELECT appid, popularity,
    (SELECT quantile_cont(popularity, 0.25) FROM g WHERE popularity IS NOT NULL) AS p25,
    (SELECT quantile_cont(popularity, 0.5) FROM g WHERE popularity IS NOT NULL) AS p50,
    (SELECT quantile_cont(popularity, 0.75) FROM g WHERE popularity IS NOT NULL) AS p75
  FROM g
)
SELECT appid, popularity,
  CAST(CASE WHEN popularity IS NULL THEN NULL WHEN popularity <= p25 THEN 1 WHEN popularity <= p50 THEN 2
       WHEN popularity <= p75 THEN 3 ELSE 4 END AS INTEGER) AS bucket
FROM e
"""

CATALOG_NORMALIZE_SQL = """
SELECT CAST(appid AS VARCHAR) AS game_id, coalesce(nullif(name, ''), 'Unknown Game') AS game_name,
  'PC' AS platform, price, 'USD' AS currency, CAST(NULL AS VARCHAR) AS genre,
  CAST(NULL AS VARCHAR) AS publisher, 1.0::DOUBLE AS weight
FROM game_catalog
"""


def _histogram_sql(column: str, bins: int) -> str:
    return f"""
  SELECT '{column}' AS column, b.bin, r.lo + b.bin * (r.hi - r.lo) / {bins} AS lo_edge,
         r.lo + (b.bin + 1) * (r.hi - r.lo) / {bins} AS hi_edge,
         (SELECT count(*) FROM v_{column} v
           WHERE CAST(least(floor((v.x - r.lo) * {bins} / (r.hi - r.lo)), {bins - 1}) AS INTEGER) = b.bin) AS count
  FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
        FROM v_{column}) r,
       (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) b
  WHERE r.lo IS NOT NULL"""


CATALOG_HISTOGRAMS_SQL = (
    "WITH "
    + ", ".join(
        f"v_{c} AS (SELECT CAST({c} AS DOUBLE) AS x FROM game_catalog WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"
        for c in profile.HISTOGRAM_BINS
    )
    + "\n"
    + "\nUNION ALL\n".join(_histogram_sql(c, n) for c, n in profile.HISTOGRAM_BINS.items())
)


def _correlation_sql() -> str:
    cols = profile.CORRELATION_COLUMNS
    values = ", ".join(
        (
            f"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
            if c == "estimated_owners"
            else f"CAST({c} AS DOUBLE) AS {c}"
        )
        for c in cols
    )
    parts = []
    for x in cols:
        for y in cols:
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                f"AND regr_syy({y}, {x}) > 0 THEN "
                + ("1.0" if x == y else f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))))")
                + " END AS r FROM v"
            )
    return f"WITH v AS (SELECT {values} FROM game_catalog)\n" + "\nUNION ALL\n".join(parts)


CATALOG_CORRELATIONS_SQL = _correlation_sql()
