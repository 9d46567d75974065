"""Feature statistics, drift, backtesting and model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import accuracy, demand, drift, enrich, models, regression, series, stats
from salescope.operators.curated import curated_purchases
from salescope.operators.registry import ModelRegistry, compare_models
from salescope.plans.sales import GAME_DAY_RANGE
from salescope.session import new_run_dir, use_utc
from salescope.sources import tables

POPULARITY_COUNTERS = ["num_reviews_total", "num_reviews_recent", "positive", "negative", "peak_ccu"]
BACKTEST_CUTOFFS = ["2025-03-01", "2025-03-08", "2025-03-15", "2025-03-22"]
DRIFT_BASELINE = ("2025-02-01 00:00:00", "2025-03-01 00:00:00")
DRIFT_CURRENT = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")
DRIFT_BASELINE_DAYS = ("2025-02-01", "2025-02-28")
PROFILED_DAYS = ("2025-02-01", "2025-03-31")
MONITORED_DAYS = ("2025-03-07", "2025-03-31")
DRIFT_METRICS = ["unit_price", "quantity", "total_price"]
FORECAST_TRAIN_BEFORE = "2025-03-15"
FORECAST_TEST = ("2025-03-15", "2025-03-30")
RETRAIN_BEFORE = "2025-03-24"
RETRAIN_TEST = ("2025-03-24", "2025-03-30")
GENRE_HISTORY = ("2025-02-01", "2025-03-24")
GENRE_FORECAST_DAYS = 7
DEMAND_DRIVERS = ["discount", "peak_ccu", "num_reviews_recent", "pct_pos_recent"]
SPIKE_TRAIN_BEFORE = "2025-03-16"


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stats.complete_rows(tables.game_catalog(spark, tables_dir), POPULARITY_COUNTERS)
    return stats.variance_inflation(rows, POPULARITY_COUNTERS)


def popularity_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stats.complete_rows(tables.game_catalog(spark, tables_dir), POPULARITY_COUNTERS, log1p=True)
    return stats.principal_components(rows, POPULARITY_COUNTERS, 2)


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return curated_purchases(tables.purchase_events(spark, tables_dir))


def game_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily features of all tracked games over the stored period."""
    return demand.game_day_features(tables.catalog_signals(spark, tables_dir), _curated(spark, tables_dir), *GAME_DAY_RANGE)


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.drift_report(_curated(spark, tables_dir), DRIFT_BASELINE, DRIFT_CURRENT, DRIFT_METRICS)


def daily_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each March day's last week of purchase amounts against February, from stored daily profiles."""
    path = f"{new_run_dir(spark, 'drift-profiles')}/profiles"
    drift.store_profiles(drift.daily_profiles(_curated(spark, tables_dir), DRIFT_METRICS, PROFILED_DAYS[0], PROFILED_DAYS[1]), path)
    profiles = spark.read.schema(drift.PROFILE).parquet(path)
    return drift.drift_by_day(profiles, DRIFT_METRICS, DRIFT_BASELINE_DAYS, *MONITORED_DAYS)


def demand_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.backtest_last_value(game_days(spark, tables_dir), BACKTEST_CUTOFFS)


def retrain_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide on retraining from drift and backtest error; the decision is recorded with its inputs."""
    decision = stats.retrain_decision(spark, drift_report(spark, tables_dir), demand_backtest(spark, tables_dir))
    decision.withColumn("decided_at", F.current_timestamp()).coalesce(1).write.mode("errorifexists").json(
        f"{new_run_dir(spark, 'retrain-decision')}/decision"
    )
    return decision


def spike_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    labels = stats.majority_labels(tables.spike_labels(spark, tables_dir))
    scores = stats.spike_scores(demand.peak_statistics(tables.catalog_signals(spark, tables_dir)))
    scored = labels.join(scores, ["appid", "day"]).filter(F.col("z").isNotNull())
    return stats.binary_metrics(scored, 2.0)


def save_demand_model(spark: SparkSession, game_days: DataFrame) -> str:
    """Fit the demand model on the days before the test period; returns the folder that holds it."""
    run = new_run_dir(spark, "demand-model")  # also sets the checkpoint folder the tree iterations use
    model = models.fit_demand_model(game_days.filter(F.col("day") < F.to_date(F.lit(FORECAST_TRAIN_BEFORE))))
    models.save_model(spark, model, run, models.FORECAST_FEATURES)
    return run


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on days before the test period, save the model, forecast the test days."""
    days = game_days(spark, tables_dir)
    model = models.load_model(save_demand_model(spark, days))
    return models.forecast(model, days.filter(F.col("day").between(*(F.to_date(F.lit(d)) for d in FORECAST_TEST))))


def forecast_accuracy_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test day's forecast errors of the saved demand model, from the monitoring table that they are stored in."""
    days = game_days(spark, tables_dir)
    saved = save_demand_model(spark, days)
    tested = days.filter(F.col("day").between(*(F.to_date(F.lit(d)) for d in FORECAST_TEST)))
    accuracy.store_accuracy(accuracy.daily_accuracy(models.load_model(saved), tested), path := f"{saved}/accuracy")
    return accuracy.read_accuracy(spark, path)


def demand_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How discounts, players and reviews move a game's sales on the same day (horizon 0) and the next (1).

    Counts enter as ln(1 + x), so a coefficient reads as relative change. Each
    game is compared with itself only.
    """
    days = game_days(spark, tables_dir).withColumns({c: F.log1p(c) for c in ("peak_ccu", "num_reviews_recent")})
    out = []
    for horizon, units in enumerate(["units", "target_units_next_1d"]):
        coefficients, r_squared, n = regression.fit_within_groups(days.withColumn("response", F.log1p(units)), "appid", "response", DEMAND_DRIVERS)
        out += [(horizon, name, coefficients and coefficients[k], n, r_squared) for k, name in enumerate(DEMAND_DRIVERS)]
    return spark.createDataFrame(out, "horizon int, predictor string, coefficient double, game_days bigint, r_squared double")


def genre_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units of every genre for the coming week, for promotion and inventory planning."""
    curated = demand.between_days(_curated(spark, tables_dir), *GENRE_HISTORY)
    sold = enrich.label_traction(enrich.enrich_purchases(curated, tables.game_catalog(spark, tables_dir)), "genres", "day")
    sold = sold.where(F.col("label").isNotNull()).select(F.col("label").alias("genre"), F.col("period").alias("day"), "units")
    history = series.daily_series(sold, "genre", "day", "units", *GENRE_HISTORY).persist()
    try:
        model = series.fit_series_model(history, "genre", "day", "units")
        forecast = series.forecast_series(model, history, "genre", "day", "units", GENRE_FORECAST_DAYS)
        forecast.write.parquet(path := f"{new_run_dir(spark, 'genre-forecast')}/forecast")
    finally:
        history.unpersist()
    return spark.read.parquet(path)


def retrain_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the demand model on newer days and let the better of both versions serve.

    Both versions stay in the registry, so the switch can be taken back. The
    comparison is stored beside them.
    """
    days = game_days(spark, tables_dir).persist()
    test = days.where(F.col("day").between(*(F.lit(d).cast("date") for d in RETRAIN_TEST)))
    registry = ModelRegistry(spark, new_run_dir(spark, "demand-models"))
    cutoffs = {"current": FORECAST_TRAIN_BEFORE, "candidate": RETRAIN_BEFORE}
    fitted, rows = {}, []
    try:
        for name, cutoff in cutoffs.items():
            train = days.where((F.col("day") < F.lit(cutoff).cast("date")) & F.col("target_units_next_1d").isNotNull())
            fitted[name] = models.fit_demand_model(train)
            registry.add(name, fitted[name], models.FORECAST_FEATURES)
            rows.append((name, cutoff, train.count()))
        registry.activate("current")
        scores = {r["model"]: r for r in compare_models(fitted, test, dict.fromkeys(fitted, models.FORECAST_FEATURES)).collect()}
    finally:
        days.unpersist()
    if scores["candidate"]["test_rows"] and scores["candidate"]["mae"] < scores["current"]["mae"]:
        registry.activate("candidate")
    active = registry.active()
    report = spark.createDataFrame(
        [(name, n, scores[name]["test_rows"], scores[name]["mae"], name == active, cutoff) for name, cutoff, n in rows],
        "model string, train_rows bigint, test_rows bigint, mae double, active boolean, cutoff string",
    ).select("model", F.to_date("cutoff").alias("trained_before"), "train_rows", "test_rows", "mae", "active")
    report.coalesce(1).write.json(f"{registry.path}/comparisons/{RETRAIN_BEFORE}")
    return report


def spike_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on labeled days before 2025-03-16, save the model, score the later labeled days."""
    use_utc(spark)
    run = new_run_dir(spark, "spike-model")  # also sets the checkpoint folder the tree iterations use
    labels = stats.majority_labels(tables.spike_labels(spark, tables_dir))
    peak_stats = demand.peak_statistics(tables.catalog_signals(spark, tables_dir))
    features = models.spike_features(game_days(spark, tables_dir), peak_stats)
    labeled = features.join(labels, ["appid", "day"]).persist()
    cut = F.to_date(F.lit(SPIKE_TRAIN_BEFORE))
    model = models.fit_spike_model(labeled.filter(F.col("day") < cut))
    models.save_model(spark, model, run, models.SPIKE_FEATURES)
    return models.score_spikes(model, labeled.filter(F.col("day") >= cut))


# DuckDB statements stating what the jobs above return.

DRIFT_REPORT_SQL = """
WITH c AS (
  SELECT CASE WHEN event_ts >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'base'
              WHEN event_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 'cur' END AS period,
         payload.unit_price AS unit_price, CAST(payload.quantity AS DOUBLE) AS quantity, payload.total_price AS total_price
  FROM purchase_events
), l AS (
  SELECT period, 'unit_price' AS metric, unit_price AS x FROM c WHERE period IS NOT NULL AND unit_price IS NOT NULL
  UNION ALL SELECT period, 'quantity', quantity FROM c WHERE period IS NOT NULL AND quantity IS NOT NULL
  UNION ALL SELECT period, 'total_price', total_price FROM c WHERE period IS NOT NULL AND total_price IS NOT NULL
), r AS (
  SELECT metric, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM l WHERE period = 'base' GROUP BY metric
), b AS (
  SELECT l.metric, l.period, CAST(greatest(0, least(floor((l.x - r.lo) * 10 / (r.hi - r.lo)), 9)) AS INTEGER) AS bin
  FROM l JOIN r USING (metric)
), g AS (
  SELECT metric, CAST(unnest(range(10)) AS INTEGER) AS bin
  FROM (SELECT unnest(['unit_price', 'quantity', 'total_price']) AS metric)
), cnt AS (
  SELECT g.metric, g.bin, count(b.bin) FILTER (WHERE b.period = 'base') AS bc, count(b.bin) FILTER (WHERE b.period = 'cur') AS cc
  FROM g LEFT JOIN b ON b.metric = g.metric AND b.bin = g.bin GROUP BY 1, 2
), tot AS (
  SELECT metric, sum(bc) AS base_n, sum(cc) AS cur_n FROM cnt GROUP BY metric
), psi AS (
  SELECT cnt.metric, tot.base_n, tot.cur_n,
    sum(((cc + 0.5) / (cur_n + 5) - (bc + 0.5) / (base_n + 5)) * ln(((cc + 0.5) / (cur_n + 5)) / ((bc + 0.5) / (base_n + 5)))) AS psi
  FROM cnt JOIN tot USING (metric) GROUP BY 1, 2, 3
)
SELECT metric, CAST(base_n AS BIGINT) AS baseline_rows, CAST(cur_n AS BIGINT) AS current_rows,
  CASE WHEN base_n > 0 AND cur_n > 0 THEN psi END AS psi,
  CASE WHEN base_n > 0 AND cur_n > 0 THEN psi > 0.2 END AS drifted
FROM psi
"""
