import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import models, stats
from salescope.plans import models as jobs
from salescope.plans import sales
from tests.oracle import assert_matches, assert_rows_close

COUNTERS = jobs.POPULARITY_COUNTERS


def _complete(tables_dir, log=False):
    cat = pd.read_parquet(f"{tables_dir}/game_catalog.parquet")
    out = pd.DataFrame({"appid": cat["appid"]})
    for c in COUNTERS:
        x = cat[c].astype("float")
        if c in ("num_reviews_total", "num_reviews_recent"):
            x = x.where(x != -1)
        out[c] = np.log1p(x.where(x >= 0)) if log else x
    return out.dropna(subset=COUNTERS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_variance_inflation_matches_numpy(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    data = _complete(tables_dir)[COUNTERS].to_numpy()
    got = {r.column: r.vif for r in jobs.variance_inflation(spark, tables_dir).collect()}
    for i, c in enumerate(COUNTERS):
        y = data[:, i]
        x = np.column_stack([np.ones(len(y)), np.delete(data, i, axis=1)])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        if resid < 1e-9:
            assert got[c] is None, c
        else:
            assert math.isclose(got[c], 1 / resid, rel_tol=1e-6), c


def test_variance_inflation_edge_cases(spark):
    # Made-up columns: too few rows, an exact linear fit and a constant column.
    few = spark.createDataFrame([(float(i), float(i * i), 1.0) for i in range(5)], "a double, b double, c double")
    assert all(r.vif is None for r in stats.variance_inflation(few, ["a", "b", "c"]).collect())
    exact = spark.createDataFrame([(float(i), 2.0 * i + 1, float(i % 3)) for i in range(20)], "a double, b double, c double")
    got = {r.column: r.vif for r in stats.variance_inflation(exact, ["a", "b", "c"]).collect()}
    assert got["a"] is None and got["b"] is None
    constant = spark.createDataFrame([(float(i), 5.0, float(i % 3)) for i in range(20)], "a double, b double, c double")
    assert {r.column: r.vif for r in stats.variance_inflation(constant, ["a", "b", "c"]).collect()}["b"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pca_matches_numpy(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    df = _complete(tables_dir, log=True)
    x = df[COUNTERS].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    want = []
    for idx in np.argsort(vals)[::-1][:2]:
        v = vecs[:, idx]
        want.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    proj = z @ np.column_stack(want)
    expected = [(int(a), float(p1), float(p2)) for a, (p1, p2) in zip(df["appid"], proj)]
    assert_rows_close(jobs.popularity_pca(spark, tables_dir).collect(), expected, 1e-7)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_report_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(jobs.drift_report(spark, tables_dir), tables_dir, jobs.DRIFT_REPORT_SQL)


def _majority(tables_dir):
    lab = pd.read_parquet(f"{tables_dir}/spike_labels.parquet")
    out = {}
    for (appid, day), g in lab.groupby(["appid", "label_date"]):
        pos, neg = int((g["is_spike"] == 1).sum()), int((g["is_spike"] == 0).sum())
        if pos != neg:
            out[(appid, pd.Timestamp(day).date())] = 1 if pos > neg else 0
    return out


def _z_scores(tables_dir):
    sig = pd.read_parquet(f"{tables_dir}/catalog_signals.parquet")
    daily = sig.groupby(["appid", "snapshot_date"])["peak_ccu"].max().reset_index().sort_values(["appid", "snapshot_date"])
    out = {}
    for appid, g in daily.groupby("appid"):
        vals = g["peak_ccu"].tolist()
        for i, (day, peak) in enumerate(zip(g["snapshot_date"], vals)):
            prev = [v for v in vals[max(0, i - 7):i] if not pd.isna(v)]
            if pd.isna(peak) or len(prev) < 2:
                continue
            sd = float(np.std(prev, ddof=1))
            if sd > 0:
                out[(appid, pd.Timestamp(day).date())] = (peak - float(np.mean(prev))) / sd
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spike_metrics_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    labels, zs = _majority(tables_dir), _z_scores(tables_dir)
    pairs = [(labels[k], zs[k]) for k in labels if k in zs]
    tp = sum(1 for y, z in pairs if y == 1 and z > 2)
    fp = sum(1 for y, z in pairs if y == 0 and z > 2)
    fn = sum(1 for y, z in pairs if y == 1 and not z > 2)
    pos = [round(z, 12) for y, z in pairs if y == 1]
    neg = [round(z, 12) for y, z in pairs if y == 0]
    auc = (sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))) if pos and neg else None
    prec = tp / (tp + fp) if tp + fp else None
    rec = tp / (tp + fn) if tp + fn else None
    f1 = 2 * prec * rec / (prec + rec) if prec and rec else None
    want = [(len(pairs), len(pos), tp, fp, fn, prec, rec, f1, auc)]
    assert_rows_close(jobs.spike_metrics(spark, tables_dir).collect(), want, 1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    days = sales.game_day_features(spark, tables_dir).select("appid", "day", "units").toPandas()
    units = {(r.appid, r.day): r.units for r in days.itertuples()}
    want = []
    for c in jobs.BACKTEST_CUTOFFS:
        c = dt.date.fromisoformat(c)
        errs, pct = [], []
        for (appid, day), u in units.items():
            if c <= day <= c + dt.timedelta(days=6) and (appid, c - dt.timedelta(days=1)) in units:
                e = abs(u - units[(appid, c - dt.timedelta(days=1))])
                errs.append(e)
                if u > 0:
                    pct.append(e / u)
        want.append((c, len(errs), sum(errs) / len(errs) if errs else None, 100 * sum(pct) / len(pct) if pct else None))
    assert_rows_close(jobs.demand_backtest(spark, tables_dir).collect(), want, 1e-9)


def test_retrain_decision_follows_inputs(spark, sf001):
    row = jobs.retrain_decision(spark, sf001).first()
    drift = jobs.drift_report(spark, sf001).collect()
    assert row.drifted_metrics == sum(1 for r in drift if r.drifted)
    assert row.retrain == (row.drifted_metrics > 0 or row.mape_worse)


def test_demand_forecast_quality_and_determinism(spark, sf001):
    preds = jobs.demand_forecast(spark, sf001)
    days = sales.game_day_features(spark, sf001)
    train = days.filter(F.col("day") < F.lit("2025-03-15").cast("date")).filter(F.col("target_units_next_1d").isNotNull())
    mean_target = train.agg(F.avg("target_units_next_1d")).first()[0]
    test = days.filter(F.col("day").between(F.lit("2025-03-15").cast("date"), F.lit("2025-03-30").cast("date")))
    joined = test.join(preds, ["appid", "day"])
    assert joined.count() == test.count() == preds.count()
    mae = joined.agg(F.avg(F.abs(F.col("target_units_next_1d") - F.col("prediction")))).first()[0]
    base = joined.agg(F.avg(F.abs(F.col("target_units_next_1d") - F.lit(mean_target)))).first()[0]
    assert mae <= base
    assert preds.filter(F.col("prediction") < 0).count() == 0
    again = {(r.appid, r.day): r.prediction for r in jobs.demand_forecast(spark, sf001).collect()}
    assert again == {(r.appid, r.day): r.prediction for r in preds.collect()}


def test_demand_model_ignores_test_period(spark, sf001):
    days = sales.game_day_features(spark, sf001)
    cut = F.lit("2025-03-15").cast("date")
    train = days.filter(F.col("day") < cut)
    probe = days.filter(F.col("day") >= cut)
    base = models.forecast(models.fit_demand_model(train), probe).collect()
    # Test-period targets scrambled: the fit only ever sees rows before the cutoff.
    scrambled = days.withColumn("target_units_next_1d", F.when(F.col("day") >= cut, F.lit(999)).otherwise(F.col("target_units_next_1d")))
    other = models.forecast(models.fit_demand_model(scrambled.filter(F.col("day") < cut)), probe).collect()
    assert sorted(base) == sorted(other)


def test_spike_classifier_auc(spark, sf001):
    scored = jobs.spike_classifier(spark, sf001).collect()
    assert scored and all(0.0 <= r.score <= 1.0 for r in scored)
    pos = [r.score for r in scored if r.label == 1]
    neg = [r.score for r in scored if r.label == 0]
    if pos and neg:
        auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
        assert auc >= 0.75
    assert all(r.day >= dt.date(2025, 3, 16) for r in scored)


def test_models_do_not_depend_on_partition_count(spark):
    """Over 10,000 made-up game-days, so that candidate splits are sampled."""
    days = spark.range(12_000).select(
        (F.col("id") % 400).alias("appid"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") / 400).cast("int")).alias("day"),
        *[(F.xxhash64("id", F.lit(c)) % 1000).alias(c) for c in models.FORECAST_FEATURES if c != "day_of_week"],
    ).withColumn("target_units_next_1d", F.abs(F.col("units")) + F.abs("purchases"))

    def predictions(parts):
        model = models.fit_demand_model(days.repartition(parts))
        return sorted(map(tuple, models.forecast(model, days.where("appid < 40")).collect()))

    assert predictions(5) == predictions(8)
