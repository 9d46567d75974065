"""Demand drivers, genre forecasts and model versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import models, regression, series
from salescope.operators.registry import ModelRegistry
from salescope.plans import models as jobs
from salescope.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_demand_drivers_equal_a_numpy_fit(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    days = jobs.game_days(spark, tables_dir).toPandas().astype({c: float for c in [*jobs.DEMAND_DRIVERS, "units", "target_units_next_1d"]})
    got = {(r.horizon, r.predictor): r for r in jobs.demand_drivers(spark, tables_dir).collect()}
    assert len(got) == 8
    for horizon, units in enumerate(["units", "target_units_next_1d"]):
        used = pd.DataFrame({"appid": days.appid, "y": np.log1p(days[units]), "discount": days.discount, "peak_ccu": np.log1p(days.peak_ccu),
                             "num_reviews_recent": np.log1p(days.num_reviews_recent), "pct_pos_recent": days.pct_pos_recent}).dropna()
        centred = used.drop(columns="appid") - used.groupby("appid").transform("mean")
        x, y = centred[jobs.DEMAND_DRIVERS].to_numpy(), centred.y.to_numpy()
        want, *_ = np.linalg.lstsq(x, y, rcond=None)
        for name, coefficient in zip(jobs.DEMAND_DRIVERS, want):
            row = got[horizon, name]
            assert row.game_days == len(used) and math.isclose(row.coefficient, coefficient, rel_tol=1e-7)
            assert math.isclose(row.r_squared, 1 - ((y - x @ want) ** 2).sum() / (y**2).sum(), rel_tol=1e-7)


def test_fit_within_groups_edge_cases(spark):
    def fit(rows):
        return regression.fit_within_groups(spark.createDataFrame(rows, "g string, y double, a double, b double"), "g", "y", ["a", "b"])

    line = [(g, 2 * a - 3 * b + shift, a, b) for g, shift in (("x", 0.0), (None, 50.0)) for a in (1.0, 2.0, 4.0) for b in (0.0, 1.0)]
    coefficients, r_squared, n = fit([*line, ("x", None, 9.0, 9.0)])
    assert n == 12 and np.allclose(coefficients, [2, -3]) and math.isclose(r_squared, 1)
    assert fit([(g, y, a, 2 * a + 1) for g, y, a, _ in line]) == (None, None, 12)  # one predictor follows from the other
    assert fit([(str(i), *row[1:]) for i, row in enumerate(line)]) == (None, None, 12)  # nothing deviates within its group
    assert fit([]) == (None, None, 0)
    coefficients, r_squared, _ = fit([(g, 7.1, a, b) for g, _, a, b in line])
    assert r_squared is None and np.allclose(coefficients, 0)


def test_genre_forecast_beats_the_mean_and_ignores_later_sales(spark, sf001, tmp_path):
    events = tables.purchase_events(spark, sf001)
    changed = str(tmp_path)
    later = F.col("event_ts") >= F.lit("2025-03-25").cast("timestamp")
    events.where(~later | F.col("event_ts").isNull()).union(events.where(later).limit(50)).write.parquet(f"{changed}/purchase_events.parquet")
    tables.game_catalog(spark, sf001).write.parquet(f"{changed}/game_catalog.parquet")
    found = [jobs.genre_demand_forecast(spark, d).orderBy("genre", "day").toPandas() for d in (sf001, changed)]
    assert np.allclose(found[0].prediction, found[1].prediction) and (found[0][["genre", "day"]] == found[1][["genre", "day"]]).all().all()
    assert (found[0].prediction >= 0).all() and (found[0].groupby("genre").day.nunique() == 7).all()

    sold = jobs.enrich.label_traction(jobs.enrich.enrich_purchases(jobs._curated(spark, sf001), tables.game_catalog(spark, sf001)), "genres", "day")
    daily = series.daily_series(sold.where("label is not null"), "label", "period", "units", "2025-02-01", "2025-03-31").toPandas()
    history = daily[daily.period < pd.Timestamp("2025-03-25").date()]
    rows = found[0].merge(daily, left_on=["genre", "day"], right_on=["label", "period"]).merge(history.groupby("label").units.mean().rename("usual"), on="label")
    assert history.units.sum() > 10_000 and len(rows) == len(found[0])
    assert (rows.prediction - rows.units).abs().mean() < (rows.usual - rows.units).abs().mean()


def test_short_series_follow_their_last_week(spark):
    sold = spark.createDataFrame([("a", "2025-01-09", 14), ("b", "2025-01-02", 7), ("b", "2025-02-01", 99)], "k string, d string, v long").withColumn("d", F.to_date("d"))
    history = series.daily_series(sold, "k", "d", "v", "2025-01-01", "2025-01-09")
    model = series.fit_series_model(history, "k", "d", "v")
    got = series.forecast_series(model, history, "k", "d", "v", 2).orderBy("k", "d").collect()
    assert model is None and [(r.k, str(r.d)) for r in got] == [("a", "2025-01-10"), ("a", "2025-01-11"), ("b", "2025-01-10"), ("b", "2025-01-11")]
    assert math.isclose(got[0].prediction, 2) and math.isclose(got[1].prediction, 16 / 7) and got[2].prediction == 0


def test_better_model_serves_and_the_other_stays(spark, sf001):
    report = {r.model: r for r in jobs.retrain_demand_model(spark, sf001).collect()}
    assert set(report) == {"current", "candidate"} and sum(r.active for r in report.values()) == 1
    assert report["candidate"].active == (report["candidate"].mae < report["current"].mae)
    days = jobs.game_days(spark, sf001).toPandas()
    day = days.day.astype(str)
    mean = days.target_units_next_1d[day < "2025-03-24"].mean()
    actual = days.target_units_next_1d[(day >= "2025-03-24") & (day <= "2025-03-30")]
    assert report["candidate"].test_rows == len(actual) and report["candidate"].mae <= (actual - mean).abs().mean()


def test_registry_switches_and_rolls_back(spark, tmp_path):
    train = spark.createDataFrame([(i, "2025-03-01", float(i), float(i % 3)) for i in range(20)], "appid long, day string, units double, target_units_next_1d double")
    model = models.fit_demand_model(train.withColumn("day", F.to_date("day")), ["units"])
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    assert registry.active() is None
    with pytest.raises(LookupError):
        registry.load()
    registry.add("a", model, ["units"])
    registry.add("b", model, ["units"])
    with pytest.raises(LookupError):
        registry.activate("c")
    with pytest.raises(Exception, match="exist"):
        registry.add("a", model, ["units"])
    for version in ("a", "b", "a"):
        registry.activate(version)
        assert ModelRegistry(spark, registry.path).active() == version
    assert registry.load()[1] == ["units"] and [r.version for r in registry.history().orderBy("step").collect()] == ["a", "b", "a"]
