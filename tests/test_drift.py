"""Drift from daily profiles against the exact distance over all values."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import drift
from salescope.operators.curated import curated_purchases
from salescope.plans import models as jobs
from salescope.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distances_are_close_to_exact_ones(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = curated_purchases(tables.purchase_events(spark, tables_dir)).select("event_date", *jobs.DRIFT_METRICS).toPandas()
    day = pd.to_datetime(rows.event_date)
    got = {(r.day, r.metric): r for r in jobs.daily_drift_monitor(spark, tables_dir).collect()}
    assert len(got) == 25 * 3
    for (end, metric), r in got.items():
        end = pd.Timestamp(end)
        base = rows[metric][(day >= "2025-02-01") & (day <= "2025-02-28")].dropna().astype(float).sort_values().to_numpy()
        near = rows[metric][(day > end - pd.Timedelta(days=7)) & (day <= end)].dropna().astype(float).sort_values().to_numpy()
        x = np.concatenate([base, near])
        exact = np.abs(np.searchsorted(base, x, "right") / len(base) - np.searchsorted(near, x, "right") / len(near)).max()
        assert (r.baseline_rows, r.window_rows) == (len(base), len(near)) and abs(r.distance - exact) <= 0.01


def test_a_day_run_again_is_replaced(spark, tmp_path):
    def sales(values):
        return spark.createDataFrame([(dt.datetime(2025, 1, d, 12), v) for d, v in values], "event_ts timestamp, price double")

    path = str(tmp_path / "profiles")
    drift.store_profiles(drift.daily_profiles(sales([(1, 1.0), (1, 2.0), (2, 1.0), (3, 9.0)]), ["price"], "2025-01-01", "2025-01-03"), path)
    drift.store_profiles(drift.daily_profiles(sales([(2, float("nan")), (2, None), (1, 7.0)]), ["price"], "2025-01-02", "2025-01-02"), path)
    profiles = spark.read.schema(drift.PROFILE).parquet(path)
    assert {r.day.day: r.rows for r in profiles.collect()} == {1: 2, 2: 0, 3: 1}
    found = drift.drift_by_day(profiles, ["price"], ("2025-01-01", "2025-01-01"), "2025-01-02", "2025-01-03", window_days=1).orderBy(F.col("day")).collect()
    assert [(r.baseline_rows, r.window_rows, r.distance and round(r.distance, 9)) for r in found] == [(2, 0, None), (2, 1, 1.0)]
