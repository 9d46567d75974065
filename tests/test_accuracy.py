"""The forecast monitor against pandas, and days that are run again."""

import pandas as pd
import pytest

from salescope.operators import accuracy, models
from salescope.plans import models as jobs


def test_monitor_matches_pandas_and_replaces_days(spark, sf001, tmp_path):
    days = jobs.game_days(spark, sf001).persist()
    model = models.load_model(jobs.save_demand_model(spark, days))
    tested = days.where("day between '2025-03-15' and '2025-03-30'")
    path = str(tmp_path / "accuracy")
    accuracy.store_accuracy(accuracy.daily_accuracy(model, tested), path)
    got = {r.day: r for r in accuracy.read_accuracy(spark, path).collect()}

    rows = models.forecast(model, tested).toPandas().merge(tested.select("appid", "day", "units", "target_units_next_1d").toPandas(), on=["appid", "day"])
    rows["error"] = (rows.prediction - rows.target_units_next_1d).abs()
    assert len(got) == 16
    for day, group in rows.groupby("day"):
        r, sold = got[pd.Timestamp(day).date()], group[group.target_units_next_1d > 0]
        naive = (group.units - group.target_units_next_1d).abs().mean()
        assert (r.game_days, r.actual_units) == (len(group), group.target_units_next_1d.sum())
        assert (r.mae, r.naive_mae) == pytest.approx((group.error.mean(), naive))
        assert r.mape == pytest.approx(100 * (sold.error / sold.target_units_next_1d).mean())
        assert r.beats_naive == (r.mae < r.naive_mae)

    again = tested.where("day = '2025-03-20'").limit(3)
    accuracy.store_accuracy(accuracy.daily_accuracy(model, again), path)
    after = {r.day: r for r in accuracy.read_accuracy(spark, path).collect()}
    changed = [day for day in got if after[day] != got[day]]
    assert [str(d) for d in changed] == ["2025-03-20"] and after[changed[0]].game_days == 3 and len(after) == 16
    days.unpersist()
