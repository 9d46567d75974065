"""Forecast many daily series several days ahead with one shared model.

All series train one linear model of a day's value relative to the level of
its last four weeks, so a small genre profits from what large ones show about
weekdays and momentum. Later days are forecast from the forecasts before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEMORY_DAYS = 28
_LAGS = (1, 2, 3, 7, 14)
_WEEKDAYS = range(2, 8)
_FEATURES = [*(f"lag_{k}" for k in _LAGS), "week", *(f"weekday_{d}" for d in _WEEKDAYS)]


def daily_series(values: DataFrame, key: str, day: str, value: str, first_day: str, last_day: str) -> DataFrame:
    """``key, day, value`` for each day between two, 0 where ``values`` (one row per key and day) has none."""
    within = values.where(F.col(day).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    grid = within.select(key).distinct().select(key, F.explode(days).alias(day))
    return grid.join(within, [key, day], "left").select(key, day, F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias(value))


def _inputs(recent: Column, day: Column) -> dict[str, Column]:
    """Model inputs for ``day`` from the values of the days before it, the latest one last."""
    level = _mean(recent) + 1
    lags = {f"lag_{k}": F.get(recent, F.size(recent) - k) / level for k in _LAGS}
    weekdays = {f"weekday_{d}": (F.dayofweek(day) == d).cast("double") for d in _WEEKDAYS}
    return {**lags, "week": _mean(F.slice(recent, -7, 7)) / level, **weekdays, "level": level}


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


def fit_series_model(series: DataFrame, key: str, day: str, value: str) -> PipelineModel | None:
    """Fit the shared model on all days that have a full memory; None without such a day."""
    before = Window.partitionBy(key).orderBy(day).rowsBetween(-MEMORY_DAYS, -1)
    known = series.withColumn("recent", F.collect_list(value).over(before)).where(F.size("recent") == MEMORY_DAYS)
    rows = known.withColumns(_inputs(F.col("recent"), F.col(day))).withColumn("label", F.col(value) / F.col("level"))
    if rows.isEmpty():
        return None
    # Equal weights would let tiny series, whose relative values jump, drown the others.
    rows = rows.withColumn("weight", F.col("level"))
    stages = [VectorAssembler(inputCols=_FEATURES, outputCol="features"), LinearRegression(regParam=0.02, weightCol="weight", solver="normal")]
    return Pipeline(stages=stages).fit(rows)


def forecast_series(model: PipelineModel | None, series: DataFrame, key: str, day: str, value: str, days: int) -> DataFrame:
    """``key, day, prediction`` for the ``days`` after the last one of ``series``, never negative.

    A forecast stays below twice the highest value in memory, so errors cannot
    build up from step to step. Without a model it is the mean of the last week.
    """
    last: dt.date | None = series.agg(F.max(day)).first()[0]
    start = F.lit(last).cast("date")
    latest = series.where(F.col(day) > F.date_sub(start, MEMORY_DAYS)).groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(day, value))), lambda r: r[value]).alias("recent"))
    state = latest.withColumn("ahead", F.array().cast("array<double>"))
    for step in range(1, days + 1):
        recent = F.col("recent")
        if model is None:
            found = state.withColumn("next", _mean(F.slice(recent, -F.least(F.size(recent), F.lit(7)), 7)))
        else:
            scored = model.transform(state.withColumns(_inputs(recent, F.date_add(start, step))))
            found = scored.withColumn("next", F.greatest(F.lit(0.0), F.least(F.col("prediction") * F.col("level"), 2 * F.array_max("recent"))))
        state = found.select(key, F.concat(F.slice("recent", 2, MEMORY_DAYS), F.array("next")).alias("recent"), F.concat("ahead", F.array("next")).alias("ahead"))
    return state.select(key, F.posexplode("ahead").alias("step", "prediction")).select(key, F.date_add(start, F.col("step") + 1).alias(day), "prediction")
