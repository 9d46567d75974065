"""Watch values for drift from small daily profiles, without reading history again.

A profile holds a day's number of values and 200 of its quantiles, however
many purchases the day has. The quantiles stand for equal shares of the day,
so any days can be pooled by weighting each with its number of values. A share
of values below a limit is off by at most 1/400 plus the error of Spark's
quantiles (1/10000), pooled or not; a distance between two pools by twice that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.demand import between_days

POINTS = 200
PROFILE = "metric string, rows bigint, points array<double>, day date"


def _days(first: str, last: str):
    return F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))


def daily_profiles(curated: DataFrame, metrics: list[str], first: str, last: str) -> DataFrame:
    """One profile for each metric and UTC day between two, also for days without values; null and NaN are left out."""
    shares = [(k + 0.5) / POINTS for k in range(POINTS)]
    values = between_days(curated, first, last).select(
        F.to_date("event_ts").alias("day"), F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics))).alias("v")
    ).select("day", "v.*").where(F.col("x").isNotNull() & ~F.isnan("x"))
    found = values.groupBy("day", "metric").agg(F.count("x").alias("rows"), F.percentile_approx("x", shares, 10_000).alias("points"))
    grid = curated.sparkSession.createDataFrame([(m,) for m in metrics], "metric string").select("metric", F.explode(_days(first, last)).alias("day"))
    return grid.join(found, ["day", "metric"], "left").select("metric", F.coalesce("rows", F.lit(0)).alias("rows"), "points", "day")


def store_profiles(profiles: DataFrame, path: str) -> None:
    """Add days to the profile table at ``path``; days that it has are replaced."""
    profiles.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def drift_by_day(profiles: DataFrame, metrics: list[str], baseline: tuple[str, str], first: str, last: str, window_days: int = 7) -> DataFrame:
    """The greatest difference between the distributions of a baseline and of each day's trailing window.

    Returns ``day, metric, baseline_rows, window_rows, distance`` for every
    metric and day between two; ``distance`` is null without values to compare.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    base = profiles.where(F.col("day").between(*(F.lit(d).cast("date") for d in baseline))).select(
        F.explode(_days(first, last)).alias("day"), "metric", "rows", "points", F.lit(True).alias("is_base"))
    near = profiles.where(F.col("day").between(F.date_sub(start, window_days - 1), end))
    windows = near.select(F.explode(F.sequence(F.greatest("day", start), F.least(F.date_add("day", window_days - 1), end))).alias("day"),
                          "metric", "rows", "points", F.lit(False).alias("is_base"))
    pooled = base.union(windows).where(F.col("metric").isin(metrics))
    totals = pooled.groupBy("day", "metric").agg(*(
        F.coalesce(F.sum(F.when(F.col("is_base") == side, F.col("rows"))), F.lit(0)).alias(name) for side, name in ((True, "baseline_rows"), (False, "window_rows"))))
    share = F.col("rows") / POINTS / F.when(F.col("is_base"), F.col("baseline_rows")).otherwise(-F.col("window_rows"))
    steps = pooled.where("rows > 0").join(totals, ["day", "metric"]).where("baseline_rows > 0 and window_rows > 0").select(
        "day", "metric", F.explode("points").alias("x"), share.alias("share")).groupBy("day", "metric", "x").agg(F.sum("share").alias("share"))
    # A few thousand steps per day and metric at most, whatever the number of purchases.
    apart = F.abs(F.sum("share").over(Window.partitionBy("day", "metric").orderBy("x")))
    distances = steps.select("day", "metric", apart.alias("apart")).groupBy("day", "metric").agg(F.least(F.max("apart"), F.lit(1.0)).alias("distance"))
    return totals.join(distances, ["day", "metric"], "left").select("day", "metric", "baseline_rows", "window_rows", "distance")
