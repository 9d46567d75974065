"""Online scoring: apply saved MLlib pipelines to a stream of purchases.

``start_scoring`` scores the rows of each micro-batch on their own.
``start_demand_scoring`` keeps next-day demand forecasts of games up to date:
a purchase changes the features of its game on that day and the seven days
after it, so those game-days are scored again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators import demand, models
from salescope.streaming import live

TOTALS = "game_id string, purchases bigint, units bigint, day date, batch_id bigint"
PREDICTIONS = "appid bigint, signal_date date, units bigint, prediction double, day date, batch_id bigint"


def start_scoring(
    stream: DataFrame,
    model_path: str,
    features: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint: str,
    keep: list[str] | None = None,
    trigger: dict | None = None,
):
    """Score every micro-batch with the pipeline saved at ``model_path``.

    ``features`` turns a micro-batch into model input rows (it may join
    static tables such as daily signals). Predictions are written under
    ``batch_id=N`` with dynamic overwrite, so a replayed batch replaces its
    own output. The model is loaded once per query, on the driver.
    """
    model = PipelineModel.load(model_path)
    keep = keep or []

    def run(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(features(batch))
        out = scored.select(*keep, "prediction").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_path)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def demand_rows(totals: DataFrame, history: DataFrame) -> DataFrame:
    """Model features of every game-day in ``totals`` with the game's latest signals up to that day.

    ``totals`` holds ``game_id, day, purchases, units``, complete for the seven
    days before each day of interest; ``history`` comes from
    ``demand.signal_history``. Games without a signal up to the day are left out.
    """
    by_game = Window.partitionBy("game_id").orderBy(F.datediff("day", F.lit("1970-01-01")))

    def units_between(first: int, last: int) -> Column:
        return F.coalesce(F.sum("units").over(by_game.rangeBetween(first, last)), F.lit(0))

    sales = totals.withColumn("units", F.coalesce("units", F.lit(0))).withColumns(
        {"units_prev_1d": units_between(-1, -1), "units_prev_7d": units_between(-7, -1)})
    signals = history.select("game_id", "day", F.struct(F.col("day").alias("signal_date"), *[c for c in history.columns if c not in ("game_id", "day")]).alias("seen"))
    # Sales and signals of a game in one series: the last signal up to each selling day.
    series = sales.select("game_id", "day", F.struct(*[c for c in sales.columns if c not in ("game_id", "day")]).alias("sold")).unionByName(
        signals.join(sales.select("game_id").distinct(), "game_id", "left_semi"), allowMissingColumns=True)
    merged = series.groupBy("game_id", "day").agg(F.first("sold", ignorenulls=True).alias("sold"), F.first("seen", ignorenulls=True).alias("seen"))
    latest = F.last("seen", ignorenulls=True).over(Window.partitionBy("game_id").orderBy("day"))
    return merged.withColumn("seen", latest).where(F.col("sold").isNotNull() & F.col("seen").isNotNull()).select("day", "sold.*", "seen.*")


def start_demand_scoring(
    events: DataFrame, signals: DataFrame, model_path: str, path: str, checkpoint: str, first_day: str, last_day: str, trigger: dict | None = None
):
    """Forecast next-day units of every game that sells between two days, as its purchases arrive.

    ``path`` gets two tables, partitioned by day and micro-batch: ``totals``,
    the daily sums that changed, and ``predictions``, the game-days scored with
    the model saved at ``model_path``. A repeated micro-batch replaces its own
    partitions. Purchases count however late they arrive, so the totals of all
    days from a week before ``first_day`` on stay in the stream's state.
    """
    spark = events.sparkSession
    model, features = models.load_model(model_path), models.load_feature_list(spark, model_path)
    history = demand.signal_history(signals).persist()
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    day = F.to_date("event_ts")
    daily = events.where((day >= F.date_sub(first, 7)) & (day <= last)).groupBy(F.col("payload.game_id").alias("game_id"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("payload.quantity").alias("units"))

    def run(batch: DataFrame, batch_id: int) -> None:
        live.write_batch(batch, batch_id, f"{path}/totals", ("day",))
        stored = spark.read.schema(TOTALS).parquet(f"{path}/totals")
        changed = stored.where(F.col("batch_id") == batch_id)
        # Only the weeks around the changed days are read again.
        span = changed.agg(F.date_sub(F.min("day"), 7), F.date_add(F.max("day"), 7)).first()
        if span[0] is None:
            return
        near = stored.where(F.col("day").between(*span) & (F.col("batch_id") <= batch_id)).join(changed.select("game_id").distinct(), "game_id", "left_semi")
        totals = near.groupBy("game_id", "day").agg(F.max_by(F.struct("purchases", "units"), "batch_id").alias("t")).select("game_id", "day", "t.*")
        touched = changed.select("game_id", F.explode(F.sequence("day", F.date_add("day", 7))).alias("day")).distinct()
        rows = demand_rows(totals, history).join(touched.withColumn("appid", F.col("game_id").try_cast("bigint")).select("appid", "day"), ["appid", "day"], "left_semi")
        rows = rows.where(F.col("day").between(first, last)).withColumn("sold", F.col("units"))
        scored = model.transform(models.prepare_features(rows, features)).select(
            "appid", "day", "signal_date", F.col("sold").cast("bigint").alias("units"), F.greatest("prediction", F.lit(0.0)).alias("prediction"))
        live.write_batch(scored, batch_id, f"{path}/predictions", ("day",))

    writer = daily.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The latest forecast of each game-day that ``start_demand_scoring`` wrote to ``path``."""
    stored = spark.read.schema(PREDICTIONS).parquet(f"{path}/predictions")
    values = F.struct("signal_date", "units", "prediction")
    return stored.groupBy("appid", "day").agg(F.max_by(values, "batch_id").alias("v")).select("appid", "day", "v.*")
