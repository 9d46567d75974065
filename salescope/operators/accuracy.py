"""How well a saved demand model's forecasts match what was then sold, kept as one row per day."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import models

ACCURACY = "game_days bigint, actual_units bigint, mae double, mape double, naive_mae double, beats_naive boolean, day date"


def daily_accuracy(model: PipelineModel, game_days: DataFrame, features: list[str] = models.FORECAST_FEATURES) -> DataFrame:
    """The forecast errors of each day of ``game_days``, next to those of expecting today's units again.

    ``mape`` is in percent, over games that sold something; null when none did.
    """
    known = game_days.withColumns({"today": F.col("units"), "actual": F.col("target_units_next_1d")})
    error, naive = F.abs(F.col("prediction") - F.col("actual")), F.abs(F.col("today") - F.col("actual"))
    return models.forecast(model, known, features, keep=("today", "actual")).groupBy("day").agg(
        F.count(F.lit(1)).alias("game_days"), F.sum("actual").cast("bigint").alias("actual_units"), F.avg(error).alias("mae"),
        (100 * F.avg(F.when(F.col("actual") > 0, error / F.col("actual")))).alias("mape"), F.avg(naive).alias("naive_mae"),
    ).withColumn("beats_naive", F.col("mae") < F.col("naive_mae"))


def store_accuracy(figures: DataFrame, path: str) -> None:
    """Add days to the monitoring table at ``path``; days that it has are replaced."""
    figures.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_accuracy(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCURACY).parquet(path).select("day", "game_days", "actual_units", "mae", "mape", "naive_mae", "beats_naive")
