"""Demand forecasting and spike classification with Spark MLlib.

Both models train on the daily game features with a strict time split: the
feature table is filtered to the training period before ``fit`` ever sees
it, and the scored period only passes through ``transform``. Fitted
pipelines are saved with their feature list so scoring jobs (batch or
``foreachBatch`` on a stream) can reload them.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_FEATURES = [
    "units", "purchases", "units_prev_1d", "units_prev_7d", "discount", "discount_delta",
    "peak_ccu", "num_reviews_recent", "pct_pos_recent", "day_of_week",
]

SPIKE_FEATURES = [
    "z", "peak_ratio", "peak_ccu", "trailing_mean", "trailing_sd", "trailing_n",
    "units", "units_prev_1d", "units_prev_7d", "discount", "discount_delta", "num_reviews_recent",
]

MISSING = -1.0


def prepare_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Features as doubles with nulls replaced by a sentinel trees can split on."""
    cols = []
    for c in features:
        if c == "day_of_week":
            cols.append(F.dayofweek("day").cast("double").alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c))
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, *cols)


def save_model(spark, model: PipelineModel, path: str, features: list[str]) -> None:
    """Save the fitted pipeline and, beside it, the ordered feature list (``path`` must be new)."""
    model.write().save(f"{path}/pipeline")
    write_feature_list(spark, path, features)


def fixed_layout(train: DataFrame, partitions: int) -> DataFrame:
    """The same game-days in the same partitions and order, however the input was split.

    Tree training samples candidate splits per partition, so its result would
    otherwise change with the session's partition count.
    """
    return train.repartition(partitions, "appid", "day").sortWithinPartitions("appid", "day")


def fit_demand_model(
    train: DataFrame, features: list[str] = FORECAST_FEATURES, seed: int = 42, partitions: int = 8
) -> PipelineModel:
    """Gradient-boosted trees with absolute loss on next-day units.

    ``partitions`` is the parallelism of the training; give a large cluster
    more. Equal values give equal models.
    """
    data = prepare_features(train.filter(F.col("target_units_next_1d").isNotNull()), features)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(labelCol="target_units_next_1d", featuresCol="features", lossType="absolute",
                     maxIter=40, maxDepth=4, stepSize=0.1, seed=seed),
    ])
    data = data.withColumn("target_units_next_1d", F.col("target_units_next_1d").cast("double"))
    return pipeline.fit(fixed_layout(data, partitions))


def forecast(model: PipelineModel, rows: DataFrame, features: list[str] = FORECAST_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """``appid, day, prediction`` with predictions floored at zero, and the columns to ``keep`` that are no features."""
    scored = model.transform(prepare_features(rows, features))
    return scored.select("appid", "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"), *keep)


def spike_features(game_days: DataFrame, stats: DataFrame) -> DataFrame:
    """Daily game features plus trailing peak-user statistics and the z-score."""
    z = F.when(
        F.col("peak").isNotNull() & (F.col("trailing_n") >= 2) & (F.col("trailing_sd") > 0),
        (F.col("peak") - F.col("trailing_mean")) / F.col("trailing_sd"),
    )
    ratio = F.when(F.col("trailing_mean") > 0, F.col("peak") / F.col("trailing_mean"))
    peaks = stats.select(
        "appid", F.col("snapshot_date").alias("day"), F.col("peak_ccu").alias("peak"),
        "trailing_mean", "trailing_sd", "trailing_n",
    ).withColumn("z", z).withColumn("peak_ratio", ratio).drop("peak")
    return game_days.join(peaks, ["appid", "day"], "left")


def fit_spike_model(
    train: DataFrame, features: list[str] = SPIKE_FEATURES, seed: int = 42, partitions: int = 8
) -> PipelineModel:
    """Gradient-boosted trees on analyst labels; ``partitions`` as in ``fit_demand_model``."""
    data = prepare_features(train, features).withColumn("label", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3, stepSize=0.1, seed=seed),
    ])
    return pipeline.fit(fixed_layout(data, partitions))


def score_spikes(model: PipelineModel, rows: DataFrame, features: list[str] = SPIKE_FEATURES) -> DataFrame:
    scored = model.transform(prepare_features(rows, features))
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("appid", "day", "label", score.alias("score"), (score >= 0.5).alias("predicted"))


def write_feature_list(spark, path: str, features: list[str]) -> None:
    """Store the ordered feature names as a one-line JSON text file beside the model."""
    spark.createDataFrame([(json.dumps(features),)], "features string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/features"
    )


def load_feature_list(spark, path: str) -> list[str]:
    """The ordered feature names of the model saved at ``path``."""
    return json.loads(spark.read.text(f"{path}/features").first()[0])


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")
