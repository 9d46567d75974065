"""Versions of a model, one of which is active.

Every version is a folder that is never changed. Which one serves is the last
entry of a log: switching adds one small file, which readers see whole or not
at all, and going back is switching to an earlier version.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import models

_LOG = "version string, activated_at timestamp, step int"


class ModelRegistry:
    """The versions below ``path``, a folder in shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, version: str, model: PipelineModel, features: list[str]) -> None:
        """Save a version beside the others, with its feature list. An existing version cannot be replaced."""
        models.save_model(self.spark, model, f"{self.path}/versions/{version}", features)

    def load(self, version: str | None = None) -> tuple[PipelineModel, list[str]]:
        """A version, by default the active one, and its feature list."""
        version = version or self.active()
        if version is None:
            raise LookupError(f"no active model in {self.path}")
        path = f"{self.path}/versions/{version}"
        return models.load_model(path), models.load_feature_list(self.spark, path)

    def history(self) -> DataFrame:
        """All switches so far: ``version``, ``activated_at`` and ``step``, their order."""
        empty = self.spark.createDataFrame([], _LOG)
        if not self._exists("log"):
            return empty
        return self.spark.read.schema(_LOG).json(f"{self.path}/log")

    def active(self) -> str | None:
        last = self.history().agg(F.max_by("version", F.struct("step", "activated_at"))).first()
        return last[0]

    def activate(self, version: str) -> None:
        """Let ``version`` serve from now on.

        An entry that a crash cut off has no effect. Of two processes that
        switch at once, the later one wins.
        """
        if not self._exists(f"versions/{version}/features"):
            raise LookupError(f"no version {version} in {self.path}")
        step = (self.history().agg(F.max("step")).first()[0] or 0) + 1
        entry = self.spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("activated_at"))
        entry.coalesce(1).write.mode("append").json(f"{self.path}/log/step={step}")

    def _exists(self, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def compare_models(candidates: dict[str, PipelineModel], rows: DataFrame, features: dict[str, list[str]], target: str = "target_units_next_1d") -> DataFrame:
    """``model, test_rows, mae``: the mean absolute error of each model over ``rows`` with a known target."""
    actual = rows.where(F.col(target).isNotNull())
    scores = None
    for name, model in candidates.items():
        error = models.forecast(model, actual, features[name]).join(actual.select("appid", "day", target), ["appid", "day"]).agg(
            F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(F.col("prediction") - F.col(target))).alias("mae")).withColumn("model", F.lit(name))
        scores = error if scores is None else scores.unionByName(error)
    return scores.select("model", "test_rows", "mae")
