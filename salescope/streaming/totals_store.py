"""Per-minute game totals that are compacted while the stream goes on writing.

Each micro-batch writes its own sums to ``batches/batch_id=N``; a repeated
batch replaces its files. A compaction adds the finished batches to the days
they touch, as a new generation of those days in ``merged``, and then records
it in ``log``. Readers take each day's newest recorded generation and the
batches after the last recorded one. Nothing that a reader or the stream may
need is changed, so a compaction that was cut off has no effect, and totals
that land meanwhile stay.

Files of merged batches and older generations are no longer read; a retention
rule of the storage can delete them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.streaming import live

_TOTALS = "game_id string, minute timestamp, purchases bigint, revenue double"
_MERGED = f"{_TOTALS}, day date, run string"
_LOG = "day date, run string, last_batch bigint, generation bigint"
_COLUMNS = ["game_id", "minute", "purchases", "revenue"]


def _sum(totals: DataFrame) -> DataFrame:
    return totals.groupBy("game_id", "minute").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))


def batch_totals(events: DataFrame) -> DataFrame:
    """Purchases and revenue per game and minute (UTC); rows without a timestamp are left out."""
    return events.where(F.col("event_ts").isNotNull()).groupBy(
        F.col("payload.game_id").alias("game_id"), F.date_trunc("minute", "event_ts").alias("minute")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("payload.total_price").alias("revenue"))


class TotalsStore:
    """The totals below ``path``, a folder in shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # All folders exist from the start, also if no row ever arrives.
        for name, schema, parts in (("batches", f"{_TOTALS}, batch_id bigint", ["batch_id"]), ("merged", _MERGED, ["day", "run"]), ("log", _LOG, ["generation"])):
            spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(f"{self.path}/{name}")

    def write(self, events: DataFrame, batch_id: int) -> None:
        live.write_batch(batch_totals(events), batch_id, f"{self.path}/batches")

    def start(self, events: DataFrame, checkpoint: str, trigger: dict | None = None, compact_every: int | None = None):
        """Write the totals of every micro-batch of a stream of landed purchases.

        With ``compact_every`` the stream itself compacts after so many
        batches; without it, leave ``compact`` to another job.
        """

        def run(batch: DataFrame, batch_id: int) -> None:
            self.write(batch, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def _state(self) -> tuple[DataFrame, DataFrame, int, int]:
        """Merged totals in force, batches not merged yet, the last merged batch and the last generation."""
        log = self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
        last_batch, generation = log.agg(F.coalesce(F.max("last_batch"), F.lit(-1)), F.coalesce(F.max("generation"), F.lit(0))).first()
        newest = log.groupBy("day").agg(F.max_by("run", "generation").alias("run"))  # a row per day
        merged = self.spark.read.schema(_MERGED).parquet(f"{self.path}/merged").join(F.broadcast(newest), ["day", "run"])
        batches = self.spark.read.schema(f"{_TOTALS}, batch_id bigint").parquet(f"{self.path}/batches").where(F.col("batch_id") > last_batch)
        return merged, batches, last_batch, generation

    def compact(self) -> bool:
        """Merge all batches but the newest, which the stream may still be writing; False if there are none.

        One compaction may run at a time, beside any number of readers and the stream.
        """
        merged, batches, last_batch, generation = self._state()
        newest = batches.agg(F.max("batch_id")).first()[0]
        if newest is None or newest - 1 <= last_batch:
            return False
        finished = batches.where(F.col("batch_id") < newest).withColumn("day", F.to_date("minute"))
        days = [r["day"] for r in finished.select("day").distinct().collect()]
        if not days:
            return False
        run = f"run-{uuid.uuid4().hex}"
        totals = _sum(merged.where(F.col("day").isin(days)).select(*_COLUMNS).union(finished.select(*_COLUMNS)))
        rows = totals.withColumns({"day": F.to_date("minute"), "run": F.lit(run)})
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day", "run").parquet(f"{self.path}/merged")
        self._record([(day, run, newest - 1) for day in days], generation + 1)
        return True

    def _record(self, days: list[tuple], generation: int) -> None:
        """Put merged days in force. The entry is one file, so readers see all of it or nothing."""
        entry = self.spark.createDataFrame(days, "day date, run string, last_batch bigint")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log/generation={generation}")

    def read(self) -> DataFrame:
        """``game_id, minute, purchases, revenue`` over everything written so far."""
        merged, batches, *_ = self._state()
        return _sum(merged.select(*_COLUMNS).union(batches.select(*_COLUMNS)))
