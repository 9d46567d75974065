"""Exact percentiles of columns of any size, without holding their values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpoint_root


def exact_percentiles(
    rows: DataFrame, value: str, shares: list[float], group: str | None = None, weight: str | None = None
) -> DataFrame:
    """``(group, points)``: linearly interpolated percentiles of ``value``, one per share, as doubles.

    Equal values are counted first (``weight`` tells how often a row counts),
    then cut into ranges by group and value. The sizes of the ranges tell which of
    them hold a wanted rank, and only those are sorted and counted through.
    Nulls are left out; a group without values has no row. The ranges are
    checkpointed, because another scan might draw their limits elsewhere.
    """
    checkpoint_root(rows.sparkSession)
    key = F.struct(group) if group else F.struct(F.lit(0))  # structs with a null inside are equal, so a null group joins
    times = F.sum(weight) if weight else F.count(F.lit(1))
    counts = rows.select(key.alias("_key"), F.col(value).cast("double").alias("_x"), *([weight] if weight else [])).where(
        F.col("_x").isNotNull()).groupBy("_key", "_x").agg(times.alias("_n")).where(F.col("_n") > 0)
    ranged = counts.repartitionByRange("_key", "_x").withColumn("_range", F.spark_partition_id()).checkpoint()

    whole = Window.partitionBy("_key")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    position = F.element_at(F.array(*map(F.lit, map(float, shares))), F.col("_i") + 1) * (F.col("_total") - 1)
    wanted = ranged.groupBy("_key", "_range").agg(F.sum("_n").alias("_size")).select(
        "_key", "_range", "_size", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(whole).alias("_total"),
    ).withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(len(shares) - 1)))).withColumn("_position", position).where(
        (F.ceil("_position") >= F.col("_before")) & (F.floor("_position") < F.col("_before") + F.col("_size"))
    ).groupBy("_key", "_range", "_before").agg(F.collect_list(F.struct("_i", "_position")).alias("_wanted"))

    up_to = Window.partitionBy("_key", "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.join(wanted, ["_key", "_range"]).withColumn("_end", F.col("_before") + F.sum("_n").over(up_to))
    hits = counted.select("_key", "_x", F.explode(F.filter("_wanted", lambda w: (
        F.ceil(w["_position"]) >= F.col("_end") - F.col("_n")) & (F.floor(w["_position"]) < F.col("_end")))).alias("_w"))
    lower, upper, at = F.min("_x"), F.max("_x"), F.col("_w._position")
    between = (F.ceil(at) - at) * lower + (at - F.floor(at)) * upper
    points = hits.groupBy("_key", "_w").agg(F.when(lower == upper, lower).otherwise(between).alias("_point"))
    found = points.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_w._i", "_point"))).alias("_points"))
    return found.select(*([F.col(f"_key.{group}")] if group else []), F.col("_points._point").alias("points"))
