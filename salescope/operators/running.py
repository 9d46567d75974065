"""Running sums over tables of any size, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpoint_root


def sums_before(rows: DataFrame, key: str, values: list[str], descending: bool = False) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over all rows that come earlier by ``key``.

    ``key`` must be unique, so group equal ones first. Rows are cut into ranges
    of the key; each range sums its own, and one row per range carries what
    lies before it. The ranges are checkpointed, because another scan might
    draw their limits elsewhere.
    """
    checkpoint_root(rows.sparkSession)
    order = F.desc(key) if descending else F.asc(key)
    ranged = rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()

    def earlier(value: str, window) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranged.groupBy("_range").agg(*(F.sum(v).alias(v) for v in values))
    offsets = totals.select("_range", *(earlier(v, Window.orderBy("_range")).alias(f"_{v}_offset") for v in values))
    inside = ranged.withColumns({f"_{v}_inside": earlier(v, Window.partitionBy("_range").orderBy(order)) for v in values})
    return inside.join(F.broadcast(offsets), "_range").select(
        *rows.columns, *((F.col(f"_{v}_inside") + F.col(f"_{v}_offset")).alias(f"{v}_before") for v in values))


def spend_ranking(curated: DataFrame) -> DataFrame:
    """All buyers by what they spent, and the share of revenue that the best ones bring.

    Amounts are added as decimals in cents, each price rounded half away from
    zero as it prints, so equal spending ties. ``revenue_share`` is what all
    buyers down to this one's spending bring together; null without revenue.
    """
    cents = F.coalesce(F.round(F.col("total_price").cast("string").try_cast("decimal(38,17)"), 2).cast("decimal(24,2)"), F.lit(0))
    buyers = curated.where(F.col("buyer_id").isNotNull()).groupBy("buyer_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum(cents).alias("spent"))
    levels = buyers.groupBy("spent").agg(F.count(F.lit(1)).alias("n"), F.sum("spent").alias("amount"))
    ranked = sums_before(levels, "spent", ["n", "amount"], descending=True)
    total = float(ranked.agg(F.sum("amount")).first()[0] or 0)
    share = (F.col("amount_before") + F.col("amount")).cast("double") / F.lit(total or None).cast("double")
    return buyers.join(ranked.select("spent", (F.col("n_before") + 1).alias("spend_rank"), share.alias("revenue_share")), "spent").select(
        "buyer_id", "purchases", F.col("spent").cast("double").alias("spent"), "spend_rank", "revenue_share")
