"""Purchases enriched with catalog labels, and the label KPIs built on them.

The catalog is reduced to one row per appid before the join: the smallest
name and the distinct items of each parsed list. Items are de-duplicated
with a partial aggregate per ``(appid, item)`` before they are collected, so
an appid repeated on many catalog rows never builds a large list in one task.
The join key is the appid written in decimal, compared with the purchase's
``game_id`` text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.lists import parse_list
from salescope.functions.timeparse import monday_of_week

LABEL_COLUMNS = ["genres", "categories", "publishers"]

ENRICHED_COLUMNS = [
    "event_id", "event_ts", "event_date", "buyer_id", "game_id", "game_name", "platform",
    "unit_price", "quantity", "total_price", "currency", "region",
    "matched", "catalog_name", "genres", "categories", "publishers",
]


def catalog_labels(catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per appid: ``game_id`` (appid text), ``catalog_name`` and sorted distinct labels.

    All list columns are exploded together into ``(game_id, column, item)``
    records, de-duplicated, and collected per game in one grouped aggregate.
    """
    columns = LABEL_COLUMNS if columns is None else columns
    keyed = catalog.select(F.col("appid").cast("string").alias("game_id"), "name", *columns)
    names = keyed.groupBy("game_id").agg(F.min("name").alias("catalog_name"))
    items = (
        keyed.select(
            "game_id",
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), parse_list(c).alias("items")) for c in columns])).alias("l"),
        )
        .select("game_id", "l.c", F.explode("l.items").alias("item"))
        .filter(F.col("item").isNotNull())
        .distinct()
    )
    labels = items.groupBy("game_id").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("c") == c, F.col("item")))).alias(c) for c in columns]
    )
    empty = F.array().cast("array<string>")
    return names.join(labels, "game_id", "left").select(
        "game_id", "catalog_name", *[F.coalesce(F.col(c), empty).alias(c) for c in columns]
    )


def enrich_purchases(
    curated: DataFrame,
    catalog: DataFrame,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Curated purchases with catalog name and labels; unmatched purchases kept.

    ``matched`` is true when some catalog row has the purchase's appid; the
    catalog columns are null otherwise. Spark chooses the join by the measured
    size of the per-appid catalog side. Pass precomputed
    (for example cached) ``labels`` to reuse them across stream micro-batches.
    """
    labels = (catalog_labels(catalog) if labels is None else labels).withColumn("matched", F.lit(True))
    joined = curated.join(labels, "game_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("matched"), F.lit(False)).alias("matched") if c == "matched" else F.col(c)
            for c in ENRICHED_COLUMNS
        ]
    )


def _label_totals(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )


def label_traction(enriched: DataFrame, label: str = "genres", grain: str = "day") -> DataFrame:
    """Purchases, units and revenue per period and label.

    A purchase counts fully once in each of its distinct labels; one with no
    label counts under a null label. ``grain`` is ``hour``, ``day`` or
    ``week`` (weeks start on Monday, UTC). Rows without ``event_ts`` are
    left out.
    """
    ts = F.col("event_ts")
    period = {
        "hour": F.date_trunc("hour", ts).alias("period"),
        "day": F.to_date(ts).alias("period"),
        "week": monday_of_week(ts).alias("period"),
    }[grain]
    rows = enriched.filter(ts.isNotNull()).select(
        period, F.explode_outer(label).alias("label"), "quantity", "total_price"
    )
    return _label_totals(rows, ["period", "label"])


def weekly_label_revenue(enriched: DataFrame, label: str = "genres") -> DataFrame:
    """Week-by-label purchases and revenue with weeks without sales filled by 0.

    Weeks run from the first to the last week holding any purchase with a
    timestamp; every label that occurs gets every week. One pass over the
    purchases builds the (small) week-by-label totals, including a null
    label for purchases without labels; the week range is read from those
    totals and each label expands its own ``sequence`` of weeks.
    """
    per = (
        enriched.filter(F.col("event_ts").isNotNull())
        .select(monday_of_week(F.col("event_ts")).alias("week"), F.explode_outer(label).alias("label"), "total_price")
        .groupBy("label", "week")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue"))
    )
    first, last = per.agg(F.min("week")).scalar(), per.agg(F.max("week")).scalar()
    labels = per.filter(F.col("label").isNotNull()).select("label").distinct()
    grid = labels.select("label", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    labeled = per.filter(F.col("label").isNotNull())
    return grid.join(labeled, ["label", "week"], "left").select(
        "label", "week",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def label_growth(weekly: DataFrame) -> DataFrame:
    """Week-over-week revenue growth per label; null without a previous week or when it is 0."""
    prev = F.lag("revenue").over(Window.partitionBy("label").orderBy("week"))
    return weekly.withColumn("prev_revenue", prev).withColumn(
        "growth", F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    )


def trend_ranking(growth: DataFrame, k: int = 10) -> DataFrame:
    """Labels ranked by growth within each week; ties share a rank; ranks up to ``k`` kept.

    Revenue is summed in any order, so equal growth may differ in its last
    digits; growth that agrees to nine decimals is a tie.
    """
    ranked = growth.filter(F.col("growth").isNotNull()).withColumn(
        "rank", F.rank().over(Window.partitionBy("week").orderBy(F.round("growth", 9).desc())).cast("int")
    )
    return ranked.filter(F.col("rank") <= k)


def weighted_price(enriched: DataFrame, label: str = "genres") -> DataFrame:
    """Purchases, units, revenue and unit-weighted average price per label.

    ``avg_price = sum(unit_price * quantity) / sum(quantity)`` over rows
    where both are known; null when that quantity sum is 0 or absent.
    """
    both = F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
    rows = enriched.select(F.explode_outer(label).alias("label"), "unit_price", "quantity", "total_price")
    out = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.sum(F.when(both, F.col("unit_price") * F.col("quantity"))).alias("_amount"),
        F.sum(F.when(both, F.col("quantity"))).alias("_qty"),
    )
    return out.select(
        "label", "purchases", "units", "revenue",
        F.when(F.col("_qty") != 0, F.col("_amount") / F.col("_qty")).alias("avg_price"),
    )
