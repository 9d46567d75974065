"""Last-hour dashboard views: minute series, top games, platform and region mix.

Each view returns ``(key, purchases, revenue)`` with ``purchases = count(*)``
(rows, duplicates included) and ``revenue = sum(total_price)`` (null when all
prices are null). A null key is its own group and text is compared exactly.

``dashboard_views`` computes all four from one scan: every row is expanded
into its four (view, key) pairs and aggregated once, so the cluster reads the
window and shuffles partial sums a single time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.curated import curated_purchases, trailing_window

VIEW_KEYS = {"game": "game_name", "platform": "platform", "region": "region"}


def _totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue")
    )


def revenue_per_minute(curated: DataFrame, as_of=None, minutes: int = 60) -> DataFrame:
    """Purchases and revenue per non-empty minute of the trailing window."""
    recent = trailing_window(curated, as_of, minutes)
    return _totals(recent, F.date_trunc("minute", "event_ts").alias("minute"))


def _breakdown(curated: DataFrame, key: str, as_of, minutes: int, limit: int | None) -> DataFrame:
    recent = trailing_window(curated, as_of, minutes)
    out = _totals(recent, key).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(key))
    return out.limit(limit) if limit else out


def top_games(curated: DataFrame, as_of=None, minutes: int = 60, limit: int | None = None) -> DataFrame:
    """Games of the window by revenue, highest first; ties by name."""
    return _breakdown(curated, "game_name", as_of, minutes, limit)


def platform_mix(curated: DataFrame, as_of=None, minutes: int = 60) -> DataFrame:
    """Totals by platform, highest revenue first."""
    return _breakdown(curated, "platform", as_of, minutes, None)


def region_mix(curated: DataFrame, as_of=None, minutes: int = 60) -> DataFrame:
    """Totals by region (``NA`` is North America), highest revenue first."""
    return _breakdown(curated, "region", as_of, minutes, None)


def dashboard_views(curated: DataFrame, as_of=None, minutes: int = 60) -> DataFrame:
    """All four views in long form ``(view, key, purchases, revenue, rank)``.

    ``key`` of the minute view is ``'YYYY-MM-DD HH:MM'``. ``rank`` orders the
    game, platform and region views by revenue (nulls last), then key (null
    last); it is null for minutes.
    """
    recent = trailing_window(curated, as_of, minutes).select(
        F.explode(
            F.array(
                F.struct(F.lit("minute").alias("view"),
                         F.date_format(F.date_trunc("minute", "event_ts"), "yyyy-MM-dd HH:mm").alias("key")),
                *[F.struct(F.lit(v).alias("view"), F.col(c).alias("key")) for v, c in VIEW_KEYS.items()],
            )
        ).alias("k"),
        "total_price",
    )
    totals = _totals(recent, F.col("k.view").alias("view"), F.col("k.key").alias("key"))
    by_revenue = Window.partitionBy("view").orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("key"))
    return totals.withColumn(
        "rank", F.when(F.col("view") != "minute", F.row_number().over(by_revenue)).cast("int")
    )


def scorecards(curated: DataFrame, as_of=None, minutes: int = 60) -> DataFrame:
    """One row: purchases and revenue of the trailing window."""
    recent = trailing_window(curated, as_of, minutes)
    return recent.agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").alias("revenue"))


def filtered_breakdown(
    curated: DataFrame,
    by: str = "game_name",
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    filters: dict[str, list[str]] | None = None,
) -> DataFrame:
    """A breakdown restricted by a period ``[start, end)`` and dimension values.

    ``filters`` maps a column (``platform``, ``region``, ``game_name`` ...) to
    the values to keep; rows whose filtered column is null never match.
    """
    df = curated
    if start is not None:
        df = df.filter(F.col("event_ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        df = df.filter(F.col("event_ts") < F.to_timestamp(F.lit(end)))
    for column, values in (filters or {}).items():
        df = df.filter(F.col(column).isin(list(values)))
    return _totals(df, by)


def latest_events(landing: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest landed rows as an end-to-end ingest check.

    Ordered by ``event_ts`` descending, then ``event_id``, then the stored
    ``event_date`` (null first); ``position`` numbers them from 1. Spark
    plans this as a per-partition top-k, so only ``n`` rows per task move.
    """
    order = [F.desc("event_ts"), F.asc("event_id"), F.asc_nulls_first("event_date")]
    top = (
        landing.filter(F.col("event_ts").isNotNull())
        .select(
            "event_id", "source", F.col("payload.game_name").alias("game_name"),
            F.col("payload.total_price").alias("total_price"), "event_ts", "event_date",
        )
        .orderBy(*order)
        .limit(n)
    )
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "event_id", "source", "game_name", "total_price", "event_ts", "event_date"
    )


LIVE_VIEW_NAMES = {
    "curated": "purchases_curated",
    "minute": "live_revenue_per_minute",
    "game": "live_top_games",
    "platform": "live_platform_mix",
    "region": "live_region_mix",
}


def register_views(spark: SparkSession, landing: DataFrame, as_of=None, minutes: int = 60) -> dict[str, str]:
    """Publish the curated view and the four live views for SQL clients.

    Views are lazy: with ``as_of=None`` the cutoff is ``current_timestamp()``
    of each query, so a dashboard refreshing every minute always reads the
    current trailing hour without re-registering anything. A fixed
    ``as_of`` replays a past instant. Returns the view names.
    """
    curated = curated_purchases(landing)
    curated.createOrReplaceTempView(LIVE_VIEW_NAMES["curated"])
    revenue_per_minute(curated, as_of, minutes).createOrReplaceTempView(LIVE_VIEW_NAMES["minute"])
    top_games(curated, as_of, minutes).createOrReplaceTempView(LIVE_VIEW_NAMES["game"])
    platform_mix(curated, as_of, minutes).createOrReplaceTempView(LIVE_VIEW_NAMES["platform"])
    region_mix(curated, as_of, minutes).createOrReplaceTempView(LIVE_VIEW_NAMES["region"])
    return dict(LIVE_VIEW_NAMES)


def dashboard_from_landing(landing: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """``dashboard_views`` over a landing table written by this package's ingest.

    The stored ``event_date`` equals the UTC date of ``event_ts`` there, so
    a partition filter on it (keeping null dates) prunes every day before
    the window before the ``event_ts`` filter runs on the remaining files.
    """
    from salescope.operators.curated import as_timestamp, prune_landing_days

    since = as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return dashboard_views(curated_purchases(prune_landing_days(landing, since)), as_of, minutes)
