"""Demand features and KPIs that combine purchases with catalog signals.

Purchases are always aggregated first (per game and hour or day, a partial
aggregate that is immune to a hot game), and only those aggregates meet the
per-game signal and promotion tables. Windows are partitioned by game and
ordered by time, so each window task holds one game's daily or hourly
series, never its raw purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.timeparse import monday_of_week


def _as_date(value: str | dt.date) -> Column:
    return F.to_date(F.lit(str(value)))


def game_key(appid: Column | str = "appid") -> Column:
    """The purchase ``game_id`` text of a catalog appid."""
    col = F.col(appid) if isinstance(appid, str) else appid
    return col.cast("string")


def not_sentinel(c: Column | str, sentinel: int = -1) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(sentinel), col)


def rolling_demand(curated: DataFrame, key: str = "game_id") -> DataFrame:
    """Trailing 1, 6 and 24 hour purchases and revenue per game and selling hour.

    Purchases are first summed per ``(game, hour)``; the trailing sums are
    range windows over those hourly rows (``[h - 5h, h + 1h)`` and
    ``[h - 23h, h + 1h)``).
    """
    hourly = (
        curated.filter(F.col("event_ts").isNotNull() & F.col(key).isNotNull())
        .groupBy(key, F.date_trunc("hour", "event_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("purchases_1h"), F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue_1h"))
    )
    secs = F.unix_seconds(F.col("hour"))
    by_game = Window.partitionBy(key).orderBy(secs)
    w6 = by_game.rangeBetween(-5 * 3600, 0)
    w24 = by_game.rangeBetween(-23 * 3600, 0)
    return hourly.select(
        key, "hour", "purchases_1h", "revenue_1h",
        F.sum("purchases_1h").over(w6).alias("purchases_6h"),
        F.sum("revenue_1h").over(w6).alias("revenue_6h"),
        F.sum("purchases_1h").over(w24).alias("purchases_24h"),
        F.sum("revenue_1h").over(w24).alias("revenue_24h"),
    )


def daily_signals(signals: DataFrame) -> DataFrame:
    """One row per ``(appid, snapshot_date)``: maxima of the day's scrapes, -1 read as null."""
    return signals.groupBy("appid", "snapshot_date").agg(
        F.max("discount").alias("discount"),
        F.max(not_sentinel("peak_ccu")).alias("peak_ccu"),
        F.max(not_sentinel("num_reviews_recent")).alias("num_reviews_recent"),
        F.max(not_sentinel("pct_pos_recent")).alias("pct_pos_recent"),
    )


def discount_delta(daily: DataFrame) -> DataFrame:
    """Each day's discount, the previous present snapshot's discount and the change."""
    prev = F.lag("discount").over(Window.partitionBy("appid").orderBy("snapshot_date"))
    return daily.select(
        "appid", "snapshot_date", "discount", prev.alias("prev_discount"),
        (F.col("discount") - prev).alias("delta"),
    )


def signal_history(signals: DataFrame) -> DataFrame:
    """Each tracked game's daily signals with the change of its discount, by ``game_id`` and ``day``."""
    daily = daily_signals(signals)
    deltas = discount_delta(daily).select("appid", "snapshot_date", F.col("delta").alias("discount_delta"))
    return daily.join(deltas, ["appid", "snapshot_date"]).withColumnRenamed("snapshot_date", "day").withColumn("game_id", game_key("appid"))


def peak_statistics(signals: DataFrame, lookback: int = 7) -> DataFrame:
    """Per game-day peak users and the mean, sample sd and count of the previous ``lookback`` present days."""
    daily = signals.groupBy("appid", "snapshot_date").agg(F.max("peak_ccu").alias("peak_ccu"))
    w = Window.partitionBy("appid").orderBy("snapshot_date").rowsBetween(-lookback, -1)
    return daily.select(
        "appid", "snapshot_date", "peak_ccu",
        F.avg("peak_ccu").over(w).alias("trailing_mean"),
        F.stddev_samp("peak_ccu").over(w).alias("trailing_sd"),
        F.count("peak_ccu").over(w).alias("trailing_n"),
    )


def daily_purchases(curated: DataFrame) -> DataFrame:
    """Purchases per ``(game_id, UTC day)``: rows, units (nulls ignored) and revenue."""
    return (
        curated.filter(F.col("event_ts").isNotNull())
        .groupBy("game_id", F.to_date("event_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )


def between_days(curated: DataFrame, first: dt.date | str | None, last: dt.date | str | None) -> DataFrame:
    """Purchases on the UTC days from ``first`` to ``last``; none if a bound is null.

    The bounds are literals on ``event_ts``, so the scan skips other days.
    """
    start, end = (F.lit(None if d is None else str(d)).cast("date") for d in (first, last))
    return curated.filter((F.col("event_ts") >= start.cast("timestamp")) & (F.col("event_ts") < F.date_add(end, 1).cast("timestamp")))


def interest_spikes(stats: DataFrame, daily: DataFrame, sigmas: float = 2.0, horizon: int = 2) -> DataFrame:
    """Days when peak users exceed the trailing mean by ``sigmas`` trailing sds.

    ``purchases_before`` and ``purchases_after`` count purchases on the
    ``horizon`` UTC days before and after the spike day.
    """
    spikes = stats.filter(
        F.col("peak_ccu").isNotNull()
        & (F.col("trailing_n") >= 2)
        & (F.col("peak_ccu") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_sd"))
    )
    offsets = [-k for k in range(1, horizon + 1)] + list(range(1, horizon + 1))
    around = spikes.select(
        "appid", "snapshot_date", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset")
    ).select(
        "appid", "snapshot_date", "offset",
        game_key("appid").alias("game_id"), F.date_add("snapshot_date", F.col("offset")).alias("day"),
    )
    counts = around.join(daily.select("game_id", "day", "purchases"), ["game_id", "day"], "left").groupBy(
        "appid", "snapshot_date"
    ).agg(
        F.sum(F.when(F.col("offset") < 0, F.coalesce("purchases", F.lit(0))).otherwise(0)).alias("purchases_before"),
        F.sum(F.when(F.col("offset") > 0, F.coalesce("purchases", F.lit(0))).otherwise(0)).alias("purchases_after"),
    )
    return spikes.join(counts, ["appid", "snapshot_date"], "left").select(
        "appid", "snapshot_date", "peak_ccu", "trailing_mean", "trailing_sd",
        F.coalesce("purchases_before", F.lit(0)).cast("bigint").alias("purchases_before"),
        F.coalesce("purchases_after", F.lit(0)).cast("bigint").alias("purchases_after"),
    )


def game_day_features(
    signals: DataFrame, curated: DataFrame, start: str = "2025-02-01", end: str = "2025-03-31"
) -> DataFrame:
    """Daily per-game training rows: demand, its lags, signals and next-day target.

    Game-days are the tracked games' snapshot days in ``[start, end]``. Lags
    and the target use calendar days (a day without purchases has 0 units);
    days before ``start`` are unknown, and the target of ``end`` is null.
    """
    start_d, end_d = _as_date(start), _as_date(end)
    days = signal_history(signals).drop("game_id").filter(F.col("day").between(start_d, end_d))
    tracked = days.select(game_key("appid").alias("game_id"), "appid").distinct()
    sales = (
        daily_purchases(between_days(curated, start, end))
        .join(tracked, "game_id")
        .select("appid", "day", F.coalesce("units", F.lit(0)).alias("units"), "purchases")
    )
    # One row per game and calendar day that is a game-day (0 without sales) or has sales.
    nothing = F.lit(0).cast("bigint")
    series = days.select("appid", "day", nothing.alias("units"), nothing.alias("purchases")).unionByName(sales)
    series = series.groupBy("appid", "day").agg(F.sum("units").alias("units"), F.sum("purchases").alias("purchases"))
    day_num = F.datediff(F.col("day"), start_d)
    by_game = Window.partitionBy("appid").orderBy(day_num)
    prev_1d = F.sum("units").over(by_game.rangeBetween(-1, -1))
    prev_7d = F.sum("units").over(by_game.rangeBetween(-7, -1))
    next_1d = F.sum("units").over(by_game.rangeBetween(1, 1))
    lagged = series.select(
        "appid", "day", "units", "purchases",
        F.when(F.col("day") > start_d, F.coalesce(prev_1d, F.lit(0))).cast("bigint").alias("units_prev_1d"),
        F.coalesce(prev_7d, F.lit(0)).cast("bigint").alias("units_prev_7d"),
        F.when(F.col("day") < end_d, F.coalesce(next_1d, F.lit(0))).cast("bigint").alias("target_units_next_1d"),
    )
    return days.join(lagged, ["appid", "day"], "left").select(
        "appid", "day",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.when(F.col("day") > start_d, F.coalesce("units_prev_1d", F.lit(0))).cast("bigint").alias("units_prev_1d"),
        F.coalesce("units_prev_7d", F.lit(0)).cast("bigint").alias("units_prev_7d"),
        "discount", "discount_delta", "peak_ccu", "num_reviews_recent", "pct_pos_recent",
        F.when(F.col("day") < end_d, F.coalesce("target_units_next_1d", F.lit(0))).cast("bigint").alias("target_units_next_1d"),
    )


def discount_uplift(
    signals: DataFrame, curated: DataFrame, start: str = "2025-02-01", end: str = "2025-03-31"
) -> DataFrame:
    """Mean daily units on discounted days against undiscounted days, per game."""
    days = (
        signals.filter((F.col("snapshot_date") >= _as_date(start)) & (F.col("snapshot_date") <= _as_date(end)))
        .groupBy("appid", "snapshot_date").agg(F.max("discount").alias("discount"))
        .select("appid", game_key("appid").alias("game_id"), F.col("snapshot_date").alias("day"), "discount")
    )
    units = daily_purchases(between_days(curated, start, end)).select("game_id", "day", "units")
    per_day = days.join(units, ["game_id", "day"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    disc, base = F.col("discount") > 0, F.col("discount") == 0
    out = per_day.groupBy("appid").agg(
        F.count_if(disc).alias("discounted_days"),
        F.count_if(base).alias("baseline_days"),
        F.avg(F.when(disc, F.col("units"))).alias("mean_units_discounted"),
        F.avg(F.when(base, F.col("units"))).alias("mean_units_baseline"),
    )
    return out.withColumn(
        "uplift",
        F.when(F.col("mean_units_baseline") != 0, F.col("mean_units_discounted") / F.col("mean_units_baseline") - 1),
    )


def promotion_before_after(promotions: DataFrame, curated: DataFrame, span_days: int = 7) -> DataFrame:
    """Purchases and revenue of each promotion's game in the ``span_days`` before and after it starts.

    Each promotion is expanded to the UTC days its two windows touch, and
    purchases meet it by ``(game_id, day)``; exact timestamps then decide
    the window. Overlapping promotions each see the same purchases.
    """
    span = F.make_dt_interval(F.lit(span_days))
    promo_days = promotions.select(
        "promo_id", "appid", "starts_at", game_key("appid").alias("game_id"),
        F.explode(
            F.sequence(F.to_date(F.col("starts_at") - span), F.to_date(F.col("starts_at") + span))
        ).alias("day"),
    )
    days = promotions.agg(
        F.to_date(F.min("starts_at") - span).alias("first"), F.to_date(F.max("starts_at") + span).alias("last")).first()
    sales = between_days(curated, days["first"], days["last"]).select(
        "game_id", F.to_date("event_ts").alias("day"), "event_ts", "total_price"
    )
    matched = sales.join(promo_days, ["game_id", "day"])
    before = (F.col("event_ts") >= F.col("starts_at") - span) & (F.col("event_ts") < F.col("starts_at"))
    after = (F.col("event_ts") >= F.col("starts_at")) & (F.col("event_ts") < F.col("starts_at") + span)
    sums = matched.groupBy("promo_id").agg(
        F.count_if(before).alias("before_purchases"),
        F.sum(F.when(before, F.col("total_price"))).alias("before_revenue"),
        F.count_if(after).alias("after_purchases"),
        F.sum(F.when(after, F.col("total_price"))).alias("after_revenue"),
    )
    out = promotions.select("promo_id", "appid").join(sums, "promo_id", "left").select(
        "promo_id", "appid",
        F.coalesce("before_purchases", F.lit(0)).cast("bigint").alias("before_purchases"),
        F.coalesce("before_revenue", F.lit(0.0)).alias("before_revenue"),
        F.coalesce("after_purchases", F.lit(0)).cast("bigint").alias("after_purchases"),
        F.coalesce("after_revenue", F.lit(0.0)).alias("after_revenue"),
    )
    return out.withColumn(
        "revenue_change", F.when(F.col("before_revenue") != 0, F.col("after_revenue") / F.col("before_revenue") - 1)
    )


def signal_context(curated: DataFrame, signals: DataFrame) -> DataFrame:
    """Each purchase with the signals that its game showed at the time.

    These are the game's latest snapshot up to the purchase's UTC day, however
    old: the day's maxima, with -1 in the review columns read as null. They are
    null for purchases without a game, a timestamp or such a snapshot.

    The as-of search runs once per game and selling day, not per purchase, and
    purchases then meet it by equality, so a hot game's rows can be split.
    """
    known = signals.groupBy(game_key("appid").alias("game_id"), F.col("snapshot_date").alias("day")).agg(
        F.max(F.when(~F.isnan("price"), F.col("price"))).alias("shown_price"),
        F.max("discount").alias("discount"),
        F.max("peak_ccu").alias("peak_ccu"),
        F.max(not_sentinel("num_reviews_recent")).alias("num_reviews_recent"),
        F.max(not_sentinel("pct_pos_recent")).alias("pct_pos_recent"),
    )
    shown = ["signal_date", "shown_price", "discount", "peak_ccu", "num_reviews_recent", "pct_pos_recent"]
    known = known.withColumn("signal_date", F.col("day")).select("game_id", "day", F.struct(*shown).alias("shown"))
    sales = curated.select("event_id", "event_ts", "game_id", "quantity", "total_price", F.to_date("event_ts").alias("day"))
    asked = sales.select("game_id", "day").dropna().distinct()
    days = asked.unionByName(known, allowMissingColumns=True).groupBy("game_id", "day").agg(F.first("shown", ignorenulls=True).alias("shown"))
    latest = F.last("shown", ignorenulls=True).over(Window.partitionBy("game_id").orderBy("day"))
    return sales.join(days.select("game_id", "day", latest.alias("shown")), ["game_id", "day"], "left").select(
        "event_id", "event_ts", "game_id", "quantity", "total_price", "shown.*")


def buyer_retention(curated: DataFrame) -> DataFrame:
    """Weekly cohorts of first-time buyers: who buys again in later weeks, and what they spend.

    A buyer belongs to the ISO week (UTC) of their first purchase. There is one
    row per cohort and later week in which one of its buyers purchased.
    """
    weekly = (
        curated.filter(F.col("event_ts").isNotNull() & F.col("buyer_id").isNotNull())
        .groupBy("buyer_id", monday_of_week(F.col("event_ts")).alias("week"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    placed = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("buyer_id")))
    cells = placed.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    first_week = F.when(F.col("week") == F.col("cohort_week"), F.col("buyers"))
    return cells.withColumn("cohort_size", F.max(first_week).over(Window.partitionBy("cohort_week"))).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"), "revenue")


def next_games(curated: DataFrame) -> DataFrame:
    """Which game buyers buy after each game: transitions, distinct buyers, and the share of the game's transitions.

    Each buyer's purchases are ordered by time, then event and game.
    Purchases of the same game in a row, such as redelivered copies, count as
    one. Rows without buyer, game or time are left out.
    """
    bought = curated.select("buyer_id", "game_id", "event_ts", "event_id").dropna()
    in_order = Window.partitionBy("buyer_id").orderBy("event_ts", "event_id", "game_id")
    steps = bought.select("buyer_id", F.lag("game_id").over(in_order).alias("game_id"), F.col("game_id").alias("next_game_id"))
    per_buyer = steps.filter(F.col("game_id") != F.col("next_game_id")).groupBy("game_id", "next_game_id", "buyer_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_buyer.groupBy("game_id", "next_game_id").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("buyers"))
    return pairs.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("game_id")))


def conversion_proxy(catalog: DataFrame, curated: DataFrame, start: str, end: str) -> DataFrame:
    """Each game's purchases in ``[start, end)`` relative to recent reviews and peak users."""
    sales = (
        curated.filter((F.col("event_ts") >= F.to_timestamp(F.lit(start))) & (F.col("event_ts") < F.to_timestamp(F.lit(end))))
        .groupBy("game_id").agg(F.count(F.lit(1)).alias("purchases"))
    )
    games = catalog.groupBy("appid").agg(
        F.max(not_sentinel("num_reviews_recent")).alias("num_reviews_recent"),
        F.max(not_sentinel("peak_ccu")).alias("peak_ccu"),
    ).withColumn("game_id", game_key("appid"))
    out = games.join(sales, "game_id", "left").withColumn("purchases", F.coalesce("purchases", F.lit(0)).cast("bigint"))
    return out.select(
        "appid", "purchases", "num_reviews_recent", "peak_ccu",
        F.when(F.col("num_reviews_recent") != 0, F.col("purchases") / F.col("num_reviews_recent")).alias("purchases_per_recent_review"),
        F.when(F.col("peak_ccu") != 0, F.col("purchases") / F.col("peak_ccu")).alias("purchases_per_peak_ccu"),
    )


def bucket_demand(buckets: DataFrame, curated: DataFrame) -> DataFrame:
    """Daily purchases, units and revenue per popularity bucket, pooling sparse games."""
    daily = daily_purchases(curated)
    keyed = buckets.select(game_key("appid").alias("game_id"), "bucket")
    joined = daily.join(keyed, "game_id")
    return joined.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("purchases").alias("purchases"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def target_encoding(
    game_labels: DataFrame, curated: DataFrame, start: str, end: str, label: str = "genres", smoothing: float = 10.0
) -> DataFrame:
    """Smoothed mean target per label, fitted on purchases in ``[start, end)`` only.

    ``game_labels`` has one row per game (``game_id`` and the label array).
    A game's target is its units in the period (0 when none);
    ``encoding = (sum of targets + smoothing * global mean) / (games + smoothing)``.
    """
    train = curated.filter(
        (F.col("event_ts") >= F.to_timestamp(F.lit(start))) & (F.col("event_ts") < F.to_timestamp(F.lit(end)))
    )
    targets = train.groupBy("game_id").agg(F.sum("quantity").alias("target"))
    games = game_labels.join(targets, "game_id", "left").withColumn(
        "target", F.coalesce("target", F.lit(0)).cast("double")
    )
    global_mean = games.agg(F.avg("target")).first()[0]
    per = games.select(F.explode(label).alias("label"), "target").groupBy("label").agg(
        F.count(F.lit(1)).alias("games"), F.avg("target").alias("target_mean"), F.sum("target").alias("_sum")
    )
    gm = F.lit(global_mean if global_mean is not None else 0.0)
    return per.select(
        "label", "games", "target_mean",
        ((F.col("_sum") + F.lit(smoothing) * gm) / (F.col("games") + F.lit(smoothing))).alias("encoding"),
    )
