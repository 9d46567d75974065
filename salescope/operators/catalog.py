"""Catalog cleaning and feature operators.

All of them are row-wise projections (no shuffle) except the ones that need
a catalog-wide statistic (percentile bounds, label vocabulary) or one row per
``appid``. Catalog-wide statistics are computed by one distributed aggregate
that returns a handful of numbers; only those numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.lists import distinct_labels, is_plain_item, parse_list, strip_ws
from salescope.functions.timeparse import release_day
from salescope.operators.percentiles import exact_percentiles

LIST_COLUMNS = ["genres", "categories", "developers", "publishers", "supported_languages"]

# Coded missing values in the catalog: the column and the value meaning "unknown".
SENTINELS = {
    "required_age": -1,
    "user_score": 0,
    "pct_pos_total": -1,
    "num_reviews_total": -1,
    "pct_pos_recent": -1,
    "num_reviews_recent": -1,
}


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def sentinel_free(column: str) -> Column:
    """The column with its coded missing value (if any) read as null."""
    c = F.col(column)
    if column in SENTINELS:
        return F.when(c != F.lit(SENTINELS[column]), c)
    return c


def parse_list_columns(catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``appid`` and each list-like text column as ``array<string>``."""
    columns = LIST_COLUMNS if columns is None else columns
    return catalog.select("appid", *[parse_list(c).alias(c) for c in columns if c in catalog.columns])


def clean_sentinels(catalog: DataFrame, rules: dict[str, int] | None = None) -> DataFrame:
    """Coded missing values become null, each column with a ``_missing`` flag."""
    rules = SENTINELS if rules is None else rules
    cleaned = [F.when(F.col(c) != F.lit(v), F.col(c)).alias(c) for c, v in rules.items()]
    flags = [
        F.coalesce(F.col(c) == F.lit(v), F.col(c).isNull()).alias(f"{c}_missing") for c, v in rules.items()
    ]
    return catalog.select("appid", *cleaned, *flags)


def release_features(catalog: DataFrame, as_of: str | dt.date = "2025-03-31") -> DataFrame:
    """``release_day``, ``release_year`` and ``game_age_days`` (to ``as_of``)."""
    day = release_day("release_date")
    return catalog.select(
        "appid",
        day.alias("release_day"),
        F.year(day).cast("int").alias("release_year"),
        F.datediff(F.to_date(F.lit(str(as_of))), day).cast("int").alias("game_age_days"),
    )


def discount_bucket(discount: Column) -> Column:
    """``'0'``, ``'1-25'``, ``'26-50'``, ``'51-75'``, ``'76-100'``; null outside 0..100."""
    return (
        F.when(discount == 0, "0")
        .when((discount >= 1) & (discount <= 25), "1-25")
        .when((discount >= 26) & (discount <= 50), "26-50")
        .when((discount >= 51) & (discount <= 75), "51-75")
        .when((discount >= 76) & (discount <= 100), "76-100")
    )


def flag_columns() -> list[Column]:
    price = _no_nan(F.col("price"))
    return [
        (price == 0).alias("is_f2p"),
        (F.col("discount") > 0).alias("has_discount"),
        (F.col("user_score") > 0).alias("has_user_score"),
        (F.col("metacritic_score") > 0).alias("has_metacritic"),
        discount_bucket(F.col("discount")).alias("discount_bucket"),
    ]


def catalog_flags(catalog: DataFrame) -> DataFrame:
    """Free-to-play, discount, user score and critic score flags, discount bucket."""
    return catalog.select("appid", *flag_columns())


LOG_COLUMNS = ["price", "peak_ccu", "dlc_count", "num_reviews_total", "num_reviews_recent"]


def log1p_feature(column: str) -> Column:
    x = sentinel_free(column)
    if column == "price":
        x = _no_nan(x)
    return F.when(x >= 0, F.log1p(x))


def log_features(catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``log(1 + x)`` of price and long-tailed counters; null for null or negative x."""
    columns = LOG_COLUMNS if columns is None else columns
    return catalog.select("appid", *[log1p_feature(c).alias(f"log_{c}") for c in columns])


def ratio_columns() -> list[Column]:
    positive, negative = F.col("positive"), F.col("negative")
    recent, total = sentinel_free("num_reviews_recent"), sentinel_free("num_reviews_total")
    price, playtime = _no_nan(F.col("price")), F.col("median_playtime_forever")
    reviews = positive + negative
    return [
        F.when(reviews != 0, positive / reviews).alias("positive_ratio"),
        F.when(total != 0, recent / total).alias("recent_review_share"),
        F.when((price > 0) & (playtime > 0), price / (playtime / F.lit(60.0))).alias("price_per_hour"),
    ]


def ratio_features(catalog: DataFrame) -> DataFrame:
    """Review positivity, recent review share and price per hour of play."""
    return catalog.select("appid", *ratio_columns())


def percentile_bounds(df: DataFrame, column: str, quantiles: list[float]) -> list[float | None]:
    """Exact, linearly interpolated percentiles of a column's non-null values.

    Only the requested values return.
    """
    values = df.select(_no_nan(F.col(column).cast("double")).alias("x"))
    row = exact_percentiles(values, "x", quantiles).first()
    return list(row["points"]) if row else [None] * len(quantiles)


def winsorize(df: DataFrame, column: str, lo: float = 0.01, hi: float = 0.99, key: str = "appid") -> DataFrame:
    """Clip a column to its ``lo`` and ``hi`` percentiles.

    Returns ``key``, the column, ``<column>_clipped`` and the two bounds. A
    plain ``CASE`` is used because ``least``/``greatest`` would turn nulls
    into bounds.
    """
    lo_v, hi_v = percentile_bounds(df, column, [lo, hi])
    lo_c, hi_c = F.lit(lo_v).cast("double"), F.lit(hi_v).cast("double")
    x = F.col(column)
    clipped = F.when(x.isNull(), None).when(x < lo_c, lo_c).when(x > hi_c, hi_c).otherwise(x)
    return df.select(key, x, clipped.alias(f"{column}_clipped"), lo_c.alias("lo"), hi_c.alias("hi"))


DEFAULT_ALIASES = {
    "game_id": ["game_id", "id", "appid"],
    "game_name": ["game_name", "name"],
    "platform": ["platform"],
    "currency": ["currency"],
    "genre": ["genre"],
    "publisher": ["publisher"],
    "weight": ["weight"],
    "price": ["price"],
}


def catalog_normalize_columns(
    catalog: DataFrame,
    aliases: dict[str, list[str]] | None = None,
    default_price: float | None = None,
) -> dict[str, Column]:
    """The eight normalized fields as column expressions over ``catalog``."""
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    present = set(catalog.columns)

    def first_non_empty(field: str) -> Column:
        cols = [F.nullif(F.col(c).cast("string"), F.lit("")) for c in aliases.get(field, []) if c in present]
        return F.coalesce(*cols) if cols else F.lit(None).cast("string")

    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in catalog.columns])), 256)
    weight_raw = first_non_empty("weight").try_cast("double")
    weight = F.when(weight_raw.isNotNull() & ~F.isnan(weight_raw) & (weight_raw > 0), weight_raw).otherwise(1.0)
    price_raw = first_non_empty("price").try_cast("double")
    return {
        "game_id": F.coalesce(first_non_empty("game_id"), row_hash),
        "game_name": F.coalesce(first_non_empty("game_name"), F.lit("Unknown Game")),
        "platform": F.coalesce(first_non_empty("platform"), F.lit("PC")),
        "price": F.coalesce(price_raw, F.lit(default_price).cast("double")),
        "currency": F.coalesce(first_non_empty("currency"), F.lit("USD")),
        "genre": first_non_empty("genre"),
        "publisher": first_non_empty("publisher"),
        "weight": weight,
    }


def catalog_normalize(
    catalog: DataFrame,
    aliases: dict[str, list[str]] | None = None,
    default_price: float | None = None,
) -> DataFrame:
    """The producer's game list: id, name, platform, price, currency, genre, publisher, weight.

    The first non-empty value among the present alias columns wins; ``appid``
    is the id of last resort, then a hash of the row. Unparseable or
    non-positive weights become 1. An empty catalog raises ``ValueError``.
    """
    if catalog.isEmpty():
        raise ValueError("the catalog has no rows")
    cols = catalog_normalize_columns(catalog, aliases, default_price)
    return catalog.select(*[c.alias(name) for name, c in cols.items()])


def archive_snapshot(catalog: DataFrame, path: str, snapshot_date: str) -> None:
    """Write the catalog as one dated snapshot of a history partitioned by ``snapshot_date``.

    Dynamic partition overwrite replaces only this date, so a re-run for the
    same date leaves one copy and other snapshots stay untouched.
    """
    (
        catalog.withColumn("snapshot_date", F.to_date(F.lit(snapshot_date)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def snapshot_changes(history: DataFrame, old: str, new: str) -> DataFrame:
    """Price and discount changes between the snapshots of two dates, with games added and removed.

    A game scraped several times for a snapshot counts with its maximum price
    and maximum discount, NaN ignored. Games without a difference are left
    out; null differs from any value. Both snapshots are read in one pass.
    """
    dates = {"old": F.to_date(F.lit(old)), "new": F.to_date(F.lit(new))}
    price = F.when(~F.isnan("price"), F.col("price"))
    sides = []
    for side, date in dates.items():
        here = F.col("snapshot_date") == date
        sides += [F.count_if(here).alias(f"in_{side}"), F.max(F.when(here, price)).alias(f"{side}_price"),
                  F.max(F.when(here, F.col("discount"))).alias(f"{side}_discount")]
    games = history.filter(F.col("snapshot_date").isin(*dates.values())).groupBy("appid").agg(*sides)
    same = F.col("old_price").eqNullSafe(F.col("new_price")) & F.col("old_discount").eqNullSafe(F.col("new_discount"))
    change = F.when(F.col("in_old") == 0, "added").when(F.col("in_new") == 0, "removed").when(~same, "changed")
    return games.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "appid", "change", "old_price", "new_price", (F.col("new_price") - F.col("old_price")).alias("price_change"),
        "old_discount", "new_discount", (F.col("new_discount") - F.col("old_discount")).alias("discount_change"))


def price_periods(history: DataFrame) -> DataFrame:
    """One row per game and period in which successive snapshots show the same price and discount.

    A game scraped several times for a snapshot counts with its maximum price
    and maximum discount, NaN ignored; null equals null. A snapshot without
    the game ends its period. ``valid_to`` is the date of the snapshot after
    the period's last one, null when there is none.
    """
    by_date = Window.orderBy("snapshot_date")  # one row per snapshot, however large the snapshots are
    dates = history.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(by_date).alias("_previous"), F.lead("snapshot_date").over(by_date).alias("_next"))
    games = history.groupBy("appid", "snapshot_date").agg(
        F.max(_no_nan(F.col("price"))).alias("price"), F.max("discount").alias("discount")).join(dates, "snapshot_date")
    in_order = Window.partitionBy("appid").orderBy("snapshot_date")
    goes_on = F.lag("snapshot_date").over(in_order).eqNullSafe(F.col("_previous")) & F.col("_previous").isNotNull()
    for column in ("price", "discount"):
        goes_on &= F.lag(column).over(in_order).eqNullSafe(F.col(column))
    numbered = games.withColumn("_starts", (~goes_on).cast("int")).withColumn("_period", F.sum("_starts").over(in_order))
    return numbered.groupBy("appid", "_period").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("_next", "snapshot_date").alias("valid_to"),
        F.first("price").alias("price"), F.first("discount").alias("discount"), F.count(F.lit(1)).alias("snapshots")).drop("_period")


def read_snapshot(spark, path: str, snapshot_date: str) -> DataFrame:
    """One snapshot of the catalog history (partition pruning on ``snapshot_date``)."""
    return spark.read.parquet(path).filter(F.col("snapshot_date") == F.to_date(F.lit(snapshot_date)))


def catalog_checks(catalog: DataFrame) -> DataFrame:
    """Rule failures ``(rule, failed, total)`` without dropping any row.

    ``appid_repeated`` counts the rows of appids that occur more than once,
    from a partial count per appid, so no row is joined back or gathered.
    """
    price = F.col("price")
    discount = F.col("discount")
    genres, categories = parse_list("genres"), parse_list("categories")

    def no_items(arr: Column) -> Column:
        return F.size(F.filter(arr, lambda x: x.isNotNull())) == 0

    rules = {
        "price_out_of_range": price.isNull() | F.isnan(price) | (price < 0) | (price > 1000),
        "discount_out_of_range": discount.isNull() | (discount < 0) | (discount > 100),
        "genres_not_list": is_plain_item("genres"),
        "categories_not_list": is_plain_item("categories"),
        "genres_empty": no_items(genres),
        "categories_empty": no_items(categories),
        "peak_ccu_missing": F.col("peak_ccu").isNull() | (F.col("peak_ccu") == 0),
        "name_blank": F.col("name").isNull() | (strip_ws(F.col("name")) == ""),
        "release_date_unparsed": release_day("release_date").isNull(),
    }
    per_appid = catalog.groupBy("appid").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    counts = per_appid.agg(
        F.sum("n").alias("total"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("appid_repeated"),
        *[F.sum(name).alias(name) for name in rules],
    )
    names = ["appid_repeated", *rules]
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("failed")) for name in names])
        ).alias("r"),
        F.col("total").cast("bigint").alias("total"),
    ).select("r.rule", "r.failed", "total")


def one_row_per_appid(catalog: DataFrame) -> DataFrame:
    """Reduce repeated appids: every column takes its maximum, nulls ignored.

    ``max`` is combinable, so Spark aggregates map-side before the shuffle and
    a heavily repeated appid costs no more than a rare one.
    """
    others = [c for c in catalog.columns if c != "appid"]
    return catalog.groupBy("appid").agg(*[F.max(c).alias(c) for c in others])


def popularity_buckets(catalog: DataFrame, column: str = "peak_ccu", n: int = 4) -> DataFrame:
    """Quantile buckets 1..n of each appid's maximum ``column``.

    Edges are exact interpolated percentiles over distinct appids with a
    value; a value equal to an edge falls in the lower bucket.
    """
    per_game = catalog.groupBy("appid").agg(F.max(column).alias("popularity"))
    quantiles = [i / n for i in range(1, n)]
    edges = percentile_bounds(per_game, "popularity", quantiles)
    bucket = F.lit(n)
    for i in reversed(range(n - 1)):
        bucket = F.when(F.col("popularity") <= F.lit(edges[i]), i + 1).otherwise(bucket)
    return per_game.select(
        "appid", "popularity", F.when(F.col("popularity").isNotNull(), bucket).cast("int").alias("bucket")
    )


def multi_hot(df: DataFrame, column: str, vocabulary: list[str], key: str = "appid") -> DataFrame:
    """``key`` and ``<column>_flags``: one boolean per vocabulary label plus "Other"."""
    items = parse_list(column)
    vocab = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast("array<string>")
    flags = [F.coalesce(F.array_contains(items, F.lit(v)), F.lit(False)) for v in vocabulary]
    other = F.exists(items, lambda x: x.isNotNull() & ~F.array_contains(vocab, x))
    flag_name = f"{column[:-1] if column.endswith('s') else column}_flags"
    return df.select(key, F.array(*flags, other).alias(flag_name))


def distinct_items(column: str) -> Column:
    return distinct_labels(parse_list(column))
