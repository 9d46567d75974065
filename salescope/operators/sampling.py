"""Reproducible sampling that scales: an exact-size sample and weighted draws.

Both rely on a stable row identity (``_file``, ``_row``: the Parquet file
name and the row's position in it), so results depend on the input files
and the seed, not on how the cluster splits or orders them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ID_COLUMNS = ("_file", "_row")
_BUCKET_SHIFT = 48  # 2**16 hash buckets
_GROUP_ROWS = 1 << 20


def _row_key(seed: int, id_cols: tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])


def sample_fraction(
    df: DataFrame, fraction: float, seed: int = 42, id_cols: tuple[str, ...] = ID_COLUMNS
) -> DataFrame:
    """Exactly ``round(fraction * N)`` rows (half to even), without replacement.

    Each row gets a seeded hash of its identity; the sample is the rows with
    the smallest hashes. Counts per hash bucket (at most 65,536 numbers)
    locate the boundary bucket, and only that bucket - about N/65,536 rows,
    since hashes of distinct identities are uniform - is ranked. A fraction
    outside ``(0, 1)`` returns every row.
    """
    if not 0 < fraction < 1:
        return df.drop(*[c for c in id_cols if c in df.columns])
    keyed = df.withColumn("_key", _row_key(seed, id_cols)).withColumn(
        "_bucket", F.shiftright(F.col("_key"), _BUCKET_SHIFT)
    )
    counts = sorted((r["_bucket"], r["count"]) for r in keyed.groupBy("_bucket").count().collect())
    total = sum(c for _, c in counts)
    want = round(fraction * total)
    below, boundary, need = 0, None, 0
    for bucket, count in counts:
        if below + count >= want:
            boundary, need = bucket, want - below
            break
        below += count
    if boundary is None or want == 0:
        return keyed.limit(0).drop("_key", "_bucket", *id_cols)
    order = Window.partitionBy("_bucket").orderBy("_key", *id_cols)
    edge = (
        keyed.filter(F.col("_bucket") == boundary)
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= need)
        .drop("_rank")
    )
    return keyed.filter(F.col("_bucket") < boundary).unionByName(edge).drop("_key", "_bucket", *id_cols)


def weighted_draws(
    df: DataFrame,
    n: int,
    weight: str = "weight",
    item: str = "appid",
    seed: int = 42,
    id_cols: tuple[str, ...] = ID_COLUMNS,
) -> DataFrame:
    """``n`` draws with replacement, each row chosen with probability ``weight / total``.

    Rows own consecutive intervals ``[lo, hi)`` of ``[0, total)`` built from
    a distributed prefix sum (totals per block of 2**20 rows, then running
    sums inside each block). Draw ``d`` lands at a seeded uniform point;
    points and intervals meet through an equi-join on equal-width bins, and
    each draw takes the interval with the largest ``lo`` at or below it.
    """
    file_col, row_col = id_cols
    rows = df.filter(F.col(weight) > 0).select(
        item, F.col(weight).cast("double").alias("_w"), F.col(file_col).alias("_f"), F.col(row_col).alias("_r"),
        (F.col(row_col) / F.lit(_GROUP_ROWS)).cast("bigint").alias("_g"),
    )
    blocks = rows.groupBy("_f", "_g").agg(F.sum("_w").alias("_bw"), F.count(F.lit(1)).alias("_bn"))
    block_order = Window.orderBy("_f", "_g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_f", "_g", F.coalesce(F.sum("_bw").over(block_order), F.lit(0.0)).alias("_off"))
    stats = blocks.agg(F.sum("_bw").alias("w"), F.sum("_bn").alias("n")).first()
    total, count = stats["w"], stats["n"]
    if not total or n <= 0:
        return df.sparkSession.range(0).select(F.col("id").alias("draw"), F.lit(None).cast("bigint").alias(item))
    in_block = Window.partitionBy("_f", "_g").orderBy("_r")
    placed = rows.join(offsets, ["_f", "_g"]).withColumn(
        "_hi", F.col("_off") + F.sum("_w").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_lo", F.coalesce(F.lag("_hi").over(in_block), F.col("_off")))
    bins = max(1, int(count))
    width = total / bins

    def bin_of(x: Column) -> Column:
        return F.least(F.floor(x / F.lit(width)), F.lit(bins - 1)).cast("bigint")

    spans = placed.select(
        item, "_lo", F.explode(F.sequence(bin_of(F.col("_lo")), bin_of(F.col("_hi")))).alias("_bin")
    )
    unit = (F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    points = df.sparkSession.range(n).select(F.col("id").alias("draw"), (unit * F.lit(total)).alias("_t"))
    points = points.withColumn("_bin", bin_of(F.col("_t")))
    hits = points.join(spans, "_bin").filter(F.col("_lo") <= F.col("_t"))
    return hits.groupBy("draw").agg(F.max_by(F.col(item), F.col("_lo")).alias(item))
