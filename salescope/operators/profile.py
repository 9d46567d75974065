"""Catalog profiling: types, missing values, numeric summaries, histograms,
label counts and correlations.

Each report is one distributed aggregate over the catalog that yields a
single wide row, turned into one row per column with ``explode`` of an array
of structs. Histograms need the column range first, so they take two passes:
the range (a few numbers) and the bin counts.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.lists import parse_list
from salescope.operators.percentiles import exact_percentiles

PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
PERCENTILE_NAMES = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]

INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
FLOATING = (T.DoubleType, T.FloatType, T.DecimalType)


def pandas_dtype(data_type: T.DataType) -> str:
    """The dtype name a pandas reader would report for a Spark type."""
    if isinstance(data_type, INTEGRAL):
        return "int64"
    if isinstance(data_type, FLOATING):
        return "float64"
    if isinstance(data_type, T.BooleanType):
        return "bool"
    return "object"


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns, booleans excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL + FLOATING)]


def _value(df: DataFrame, name: str) -> Column:
    """The column as double with NaN read as null."""
    c = F.col(name).cast("double")
    if isinstance(df.schema[name].dataType, FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _column_records(df: DataFrame, names: list[str]) -> DataFrame:
    """One record per row and column: position, name, dtype, missing flag and numeric value."""
    numeric = set(numeric_columns(df))
    records = []
    for pos, field in enumerate(df.schema.fields, start=1):
        if field.name not in names:
            continue
        value = _value(df, field.name) if field.name in numeric else F.lit(None).cast("double")
        records.append(
            F.struct(
                F.lit(pos).alias("position"), F.lit(field.name).alias("column"),
                F.lit(pandas_dtype(field.dataType)).alias("dtype"),
                _is_missing(df, field.name).alias("is_missing"), value.alias("x"),
            )
        )
    return df.select(F.explode(F.array(*records)).alias("r")).select("r.*")


def _summary(records: DataFrame, exact: bool, accuracy: int) -> DataFrame:
    x = F.col("x")
    sketched = [] if exact else [F.percentile_approx(x, PERCENTILES, accuracy).alias("points")]
    out = records.groupBy("position", "column", "dtype").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_missing")).alias("missing"),
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *sketched,
    )
    if exact:
        out = out.join(exact_percentiles(records, "x", PERCENTILES, "position"), "position", "left")
    return out.select(
        "position", "column", "dtype", "missing", "total", "count", "mean", "std", "min",
        *[F.col("points")[i].alias(name) for i, name in enumerate(PERCENTILE_NAMES)], "max",
    )


def catalog_profile(df: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per column: position, column, dtype, missing, total, pct and numeric summary.

    ``missing`` counts nulls and NaN; ``pct = missing / total * 100``. For
    integer and floating columns: count, mean, sample std, min, p01..p99
    (exact and interpolated unless ``exact=False``) and max; null for other
    columns. Each row becomes one record per column and grouped aggregates
    summarize them, so the plan stays small however wide the table is.
    """
    summary = _summary(_column_records(df, df.columns), exact, accuracy)
    stats = ["count", "mean", "std", "min", *PERCENTILE_NAMES, "max"]
    is_numeric = F.col("dtype").isin("int64", "float64")
    return summary.select(
        "position", "column", "dtype", "missing", "total",
        (F.col("missing") / F.col("total") * 100.0).alias("pct"),
        *[F.when(is_numeric, F.col(c)).alias(c) for c in stats],
    )


def schema_report(profile: DataFrame) -> DataFrame:
    """``(column, dtype)`` in column order."""
    return profile.orderBy("position").select("column", "dtype")


def missing_summary(profile: DataFrame) -> DataFrame:
    """``(column, missing, total, pct)``, highest share first."""
    return profile.orderBy(F.desc("pct"), "position").select("column", "missing", "total", "pct")


def numeric_describe(profile: DataFrame) -> DataFrame:
    """The numeric summary rows of a profile."""
    return profile.filter(F.col("dtype").isin("int64", "float64")).orderBy("position").select(
        "column", "count", "mean", "std", "min", *PERCENTILE_NAMES, "max"
    )


def approx_numeric_describe(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Numeric summary with approximate percentiles for very large tables.

    Count, mean, std, min and max stay exact; percentiles come from a
    mergeable quantile sketch whose rank error is at most ``1/accuracy`` of
    the count, so memory stays bounded however large the column grows.
    """
    names = numeric_columns(df)
    if not names:
        return df.sparkSession.createDataFrame([], "column string")
    summary = _summary(_column_records(df, names), False, accuracy)
    return summary.select("column", "count", "mean", "std", "min", *PERCENTILE_NAMES, "max")


# Histogram bin counts of the catalog distribution figures.
HISTOGRAM_BINS = {"price": 60, "discount": 50, "user_score": 50, "peak_ccu": 60}


def histograms(df: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width bins ``(column, bin, lo_edge, hi_edge, count)``, empty bins included.

    The range is ``[min, max]`` of the non-null values (widened by 0.5 each
    way when constant), the last bin is closed. Bins stay linear even for
    columns plotted on a log axis.
    """
    bins = HISTOGRAM_BINS if bins is None else bins
    present = [c for c in bins if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column string, bin int, lo_edge double, hi_edge double, count bigint")
    values = df.select(*[_value(df, c).alias(c) for c in present])
    row = values.agg(*[a for c in present for a in (F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi"))]).first()
    ranges = {}
    for c in present:
        lo, hi = row[f"{c}_lo"], row[f"{c}_hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (float(lo), float(hi), bins[c])
    if not ranges:
        return df.sparkSession.createDataFrame([], "column string, bin int, lo_edge double, hi_edge double, count bigint")
    long = values.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in ranges])).alias("v")
    ).select("v.column", "v.x").filter(F.col("x").isNotNull())
    bin_expr = None
    for c, (lo, hi, n) in ranges.items():
        b = F.least(F.floor((F.col("x") - F.lit(lo)) * F.lit(n) / F.lit(hi - lo)), F.lit(n - 1)).cast("int")
        bin_expr = (F.when(F.col("column") == c, b) if bin_expr is None else bin_expr.when(F.col("column") == c, b))
    counts = long.groupBy("column", bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    edges = spark.createDataFrame(
        [
            (c, i, lo + i * (hi - lo) / n, lo + (i + 1) * (hi - lo) / n)
            for c, (lo, hi, n) in ranges.items()
            for i in range(n)
        ],
        "column string, bin int, lo_edge double, hi_edge double",
    )
    return edges.join(F.broadcast(counts), ["column", "bin"], "left").select(
        "column", "bin", "lo_edge", "hi_edge", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


# Popularity, review, price and playtime columns of the correlation figure.
CORRELATION_COLUMNS = [
    "price", "user_score", "positive", "negative", "pct_pos_total", "num_reviews_total",
    "pct_pos_recent", "num_reviews_recent", "peak_ccu", "estimated_owners", "discount",
    "average_playtime_forever", "median_playtime_forever",
]


def as_number(df: DataFrame, name: str) -> Column:
    """A column as double: plain decimal text converts, other text is null."""
    field = df.schema[name].dataType
    c = F.col(name)
    if isinstance(field, T.StringType):
        return F.when(F.trim(c).rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), F.trim(c).try_cast("double"))
    if isinstance(field, T.BooleanType):
        return c.cast("double")
    return _value(df, name)


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlations ``(x, y, r)`` over pairwise non-null rows.

    Each row is expanded into its unordered column pairs and one grouped
    aggregate per pair computes ``regr_count``/``regr_sxx``/``regr_syy``/
    ``regr_sxy`` (partial aggregation keeps one small buffer per pair and
    task). ``r`` is null with fewer than two rows or a constant column; the
    matrix is mirrored, so ``r(x, y) = r(y, x)`` exactly.
    """
    columns = CORRELATION_COLUMNS if columns is None else columns
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "x string, y string, r double")
    values = df.select(*[as_number(df, c).alias(c) for c in present])
    pairs = list(combinations_with_replacement(range(len(present)), 2))
    long = values.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(present[i]).alias("a"), F.lit(present[j]).alias("b"),
                             F.col(present[i]).alias("va"), F.col(present[j]).alias("vb"))
                    for i, j in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    stats = long.groupBy("a", "b").agg(
        F.regr_count("vb", "va").alias("n"), F.regr_sxx("vb", "va").alias("sxx"),
        F.regr_syy("vb", "va").alias("syy"), F.regr_sxy("vb", "va").alias("sxy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    pearson = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(defined, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(pearson))
    upper = stats.select("a", "b", r.alias("r"))
    mirrored = upper.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    return upper.unionByName(mirrored).select(F.col("a").alias("x"), F.col("b").alias("y"), "r")


def top_labels(df: DataFrame, columns: list[str] | None = None, n: int = 20) -> DataFrame:
    """The ``n`` most frequent labels per list-like column: ``(column, label, count, rank)``.

    Items are parsed, nulls dropped, every occurrence counted. Counting is a
    partial aggregate per label, so a label on a third of the rows costs the
    same as a rare one; only the (small) per-label counts are ranked.
    """
    columns = ["genres", "categories"] if columns is None else columns
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column string, label string, count bigint, rank int")
    items = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), parse_list(c).alias("items")) for c in present])).alias("p")
    ).select("p.column", F.explode("p.items").alias("label")).filter(F.col("label").isNotNull())
    counts = items.groupBy("column", "label").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("label"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
