"""Multivariate statistics, drift, backtests and detection metrics.

Matrix statistics (VIF, principal components) need only the column means,
variances and cross-products: one distributed aggregate computes them, the
small k-by-k matrix is solved on the driver with NumPy, and the projection
back onto rows is a plain column expression.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.catalog import sentinel_free
from salescope.operators.running import sums_before


def complete_rows(df: DataFrame, columns: list[str], log1p: bool = False) -> DataFrame:
    """Rows where every column is non-null after the sentinel rule (optionally ``log1p``)."""
    exprs = []
    for c in columns:
        x = sentinel_free(c).cast("double")
        exprs.append((F.when(x >= 0, F.log1p(x)) if log1p else x).alias(c))
    out = df.select("appid", *exprs) if "appid" in df.columns else df.select(*exprs)
    return out.dropna(subset=columns)


def moments(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and the covariance matrix (sample) from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)]
    aggs += [F.var_samp(c).alias(f"v_{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_samp(a, b).alias(f"c_{i}_{j}") for (i, a), (j, b) in combinations(enumerate(columns), 2)]
    row = df.agg(*aggs).first()
    k = len(columns)
    n = int(row["n"])
    means = np.array([row[f"m_{i}"] if row[f"m_{i}"] is not None else np.nan for i in range(k)], dtype=float)
    cov = np.full((k, k), np.nan)
    for i in range(k):
        v = row[f"v_{i}"]
        cov[i, i] = v if v is not None else np.nan
    for i, j in combinations(range(k), 2):
        c = row[f"c_{i}_{j}"]
        cov[i, j] = cov[j, i] = c if c is not None else np.nan
    return n, means, cov


def variance_inflation(
    df: DataFrame, columns: list[str], min_rows: int = 6, exact_fit_tolerance: float = 1e-9
) -> DataFrame:
    """``(column, vif)``: ``1 / (1 - R^2)`` of each column regressed on the others.

    ``R^2`` comes from the normal equations on the correlation matrix of
    the complete rows (least squares, so collinear predictors are fine).
    Null with fewer than ``min_rows`` rows, for a constant column, or when
    the fit is exact (``1 - R^2`` below ``exact_fit_tolerance``).
    """
    spark = df.sparkSession
    n, _, cov = moments(df, columns)
    vif: list[float | None] = [None] * len(columns)
    if n >= min_rows:
        sd = np.sqrt(np.diag(cov))
        keep = [i for i in range(len(columns)) if np.isfinite(sd[i]) and sd[i] > 0]
        corr = cov[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep]) if keep else None
        for pos, i in enumerate(keep):
            others = [j for j in range(len(keep)) if j != pos]
            if not others:
                continue
            beta, *_ = np.linalg.lstsq(corr[np.ix_(others, others)], corr[others, pos], rcond=None)
            r2 = float(corr[pos, others] @ beta)
            if 1.0 - r2 > exact_fit_tolerance:
                vif[i] = 1.0 / (1.0 - r2)
    return spark.createDataFrame(list(zip(columns, vif)), "column string, vif double")


def principal_components(df: DataFrame, columns: list[str], k: int = 2, key: str = "appid") -> DataFrame:
    """Project standardized rows onto the top-``k`` eigenvectors of their correlation matrix.

    Eigenvectors have unit length and are signed so their largest-magnitude
    element is positive. Returns ``key, pc1 .. pck``; the components are null
    when the matrix is undefined (fewer than two rows or a constant column).
    """
    n, means, cov = moments(df, columns)
    sd = np.sqrt(np.diag(cov))
    if n < 2 or not np.all(np.isfinite(cov)) or not np.all(sd > 0):
        return df.select(key, *[F.lit(None).cast("double").alias(f"pc{p}") for p in range(1, k + 1)])
    corr = cov / np.outer(sd, sd)
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    z = [(F.col(c) - F.lit(float(means[i]))) / F.lit(float(sd[i])) for i, c in enumerate(columns)]
    projections = []
    for p, v in enumerate(comps, start=1):
        expr = None
        for i, zi in enumerate(z):
            term = zi * F.lit(float(v[i]))
            expr = term if expr is None else expr + term
        projections.append(expr.alias(f"pc{p}"))
    return df.select(key, *projections)


def _period(start: str, end: str) -> Column:
    ts = F.col("event_ts")
    return (ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end)))


def drift_report(
    curated: DataFrame,
    baseline: tuple[str, str],
    current: tuple[str, str],
    metrics: list[str],
    bins: int = 10,
    smoothing: float = 0.5,
    threshold: float = 0.2,
) -> DataFrame:
    """Population stability index per metric between two periods.

    Equal-width bins span the baseline range (widened by 0.5 each way when
    constant); current values outside it go to the end bins. Shares are
    smoothed: ``(count + 0.5) / (rows + bins * 0.5)``.
    """
    spark = curated.sparkSession
    periods = curated.filter(_period(*baseline) | _period(*current)).select(
        F.when(_period(*baseline), "base").when(_period(*current), "cur").alias("period"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    long = periods.select(
        "period", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("x")) for m in metrics])).alias("v")
    ).select("period", "v.metric", "v.x").filter(F.col("x").isNotNull() & ~F.isnan("x"))
    # One pass over purchases: counts per distinct value (money in cents and
    # unit counts have few distinct values); ranges and bins come from them.
    values = long.groupBy("metric", "period", "x").agg(F.count(F.lit(1)).alias("k"))
    ranges = values.filter(F.col("period") == "base").groupBy("metric").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    ranged = values.join(F.broadcast(ranges), "metric")  # one row per metric
    constant = F.col("lo0") == F.col("hi0")
    lo = F.when(constant, F.col("lo0") - 0.5).otherwise(F.col("lo0"))
    hi = F.when(constant, F.col("hi0") + 0.5).otherwise(F.col("hi0"))
    binned = ranged.select(
        "metric", "period", "k",
        F.greatest(F.lit(0), F.least(F.floor((F.col("x") - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1))).cast("int").alias("bin"),
    )
    counts = binned.groupBy("metric", "bin").agg(
        F.sum(F.when(F.col("period") == "base", F.col("k")).otherwise(0)).alias("b"),
        F.sum(F.when(F.col("period") == "cur", F.col("k")).otherwise(0)).alias("c"),
    )
    grid = spark.createDataFrame([(m, i) for m in metrics for i in range(bins)], "metric string, bin int")
    cells = grid.join(counts, ["metric", "bin"], "left").fillna(0, ["b", "c"])
    cur_rows = long.filter(F.col("period") == "cur").groupBy("metric").agg(F.count(F.lit(1)).alias("cur_all"))
    totals = cells.groupBy("metric").agg(F.sum("b").alias("base_n"), F.sum("c").alias("cur_binned"))
    totals = totals.join(cur_rows, "metric", "left").select(
        "metric", "base_n", F.when(F.col("base_n") > 0, F.col("cur_binned")).otherwise(F.coalesce("cur_all", F.lit(0))).alias("cur_n")
    )
    cells = cells.join(totals, "metric")
    p = (F.col("b") + F.lit(smoothing)) / (F.col("base_n") + F.lit(bins * smoothing))
    q = (F.col("c") + F.lit(smoothing)) / (F.col("cur_n") + F.lit(bins * smoothing))
    psi = cells.groupBy("metric", "base_n", "cur_n").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    defined = (F.col("base_n") > 0) & (F.col("cur_n") > 0)
    return psi.select(
        "metric", F.col("base_n").cast("bigint").alias("baseline_rows"), F.col("cur_n").cast("bigint").alias("current_rows"),
        F.when(defined, F.col("psi")).alias("psi"), F.when(defined, F.col("psi") > threshold).alias("drifted"),
    )


def majority_labels(labels: DataFrame) -> DataFrame:
    """Per ``(appid, label_date)`` the majority of non-null verdicts; ties and all-null dropped."""
    votes = labels.groupBy("appid", "label_date").agg(
        F.count_if(F.col("is_spike") == 1).alias("pos"), F.count_if(F.col("is_spike") == 0).alias("neg")
    )
    return votes.filter(F.col("pos") != F.col("neg")).select(
        "appid", F.col("label_date").alias("day"), F.when(F.col("pos") > F.col("neg"), 1).otherwise(0).alias("label")
    )


def spike_scores(stats: DataFrame) -> DataFrame:
    """z-score of each game-day's peak users against its trailing statistics (null when undefined)."""
    defined = F.col("peak_ccu").isNotNull() & (F.col("trailing_n") >= 2) & (F.col("trailing_sd") > 0)
    return stats.select(
        "appid", F.col("snapshot_date").alias("day"),
        F.when(defined, (F.col("peak_ccu") - F.col("trailing_mean")) / F.col("trailing_sd")).alias("z"),
    )


def binary_metrics(scored: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Confusion counts, precision, recall, F1 and tie-aware ROC-AUC of ``(label, z)`` rows.

    AUC counts, for every positive, the negatives with a lower score plus
    half the ties; it needs the negatives below each distinct score, a
    running sum over the per-score counts.
    """
    pred = F.col("z") > F.lit(threshold)
    pos = F.col("label") == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(pos).alias("positives"),
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"), F.count_if(~pred & pos).alias("fn"),
    )
    # Sums in another order differ in the last digits; such scores are ties.
    per_score = scored.groupBy(F.round("z", 12).alias("z")).agg(F.count_if(pos).alias("p"), F.count_if(~pos).alias("n"))
    auc_parts = sums_before(per_score, "z", ["n"]).select((F.col("p") * (F.col("n_before") + F.col("n") / 2.0)).alias("w"), "p", "n")
    auc = auc_parts.agg(F.sum("w").alias("w"), F.sum("p").alias("P"), F.sum("n").alias("N"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when(tp > 0, 2 * tp / (2 * tp + fp + fn))
    row = auc.first()
    roc = row["w"] / (row["P"] * row["N"]) if row["P"] and row["N"] else None
    return counts.select(
        "rows", "positives", "tp", "fp", "fn", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
        F.lit(roc).cast("double").alias("roc_auc"),
    )


def backtest_last_value(game_days: DataFrame, cutoffs: list[str], horizon_days: int = 7) -> DataFrame:
    """MAE and MAPE of a last-value predictor at each cutoff.

    Game-days in ``[c, c + horizon - 1]`` are predicted by the same game's
    units on ``c - 1``; games without that row are not evaluated. MAPE skips
    zero actuals.
    """
    spark = game_days.sparkSession
    cuts = spark.createDataFrame([(dt.date.fromisoformat(c),) for c in cutoffs], "cutoff date")
    cut_days = F.array(*[F.to_date(F.lit(c)) for c in cutoffs])
    rows = game_days.select(
        "appid", "day", "units",
        F.explode(F.filter(cut_days, lambda c: (F.col("day") >= c) & (F.col("day") <= F.date_add(c, horizon_days - 1)))).alias("cutoff"),
    )
    preds = game_days.select(
        "appid", F.date_add("day", 1).alias("cutoff"), F.col("units").alias("prediction")
    ).filter(F.col("cutoff").isin(*[F.to_date(F.lit(c)) for c in cutoffs]))
    evaluated = rows.join(preds, ["appid", "cutoff"])
    err = F.abs(F.col("units") - F.col("prediction"))
    agg = evaluated.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mae"),
        (F.avg(F.when(F.col("units") > 0, err / F.col("units"))) * 100).alias("mape"),
    )
    return cuts.join(agg, "cutoff", "left").select(
        "cutoff", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "mae", "mape"
    )


def retrain_decision(spark: SparkSession, drift: DataFrame, backtest: DataFrame, factor: float = 1.2) -> DataFrame:
    """One row: drifted metrics, latest and reference MAPE, and whether to retrain."""
    drifted = drift.agg(F.count_if(F.col("drifted"))).first()[0]
    mapes = [(r.cutoff, r.mape) for r in backtest.filter(F.col("mape").isNotNull()).orderBy("cutoff").collect()]
    latest = mapes[-1][1] if mapes else None
    earlier = [m for _, m in mapes[:-1]]
    reference = sum(earlier) / len(earlier) if earlier else None
    worse = bool(latest is not None and reference is not None and latest > factor * reference)
    return spark.createDataFrame(
        [(int(drifted), latest, reference, worse, bool(drifted > 0 or worse))],
        "drifted_metrics bigint, latest_mape double, reference_mape double, mape_worse boolean, retrain boolean",
    )
