import glob
import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from salescope.operators import catalog as cat
from salescope.operators import sampling
from salescope.plans import profiling
from salescope.sources import tables


def test_sample_is_exact_subset_and_stable(spark, odd):
    full = pd.read_parquet(f"{odd}/game_catalog.parquet")[["appid", "name", "price"]]
    got = profiling.sample_catalog_fraction(spark, odd).collect()
    assert len(got) == round(0.3 * len(full))
    pool = Counter(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in full.itertuples(index=False))
    drawn = Counter(tuple(r) for r in got)
    assert all(drawn[k] <= pool[k] for k in drawn)
    again = profiling.sample_catalog_fraction(spark, odd).collect()
    assert Counter(tuple(r) for r in again) == drawn


def test_sample_ignores_split_layout(spark, odd):
    base = Counter(tuple(r) for r in profiling.sample_catalog_fraction(spark, odd).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = Counter(tuple(r) for r in profiling.sample_catalog_fraction(spark, odd).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == base


def test_sample_fraction_edges(spark, odd):
    df = tables.read_table(spark, odd, "game_catalog", with_row_id=True).select("appid", *sampling.ID_COLUMNS)
    n = df.count()
    assert sampling.sample_fraction(df, 1.0).count() == n
    assert sampling.sample_fraction(df, 0.0).count() == n
    assert sampling.sample_fraction(df, 0.5).count() == round(0.5 * n)
    assert sampling.sample_fraction(df, 0.001).count() == round(0.001 * n)


def test_weighted_draws_follow_row_shares(spark, odd):
    appids = pd.read_parquet(f"{odd}/game_catalog.parquet")["appid"].tolist()
    n_rows = len(appids)
    draws = profiling.weighted_game_draws(spark, odd)
    rows = draws.collect()
    n = 10 * n_rows
    assert sorted(r.draw for r in rows) == list(range(n))
    shares = Counter(r.appid for r in rows)
    for appid, k in Counter(appids).items():
        p = k / n_rows
        assert abs(shares.get(appid, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n, appid
    assert Counter(r.appid for r in profiling.weighted_game_draws(spark, odd).collect()) == shares


def test_weighted_draws_respect_weights(spark):
    # Made-up items: weight 3 should be drawn about three times as often as weight 1.
    df = spark.createDataFrame(
        [(1, 1.0, "f", 0), (2, 3.0, "f", 1), (3, 0.0, "f", 2)], "appid long, weight double, _file string, _row long"
    )
    got = Counter(r.appid for r in sampling.weighted_draws(df, 20000, seed=7).collect())
    assert got[3] == 0 and sum(got.values()) == 20000
    assert abs(got[2] / 20000 - 0.75) < 0.02


def test_eda_reports_written(spark, odd, tmp_path):
    rows = profiling.catalog_eda_preview(spark, odd).collect()
    assert [r.position for r in sorted(rows, key=lambda r: r.position)] == list(range(1, 48))
    latest = str(tmp_path / "tables")
    profiling.eda_reports(tables.read_table(spark, odd, "game_catalog", with_row_id=True), latest)
    for name in ["schema_dtypes", "missing_summary", "numeric_describe", "head_sample"]:
        assert glob.glob(f"{latest}/{name}/*.csv"), name
    missing = spark.read.csv(f"{latest}/missing_summary", header=True, inferSchema=True).collect()
    pcts = [r.pct for r in missing]
    assert pcts == sorted(pcts, reverse=True)
    head = spark.read.csv(f"{latest}/head_sample", header=True, multiLine=True, escape='"').collect()
    first = pd.read_parquet(f"{odd}/game_catalog.parquet").head(20)
    assert [int(r.appid) for r in head] == first["appid"].tolist()


def test_snapshot_archive_replaces_only_its_date(spark, odd, tmp_path):
    catalog = tables.game_catalog(spark, odd)
    path = str(tmp_path / "history")
    cat.archive_snapshot(catalog.limit(5), path, "2025-03-01")
    cat.archive_snapshot(catalog, path, "2025-03-31")
    cat.archive_snapshot(catalog, path, "2025-03-31")
    assert cat.read_snapshot(spark, path, "2025-03-01").count() == 5
    got = cat.read_snapshot(spark, path, "2025-03-31")
    assert got.count() == catalog.count()
    assert got.drop("snapshot_date").exceptAll(catalog).count() == 0
    assert catalog.exceptAll(got.drop("snapshot_date")).count() == 0
    out = profiling.catalog_snapshot_archive(spark, odd)
    assert out.columns[-1] == "snapshot_date" and out.count() == catalog.count()
    assert out.select(F.countDistinct("snapshot_date")).first()[0] == 1
