"""Catalog profiling jobs that write report files, sample, draw or archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import catalog as cat
from salescope.operators import profile, sampling
from salescope.session import new_run_dir, use_utc
from salescope.sources import tables
from salescope.sources.catalog_csv import write_report_csv

SNAPSHOT_DATE = "2025-03-31"


def eda_reports(catalog: DataFrame, out_dir: str, head_rows: int = 20) -> DataFrame:
    """Profile ``catalog`` and write the type, missing, numeric and head reports as CSV.

    ``catalog`` must carry the ``_file``/``_row`` identity so the head sample
    is the first rows in file order. Returns the profile (one row per column).
    """
    data = catalog.drop(*sampling.ID_COLUMNS)
    prof = profile.catalog_profile(data).persist()
    write_report_csv(profile.schema_report(prof), f"{out_dir}/schema_dtypes")
    write_report_csv(profile.missing_summary(prof), f"{out_dir}/missing_summary")
    write_report_csv(profile.numeric_describe(prof), f"{out_dir}/numeric_describe")
    head = catalog.orderBy(*sampling.ID_COLUMNS).limit(head_rows).drop(*sampling.ID_COLUMNS)
    write_report_csv(head, f"{out_dir}/head_sample")
    return prof


def catalog_eda_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    catalog = tables.read_table(spark, tables_dir, "game_catalog", with_row_id=True)
    return eda_reports(catalog, f"{new_run_dir(spark, 'eda')}/tables")


def sample_catalog_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = tables.read_table(spark, tables_dir, "game_catalog", with_row_id=True)
    return sampling.sample_fraction(catalog.select("appid", "name", "price", *sampling.ID_COLUMNS), 0.3, 42)


def weighted_game_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten draws per normalized catalog row, with replacement, in proportion to weight."""
    catalog = tables.read_table(spark, tables_dir, "game_catalog", with_row_id=True)
    weight = cat.catalog_normalize_columns(catalog.drop(*sampling.ID_COLUMNS))["weight"]
    games = catalog.select("appid", *sampling.ID_COLUMNS, weight.alias("weight"))
    n = 10 * games.count()
    return sampling.weighted_draws(games, n, weight="weight", item="appid", seed=42)


def catalog_snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the catalog as snapshot ``2025-03-31`` twice and read that snapshot back."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'catalog-archive')}/history"
    catalog = tables.game_catalog(spark, tables_dir)
    for _ in range(2):
        cat.archive_snapshot(catalog, path, SNAPSHOT_DATE)
    return cat.read_snapshot(spark, path, SNAPSHOT_DATE)
