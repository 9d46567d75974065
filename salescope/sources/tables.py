"""Read the store's Parquet tables from a folder.

Each table is one Parquet file ``<folder>/<name>.parquet`` (or a folder of
that name). Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan of every query built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A table's path for streaming reads, whether the table is one file or a folder of files.

    A streaming source takes a plain path for a folder; a pattern matches both.
    """
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str, with_row_id: bool = False) -> DataFrame:
    """Load table ``name``; ``with_row_id`` adds a stable ``(_file, _row)`` identity.

    The identity comes from the Parquet file name and the row's position in
    it, so it does not depend on how the cluster splits the file.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if with_row_id:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table of purchase events."""
    return read_table(spark, tables_dir, "purchase_events")


def game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_catalog")


def catalog_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_signals")


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived catalog snapshots, several dates in one table."""
    return read_table(spark, tables_dir, "catalog_history")


def purchase_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_messages")


def promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "promotions")


def spike_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spike_labels")
