"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import keep_file_splits, new_run_dir


class Workspace:
    """A new folder below ``spark.checkpoint.dir`` for one run of an operator.

    ``save`` writes a table there and reads it back. That cuts the lineage, so
    a lost executor costs only the stage that was running, and every later
    step sees the same rows.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self._tables = 0
        self._saved: dict[int, str] = {}

    def save(self, df: DataFrame, name: str, *parts: str) -> DataFrame:
        self._tables += 1
        path = f"{self.path}/{self._tables:03d}-{name}"
        df.write.option("compression", "zstd").partitionBy(*parts).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table = table.select(*df.columns) if parts else table
        self._saved[id(table)] = path
        return table

    def drop(self, table: DataFrame, part: str = "") -> None:
        """Delete the files of a table that ``save`` returned, or of a part of it, which no later step reads."""
        path = f"{self._saved[id(table)]}/{part}".rstrip("/")
        store, root = fs.FileSystem.from_uri(path if "://" in path or ":" not in path else path.replace(":", "://", 1))
        if store.get_file_info(root).type == fs.FileType.Directory:  # a part without rows has none
            store.delete_dir(root)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a number that is unique per row.

    It depends on the order in which ``df`` is read, so ``df`` must come from
    files (or another fixed order): then a repeated read gives equal numbers.
    """
    keep_file_splits(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id())


@contextlib.contextmanager
def few_rows_per_batch(spark: SparkSession, rows: int = 16, reads: bool = False) -> Iterator[None]:
    """Send tables with large binary values to Python in small batches while actions run inside.

    With ``reads`` Parquet files are read in such batches too, which is slow for tables of many small rows.
    """
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", *["spark.sql.parquet.columnarReaderBatchSize"] * reads]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
