"""The day-partitioned landing table of purchase events.

Layout: ``<path>/event_date=YYYY-MM-DD/ingest_batch=N/part-*.parquet``.
Every writer owns its ``ingest_batch`` sub-partitions: a streaming
micro-batch writes batch id ``N`` with dynamic partition overwrite, so a
replayed micro-batch replaces its own files instead of adding copies.
Backfills replace whole days through a static ``INSERT OVERWRITE`` on the
day. Readers see the six landing columns; ``ingest_batch`` stays a storage
detail.

The stored ``event_date`` is always the UTC date of ``event_ts`` (null
when the timestamp is null), so a filter on it prunes partitions safely.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.schemas import INGEST_BATCH_COLUMN, LANDING_COLUMNS, LANDING_SCHEMA

STORED_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [T.StructField(INGEST_BATCH_COLUMN, T.LongType(), True)])


def _table_name(path: str) -> str:
    return "landing_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def create_landing_table(spark: SparkSession, path: str) -> str:
    """Register the landing table at ``path`` if absent; returns its catalog name.

    The table is external (``LOCATION path``) with static overwrite mode, so
    ``INSERT OVERWRITE ... PARTITION (event_date = d, ingest_batch)`` replaces
    every batch of day ``d`` and nothing else.
    """
    name = _table_name(path)
    payload = LANDING_SCHEMA["payload"].dataType.simpleString()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (event_id STRING, source STRING, event_ts TIMESTAMP, "
        f"entity_id STRING, payload {payload}, event_date DATE, {INGEST_BATCH_COLUMN} BIGINT) "
        f"USING parquet PARTITIONED BY (event_date, {INGEST_BATCH_COLUMN}) LOCATION '{path}' "
        f"OPTIONS ('partitionOverwriteMode' 'static')"
    )
    return name


def write_batch(events: DataFrame, path: str, batch_id: int) -> None:
    """Write one ingest batch idempotently: a rerun with the same id replaces it.

    The rows are rebalanced by ``event_date`` first, so each day gets a few
    right-sized files instead of one small file per task and day; adaptive
    execution splits a day that holds most of the batch across tasks.
    """
    (
        events.select(*LANDING_COLUMNS)
        .hint("rebalance", "event_date")
        .withColumn(INGEST_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", INGEST_BATCH_COLUMN)
        .parquet(path)
    )


def replace_days(spark: SparkSession, events: DataFrame, path: str, days: list[str], batch_id: int) -> None:
    """Replace every row of ``days`` with ``events`` of those days.

    Each day is one ``INSERT OVERWRITE`` with a static date and a dynamic
    batch: all earlier batches of the day go, other days stay untouched. A
    rerun yields the same table.
    """
    name = create_landing_table(spark, path)
    view = f"{name}_incoming"
    events.select(*LANDING_COLUMNS).createOrReplaceTempView(view)
    cols = ", ".join(c for c in LANDING_COLUMNS if c != "event_date")
    for day in days:
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (event_date = DATE'{day}', {INGEST_BATCH_COLUMN}) "
            f"SELECT {cols}, CAST({batch_id} AS BIGINT) AS {INGEST_BATCH_COLUMN} FROM {view} "
            f"WHERE event_date = DATE'{day}'"
        )
    spark.catalog.dropTempView(view)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing table's six columns; partition filters on ``event_date`` prune folders."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*LANDING_COLUMNS)


def swap_batches(spark: SparkSession, table: str, day: str, batch: str, copied: list, merged: DataFrame) -> None:
    """Replace the partitions ``copied`` (day and batch) of a table by the rows of ``merged``, and no others.

    ``merged`` must be stored elsewhere: if this is cut off, its rows are there.
    """
    view = f"{table}_merged"
    merged.createOrReplaceTempView(view)
    values = ", ".join(c for c in merged.columns if c not in (day, batch))
    for old in copied:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({day} = DATE'{old[0]}', {batch} = {old[1]}) SELECT {values} FROM {view} WHERE false")
    spark.sql(f"INSERT INTO TABLE {table} PARTITION ({day}, {batch}) SELECT {values}, {day}, {batch} FROM {view}")
    spark.catalog.dropTempView(view)


def finished_batches(stored: DataFrame, day: str, batch: str, days: list[str], before_batch: int | None) -> tuple[DataFrame, list]:
    """The rows of ``days`` in batches below ``before_batch`` that exist now, and the partitions they lie in."""
    wanted = stored.filter(F.col(day).isin([F.to_date(F.lit(d)) for d in days]))
    if before_batch is not None:
        wanted = wanted.filter(F.col(batch) < before_batch)
    found = wanted.select(day, batch).distinct().collect()
    batches = [(F.col(day) == F.lit(d)) & F.col(batch).isin([r[1] for r in found if r[0] == d]) for d in {r[0] for r in found}]
    return wanted.filter(reduce(or_, batches, F.lit(False))), found


def compact_days(spark: SparkSession, path: str, days: list[str], staging: str, batch_id: int, before_batch: int | None = None) -> None:
    """Rewrite each of ``days`` as a single ingest batch, rows unchanged.

    Streaming ingest leaves one sub-partition (and small files) per
    micro-batch. The day's rows are first written to ``staging`` (a new folder
    of this run, because a table cannot be overwritten while it is read). Then
    they replace the batches that were copied; those that land meanwhile stay.
    While a stream writes to the table, give its current batch as
    ``before_batch``: a crash may make the stream repeat that one.
    """
    name = create_landing_table(spark, path)
    rows, copied = finished_batches(spark.read.schema(STORED_SCHEMA).parquet(path), "event_date", INGEST_BATCH_COLUMN, days, before_batch)
    rows.select(*LANDING_COLUMNS).write.mode("errorifexists").parquet(staging)
    merged = spark.read.schema(LANDING_SCHEMA).parquet(staging).withColumn(INGEST_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    swap_batches(spark, name, "event_date", INGEST_BATCH_COLUMN, copied, merged)


def batches_per_day(spark: SparkSession, path: str) -> DataFrame:
    """``(event_date, batches)``: how many ingest batches hold each landing day."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.groupBy("event_date").agg(F.countDistinct(INGEST_BATCH_COLUMN).alias("batches"))
