"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Dates, hours and minutes of purchase events are defined in UTC, so every
    job that truncates or formats timestamps calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Streams keep their checkpoints and result tables below it, and long
    lineages are cut by writing there. On a cluster the setting must point at
    shared storage; only a local session without it gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescope-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, S3, ABFS, ...) before running streaming or archive jobs"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_LEAST_SPLITS = "spark.sql.files.minPartitionNum"


def keep_file_splits(spark: SparkSession) -> None:
    """Have files cut in the same places whenever they are read again.

    Spark cuts files by the number of cores that it has at the moment. Cores
    come and go, so the session keeps to the number that it had first.
    """
    if spark.conf.get(_LEAST_SPLITS, None) is None:
        spark.conf.set(_LEAST_SPLITS, str(spark.sparkContext.defaultParallelism))


# Runtime settings for large clusters, all public Spark configuration keys:
# adaptive execution re-plans joins and partition counts from real sizes,
# splits skewed join partitions, and large input splits keep task counts sane.
SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply ``SCALE_SETTINGS`` (and optionally the shuffle partition count) to a session.

    Streaming totals keep state for every key so that late rows still count;
    the RocksDB state store keeps that state off the JVM heap.
    """
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
