"""Landing rows to JSON messages, flat sale rows to landing events, and daily rollups."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.schemas import LANDING_COLUMNS, PAYLOAD_FIELDS

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def event_messages(landing: DataFrame) -> DataFrame:
    """``(event_id, message)``: each landed row as one JSON message for replay.

    Keys ``event_id, source, event_ts, entity_id, payload``; ``event_ts`` as
    UTC text without fractions; nulls written as JSON null, never omitted.
    """
    payload = F.when(
        F.col("payload").isNotNull(),
        F.struct(*[F.col(f"payload.{name}").alias(name) for name, _ in PAYLOAD_FIELDS]),
    )
    body = F.struct(
        "event_id", "source", F.date_format("event_ts", ISO_UTC).alias("event_ts"), "entity_id",
        payload.alias("payload"),
    )
    return landing.select("event_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def write_messages(messages: DataFrame, path: str) -> None:
    """One message per line in text files (the queue replay format), into a new folder."""
    messages.select("message").write.mode("errorifexists").text(path)


def envelope(curated: DataFrame, source: str = "envelope_backfill") -> DataFrame:
    """Flat sale rows back into nested landing events, recomputing totals.

    ``total_price`` is ``unit_price * quantity`` rounded half away from zero
    to cents, reading ``unit_price`` as the decimal it prints as, so 2.675
    gives 2.68 (binary doubles would give 2.67). Prices beyond the decimal
    range, infinite or not a number are multiplied as they are.
    """
    printed, quantity = F.col("unit_price").cast("string"), F.col("quantity")
    # A product of 38 digits keeps all decimals. Only amounts too large for that are cut to six before rounding.
    products = [F.try_multiply(printed.try_cast(price), quantity.try_cast(count)) for price, count in
                (("decimal(27,17)", "decimal(10,0)"), ("decimal(30,10)", "decimal(20,0)"))]
    total = F.coalesce(*(F.round(product, 2).cast("double") for product in products), F.col("unit_price") * quantity)
    payload = F.struct(
        F.lit("purchase").alias("type"),
        *[
            (total.alias(name) if name == "total_price" else F.col(name).alias(name))
            for name, _ in PAYLOAD_FIELDS
            if name != "type"
        ],
    )
    return curated.select(
        "event_id", F.lit(source).alias("source"), "event_ts", F.col("buyer_id").alias("entity_id"),
        F.to_date("event_ts").alias("event_date"), payload.alias("payload"),
    ).select(*LANDING_COLUMNS)


def daily_rollup(curated: DataFrame) -> DataFrame:
    """Daily purchases, units and revenue by game, platform and region."""
    return (
        curated.filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"), "game_id", "platform", "region")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    )


def write_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it contains.

    Rows are rebalanced by the partition column first (adaptive execution
    sizes and splits the groups), so each partition gets a few right-sized
    files instead of one per task.
    """
    df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def materialize_daily_rollup(curated: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Write the daily rollup partitioned by ``event_date``; with ``days``, only those days.

    A rerun for given days scans only their time range (an ``event_ts``
    range that reaches the Parquet reader as a pushed filter) and replaces
    only their partitions; other days stay as they are.
    """
    rows = curated
    if days:
        first = min(dt.date.fromisoformat(d) for d in days)
        after = max(dt.date.fromisoformat(d) for d in days) + dt.timedelta(days=1)
        rows = rows.filter(
            (F.col("event_ts") >= F.lit(f"{first} 00:00:00").cast("timestamp"))
            & (F.col("event_ts") < F.lit(f"{after} 00:00:00").cast("timestamp"))
            & F.to_date("event_ts").isin([F.to_date(F.lit(d)) for d in days])
        )
    if not days:
        write_partitions(daily_rollup(rows), path, "event_date")
        return
    spark = curated.sparkSession
    name = "rollup_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (game_id STRING, platform STRING, region STRING, purchases BIGINT, units BIGINT, "
        f"revenue DOUBLE, event_date DATE) USING parquet PARTITIONED BY (event_date) LOCATION '{path}'"
    )
    daily_rollup(rows).createOrReplaceTempView(f"{name}_rows")
    for day in days:  # a named day is replaced even if it has no purchases left
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (event_date = DATE'{day}') "
            f"SELECT game_id, platform, region, purchases, units, revenue FROM {name}_rows WHERE event_date = DATE'{day}'"
        )
    spark.catalog.dropTempView(f"{name}_rows")
    spark.sql(f"DROP TABLE {name}")  # external: the files stay
