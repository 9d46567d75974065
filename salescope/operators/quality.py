"""Data quality and ingest monitoring over landed events and raw messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.percentiles import exact_percentiles
from salescope.schemas import PAYLOAD_FIELDS
from salescope.session import checkpoint_root


def payload_checks(landing: DataFrame) -> DataFrame:
    """``(check, failed, total)``: null counts per field and rule failures.

    All row-level checks come from one global aggregate (no shuffle of
    rows). ``duplicate_event_id`` (rows whose event id occurs more than once)
    comes from a count per event id that reads and shuffles only the id
    column; repeated ids are summed, never joined back to rows.
    """

    def p(field: str) -> Column:
        return F.col(f"payload.{field}")

    unit, qty, total = p("unit_price"), p("quantity"), p("total_price")
    checks: dict[str, Column] = {}
    for c in ["event_id", "source", "event_ts", "entity_id", "event_date"]:
        checks[f"null:{c}"] = F.col(c).isNull()
    for name, _ in PAYLOAD_FIELDS:
        checks[f"null:payload.{name}"] = p(name).isNull()
    checks["payload_missing"] = F.col("payload").isNull()
    checks["type_not_purchase"] = p("type").isNotNull() & (p("type") != "purchase")
    checks["quantity_below_one"] = qty < 1
    checks["negative_price"] = (unit < 0) | (total < 0)
    checks["total_mismatch"] = (
        unit.isNotNull() & qty.isNotNull() & total.isNotNull()
        & (F.abs(total - F.round(unit * qty, 2)) > 0.005)
    )
    checks["event_date_mismatch"] = (
        F.col("event_date").isNotNull() & F.col("event_ts").isNotNull()
        & (F.col("event_date") != F.to_date("event_ts"))
    )
    sums = landing.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, cond in enumerate(checks.values())],
    )
    per_check = sums.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"c{i}").alias("failed")) for i, n in enumerate(checks)])
        ).alias("r"),
        F.col("total").cast("bigint").alias("total"),
    ).select("r.check", F.col("r.failed").cast("bigint").alias("failed"), "total")
    repeated = (
        landing.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("failed"),
             F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))
        .select(F.lit("duplicate_event_id").alias("check"), "failed", "total")
    )
    return per_check.unionByName(repeated)


def ingest_health(classified: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour of ``publish_time``: messages, rejects, error rate and delay percentiles.

    The delay is ``publish_time - event_ts`` in seconds over accepted
    messages with a timestamp. ``exact`` gives interpolated percentiles,
    counted from each hour's distinct delays, which are checkpointed so that
    messages are parsed once; ``exact=False`` reads them from a sketch.
    """
    accepted = F.col("reason").isNull() & F.col("event_ts").isNotNull()
    delay = F.when(
        accepted, (F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("event_ts"))) / F.lit(1e6)
    )
    hour = F.date_trunc("hour", "publish_time").alias("hour")
    totals = [F.sum("messages").alias("messages"), F.sum("rejected").alias("rejected"), F.max("delay").alias("max_delay_s")]
    if exact:
        checkpoint_root(classified.sparkSession)
        delays = classified.groupBy(hour, delay.alias("delay")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("rejected")).checkpoint()
        points = exact_percentiles(delays, "delay", [0.5, 0.95], "hour", "messages").withColumnRenamed("hour", "_hour")
        out = delays.groupBy("hour").agg(*totals).join(points, F.col("hour").eqNullSafe(F.col("_hour")), "left")
    else:
        out = classified.select(hour, delay.alias("delay"), F.lit(1).alias("messages"),
                                F.col("reason").isNotNull().cast("int").alias("rejected")).groupBy("hour").agg(
            *totals, F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("points"))
    return out.select(
        "hour", "messages", "rejected", (F.col("rejected") / F.col("messages")).alias("error_rate"),
        F.col("points")[0].alias("p50_delay_s"), F.col("points")[1].alias("p95_delay_s"), "max_delay_s",
    )


def dead_letter_counts(quarantined: DataFrame) -> DataFrame:
    """Rejected messages per UTC hour of ``publish_time`` and reason."""
    return quarantined.groupBy(F.date_trunc("hour", "publish_time").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def payload_key_checks(landing: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Schema conformance of JSON-text payloads: ``(check, failed, total)``.

    ``payload_not_object`` counts payloads that are not a JSON object,
    ``payload_missing_keys`` objects lacking any of the eleven fields and
    ``payload_extra_keys`` objects carrying fields outside them.
    """
    expected = F.array(*[F.lit(name) for name, _ in PAYLOAD_FIELDS])
    keys = F.json_object_keys(F.col(payload_col))
    checks = {
        "payload_not_object": F.col(payload_col).isNotNull() & keys.isNull(),
        "payload_missing_keys": keys.isNotNull() & (F.size(F.array_except(expected, keys)) > 0),
        "payload_extra_keys": keys.isNotNull() & (F.size(F.array_except(keys, expected)) > 0),
    }
    sums = landing.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()],
    )
    return sums.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("failed")) for n in checks])).alias("r"),
        "total",
    ).select("r.check", "r.failed", "total")
