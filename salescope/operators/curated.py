"""The curated purchase view and the trailing-window filter.

The curated view flattens the landing table into fifteen columns. Two
variants exist: one recomputes ``event_date`` from ``event_ts`` (what the
live views use), the other keeps the stored partition date as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PAYLOAD_OUT = [
    "game_id", "game_name", "platform", "genre", "publisher",
    "unit_price", "quantity", "total_price", "currency", "region",
]


def _flatten(landing: DataFrame, event_date: Column) -> DataFrame:
    return landing.select(
        "event_id",
        "source",
        "event_ts",
        event_date.alias("event_date"),
        F.col("entity_id").alias("buyer_id"),
        *[F.col(f"payload.{name}").alias(name) for name in _PAYLOAD_OUT],
    )


def curated_purchases(landing: DataFrame) -> DataFrame:
    """Fifteen flat columns; ``event_date`` is the UTC date of ``event_ts``."""
    return _flatten(landing, F.to_date("event_ts"))


def curated_stored_date(landing: DataFrame) -> DataFrame:
    """Fifteen flat columns keeping the stored ``event_date`` as it is."""
    return _flatten(landing, F.col("event_date"))


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal from text (UTC when no zone), a datetime or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(value))


def trailing_window(
    df: DataFrame,
    as_of: str | dt.datetime | Column | None = None,
    minutes: int = 60,
    until: str | dt.datetime | Column | None = None,
    ts_col: str = "event_ts",
) -> DataFrame:
    """Rows with ``ts >= as_of - minutes``; open above unless ``until`` is given.

    ``as_of`` defaults to the query's current time. Null timestamps never
    qualify. Future-dated rows count, as the dashboard's views do.
    """
    now = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    cutoff = now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    cond = F.col(ts_col) >= cutoff
    if until is not None:
        cond = cond & (F.col(ts_col) < as_timestamp(until))
    return df.filter(cond)


def prune_landing_days(landing: DataFrame, since: str | dt.datetime | Column) -> DataFrame:
    """Partition filter on the stored ``event_date`` for reads of a landing table.

    Valid only for landing tables written by this package's ingest, where the
    stored date is null or the UTC date of ``event_ts``; rows with a null date
    are kept. Combine with an ``event_ts`` filter.
    """
    return landing.filter(
        (F.col("event_date") >= F.to_date(as_timestamp(since))) | F.col("event_date").isNull()
    )


def derive_event_date(events: DataFrame) -> DataFrame:
    """The ingest transform: set ``event_date`` to the UTC date of ``event_ts`` when known.

    Rows without a timestamp keep their stored date (null when absent).
    """
    stored = F.col("event_date") if "event_date" in events.columns else F.lit(None).cast("date")
    return events.withColumn("event_date", F.coalesce(F.to_date("event_ts"), stored))


def curated_from_json_payload(landing: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Curated columns from a landing table whose payload is JSON text or a variant.

    Fields are read by name (``try_variant_get``), prices as double and
    quantity as bigint; the stored ``event_date`` is kept as it is.
    """
    dtype = dict(landing.dtypes)[payload_col]
    payload = F.col(payload_col) if dtype == "variant" else F.try_parse_json(F.col(payload_col))
    types = {"unit_price": "double", "quantity": "bigint", "total_price": "double"}
    return landing.select(
        "event_id", "source", "event_ts", "event_date", F.col("entity_id").alias("buyer_id"),
        *[F.try_variant_get(payload, f"$.{name}", types.get(name, "string")).alias(name) for name in _PAYLOAD_OUT],
    )


def head_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows as a preview; repeatable only when ``order_by`` is given.

    ``n = 0`` means no cap. With ``order_by`` Spark keeps a per-task top-n.
    """
    if n <= 0:
        return df
    return (df.orderBy(*order_by) if order_by else df).limit(n)
