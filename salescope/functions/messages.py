"""Validate raw purchase messages and convert them to landing rows.

A message body is UTF-8 JSON text. Each message is either landed or
quarantined with exactly one reason, the first that applies:

``malformed_json``
    not exactly one JSON object with double-quoted keys and strings (empty
    text, ``null``, arrays, single quotes, truncation, trailing text);
``healthcheck``
    the object has a top-level ``healthcheck`` key (producer start-up ping);
``missing_field``
    ``event_id`` absent or null, or ``payload`` absent or not an object;
``bad_timestamp``
    ``event_ts`` is neither null/absent/empty text/0, a JSON number (epoch
    milliseconds) nor valid ISO-8601 date-time text;
``bad_number``
    ``quantity`` is neither an integral number nor digit-only text, or does
    not fit 64 bits, or a price is neither a number nor numeric text.

Parsing uses ``try_parse_json`` (a variant) so key order is irrelevant and
escapes are decoded; everything stays in built-in expressions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.timeparse import ISO_DATETIME, epoch_millis_to_timestamp, iso_text_to_timestamp
from salescope.schemas import LANDING_COLUMNS, PAYLOAD_FIELDS

REASONS = ["malformed_json", "healthcheck", "missing_field", "bad_timestamp", "bad_number"]

_NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_SENTINEL = 0
_OBSERVATIONS = itertools.count()
# Text fields are read as strings in the same cast (any JSON value converts);
# fields whose JSON type decides validity stay variants.
_TOP_STRUCT = (
    "struct<event_id:string,source:string,entity_id:string,event_ts:variant,payload:variant,healthcheck:variant>"
)
_NUMBER_FIELDS = ("unit_price", "quantity", "total_price")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | F.startswith(t, F.lit("DECIMAL"))


def classify_messages(messages: DataFrame, column: str = "data") -> DataFrame:
    """Add ``reason`` (null when the message lands) and the landing columns.

    The body is parsed once, wrapped as ``[body, 0]``: a body that is exactly
    one JSON value yields a two-element array ending in the sentinel, while
    trailing text, a second object or a stray bracket either fails to parse
    or changes the array. Top-level and payload fields are then read with
    one struct cast each. Works the same on a batch and on a micro-batch.
    """
    # An object that repeats a key is still one object; its last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit(f",{_SENTINEL}]")))
    stage = messages.withColumn("_w", wrapped)
    w = F.col("_w")
    single = (
        w.isNotNull()
        & F.coalesce(F.try_variant_get(w, "$[1]", "int") == _SENTINEL, F.lit(False))
        & F.try_variant_get(w, "$[2]", "variant").isNull()
    )
    stage = stage.select("*", single.alias("_single"), F.try_variant_get(w, "$[0]", _TOP_STRUCT).alias("_o"))
    payload_struct = "struct<" + ",".join(
        f"{name}:{'variant' if name in _NUMBER_FIELDS else 'string'}" for name, _ in PAYLOAD_FIELDS
    ) + ">"
    stage = stage.select("*", F.try_variant_get(F.col("_o.payload"), "$", payload_struct).alias("_p"))

    def typed(path: str) -> list[Column]:
        fv = F.col(path)
        return [
            F.schema_of_variant(fv).alias(f"{path.replace('.', '_')}_t"),
            F.try_variant_get(fv, "$", "string").alias(f"{path.replace('.', '_')}_s"),
            F.try_variant_get(fv, "$", "double").alias(f"{path.replace('.', '_')}_d"),
            F.try_variant_get(fv, "$", "bigint").alias(f"{path.replace('.', '_')}_i"),
        ]

    stage = stage.select(
        "*", *typed("_o.event_ts"), *typed("_p.quantity"), *typed("_p.unit_price"), *typed("_p.total_price")
    )

    ts_t, ts_text, ts_num = F.col("_o_event_ts_t"), F.col("_o_event_ts_s"), F.col("_o_event_ts_d")
    ts_from_text = iso_text_to_timestamp(ts_text)
    stage = stage.withColumn("_ts_text_parsed", F.when(ts_t == "STRING", ts_from_text))
    parsed_text = F.col("_ts_text_parsed")
    event_ts = (
        F.when(F.col("_o.event_ts").isNull() | (ts_t == "VOID"), None)
        .when(_is_number(ts_t), F.when(ts_num != 0, epoch_millis_to_timestamp(ts_num)))
        .when(ts_t == "STRING", F.when(ts_text != "", parsed_text))
    )
    ts_bad = (
        F.col("_o.event_ts").isNotNull()
        & (ts_t != "VOID")
        & ~_is_number(ts_t)
        & ~((ts_t == "STRING") & ((ts_text == "") | (ts_text.rlike(ISO_DATETIME) & parsed_text.isNotNull())))
    )

    def number_field(name: str, integral: bool) -> tuple[Column, Column]:
        present = F.col(f"_p.{name}").isNotNull()
        ft, text, dbl, whole = (F.col(f"_p_{name}_{k}") for k in ("t", "s", "d", "i"))
        if integral:
            # Read as a 64-bit integer, because a double alters those above 2**53.
            ok_number = _is_number(ft) & whole.isNotNull() & (dbl % 1 == 0)
            ok_text = (ft == "STRING") & text.rlike(r"^[0-9]+$") & text.try_cast("bigint").isNotNull()
            value = F.when(ok_number, whole).when(ok_text, text.try_cast("bigint"))
        else:
            ok_number = _is_number(ft)
            ok_text = (ft == "STRING") & text.rlike(_NUMERIC_TEXT)
            value = F.when(ok_number, dbl).when(ok_text, F.trim(text).try_cast("double"))
        bad = present & (ft != "VOID") & ~ok_number & ~ok_text
        return value, bad

    quantity, quantity_bad = number_field("quantity", True)
    unit_price, unit_bad = number_field("unit_price", False)
    total_price, total_bad = number_field("total_price", False)

    event_id = F.col("_o.event_id")
    reason = (
        F.when(~F.col("_single") | F.col("_o").isNull(), "malformed_json")
        .when(F.col("_o.healthcheck").isNotNull(), "healthcheck")
        .when(event_id.isNull() | F.col("_p").isNull(), "missing_field")
        .when(ts_bad, "bad_timestamp")
        .when(quantity_bad | unit_bad | total_bad, "bad_number")
    )

    payload_cols = []
    for name, _ in PAYLOAD_FIELDS:
        if name == "quantity":
            payload_cols.append(quantity.alias(name))
        elif name == "unit_price":
            payload_cols.append(unit_price.alias(name))
        elif name == "total_price":
            payload_cols.append(total_price.alias(name))
        else:
            payload_cols.append(F.col(f"_p.{name}").alias(name))

    helpers = [c for c in stage.columns if c.startswith("_") and c not in messages.columns]
    out = stage.select(
        "*",
        reason.alias("reason"),
        event_id.alias("event_id"),
        F.col("_o.source").alias("source"),
        event_ts.alias("event_ts"),
        F.col("_o.entity_id").alias("entity_id"),
        F.struct(*payload_cols).alias("payload"),
    ).drop(*helpers).withColumn("event_date", F.to_date("event_ts"))
    # Per-batch counts of messages and rejects. The metrics node also keeps
    # later filters on ``reason`` from being pushed into the parsing stages,
    # where Catalyst would inline (and repeat) the JSON parse for every use.
    name = f"message_classification_{next(_OBSERVATIONS)}"
    return out.observe(
        name, F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )


def landed_rows(classified: DataFrame) -> DataFrame:
    """Accepted messages in the landing layout."""
    return classified.filter(F.col("reason").isNull()).select(*LANDING_COLUMNS)


def landed_json_rows(classified: DataFrame, column: str = "data") -> DataFrame:
    """The messages that land, with ``payload`` as it arrived (a variant) instead of typed fields.

    Such a table keeps fields that the store adds later, at the price of
    reading them by name.
    """
    payload = F.variant_get(F.parse_json(column), "$.payload", "variant").alias("payload")
    return classified.filter(F.col("reason").isNull()).select("event_id", "source", "event_ts", "entity_id", "event_date", payload)


def quarantined_rows(classified: DataFrame, column: str = "data") -> DataFrame:
    """Rejected messages with their raw text and reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "delivery_attempt", F.col(column).alias("raw"), "reason"
    )
