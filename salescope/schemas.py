"""Schemas of the purchase event, the landing table and the curated view."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of the purchase payload, in the producer's order.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", T.StringType()),
    ("game_id", T.StringType()),
    ("game_name", T.StringType()),
    ("platform", T.StringType()),
    ("genre", T.StringType()),
    ("publisher", T.StringType()),
    ("unit_price", T.DoubleType()),
    ("quantity", T.LongType()),
    ("total_price", T.DoubleType()),
    ("currency", T.StringType()),
    ("region", T.StringType()),
]

PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAYLOAD_FIELDS])

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("entity_id", T.StringType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("payload", PAYLOAD_SCHEMA, True),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# Partition sub-level written by each ingest micro-batch or backfill run.
INGEST_BATCH_COLUMN = "ingest_batch"

CURATED_COLUMNS = [
    "event_id", "source", "event_ts", "event_date", "buyer_id",
    "game_id", "game_name", "platform", "genre", "publisher",
    "unit_price", "quantity", "total_price", "currency", "region",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("delivery_attempt", T.IntegerType(), True),
        T.StructField("data", T.StringType(), True),
    ]
)

QUARANTINE_COLUMNS = ["message_id", "publish_time", "delivery_attempt", "raw", "reason"]

# The store dump's 47 catalog columns with their types.
CATALOG_DDL = (
    "appid bigint, name string, release_date string, required_age bigint, price double, "
    "dlc_count bigint, detailed_description string, about_the_game string, "
    "short_description string, reviews string, header_image string, website string, "
    "support_url string, support_email string, windows boolean, mac boolean, linux boolean, "
    "metacritic_score bigint, metacritic_url string, achievements bigint, "
    "recommendations bigint, notes string, supported_languages string, "
    "full_audio_languages string, packages string, developers string, publishers string, "
    "categories string, genres string, screenshots string, movies string, user_score bigint, "
    "score_rank double, positive bigint, negative bigint, estimated_owners string, "
    "average_playtime_forever bigint, average_playtime_2weeks bigint, "
    "median_playtime_forever bigint, median_playtime_2weeks bigint, discount bigint, "
    "peak_ccu bigint, tags string, pct_pos_total bigint, num_reviews_total bigint, "
    "pct_pos_recent bigint, num_reviews_recent bigint"
)
_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField(name, _SIMPLE_TYPES[kind], True)
        for name, kind in (item.split() for item in CATALOG_DDL.split(", "))
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
