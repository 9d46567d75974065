"""Extreme values, empty results and tables stored as folders."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salescope.functions.lists import parse_list
from salescope.functions.messages import classify_messages
from salescope.operators.curated import curated_purchases
from salescope.operators.export import envelope, materialize_daily_rollup
from salescope.plans import ingest as ingest_plans
from salescope.plans import streams
from salescope.schemas import MESSAGE_SCHEMA
from salescope.streaming import ingest, live

NOW = dt.datetime(2025, 3, 31, 12)


def _messages(spark, bodies):
    # Invented messages with values no shop would send.
    return spark.createDataFrame([(f"m{i}", NOW, 1, b) for i, b in enumerate(bodies)], MESSAGE_SCHEMA)


def _body(quantity="1", event_ts="1743422400000", more=""):
    return f'{{"event_id": "e", "event_ts": {event_ts}, {more} "payload": {{"type": "purchase", "quantity": {quantity}}}}}'


def test_extreme_numbers_and_repeated_keys(spark):
    bodies = [_body(event_ts="1e17"), _body(quantity="9007199254740993"), _body(more='"source": "a", "source": "b",'), _body(quantity='"99999999999999999999"')]
    rows = {r.message_id: r for r in classify_messages(_messages(spark, bodies)).collect()}
    assert [rows[f"m{i}"].reason for i in range(4)] == [None, None, None, "bad_number"]
    assert rows["m0"].event_ts is None
    assert rows["m1"].payload.quantity == 9007199254740993
    assert rows["m2"].source == "b"


def test_clean_topic_has_an_empty_quarantine(spark, tmp_path):
    _messages(spark, [_body()]).write.parquet(str(tmp_path / "purchase_messages.parquet"))
    assert ingest_plans.quarantine_bad_messages(spark, str(tmp_path)).count() == 0
    assert streams.stream_dead_letter_counts(spark, str(tmp_path)).count() == 0
    assert ingest_plans.ingest_purchase_stream(spark, str(tmp_path)).count() == 1


def test_long_list_texts(spark):
    item, many = "x" * 1_000_000, [f"label {i}" for i in range(50_000)]
    rows = spark.createDataFrame([(1, f"['{item}']"), (2, json.dumps(many))], "id int, text string")
    got = {r.id: r.items for r in rows.repartition(2).select("id", parse_list("text").alias("items")).collect()}
    assert got == {1: [item], 2: many}


def test_stream_reads_a_table_stored_as_a_folder(spark, odd, tmp_path):
    events = spark.read.parquet(f"{odd}/purchase_events.parquet")
    events.repartition(3).write.parquet(str(tmp_path / "purchase_events.parquet"))
    want = streams.live_minute_series_stream(spark, odd).select("minute", "purchases")
    got = streams.live_minute_series_stream(spark, str(tmp_path)).select("minute", "purchases")
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_breakdowns_within_a_minute(spark, odd, tmp_path):
    events = spark.read.parquet(f"{odd}/purchase_events.parquet")
    live.minute_partials(events).write.parquet(str(tmp_path / "partials"))
    as_of = events.where("event_ts is not null").agg(F.max("event_ts")).first()[0].replace(second=37)
    moment = as_of.strftime("%Y-%m-%d %H:%M:%S")
    got = live.read_breakdowns(spark, str(tmp_path / "partials"), moment, 6000, events).where("view = 'region'").agg(F.sum("purchases")).first()[0]
    assert got == events.where(F.col("event_ts") >= F.expr(f"timestamp'{moment}' - interval 6000 minutes")).count()
    with pytest.raises(ValueError):
        live.read_breakdowns(spark, str(tmp_path / "partials"), moment)


def test_extreme_prices(spark, odd):
    sales = curated_purchases(spark.read.parquet(f"{odd}/purchase_events.parquet")).limit(3).withColumn("quantity", F.lit(2).cast("bigint"))
    for price, want in ((1e25, "2e+25"), (float("nan"), "nan"), (2.675, "5.35")):
        totals = [r.payload.total_price for r in envelope(sales.withColumn("unit_price", F.lit(price))).collect()]
        assert list(map(str, totals)) == [want] * 3


def test_rollup_rerun_removes_an_emptied_day(spark, odd, tmp_path):
    sales = curated_purchases(spark.read.parquet(f"{odd}/purchase_events.parquet"))
    path, day = str(tmp_path / "rollup"), "2025-03-30"
    materialize_daily_rollup(sales, path)
    before = spark.read.parquet(path).where(F.col("event_date") != day).count()
    materialize_daily_rollup(sales.where(F.to_date("event_ts") != day), path, [day])
    after = spark.read.parquet(path)
    assert after.where(F.col("event_date") == day).count() == 0 and after.count() == before


def test_backfill_leaves_the_quarantine_alone(spark, tmp_path):
    messages = _messages(spark, [_body(), "not json"])
    land, bad = str(tmp_path / "land"), str(tmp_path / "bad")
    ingest.process_batch(messages, 0, land, bad)
    ingest.backfill_days(spark, messages, ["2025-03-31"], land)
    assert ingest.read_quarantine(spark, bad).count() == 1
