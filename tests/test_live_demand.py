"""Streams that remember: purchases without copies and live demand forecasts."""

import pytest
from pyspark.sql import functions as F

from salescope.plans import models as model_jobs
from salescope.plans import streams
from salescope.sources import landing, tables
from salescope.streaming import live, scoring, unique
from tests.oracle import assert_matches, assert_rows_close
from tests.test_streams import _split_events, _stop_after

SLOWLY = {"processingTime": "0 seconds"}


def test_unique_purchases_match_sql(spark, odd):
    assert_matches(streams.stream_unique_purchases(spark, odd), odd, streams.STREAM_UNIQUE_PURCHASES_SQL)


def test_copies_are_known_after_a_restart(spark, odd, tmp_path):
    """Every purchase comes twice, in another order and in other micro-batches, with a restart in between."""
    stored = spark.read.parquet(f"{odd}/purchase_events.parquet")
    src, out, ckpt = (str(tmp_path / name) for name in ("events", "out", "ckpt"))
    stored.union(stored.withColumn("event_date", F.lit(None).cast("date"))).repartition(4, F.rand(3)).write.parquet(src)
    first = unique.start_unique_purchases(live.event_stream(spark, src, max_files=1), out, ckpt, SLOWLY)
    _stop_after(first, 2)
    assert landing.read_landing(spark, out).count() > 0
    unique.start_unique_purchases(live.event_stream(spark, src, max_files=1), out, ckpt, {"availableNow": True}).awaitTermination()
    assert_matches(landing.read_landing(spark, out), odd, streams.STREAM_UNIQUE_PURCHASES_SQL)


def test_missing_payload_is_no_payload_of_nulls(spark):
    """Made-up purchases that differ in one place only."""
    schema = "event_id string, source string, event_ts timestamp, entity_id string, payload " + landing.LANDING_SCHEMA["payload"].dataType.simpleString()
    empty = (None,) * len(landing.LANDING_SCHEMA["payload"].dataType)
    zero = tuple(0.0 if f.name == "unit_price" else None for f in landing.LANDING_SCHEMA["payload"].dataType)
    rows = [("a", None, None, None, None), ("a", None, None, None, empty), ("a", "", None, None, empty), ("a", None, None, "", empty),
            ("a", None, None, None, zero), ("a", None, None, None, tuple(-v if v == 0.0 else v for v in zero))]
    found = spark.createDataFrame(rows, schema).select(unique.purchase_digest().alias("d")).distinct().count()
    assert found == len(rows) - 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_live_forecasts_equal_the_batch_forecast(spark, request, tmp_path, folder):
    tables_dir = request.getfixturevalue(folder)
    days = model_jobs.game_days(spark, tables_dir)
    path = model_jobs.save_demand_model(spark, days)
    src, out, ckpt = _split_events(spark, tables_dir, tmp_path, 4), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start(trigger):
        return scoring.start_demand_scoring(live.event_stream(spark, src, max_files=1), tables.catalog_signals(spark, tables_dir), path, out, ckpt,
                                            "2025-03-15", "2025-03-31", trigger)

    _stop_after(start(SLOWLY), 2)
    start({"availableNow": True}).awaitTermination()
    got = scoring.read_predictions(spark, out).persist()
    # The games and days that must have a forecast, from the tables alone.
    assert_matches(got.select("appid", "day", "signal_date", "units"), tables_dir, """
        WITH s AS (SELECT payload.game_id AS game_id, CAST(event_ts AS DATE) AS day, coalesce(sum(payload.quantity), 0)::BIGINT AS units
                   FROM purchase_events WHERE CAST(event_ts AS DATE) BETWEEN '2025-03-15' AND '2025-03-31' GROUP BY 1, 2)
        SELECT c.appid, s.day, max(c.snapshot_date) AS signal_date, any_value(s.units) AS units
        FROM s JOIN catalog_signals c ON CAST(c.appid AS VARCHAR) = s.game_id AND c.snapshot_date <= s.day GROUP BY 1, 2""")
    batch = model_jobs.models.forecast(model_jobs.models.load_model(path), days.where("day >= '2025-03-15' and purchases > 0"))
    same = got.where("signal_date = day").select("appid", "day", "prediction")
    assert same.count() > 0
    assert_rows_close(same.collect(), batch.collect())
