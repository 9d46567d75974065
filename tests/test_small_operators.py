import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salescope.operators import curated, enrich, export
from salescope.operators.models import FORECAST_FEATURES, prepare_features, fit_demand_model
from salescope.operators.running import sums_before
from salescope.plans import ingest as ingest_jobs
from salescope.plans import sales
from salescope.streaming import ingest, live, scoring
from tests.oracle import assert_rows_close


def test_derive_event_date_keeps_stored_when_no_timestamp(spark):
    # Made-up landing rows: one with a timestamp, two without.
    df = spark.createDataFrame(
        [("a", dt.datetime(2025, 3, 30, 23, 59, 59), dt.date(2025, 3, 1)), ("b", None, dt.date(2025, 2, 10)), ("c", None, None)],
        "event_id string, event_ts timestamp, event_date date",
    )
    got = {r.event_id: r.event_date for r in curated.derive_event_date(df).collect()}
    assert got == {"a": dt.date(2025, 3, 30), "b": dt.date(2025, 2, 10), "c": None}


def test_curated_from_json_payload_matches_struct_payload(spark, odd):
    landing = spark.read.parquet(f"{odd}/purchase_events.parquet")
    as_json = landing.withColumn("payload", F.to_json("payload"))
    got = curated.curated_from_json_payload(as_json).collect()
    want = curated.curated_stored_date(landing).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_head_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "x")
    assert [r.x for r in curated.head_rows(df, 5, ["x"]).collect()] == [0, 1, 2, 3, 4]
    assert curated.head_rows(df, 0).count() == 100


def test_streaming_message_export_round_trips(spark, odd, tmp_path):
    out, ckpt = str(tmp_path / "messages"), str(tmp_path / "ckpt")
    q = ingest.start_message_export(live.event_stream(spark, odd, "purchase_events.parquet"), out, ckpt, {"availableNow": True})
    q.awaitTermination()
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(lines) == spark.read.parquet(f"{odd}/purchase_events.parquet").count()
    assert all(set(m) == {"event_id", "source", "event_ts", "entity_id", "payload"} for m in lines)


def test_stream_scoring_with_saved_model(spark, sf001, tmp_path):
    days = sales.game_day_features(spark, sf001)
    model = fit_demand_model(days.filter(F.col("day") < F.lit("2025-03-15").cast("date")))
    model.write().overwrite().save(str(tmp_path / "model"))
    src = tmp_path / "days"
    days.repartition(3).write.parquet(str(src))
    stream = spark.readStream.schema(days.schema).parquet(str(src))
    q = scoring.start_scoring(stream, str(tmp_path / "model"), lambda b: prepare_features(b, FORECAST_FEATURES),
                              str(tmp_path / "pred"), str(tmp_path / "ckpt"), keep=["appid", "day"], trigger={"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "pred")).count() == days.count()


def test_payload_key_checks(spark):
    from salescope.operators.quality import payload_key_checks
    full = json.dumps({k: None for k in ["type", "game_id", "game_name", "platform", "genre", "publisher",
                                         "unit_price", "quantity", "total_price", "currency", "region"]})
    # Made-up payload texts: complete, missing fields, an extra field, not an object, null.
    extra = full[:-1] + ', "discount": 5}'
    df = spark.createDataFrame([(full,), ('{"type": "purchase"}',), (extra,), ("[1, 2]",), (None,)], "payload string")
    got = {r.check: (r.failed, r.total) for r in payload_key_checks(df).collect()}
    assert got == {"payload_not_object": (1, 5), "payload_missing_keys": (1, 5), "payload_extra_keys": (1, 5)}


def test_text_message_source_feeds_ingest(spark, odd, tmp_path):
    src = tmp_path / "bodies"
    spark.read.parquet(f"{odd}/purchase_messages.parquet").select("data").write.text(str(src))
    stream = ingest.raw_message_stream(spark, "text", str(src))
    land, quarantine, ckpt = str(tmp_path / "landing"), str(tmp_path / "q"), str(tmp_path / "c")
    ingest.start_ingest(stream, land, quarantine, ckpt, trigger={"availableNow": True}).awaitTermination()
    from salescope.sources import landing
    total = spark.read.parquet(f"{odd}/purchase_messages.parquet").count()
    assert landing.read_landing(spark, land).count() + ingest.read_quarantine(spark, quarantine).count() == total


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_json_landing_table_reads_like_the_typed_one(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    typed = curated.curated_stored_date(ingest_jobs.ingest_purchase_stream(spark, tables_dir))
    assert_rows_close(ingest_jobs.curated_json_payload(spark, tables_dir).collect(), typed.collect())
    assert spark.table("curated_json_purchases").columns == typed.columns


def test_envelope_rounds_once(spark):
    rows = [(1.0049999, 1, 1.0), (2.675, 1, 2.68), (1.005, 3, 3.02), (0.335, 1, 0.34), (-2.675, 1, -2.68), (1.00499999999999, 1, 1.0), (1e12, 5, 5e12), (19.99, 10**12, 1999e10)]
    schema = ", ".join(f"{name} string" for name in ("event_id", "buyer_id", "game_id", "game_name", "platform", "genre", "publisher", "currency", "region"))
    sales = spark.createDataFrame([(p, q, *"abcdefghi") for p, q, _ in rows], f"unit_price double, quantity bigint, {schema}").withColumn("event_ts", F.current_timestamp())
    got = export.envelope(sales).select("payload.unit_price", "payload.quantity", "payload.total_price").collect()
    assert sorted(map(tuple, got)) == sorted(rows)


def test_equal_growth_shares_a_rank(spark):
    """Sums of equal prices in another order differ in the last digit."""
    growth = spark.createDataFrame([("w", "a", 0.1 + 0.2), ("w", "b", 0.3), ("w", "c", 0.1)], "week string, genre string, growth double")
    assert {r.genre: r.rank for r in enrich.trend_ranking(growth).collect()} == {"a": 1, "b": 1, "c": 3}


def test_running_sums_over_several_ranges(spark):
    rows = [(float(i), i % 7) for i in range(500)] + [(None, 3)]
    frame = spark.createDataFrame(rows, "z double, n long").repartition(6)
    with_null_first = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    for descending in (False, True):
        want, total = {}, 0
        for z, n in reversed(with_null_first) if descending else with_null_first:
            want[z] = total
            total += n
        got = sums_before(frame, "z", ["n"], descending).collect()
        assert {r.z: r.n_before for r in got} == want
