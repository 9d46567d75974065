import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.plans import ingest as jobs
from salescope.schemas import LANDING_COLUMNS
from salescope.sources import landing
from salescope.streaming import ingest
from tests.msgref import classify
from tests.oracle import assert_matches, assert_rows_close, normalize


def _messages(tables_dir):
    return pd.read_parquet(f"{tables_dir}/purchase_messages.parquet")


def _expected_landing(tables_dir):
    out = []
    for data in _messages(tables_dir)["data"]:
        reason, row = classify(data)
        if reason is None:
            out.append(row)
    return out


def _rows(df):
    return normalize(df.select(*LANDING_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_matches_reference(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    msgs = _messages(tables_dir)
    want = []
    for r in msgs.itertuples():
        reason, _ = classify(r.data)
        if reason is not None:
            want.append((r.message_id, r.data, reason))
    got = jobs.quarantine_bad_messages(spark, tables_dir).select("message_id", "raw", "reason").collect()
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_ingest_matches_reference(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = jobs.ingest_purchase_stream(spark, tables_dir)
    assert _rows(got) == normalize(_expected_landing(tables_dir))


def test_landed_plus_quarantined_is_everything(spark, odd):
    n = len(_messages(odd))
    landed = jobs.ingest_purchase_stream(spark, odd).count()
    bad = jobs.quarantine_bad_messages(spark, odd).count()
    assert landed + bad == n


def test_stream_restart_neither_repeats_nor_loses(spark, odd, tmp_path):
    """Split the topic into files, stop after two micro-batches, restart, compare with batch."""
    src = tmp_path / "topic"
    msgs = spark.read.parquet(f"{odd}/purchase_messages.parquet")
    msgs.repartition(6).write.parquet(str(src))
    land, quarantine, ckpt = str(tmp_path / "landing"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt")
    stream = ingest.message_stream(spark, str(src), max_files=1)
    first = ingest.start_ingest(stream, land, quarantine, ckpt, trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None or first.lastProgress.get("batchId", 0) < 1:
        first.awaitTermination(1)
    first.stop()
    second = ingest.start_ingest(ingest.message_stream(spark, str(src), max_files=1), land, quarantine, ckpt,
                                 trigger={"availableNow": True})
    second.awaitTermination()
    # Replaying an already committed batch id rewrites the same partitions.
    ingest.process_batch(spark.read.parquet(str(src)).limit(0), 0, land, quarantine)
    assert _rows(landing.read_landing(spark, land)) == normalize(_expected_landing(odd))
    assert ingest.read_quarantine(spark, quarantine).count() + landing.read_landing(spark, land).count() == msgs.count()


def test_replayed_batch_is_idempotent(spark, odd, tmp_path):
    land, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    msgs = spark.read.parquet(f"{odd}/purchase_messages.parquet")
    landing.create_landing_table(spark, land)
    for _ in range(2):
        ingest.process_batch(msgs, 7, land, quarantine)
    assert landing.read_landing(spark, land).count() == len(_expected_landing(odd))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_replaces_days(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = jobs.backfill_landing_days(spark, tables_dir)
    days = {pd.Timestamp(d).date() for d in jobs.BACKFILL_DAYS}
    want = [r for r in _expected_landing(tables_dir) if r[4] in days]
    assert _rows(got) == normalize(want)


def test_backfill_keeps_other_days(spark, odd, tmp_path):
    land, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    msgs = spark.read.parquet(f"{odd}/purchase_messages.parquet")
    landing.create_landing_table(spark, land)
    ingest.process_batch(msgs, 0, land, quarantine)
    ingest.process_batch(msgs, 1, land, quarantine)  # every day now holds two copies
    ingest.backfill_days(spark, msgs, jobs.BACKFILL_DAYS, land, quarantine)
    expected = _expected_landing(odd)
    days = {pd.Timestamp(d).date() for d in jobs.BACKFILL_DAYS}
    want = [r for r in expected if r[4] in days] + [r for r in expected if r[4] not in days] * 2
    assert _rows(landing.read_landing(spark, land)) == normalize(want)


def test_ingest_health(spark, odd):
    msgs = _messages(odd)
    rows = {}
    for r in msgs.itertuples():
        reason, landed = classify(r.data)
        hour = r.publish_time.tz_convert("UTC").tz_localize(None).floor("h")
        e = rows.setdefault(hour, {"n": 0, "bad": 0, "delays": []})
        e["n"] += 1
        e["bad"] += reason is not None
        if reason is None and landed[2] is not None:
            pub = r.publish_time.tz_convert("UTC").tz_localize(None).to_pydatetime()
            e["delays"].append((pub - landed[2]).total_seconds())
    want = []
    for hour, e in rows.items():
        d = pd.Series(e["delays"], dtype=float)
        want.append((hour.to_pydatetime(), e["n"], e["bad"], e["bad"] / e["n"],
                     d.quantile(0.5) if len(d) else None, d.quantile(0.95) if len(d) else None,
                     d.max() if len(d) else None))
    assert_rows_close(jobs.ingest_health(spark, odd).collect(), want, 1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payload_checks_and_envelope_and_rollup(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(jobs.payload_checks(spark, tables_dir), tables_dir, jobs.PAYLOAD_CHECKS_SQL)
    assert_matches(jobs.purchase_envelope(spark, tables_dir), tables_dir, jobs.PURCHASE_ENVELOPE_SQL)
    assert_matches(jobs.daily_sales_rollup(spark, tables_dir), tables_dir, jobs.DAILY_SALES_ROLLUP_SQL)


def test_envelope_rounds_printed_decimals(spark):
    # Made-up sale rows with prices on rounding edges.
    df = spark.createDataFrame(
        [("e1", 2.675, 1), ("e2", 1.005, 3), ("e3", None, 2), ("e4", 0.125, None)],
        "event_id string, unit_price double, quantity bigint",
    ).select("event_id", F.current_timestamp().alias("event_ts"), F.lit("u").alias("buyer_id"),
             *[F.lit(None).cast("string").alias(c) for c in ["game_id", "game_name", "platform", "genre", "publisher", "currency", "region"]],
             "unit_price", "quantity", F.lit(None).cast("double").alias("total_price"))
    from salescope.operators.export import envelope
    got = {r.event_id: r.payload.total_price for r in envelope(df).collect()}
    assert got == {"e1": 2.68, "e2": 3.02, "e3": None, "e4": None}


def test_export_round_trips_through_ingest(spark, odd):
    exported = jobs.purchase_event_export(spark, odd)
    msgs = exported.select(F.col("event_id").alias("message_id"), F.current_timestamp().alias("publish_time"),
                           F.lit(1).alias("delivery_attempt"), F.col("message").alias("data"))
    from salescope.functions.messages import classify_messages, landed_rows
    back = landed_rows(classify_messages(msgs))
    original = spark.read.parquet(f"{odd}/purchase_events.parquet").withColumn("event_date", F.to_date("event_ts"))
    # event_ts is exported without fractions of a second.
    original = original.withColumn("event_ts", F.date_trunc("second", "event_ts"))
    with_payload = original.filter(F.col("payload").isNotNull())
    assert _rows(back) == _rows(with_payload)
    sample = json.loads(exported.filter(F.col("message").contains("null")).first().message)
    assert set(sample) == {"event_id", "source", "event_ts", "entity_id", "payload"}


def test_landing_compaction_keeps_rows(spark, odd):
    from salescope.sources.landing import batches_per_day
    got = jobs.landing_compaction(spark, odd)
    assert _rows(got) == normalize(_expected_landing(odd))
    # The job's own landing folder is the newest compaction run below the checkpoint root.
    import glob
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    run = max(glob.glob(f"{root}/compaction-*"), key=lambda p: __import__("os").path.getmtime(p))
    per_day = {r.event_date: r.batches for r in batches_per_day(spark, f"{run}/landing").collect()}
    days = [pd.Timestamp(d).date() for d in jobs.BACKFILL_DAYS]
    assert all(per_day[d] == 1 for d in days if d in per_day)
    assert max(v for d, v in per_day.items() if d not in days) > 1
