import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.plans import streams
from salescope.streaming import live
from tests.msgref import classify
from tests.oracle import assert_matches, assert_rows_close

SQL_CASES = [
    (streams.live_minute_series_stream, streams.LIVE_MINUTE_SERIES_STREAM_SQL),
    (streams.stream_daily_game_revenue, streams.STREAM_DAILY_GAME_REVENUE_SQL),
    (streams.stream_rolling_demand, streams.STREAM_ROLLING_DEMAND_SQL),
    (streams.live_breakdowns_stream, streams.LIVE_BREAKDOWNS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_streams_match_sql(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def _split_events(spark, odd, tmp_path, parts=5):
    src = tmp_path / "events"
    # Files written in arrival order; later files hold late and redelivered rows too.
    spark.read.parquet(f"{odd}/purchase_events.parquet").repartition(parts).write.parquet(str(src))
    return str(src)


def _stop_after(query, batches):
    while query.lastProgress is None or query.lastProgress.get("batchId", 0) < batches - 1:
        query.awaitTermination(1)
    query.stop()


def test_keyed_totals_survive_restart(spark, odd, tmp_path):
    src = _split_events(spark, odd, tmp_path)
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    first = live.start_keyed_totals(live.minute_series(live.event_stream(spark, src, max_files=1)), out, ckpt,
                                    {"processingTime": "0 seconds"})
    _stop_after(first, 2)
    second = live.start_keyed_totals(live.minute_series(live.event_stream(spark, src, max_files=1)), out, ckpt,
                                     {"availableNow": True})
    second.awaitTermination()
    got = live.read_latest_totals(spark, out, ["minute"]).select("minute", "purchases", "revenue")
    assert_matches(got, odd, streams.LIVE_MINUTE_SERIES_STREAM_SQL)


def test_minute_partials_survive_restart(spark, odd, tmp_path):
    src = _split_events(spark, odd, tmp_path)
    out, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    first = live.start_minute_partials(live.event_stream(spark, src, max_files=1), out, ckpt, {"processingTime": "0 seconds"})
    _stop_after(first, 2)
    live.start_minute_partials(live.event_stream(spark, src, max_files=1), out, ckpt, {"availableNow": True}).awaitTermination()
    got = live.read_breakdowns(spark, out, "2025-03-31 22:00:00").select("view", "key", "purchases", "revenue")
    assert_matches(got, odd, streams.LIVE_BREAKDOWNS_STREAM_SQL)


def test_dead_letter_counts(spark, odd):
    msgs = pd.read_parquet(f"{odd}/purchase_messages.parquet")
    want = {}
    for r in msgs.itertuples():
        reason, _ = classify(r.data)
        if reason is not None:
            hour = r.publish_time.tz_convert("UTC").tz_localize(None).floor("h").to_pydatetime()
            want[(hour, reason)] = want.get((hour, reason), 0) + 1
    got = streams.stream_dead_letter_counts(spark, odd).collect()
    assert_rows_close(got, [(h, r, n) for (h, r), n in want.items()])


def test_stream_enrich_equals_batch(spark, odd):
    from salescope.plans import sales
    got = streams.stream_enrich_purchases(spark, odd).collect()
    want = sales.enrich_purchases(spark, odd).collect()
    assert_rows_close(got, want)


def test_compacting_partials_keeps_totals(spark, odd, tmp_path):
    src = _split_events(spark, odd, tmp_path)
    out, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    live.start_minute_partials(live.event_stream(spark, src, max_files=1), out, ckpt, {"availableNow": True}).awaitTermination()
    before = live.read_breakdowns(spark, out, "2025-03-31 22:00:00").collect()
    days = ["2025-03-30", "2025-03-31"]
    live.compact_partials(spark, out, days, str(tmp_path / "staging"))
    after = live.read_breakdowns(spark, out, "2025-03-31 22:00:00").collect()
    assert_rows_close(after, before)
    stored = spark.read.parquet(out)
    per_day = {r.day.isoformat(): r.n for r in stored.groupBy("day").agg(F.countDistinct("batch_id").alias("n")).collect()}
    assert all(per_day[d] == 1 for d in days if d in per_day)
