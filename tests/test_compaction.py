"""Compaction while a stream goes on writing: nothing is lost, nothing counts twice."""

from pyspark.sql import functions as F

from salescope.sources import landing
from salescope.streaming import live
from salescope.streaming.totals_store import TotalsStore, batch_totals
from tests.oracle import assert_rows_close

DAY = "2025-03-30"


def _parts(spark, folder, n):
    events = spark.read.parquet(f"{folder}/purchase_events.parquet")
    return [events.where(F.pmod(F.hash("event_id"), F.lit(n)) == k) for k in range(n)]


def test_totals_stay_whatever_is_compacted(spark, odd, tmp_path):
    parts = _parts(spark, odd, 4)
    want = batch_totals(spark.read.parquet(f"{odd}/purchase_events.parquet")).collect()
    store = TotalsStore(spark, str(tmp_path / "totals"))
    assert store.read().count() == 0 and not store.compact()
    store.write(parts[0], 0)
    assert not store.compact()  # the only batch may still be in writing
    store.write(parts[1], 1)
    store.write(parts[2], 2)

    # A compaction that is cut off before it is recorded has no effect.
    broken = TotalsStore(spark, store.path)
    broken._record = lambda *_: (_ for _ in ()).throw(RuntimeError("cut off"))
    before = store.read().collect()
    try:
        broken.compact()
    except RuntimeError:
        pass
    assert_rows_close(store.read().collect(), before)

    # A batch lands while the next compaction runs, and the newest merged one is written again after a crash.
    record = store._record
    store._record = lambda *entry: (store.write(parts[3], 3), record(*entry))
    assert store.compact()
    store._record = record
    store.write(parts[1], 1)
    store.write(parts[3], 3)
    assert_rows_close(store.read().collect(), want)
    assert store.compact() and not store.compact()
    assert_rows_close(store.read().collect(), want)
    batches = store._state()[1].select("batch_id").distinct().collect()
    assert [r.batch_id for r in batches] == [3]  # readers skip all merged batches


def _land_meanwhile(monkeypatch, land):
    swap = landing.swap_batches

    def late(*args):
        land()
        swap(*args)

    monkeypatch.setattr(landing, "swap_batches", late)


def test_landed_rows_stay_that_arrive_during_compaction(spark, odd, tmp_path, monkeypatch):
    parts, path = _parts(spark, odd, 4), str(tmp_path / "landing")
    landing.create_landing_table(spark, path)
    for k in range(3):
        landing.write_batch(parts[k], path, k)
    _land_meanwhile(monkeypatch, lambda: landing.write_batch(parts[3], path, 3))
    landing.compact_days(spark, path, [DAY, "2025-03-31"], str(tmp_path / "staging"), -2, before_batch=2)
    stored = spark.read.schema(landing.STORED_SCHEMA).parquet(path)
    assert_rows_close(stored.select(*landing.LANDING_COLUMNS).collect(), spark.read.parquet(f"{odd}/purchase_events.parquet").select(*landing.LANDING_COLUMNS).collect())
    batches = {r[0] for r in stored.where(F.col("event_date") == DAY).select(landing.INGEST_BATCH_COLUMN).distinct().collect()}
    assert batches == {-2, 2, 3}


def test_partials_stay_that_arrive_during_compaction(spark, odd, tmp_path, monkeypatch):
    parts, path = _parts(spark, odd, 3), str(tmp_path / "partials")
    for k in range(2):
        live.write_batch(live.minute_partials(parts[k]), k, path, ("day",))
    _land_meanwhile(monkeypatch, lambda: live.write_batch(live.minute_partials(parts[2]), 2, path, ("day",)))
    live.compact_partials(spark, path, [DAY], str(tmp_path / "staging"))
    sums = [F.sum("purchases").alias("n"), F.sum("revenue").alias("r")]
    keys = ["minute", "view", "key"]
    want = live.minute_partials(spark.read.parquet(f"{odd}/purchase_events.parquet"))
    assert_rows_close(spark.read.parquet(path).groupBy(*keys).agg(*sums).collect(), want.groupBy(*keys).agg(*sums).collect())
