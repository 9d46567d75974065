"""Price periods and purchase sequences on small cases with known answers."""

import datetime as dt

from salescope.operators import catalog, demand


def test_price_periods_end_at_gaps_and_changes(spark):
    days = [dt.date(2025, 1, d) for d in (6, 13, 20, 27)]
    nan = float("nan")
    rows = [(days[0], 1, 5.0, 0), (days[1], 1, 5.0, 0), (days[3], 1, 5.0, 0), (days[3], 1, 5.0, 0),
            (days[0], 2, nan, None), (days[1], 2, None, None), (days[2], 2, 3.0, None), (days[2], 2, nan, 10), (days[3], 2, 3.0, None)]
    got = catalog.price_periods(spark.createDataFrame(rows, "snapshot_date date, appid long, price double, discount long"))
    assert {(r.appid, r.valid_from, r.valid_to, r.price, r.discount, r.snapshots) for r in got.collect()} == {
        (1, days[0], days[2], 5.0, 0, 2), (1, days[3], None, 5.0, 0, 1),
        (2, days[0], days[2], None, None, 2), (2, days[2], days[3], 3.0, 10, 1), (2, days[3], None, 3.0, None, 1)}


def test_next_games_ignore_copies(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [("a", "x", at, "1"), ("a", "x", at, "1"), ("a", "y", at, "2"), ("a", "x", at, "3"), ("a", "y", at, "4"),
            ("b", "x", at, "5"), ("b", "z", at, "6"), ("b", None, at, "7"), (None, "y", at, "8"), ("b", "y", None, "9")]
    df = spark.createDataFrame(rows, "buyer_id string, game_id string, event_ts timestamp, event_id string")
    for given in (df, df.union(df).repartition(3)):
        assert {tuple(r) for r in demand.next_games(given).collect()} == {("x", "y", 2, 1, 2 / 3), ("x", "z", 1, 1, 1 / 3), ("y", "x", 1, 1, 1.0)}
