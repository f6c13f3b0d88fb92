"""Forecasts of trips per zone and hour."""

import datetime as dt
import random

from tripflow.plans import demand

FIRST = dt.datetime(2023, 10, 1)


def made_trips(rng, n):
    """Trips made up for the test: busy evenings, zone b three times as busy as a, some after FIRST."""
    for _ in range(n):
        at = FIRST + dt.timedelta(days=rng.randrange(-400, 5), hours=rng.choice([3, 17, 18, 18, 19]), minutes=rng.randrange(60))
        yield rng.choice("abbb"), at


def test_forecast(spark):
    trips = [*made_trips(random.Random(2), 6000), ("new", FIRST), (None, FIRST), ("a", None)]

    def run(rows):
        df = spark.createDataFrame(rows, "name string, trip_start_timestamp timestamp_ntz")
        return {(x.name, x.hour_start): tuple(x[2:]) for x in demand.forecast(df, FIRST, 96).collect()}

    found = run(trips)
    assert len(found) == 2 * 96
    for (name, at), (n_trips, baseline, predicted) in found.items():
        mine = [x for zone, x in trips if zone == name and x]
        assert n_trips == sum(at <= x < at + dt.timedelta(hours=1) for x in mine)
        recent = sum(x.hour == at.hour and FIRST - dt.timedelta(70) <= x < FIRST for x in mine)
        assert abs(baseline - recent / 70) < 1e-12
        assert predicted >= 0
    assert sum((p - n) ** 2 for n, _, p in found.values()) < sum((b - n) ** 2 for n, b, _ in found.values())
    history = run([x for x in trips if x[1] and x[1] < FIRST])
    assert {k: v[1:] for k, v in history.items()} == {k: v[1:] for k, v in found.items()}


def test_no_trips(spark):
    none = spark.createDataFrame([], "name string, trip_start_timestamp timestamp_ntz")
    assert demand.forecast(none, FIRST, 24).count() == 0
