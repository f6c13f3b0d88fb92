"""Filled travel times, shift plans and next trips against plain versions over small rows."""

import datetime as dt
import itertools
import random

from tripflow.operators import travel
from tripflow.plans import recommendation, shifts


def test_gaps_are_filled_by_the_quickest_chain(spark):
    rng = random.Random(4)
    names = "abcdefgh"
    drives = {(a, b): rng.randrange(0, 12) for a in names + "x" for b in names + "x" if rng.random() < 0.2 and "h" not in (a, b)}
    drives |= {("a", "b"): 50, ("c", "c"): 3}
    best = {pair: (minutes, 1) for pair, minutes in drives.items() if pair[0] != pair[1]}
    for via, a, b in itertools.product(names + "x", repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            chain = tuple(x + y for x, y in zip(best[a, via], best[via, b], strict=True))
            best[a, b] = min(best.get((a, b), chain), chain)
    expected = {}
    for a, b in itertools.product(names, repeat=2):
        expected[a, b] = (drives[a, b], 1) if (a, b) in drives else (0, 0) if a == b else best.get((a, b), (None, None))
    rows = spark.createDataFrame([(*k, v) for k, v in drives.items()] + [("h", "a", None)], "origin string, destination string, travel_minutes long")
    zones = spark.createDataFrame([(x,) for x in names + "a"], "name string")
    out = travel.fill_gaps(rows, zones).collect()
    assert len(out) == len(expected)
    assert {(x.origin, x.destination): (x.travel_minutes, x.n_drives) for x in out} == expected


def test_a_long_chain(spark):
    drives = spark.createDataFrame([(f"{i:02}", f"{i + 1:02}", 1) for i in range(20)], "origin string, destination string, travel_minutes long")
    found = {(x.origin, x.destination): (x.travel_minutes, x.n_drives) for x in travel.quickest_chains(drives).collect()}
    assert found == {(f"{i:02}", f"{j:02}"): (j - i, j - i) for i in range(21) for j in range(i + 1, 21)}
    assert travel.quickest_chains(drives.limit(0)).count() == 0


def test_plans_equal_the_best_of_all(spark):
    rng = random.Random(5)
    names, hours = "abcd", [8, 9, 10]
    moves = {(h, a, b): float(rng.choice([-2, 0, 1, 1, 2, 2])) for h in hours for a in names for b in names if rng.random() < 0.7 and a != "d"}
    expected = {}
    for a in names:
        plans = []
        for plan in itertools.product(names, repeat=3):
            steps = [(h, x, y) for h, x, y in zip(hours, (a, *plan), plan, strict=False)]
            if all(x in moves for x in steps):
                plans.append((-sum(moves[x] for x in steps), plan, steps))
        if plans:
            total, _, steps = min(plans)
            expected |= {(a, h): (b, moves[h, x, b], -total) for h, x, b in steps}
    rows = [(*k, v) for k, v in moves.items()] + [(8, "d", "a", None)]
    out = shifts.best_plans(spark.createDataFrame(rows, "hour int, origin string, name string, final_potential double"), hours)
    assert out.columns == ["origin", "hour", "name", "final_potential", "plan_potential"]
    assert {(x.origin, x.hour): tuple(x[2:]) for x in out.collect()} == expected


def test_next_trips(spark):
    rng = random.Random(6)
    day = dt.datetime(2023, 5, 1)

    def moment():
        return day + dt.timedelta(days=rng.choice([0, 1, 1, 9]), minutes=15 * rng.randrange(96))

    trips = [(rng.choice(["t", "t", "u", None]), rng.randrange(40), rng.choice("ab"), rng.choice([moment(), None]), float(i)) for i in range(120)]
    trips = list({(x[1], x[2]): x for x in trips}.values())
    requests = [(i, rng.choice(["t", "u", "v", None]), moment()) for i in range(60)] + [(60, "t", day + dt.timedelta(days=30))]
    expected = {}
    for i, taxi, at in requests:
        later = [(x[3], x[1], x[2], x[4]) for x in trips if taxi and x[0] == taxi and x[3] and x[3] >= at]
        start, _, name, total = min(later, default=(None,) * 4)
        expected[i] = (taxi, at, start, name, total)
    made = spark.createDataFrame(trips, "taxi_id string, ingest_seq long, name string, trip_start_timestamp timestamp_ntz, trip_total double")
    asked = spark.createDataFrame(requests, "request_id long, taxi_id string, requested_at timestamp_ntz")
    found = shifts.next_trips(asked, made)
    assert {x[0]: tuple(x[1:]) for x in found.collect()} == expected
    assert "hashpartitioning(taxi_id" not in found._jdf.queryExecution().toString()  # the ids are long


def test_the_last_move_of_a_plan_is_the_best_one_of_its_hour(spark, sf0001):
    grid = {(x.origin, x.hour): x.name for x in recommendation.hourly_recommendation_grid(spark, sf0001).collect()}
    plans = {(x.origin, x.hour): x for x in shifts.plan_shift(spark, sf0001).collect()}
    origins = {x for x, _ in plans}
    assert origins and len(plans) == 8 * len(origins)
    assert all(plans[x, 15].name == grid[plans[x, 14].name, 15] for x in origins)
