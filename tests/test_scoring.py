"""Scoring on a hand-worked case, in both modes, single and batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions.duration import duration_minutes
from tripflow.operators import cohorts, scoring
from tripflow.plans import recommendation as rec

AS_OF = "2023-11-15 08:30:00"

TRIPS = [
    ("A", "2023-11-08 08:15:00", 600, 20.0),
    ("A", "2023-09-20 08:00:00", 1200, 25.0),
    ("A", "2023-11-08 09:00:00", 600, 99.0),
    ("A", "2022-11-16 17:00:00", 600, 30.0),
    ("A", "2022-11-14 17:00:00", 1200, 20.0),
    ("A", "2022-11-15 12:00:00", 300, 10.0),
    ("B", "2021-11-15 10:00:00", 600, 40.0),
    ("C", "2023-11-01 08:45:00", 0, 12.0),
    ("D", "2023-11-14 08:00:00", 300, 50.0),
    ("E", "2023-09-06 08:15:00", 600, 10.0),
]
TRAVEL = [("A", "10 mins"), ("B", "20 mins"), ("C", "5 mins"), ("D", "1 hour 5 mins"), ("E", "15 mins")]

EXPECTED = {
    "aligned": {
        "A": (2.3, 0.133333, 0.306667, 10, 15.333333),
        "B": (1.6, 0.04, 0.064, 20, 2.56),
        "D": (2.0, 0.04, 0.08, 65, -0.4),
        "C": (0.0, None, None, 5, None),
    },
    "literal": {
        "B": (3.2, 0.08, 0.256, 20, 10.24),
        "A": (1.5, 0.113333, 0.17, 10, 8.5),
        "D": (2.0, 0.04, 0.08, 1, 4.72),
        "C": (0.0, None, None, 5, None),
    },
}


@pytest.fixture
def trips(spark):
    rows = [(f"k{i}", n, dt.datetime.fromisoformat(ts), s, p) for i, (n, ts, s, p) in enumerate(TRIPS)]
    return spark.createDataFrame(rows, "unique_key string, name string, trip_start_timestamp timestamp_ntz, trip_seconds bigint, trip_total double")


def travel(spark, mode):
    df = spark.createDataFrame(TRAVEL, "destination string, duration_text string")
    return df.withColumn("travel_minutes", duration_minutes(F.col("duration_text"), mode))


def _check(rows, expected):
    got = {r.name: r for r in rows}
    assert set(got) == set(expected)
    for name, (p, rd, rev, minutes, final) in expected.items():
        r = got[name]
        assert r.paid_blend == pytest.approx(p, abs=1e-6)
        assert (r.rides_blend is None) == (rd is None)
        if rd is not None:
            assert r.rides_blend == pytest.approx(rd, abs=1e-6)
            assert r.revenue_potential == pytest.approx(rev, abs=1e-6)
            assert r.final_potential == pytest.approx(final, abs=1e-6)
        assert r.travel_minutes == minutes


@pytest.mark.parametrize("mode", ["aligned", "literal"])
def test_hand_worked_scores(spark, trips, mode):
    duration_mode = "full" if mode == "aligned" else "first_token"
    rows = scoring.score_zones(trips, travel(spark, duration_mode), AS_OF, weekday_mode=mode).collect()
    _check(rows, EXPECTED[mode])


def test_recommendation_and_message(spark, trips):
    scores = scoring.score_zones(trips, travel(spark, "full"), AS_OF)
    (r,) = scoring.recommend(scores).collect()
    assert r.name == "A"
    assert r.message == (
        "Based on the time and your current location, the neighborhood with the highest final potential "
        "revenue per minute is A with a value of $15.33."
    )
    top = scoring.top_zones(scores, 5).collect()
    assert [t.name for t in top] == ["A", "B", "D"]
    assert [t.rank for t in top] == [1, 2, 3]


def test_ties_break_by_name_and_null_scores_never_win(spark):
    scores = spark.createDataFrame(
        [("b", 1.0), ("a", 1.0), ("c", None)], "name string, final_potential double"
    )
    assert scoring.recommend(scores).first().name == "a"
    only_null = scores.where(F.col("name") == "c")
    assert scoring.recommend(only_null).count() == 0


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([("z", 0.125), ("y", -0.125), ("x", 2.675)], "name string, final_potential double")
    from tripflow.functions.text import two_decimals

    got = {r.name: r.t for r in df.select("name", two_decimals(F.col("final_potential")).alias("t")).collect()}
    assert got == {"z": "0.13", "y": "-0.13", "x": "2.68"}


MOMENTS = [
    "2023-11-15 08:30:00",  # a Wednesday
    "2023-11-13 17:05:00",  # a Monday: the literal weekday cohort is empty
    "2024-02-29 12:00:00",  # leap day
    "2023-01-20 23:59:59",  # recent window across New Year
    "2022-11-15 00:00:00",
]


@pytest.mark.parametrize("mode", ["aligned", "literal"])
def test_batch_scoring_equals_single_moment(spark, trips, mode):
    from tripflow.operators import contexts as cx
    from tripflow.operators import scoring as sc

    contexts = spark.createDataFrame([(i, dt.datetime.fromisoformat(m)) for i, m in enumerate(MOMENTS)], "k int, as_of timestamp_ntz")
    sums = cx.context_sums(trips, contexts, ["k"], 10, mode)
    batch = sc.blends_from_sums(sums).withColumnRenamed("_key_k", "k").collect()
    by_key = {}
    for r in batch:
        by_key.setdefault(r.k, {})[r.name] = r
    for i, m in enumerate(MOMENTS):
        single = {r.name: r for r in scoring.zone_rate_blends(trips, m, weekday_mode=mode).collect()}
        assert set(single) == set(by_key.get(i, {})), m
        for name, r in single.items():
            b = by_key[i][name]
            assert b.paid_blend == pytest.approx(r.paid_blend, rel=1e-12)
            assert (b.rides_blend is None) == (r.rides_blend is None)
            if r.rides_blend is not None:
                assert b.rides_blend == pytest.approx(r.rides_blend, rel=1e-12)


def test_monday_literal_cohort_is_empty(spark, trips):
    monday = "2023-11-13 17:05:00"
    assert cohorts.cohort_month_weekday(trips, monday, "literal").count() == 0
    assert cohorts.cohort_month_weekday(trips, monday, "aligned").count() == 2  # 2022-11-14 and 2021-11-15


def test_leap_day_matches_only_leap_years(spark):
    rows = [("a", dt.datetime(2020, 2, 29, 10)), ("a", dt.datetime(2021, 3, 1, 10)), ("a", dt.datetime(2023, 2, 28, 10))]
    df = spark.createDataFrame(rows, "name string, trip_start_timestamp timestamp_ntz")
    got = [r.trip_start_timestamp for r in cohorts.cohort_same_day(df, "2024-02-29 08:00:00").collect()]
    assert got == [dt.datetime(2020, 2, 29, 10)]


def test_recent_window_bounds_are_inclusive(spark):
    rows = [
        ("a", dt.datetime(2023, 9, 6, 8, 30)),  # exactly ten weeks before
        ("a", dt.datetime(2023, 9, 6, 8, 29, 59)),
        ("a", dt.datetime(2023, 11, 15, 8, 30)),  # exactly as_of
        ("a", dt.datetime(2023, 11, 15, 8, 30, 1)),
    ]
    df = spark.createDataFrame(rows, "name string, trip_start_timestamp timestamp_ntz")
    got = sorted(r.trip_start_timestamp for r in cohorts.cohort_recent(df, AS_OF).collect())
    assert got == [dt.datetime(2023, 9, 6, 8, 30), dt.datetime(2023, 11, 15, 8, 30)]


def test_partition_predicate_keeps_every_cohort_month(spark):
    rows = [(y, m) for y in range(2020, 2025) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "year int, month int")
    kept = {(r.year, r.month) for r in df.where(cohorts.partition_predicate(F.col("year"), F.col("month"), AS_OF)).collect()}
    assert {(2023, 9), (2023, 10), (2023, 11), (2022, 11), (2021, 11), (2020, 11)} <= kept
    assert (2023, 8) not in kept and (2022, 10) not in kept


def test_scores_do_not_depend_on_the_session_time_zone(spark, trips):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        rows = scoring.score_zones(trips, travel(spark, "full"), AS_OF).collect()
        _check(rows, EXPECTED["aligned"])
        contexts = spark.createDataFrame([(0, dt.datetime.fromisoformat(AS_OF))], "k int, as_of timestamp_ntz")
        batch = {r.name: r.paid_blend for r in rec.batch_blends(trips, contexts, ["k"], 10, "aligned").collect()}
        assert batch["A"] == pytest.approx(2.3, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", [rec.recommend_for_requests, rec.recommendation_backtest, rec.scoring_mode_comparison])
def test_batches_of_requests_prepare_the_trips_once(spark, sf0001, job):
    assert not any("taxi_trips" in x for x in job(spark, sf0001).inputFiles())


def test_best_zone_of_a_request(spark):
    # Made up for the test: of equal potentials the first name wins; unreachable zones and those without a rate don't count.
    at = dt.datetime(2023, 10, 25, 8, 30)
    requests = spark.createDataFrame([(1, "t", "A", at, 60), (2, "t", "B", at, 60), (3, "t", "C", at, 60)], "request_id long, taxi_id string, origin string, requested_at timestamp_ntz, horizon_minutes int")
    day = dt.datetime(2023, 10, 24, 8, 15)
    trips = [("A", day, 10.0, 600), ("C", day, 10.0, 600), ("B", day, 10.0, 600), ("D", day, 90.0, 600), ("E", day, 5.0, 0)]
    trips = spark.createDataFrame(trips, "name string, trip_start_timestamp timestamp_ntz, trip_total double, trip_seconds long")
    minutes = [("A", "C", 10.0), ("A", "B", 10.0), ("A", "A", 20.0), ("A", "D", None), ("A", "E", 1.0), ("B", "D", 70.0), ("B", "E", 1.0), ("C", "E", 1.0)]
    matrix = spark.createDataFrame(minutes, "origin string, destination string, travel_minutes double")
    answers = rec.answer_requests(trips, requests, None, matrix=matrix)
    assert "Window" not in answers._jdf.queryExecution().optimizedPlan().toString()  # a request stays one row
    got = {x.request_id: (x.name, x.final_potential) for x in answers.collect()}
    assert got.keys() == {1, 2}
    assert got[1] == ("B", pytest.approx(0.2 * 1 * 0.2 * 0.1 * 50))
    assert got[2] == ("D", pytest.approx(0.2 * 9 * 0.2 * 0.1 * -10))
