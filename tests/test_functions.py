"""Column functions: durations, timestamps, calendar values, distances."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripflow.functions import duration as du
from tripflow.functions import geo
from tripflow.functions import time as tf

DURATIONS = [
    ("1 min", 1, 1),
    ("14 mins", 14, 14),
    ("1 hour 5 mins", 65, 1),
    ("2 hours", 120, 2),
    ("1 day 2 hours", 1560, 1),
    ("", None, None),
    (None, None, None),
    ("soon", None, None),
    ("99999999999999999999999 mins", None, None),
    ("9999999999999999 days", None, 9999999999999999),
    ("99999999999999999999999 days 3 hours", None, None),
]


def test_full_hours_in_a_zone_that_skips_one(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    at = F.lit("2023-03-12 02:30:15.5").cast("timestamp_ntz")
    found = spark.range(1).select(tf.hour_start(at).cast("string")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", before)
    assert found == "2023-03-12 02:00:00"


def test_duration_readings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATIONS], "t string")
    got = df.select(
        "t", du.duration_minutes(F.col("t"), "full").alias("f"), du.duration_minutes(F.col("t"), "first_token").alias("l")
    ).collect()
    assert [(r.t, r.f, r.l) for r in got] == DURATIONS


def test_parse_timestamp_drops_offset_and_never_fails(spark):
    df = spark.createDataFrame(
        [("2023-10-25 08:30:00+00:00",), ("garbage",), (None,), ("2023-02-30 08:00:00+00:00",)], "s string"
    )
    got = [r.t for r in df.select(tf.parse_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2023, 10, 25, 8, 30), None, None, None]


def test_time_context(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 11, 13, 17, 5),)], "a timestamp_ntz")
    ctx = tf.time_context(F.col("a"), 10)
    r = df.select(*[v.alias(k) for k, v in ctx.items()]).first()
    assert r.cutoff == dt.datetime(2023, 9, 4, 17, 5)
    assert (r.hour, r.weekday, r.day_of_week, r.month, r.day) == (17, 0, 2, 11, 13)
    assert r.year_start == dt.datetime(2023, 1, 1)


def test_haversine_matches_python(spark):
    pts = [(41.88, -87.63, 41.79, -87.60), (0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r.d for r in df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("d")).collect()]
    for (a, b, c, d), g in zip(pts, got):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        assert g == pytest.approx(2 * 6371.0 * math.asin(math.sqrt(h)), rel=1e-12)


def test_format_latlon_round_trips(spark):
    df = spark.createDataFrame([(41.881832, -87.623177), (0.1 + 0.2, -87.6)], "lat double, lon double")
    got = [r.t for r in df.select(geo.format_latlon(F.col("lat"), F.col("lon")).alias("t")).collect()]
    assert got == ["41.881832,-87.623177", f"{0.1 + 0.2!r},-87.6"]
