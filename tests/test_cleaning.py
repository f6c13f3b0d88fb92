"""Cleaning order, keep-first deduplication and seeded sampling."""

import math

from pyspark.sql import Row

from tripflow import schema
from tripflow.operators import cleaning
from tripflow.plans.preparation import deduplicated, reject_reasons


def raw_row(seq, key, **changes):
    base = dict(
        unique_key=key, taxi_id="t", trip_start_timestamp="2023-01-01 10:00:00+00:00",
        trip_end_timestamp="2023-01-01 10:15:00+00:00", trip_seconds=600, trip_miles=1.0,
        pickup_census_tract=1, dropoff_census_tract=2, pickup_community_area=3, dropoff_community_area=4,
        fare=5.0, tips=1.0, tolls=0.0, extras=0.0, trip_total=6.0, payment_type="Cash", company="c",
        pickup_latitude=0.5, pickup_longitude=0.5, pickup_location="POINT (0.5 0.5)",
        dropoff_latitude=1.0, dropoff_longitude=1.0, dropoff_location="POINT (1 1)", ingest_seq=seq,
    )
    base.update(changes)
    return tuple(base[c] for c in schema.RAW_TRIP_COLUMNS)


SMALL = [
    raw_row(1, "k1", trip_total=None),
    raw_row(2, "k1"),
    raw_row(3, "k1"),
    raw_row(4, "k2", pickup_census_tract=None),
    raw_row(5, "k3", dropoff_location=None),
    raw_row(6, "k4", pickup_latitude=math.nan),
    raw_row(7, "k5", company=""),
]


def test_first_complete_row_wins(spark):
    raw = spark.createDataFrame(SMALL, schema.RAW_TRIP_SCHEMA)
    kept = sorted((r.unique_key, r.ingest_seq) for r in deduplicated(raw).collect())
    assert kept == [("k1", 2), ("k2", 4), ("k5", 7)]
    assert deduplicated(raw).columns == schema.CLEAN_TRIP_COLUMNS


def test_dedup_is_idempotent_and_partition_independent(spark):
    raw = spark.createDataFrame(SMALL * 3, schema.RAW_TRIP_SCHEMA)
    once = deduplicated(raw)
    twice = cleaning.dedup_first(once)
    spread = deduplicated(raw.repartition(7))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(spread.collect())


def test_reject_reasons_are_the_first_failing_step(spark):
    raw = spark.createDataFrame(SMALL, schema.RAW_TRIP_SCHEMA)
    zones = spark.createDataFrame(
        [(1, "z", '{"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,1],[0,0]]]}')],
        "cartodb_id bigint, name string, geometry string",
    )
    got = {r.ingest_seq: r.reason for r in reject_reasons(raw, zones).collect()}
    assert got == {1: "incomplete", 3: "duplicate_key", 5: "missing_dropoff_location", 6: "missing_pickup_latitude"}


def test_sample_per_key_is_seeded_and_covers_rows(spark):
    rows = [Row(k=f"k{i % 5}", seq=i, v=i * 10) for i in range(200)]
    df = spark.createDataFrame(rows)
    a = sorted(cleaning.sample_per_key(df, "k", "seq", 7).collect())
    b = sorted(cleaning.sample_per_key(df.repartition(5), "k", "seq", 7).collect())
    assert a == b
    assert len(a) == 5 and {r.k for r in a} == {f"k{i}" for i in range(5)}
    picks = set()
    for seed in range(40):
        picks |= {r.seq for r in cleaning.sample_per_key(df, "k", "seq", seed).where("k = 'k0'").collect()}
    assert len(picks) > 10  # different seeds choose different rows
