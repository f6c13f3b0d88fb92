"""Profiling against pandas and brute force."""

import math
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripflow.operators import profiling


def test_exact_quartiles_match_pandas(spark):
    rng = random.Random(3)
    cols = {
        "a": [rng.choice([1.0, 2.0, 3.0, 10.0]) for _ in range(501)],
        "b": [float(i) for i in range(1000)],
        "c": [rng.gauss(0, 1) if i % 7 else None for i in range(333)] + [None] * 668,
    }
    n = 1001
    rows = [tuple(cols[k][i] if i < len(cols[k]) else None for k in cols) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r.column_name: r for r in profiling.describe_numeric(df).collect()}
    pdf = pd.DataFrame(rows, columns=list(cols))
    for c in cols:
        s = pdf[c].dropna()
        r = got[c]
        assert r["count"] == len(s)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert getattr(r, name) == pytest.approx(s.quantile(q), rel=1e-12, abs=1e-12)
        assert r.std == pytest.approx(s.std(), rel=1e-9)


def test_quartiles_of_one_value_and_empty_column(spark):
    df = spark.createDataFrame([(5.0, None), (None, None)], "x double, y double")
    got = {r.column_name: r for r in profiling.describe_numeric(df).collect()}
    assert (got["x"]["count"], got["x"].p25, got["x"].p75, got["x"].std) == (1, 5.0, 5.0, None)
    assert (got["y"]["count"], got["y"].p50, got["y"].mean) == (0, None, None)


def test_approx_quartiles_are_within_rank_error(spark):
    df = spark.range(20000).select((F.col("id") * 7 % 20000).cast("double").alias("v"))
    r = profiling.describe_numeric(df, exact=False).first()
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert abs(getattr(r, name) - q * 20000) <= 0.01 * 20000


@pytest.mark.parametrize("accuracy", [100_000, 50])
def test_quartiles_of_many_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(profiling, "BRACKET_ACCURACY", accuracy)
    rng = random.Random(7)
    rows = [(rng.gauss(0, 5), rng.choice([0, 0, 0, 1, 2**40]), rng.expovariate(1) if i % 3 else math.nan) for i in range(20_003)]
    got = {x.column_name: x for x in profiling.describe_numeric(spark.createDataFrame(rows, "a double, b bigint, c double").repartition(7)).collect()}
    for c, s in pd.DataFrame(rows, columns=["a", "b", "c"]).items():
        assert [got[c].min, got[c].p25, got[c].p50, got[c].p75, got[c].max] == pytest.approx([float(s.quantile(q)) for q in (0, 0.25, 0.5, 0.75, 1)], rel=1e-12)


def test_exact_quartiles_take_two_scans(spark, sf0001):
    from tripflow.plans import profiling as jobs

    assert jobs.describe_trips(spark, sf0001)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1  # after the one of the sketches
    assert "FileScan" not in jobs.describe_trips_approx(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_null_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (math.nan, None), (None, "")], "x double, s string")
    got = {r.column_name: r.missing for r in profiling.null_counts(df).collect()}
    assert got == {"x": 2, "s": 1}
    info = {r.column_name: (r.position, r.data_type, r.non_null) for r in profiling.column_info(df).collect()}
    assert info == {"x": (1, "double", 2), "s": (2, "string", 2)}


def test_distinct_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (2, None), (None, "a ")], "x bigint, s string")
    exact = {r.column_name: r.n_distinct for r in profiling.distinct_counts(df).collect()}
    approx = {r.column_name: r.n_distinct for r in profiling.distinct_counts(df, exact=False).collect()}
    assert exact == {"x": 2, "s": 3}
    assert approx == exact


def test_arrival_lag_matches_brute_force(spark):
    import datetime as dt

    rng = random.Random(5)
    base = dt.datetime(2022, 1, 1)
    rows = [(i, base + dt.timedelta(hours=i) - dt.timedelta(days=rng.choice([0, 0, 0, 0.5, 3, 10, 40]))) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz")
    got = {r.bucket: r.n for r in profiling.arrival_lag_buckets(df, "seq", F.col("ts"), blocks=16).collect()}
    want = {}
    latest = None
    for _, ts in rows:
        lag = 0 if latest is None or latest <= ts else (latest - ts).total_seconds()
        b = "0" if lag == 0 else "under_1d" if lag < 86400 else "1d_7d" if lag < 7 * 86400 else "7d_30d" if lag < 30 * 86400 else "over_30d"
        want[b] = want.get(b, 0) + 1
        latest = ts if latest is None else max(latest, ts)
    assert got == want


def test_pages_read_their_own_days(spark, sf0001, tmp_dir):
    from tripflow.plans import profiling as jobs

    found = jobs.trip_page(spark, sf0001, size=50, offset=1000, counts_path=f"{tmp_dir}/counts")
    days = sorted({x.trip_start_timestamp[:10] for x in found.collect()})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert f" >= {days[0]})" in plan and re.search(r"trip_start_timestamp#\d+ < ", plan)
    assert jobs.trip_page(spark, sf0001, size=50, offset=10**9, counts_path=f"{tmp_dir}/counts").count() == 0


def test_pages_cover_every_row_once(spark, sf0001, tmp_dir):
    from tripflow.plans import profiling as jobs

    whole = jobs.trip_page(spark, sf0001, size=10**9).select("ingest_seq", "position").collect()
    n = len(whole)
    assert sorted(r.position for r in whole) == list(range(1, n + 1))
    seen = []
    for k in range(0, n, 900):
        page = jobs.trip_page(spark, sf0001, size=900, offset=k, counts_path=f"{tmp_dir}/counts").collect()
        assert [r.position for r in sorted(page, key=lambda r: r.position)] == list(range(k + 1, min(k + 900, n) + 1))
        seen += [r.ingest_seq for r in page]
    assert sorted(seen) == sorted(r.ingest_seq for r in whole)
    by_pos = {r.position: r.ingest_seq for r in whole}
    rows = {r.ingest_seq: r for r in jobs.trip_page(spark, sf0001, size=10**9).collect()}
    keys = [(rows[by_pos[p]].trip_start_timestamp, by_pos[p]) for p in range(1, n + 1)]
    assert keys == sorted(keys)


def test_only_rows_of_repeated_keys_are_compared(spark):
    rows = [(f"k{i}", i, "a") for i in range(3000)] + [("k5", 3000, "b"), ("k7", 3001, "a"), ("k7", 3002, None), (None, 3003, "a"), (None, 3004, "a")]
    df = spark.createDataFrame(rows, "unique_key string, ingest_seq long, other string")
    found = {tuple(x) for x in profiling.duplicate_keys(df).collect()}
    assert found == {("k5", 2, 2, 5, 3000), ("k7", 3, 2, 7, 3002), (None, 2, 1, 3003, 3004)}
    kept = profiling.rows_of_keys(df, spark.createDataFrame([("k5",), ("k7",), (None,)], "unique_key string"), "unique_key")
    assert kept.columns == df.columns
    assert 7 <= kept.count() < 12
    assert profiling.duplicate_keys(df.limit(0)).count() == 0
