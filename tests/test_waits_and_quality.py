"""Waits for the next fare and quality rules, against plain loops over the tables."""

import math

import pandas as pd
import pytest
from tripflow.plans import trip_quality
from tripflow.plans.preparation import deduplicated
from tripflow.sources import tables


def test_quality_rules(spark, sf0001, tmp_dir):
    rows = {x.rule: x for x in trip_quality.check_trip_quality(spark, sf0001, f"{tmp_dir}/failing").collect()}
    raw = tables.raw_trips(spark, sf0001).toPandas()
    start, end = (pd.to_datetime(raw[f"trip_{x}_timestamp"].str[:19], errors="coerce") for x in ("start", "end"))
    both = start.notna() & end.notna() & raw.trip_seconds.notna()
    wrong = both & (((end - start).dt.total_seconds() - raw.trip_seconds).abs() > 900)
    parts = raw[["fare", "tips", "tolls", "extras"]]
    summed = parts.notna().all(axis=1) & raw.trip_total.notna()
    unequal = summed & ((raw.trip_total - parts.sum(axis=1)).abs() >= 0.005)
    idle = raw.trip_seconds.notna() & raw.trip_total.notna()
    assert len(rows) == 8
    assert (rows["seconds_match_times"].n_checked, rows["seconds_match_times"].n_failed) == (both.sum(), wrong.sum())
    assert (rows["total_is_sum"].n_checked, rows["total_is_sum"].n_failed) == (summed.sum(), unequal.sum())
    assert rows["paid_trip_has_time"].n_failed == (idle & (raw.trip_total > 0) & (raw.trip_seconds <= 0)).sum()
    failing = spark.read.parquet(f"{tmp_dir}/failing").toPandas()
    assert failing.groupby("rule").size().to_dict() == {x: y.n_failed for x, y in rows.items() if y.n_failed}
    assert set(failing[failing.rule == "total_is_sum"].ingest_seq) == set(raw[unequal].ingest_seq)
