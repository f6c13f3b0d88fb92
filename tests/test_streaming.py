"""Streaming jobs against their batch counterparts, with a stop and restart."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripflow import schema
from tripflow.plans import preparation
from tripflow.sources import tables
from tripflow.streaming import daily_rates
from tripflow.streaming.prepare import start_prepare_stream


def _write_in_order(raw, folder, parts):
    bounds = raw.agg(F.percentile_approx("ingest_seq", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = raw
        if lo is not None:
            part = part.where(F.col("ingest_seq") > lo)
        if hi is not None:
            part = part.where(F.col("ingest_seq") <= hi)
        part.repartition(2).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_daily_rates_stream_counts_every_trip(spark, sf0001, tmp_dir):
    prepared = preparation.prepared(spark, sf0001)
    source = f"{tmp_dir}/prepared"
    prepared.write.parquet(source)
    stream = spark.readStream.schema(prepared.schema).option("maxFilesPerTrigger", 1).parquet(source)
    daily_rates.start_daily_rates_stream(stream, f"{tmp_dir}/rates", f"{tmp_dir}/ck").awaitTermination()
    got = daily_rates.latest_rates(spark, f"{tmp_dir}/rates")
    want = daily_rates.daily_sums(prepared)
    assert got.agg(F.sum("n_trips")).first()[0] == prepared.count()
    assert _rows(got.select("name", "trip_date", "n_trips", "total_seconds")) == _rows(
        want.select("name", "trip_date", "n_trips", "total_seconds")
    )


def test_seen_keys_are_kept_off_the_heap(spark, sf0001, tmp_dir):
    raw, zones = tables.raw_trips(spark, sf0001), tables.neighborhoods(spark, sf0001)
    raw.write.parquet(f"{tmp_dir}/source")
    before = dict(spark.conf.getAll)
    stream = spark.readStream.schema(raw.schema).parquet(f"{tmp_dir}/source")
    query = start_prepare_stream(stream, zones, f"{tmp_dir}/store", f"{tmp_dir}/ck", state_partitions=2)
    assert dict(spark.conf.getAll) == before
    query.awaitTermination()
    (keys,) = [x for progress in query.recentProgress for x in progress["stateOperators"] if x["numRowsUpdated"]]
    assert keys["numShufflePartitions"] == 2
    assert keys["customMetrics"]["rocksdbPutCount"] >= keys["numRowsUpdated"]
