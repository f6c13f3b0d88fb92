"""Profiling jobs over the raw extract of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema
from tripflow.functions import time as tf
from tripflow.operators import cleaning, ordering, profiling, spatial
from tripflow.plans.preparation import deduplicated
from tripflow.session import run_dir
from tripflow.sources import tables
from tripflow.sources.files import write_parquet
from tripflow.sources.store import path_exists


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column with its position, Spark type and present-value count."""
    return profiling.column_info(tables.raw_trips(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floats) per raw column."""
    return profiling.null_counts(tables.raw_trips(spark, data_dir))


def cleaning_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value counts per column after each cumulative cleaning step, one pass."""
    raw = tables.raw_trips(spark, data_dir)
    cols = raw.columns
    kept = [c for c in cols if c not in schema.SPARSE_COLUMNS]
    no_drop = F.col("dropoff_location").isNotNull()
    no_pick = no_drop & ~cleaning.is_missing(raw, "pickup_latitude")
    complete = no_pick
    for c in kept:
        complete = complete & ~cleaning.is_missing(raw, c)
    stages = [
        ("raw", F.lit(True), cols),
        ("no_missing_dropoff", no_drop, cols),
        ("no_missing_pickup", no_pick, cols),
        ("sparse_removed", no_pick, kept),
        ("complete", complete, kept),
    ]
    return profiling.staged_null_counts(raw, stages)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw extract and of each preparation stage."""
    raw = tables.raw_trips(spark, data_dir)
    located = F.col("dropoff_location").isNotNull() & ~cleaning.is_missing(raw, "pickup_latitude")
    kept = [c for c in raw.columns if c not in schema.SPARSE_COLUMNS]
    complete = located
    for c in kept:
        complete = complete & ~cleaning.is_missing(raw, c)
    early = raw.agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(located).alias("located"), F.count_if(complete).alias("complete")
    )
    firsts = deduplicated(raw).select("pickup_longitude", "pickup_latitude")
    counted = spatial.zone_match_count(firsts, tables.neighborhoods(spark, data_dir))
    late = counted.agg(
        F.count(F.lit(1)).alias("deduplicated"), F.coalesce(F.sum("n_zones"), F.lit(0)).cast("bigint").alias("zoned")
    )
    n_raw = len(raw.columns)
    n_kept = len(kept)
    widths = {"raw": n_raw, "located": n_raw, "complete": n_kept, "deduplicated": n_kept, "zoned": n_kept + 2}

    def rows(frame: DataFrame, stages: list[str]) -> DataFrame:
        return frame.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(s).alias("stage"),
                            F.col(s).cast("bigint").alias("n_rows"),
                            F.lit(widths[s]).alias("n_columns"),
                        )
                        for s in stages
                    ]
                )
            )
        )

    return rows(early, ["raw", "located", "complete"]).unionByName(rows(late, ["deduplicated", "zoned"]))


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of every numeric raw column."""
    return profiling.describe_numeric(tables.raw_trips(spark, data_dir), exact=True)


def describe_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for very large extracts."""
    return profiling.describe_numeric(tables.raw_trips(spark, data_dir), exact=False)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values per column of the complete trips."""
    return profiling.distinct_counts(cleaning.complete_trips(tables.raw_trips(spark, data_dir)), exact=True)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts per column of the complete trips."""
    return profiling.distinct_counts(cleaning.complete_trips(tables.raw_trips(spark, data_dir)), exact=False)


def unique_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each trip key occurs among the complete trips."""
    complete = cleaning.complete_trips(tables.raw_trips(spark, data_dir))
    # One partial-aggregated count per key; no global sort of all keys.
    return complete.groupBy("unique_key").agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by several raw rows, with their row and version counts."""
    return profiling.duplicate_keys(tables.raw_trips(spark, data_dir))


def lookup_trip_key(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every raw row of one trip key (by default the most repeated key).

    The default key is found by a scalar subquery: the key with the most
    rows, ties to the smallest key.
    """
    raw = tables.raw_trips(spark, data_dir)
    if key is None:
        target = (
            raw.groupBy("unique_key")
            .count()
            .orderBy(F.col("count").desc(), F.col("unique_key").asc())
            .limit(1)
            .select("unique_key")
            .scalar()
        )
    else:
        target = F.lit(key)
    return raw.where(F.col("unique_key") == target)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n raw rows with the smallest ingest_seq (a top-n, not a sort)."""
    return tables.raw_trips(spark, data_dir).orderBy("ingest_seq").limit(int(n))


def trip_page(
    spark: SparkSession,
    data_dir: str,
    start: str = "2020-11-01 00:00:00",
    end: str = "2023-11-01 00:00:00",
    size: int = 100_000,
    offset: int = 0,
    counts_path: str | None = None,
) -> DataFrame:
    """One stable page of raw trips in a time range, ordered by start then ingest_seq.

    ``position`` is the 1-based place in the full order; pages for offsets 0, size, 2 size, ...
    hold every row once. The trips of each start time are counted in a scan of that column alone. A page,
    however deep, then reads the days it lies in and ranks the start times it holds. With
    ``counts_path`` the counts are kept there, and later pages of the same extract read them.
    """
    raw = tables.raw_trips(spark, data_dir)
    text = F.col("trip_start_timestamp")
    path = counts_path or run_dir(spark, "start_counts")
    if not path_exists(spark, path):
        write_parquet(raw.groupBy(tf.parse_timestamp(text).alias("key")).agg(F.count(F.lit(1)).alias("n")), path)
    counts = tables.extract_range(spark.read.parquet(path), F.col("key"), start, end)
    keys, first, last = ordering.page_keys(counts, int(size), int(offset))
    if first is None:
        return raw.where("false").withColumn("position", F.lit(0).cast("bigint"))
    # The text begins with the date, so its order is that of time and the scan can skip other days.
    days = raw.where((text >= str(first)) & (text < str(last + dt.timedelta(days=1)))).withColumn("_ts", tf.parse_timestamp(text))
    return ordering.page(days, keys, "_ts", "ingest_seq", int(size), int(offset)).select(*raw.columns, "position")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far out of start-time order raw rows arrive, bucketed by lag."""
    raw = tables.raw_trips(spark, data_dir)
    return profiling.arrival_lag_buckets(raw, "ingest_seq", tf.parse_timestamp(F.col("trip_start_timestamp")))


def parse_trip_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw timestamps parsed to wall-clock time, and their difference in seconds."""
    raw = tables.raw_trips(spark, data_dir)
    s = tf.parse_timestamp(F.col("trip_start_timestamp"))
    e = tf.parse_timestamp(F.col("trip_end_timestamp"))
    return raw.select(
        "ingest_seq",
        s.alias("start_ts"),
        e.alias("end_ts"),
        F.timestamp_diff("SECOND", s, e).cast("bigint").alias("duration_check"),
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of each raw trip's start that the cohorts filter on."""
    raw = tables.raw_trips(spark, data_dir)
    parts = tf.calendar_parts(tf.parse_timestamp(F.col("trip_start_timestamp")))
    return raw.select("ingest_seq", *[v.alias(k) for k, v in parts.items()])
