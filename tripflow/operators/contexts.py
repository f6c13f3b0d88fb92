"""Scoring many moments at once: one pass over the trips for a batch of requests.

Scoring a single moment is one conditional aggregation over the trips
(``scoring.cohort_sums``). A batch of driver requests has as many moments as
requests, and re-scanning the trips per moment does not scale. Instead the
trips are first reduced to cubes whose size is bounded by zones x calendar,
and the moments to the calendar values that their cohorts depend on:

* the whole days of the recent window depend on (date, hour);
* its two boundary days need the exact time as well;
* the earlier-year cohorts depend on (year, month, weekday) and (year, month, day).

Each cohort is summed once per value and zone, by equality joins, and the
moments then pick up the sums of their values. Adding requests to a batch
adds no work before that last step, and every sum adds up the trips
themselves, whatever the size of the batch.

The result has the same wide layout as ``scoring.cohort_sums`` with the
context's key columns in front, so the blend and final-potential steps are
shared with single-moment scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators import cohorts as co
from tripflow.functions import time as tf
from tripflow.session import stored

_SUMS = ["n", "paid", "secs"]


def _sum_cols() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("paid").alias("paid"), F.sum("secs").alias("secs")]


def trip_cube(trips: DataFrame) -> DataFrame:
    """Trips reduced to (name, d, h, ts) with count, money and seconds.

    ``d`` is the start date, ``h`` its hour and ``ts`` the exact start. Trips
    without zone or start time are left out (they can be in no cohort).
    """
    ts = F.col("trip_start_timestamp")
    return (
        trips.where(F.col("name").isNotNull() & ts.isNotNull())
        .groupBy("name", F.to_date(ts).alias("d"), F.hour(ts).alias("h"), ts.alias("ts"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("trip_total").alias("paid"),
            F.sum("trip_seconds").alias("secs"),
        )
    )


def history_cubes(cube: DataFrame) -> dict[str, DataFrame]:
    """The aggregates of a trip cube that context scoring reads.

    'fine' is the cube itself; 'hourly' sums per (zone, date, hour);
    'by_weekday' and 'by_day' per (zone, year, month, weekday or day). A
    long-running consumer (a stream of requests) materialises these once
    and scores every batch against them.
    """
    ymd = cube.withColumns({"y": F.year("d"), "m": F.month("d")})
    return {
        "fine": cube,
        "hourly": cube.groupBy("name", "d", "h").agg(*_sum_cols()),
        "by_weekday": ymd.groupBy("name", "y", "m", F.dayofweek("d").alias("k")).agg(*_sum_cols()),
        "by_day": ymd.groupBy("name", "y", "m", F.dayofmonth("d").alias("k")).agg(*_sum_cols()),
    }


def context_frame(contexts: DataFrame, keys: list[str], weeks: int, weekday_mode: str) -> DataFrame:
    """Distinct contexts with the calendar values their cohorts use."""
    a = F.col("as_of")
    wd = tf.day_of_week(a) if weekday_mode == "aligned" else tf.monday_weekday(a)
    if weekday_mode not in ("aligned", "literal"):
        raise ValueError(f"unknown weekday mode: {weekday_mode!r}")
    return (
        contexts.select(*keys, "as_of")
        .where(a.isNotNull())
        .dropDuplicates(keys)
        .withColumns(
            {
                "_a_d": F.to_date(a),
                "_a_h": F.hour(a),
                "_cut": tf.lookback_cutoff(a, weeks),
                "_y": F.year(a),
                "_m": F.month(a),
                "_dom": F.dayofmonth(a),
                "_wd": wd,
            }
        )
        .withColumn("_cut_d", F.to_date("_cut"))
    )


def context_sums(
    trips: DataFrame | None,
    contexts: DataFrame,
    keys: list[str],
    weeks: int = co.DEFAULT_WEEKS,
    weekday_mode: str = "aligned",
    cube: DataFrame | None = None,
    cubes: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Per context and zone, the cohort sums of ``scoring.cohort_sums``.

    ``contexts`` has the key columns and ``as_of`` (timestamp_ntz). Pass a
    precomputed ``cube`` (from ``trip_cube``), or its ``history_cubes``, to
    score many batches of contexts against the same history without
    re-reading or re-aggregating the trips. Columns of the result: the keys
    renamed ``_key_<k>``, name, and n_/paid_/secs_ for each cohort.
    """
    if weeks < 1:
        raise ValueError("batch scoring needs a lookback of at least one week")
    ctx = context_frame(contexts, keys, weeks, weekday_mode)
    if cubes is None:
        if cube is None:
            if trips is None:
                raise ValueError("give the trips, their cube or its aggregates")
            cube = stored(trip_cube(trips), "trip-cube")  # all four aggregates read it
        cubes = history_cubes(cube)

    whole_days = _per_value(
        ctx.select("_a_d", "_a_h", "_cut_d").distinct().withColumns(
            {"h": F.col("_a_h"), "d": F.explode(F.sequence(F.date_add("_cut_d", 1), F.date_sub("_a_d", 1)))}
        ),
        cubes["hourly"], ["d", "h"], F.lit(True), ["_a_d", "_a_h"],
    )
    boundary_days = _per_value(
        ctx.select("as_of", "_a_h", "_cut", "_cut_d", "_a_d").distinct().withColumns(
            {"h": F.col("_a_h"), "d": F.explode(F.array_distinct(F.array("_cut_d", "_a_d")))}
        ),
        cubes["fine"], ["d", "h"], F.col("ts").between(F.col("_cut"), F.col("as_of")), ["as_of"],
    )
    earlier = F.col("y") < F.col("_y")
    by_weekday = ctx.select("_y", "_m", "_wd").distinct().withColumns({"m": F.col("_m"), "k": F.col("_wd")})
    by_day = ctx.select("_y", "_m", "_dom").distinct().withColumns({"m": F.col("_m"), "k": F.col("_dom")})
    month_weekday = _per_value(by_weekday, cubes["by_weekday"], ["m", "k"], earlier, ["_y", "_m", "_wd"])
    same_day = _per_value(by_day, cubes["by_day"], ["m", "k"], earlier, ["_y", "_m", "_dom"])

    moments = ctx.drop(*keys).distinct()
    parts = None
    for cohort, sums, on in (
        ("recent", whole_days, ["_a_d", "_a_h"]),
        ("recent", boundary_days, ["as_of"]),
        ("month_weekday", month_weekday, ["_y", "_m", "_wd"]),
        ("same_day", same_day, ["_y", "_m", "_dom"]),
    ):
        part = moments.join(sums, on).select("as_of", "name", *_SUMS, F.lit(cohort).alias("cohort"))
        parts = part if parts is None else parts.unionByName(part)
    aggs = []
    for c in co.COHORTS:
        inside = F.col("cohort") == c
        n = F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0))
        aggs += [
            n.alias(f"n_{c}"),
            F.when(n > 0, F.sum(F.when(inside, F.col("paid")))).alias(f"paid_{c}"),
            F.when(n > 0, F.sum(F.when(inside, F.col("secs")))).alias(f"secs_{c}"),
        ]
    sums = parts.groupBy("as_of", "name").agg(*aggs)
    return ctx.select("as_of", *[F.col(k).alias(f"_key_{k}") for k in keys]).join(sums, "as_of").drop("as_of")


def _per_value(values: DataFrame, cube: DataFrame, on: list[str], condition: Column, by: list[str]) -> DataFrame:
    """Sums per distinct calendar value (``by``) and zone over the cube rows it selects."""
    return values.join(cube, on).where(condition).groupBy(*by, "name").agg(*_sum_cols())
