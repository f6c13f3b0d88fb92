"""Global order without a single-task sort: positions and running values.

Spark's ``orderBy(...).limit(n)`` merges n rows per task on one task, and a
window without a partition key moves every row to one task.

For a running maximum, rows are instead cut into value ranges by approximate
quantile bounds of the sort key. Each range is ordered by its own task, and
what lies before each range comes from a small per-range table.

For a page of a sorted table, the rows of each key value are counted once. The
counts tell which few values the page holds, and only their rows are ranked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast

ROWS_PER_RANGE = 2_000_000
MIN_RANGES = 8
MAX_RANGES = 4096
MAX_BROADCAST_KEYS = 1_000_000


def ranges_for(n_rows: int) -> int:
    """Number of ranges for about ``n_rows`` rows."""
    return max(MIN_RANGES, min(MAX_RANGES, -(-int(n_rows) // ROWS_PER_RANGE)))


def with_range(df: DataFrame, key: Column, ranges: int | None = None, out: str = "_range") -> DataFrame:
    """Add the value-range number of ``key`` (numeric or timestamp) as ``out``.

    Range bounds are a few hundred quantiles of the key, computed once and
    inlined as a literal array; rows with a null key get range 0.
    """
    if ranges is None:
        ranges = ranges_for(df.count())
    if _is_timestamp(df, key):
        # Microseconds since 1970-01-01 on the wall clock: arithmetic on the
        # timestamp itself, independent of the session time zone.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        numeric = F.timestamp_diff("MICROSECOND", epoch, key.cast("timestamp_ntz")).cast("double")
    else:
        numeric = key.cast("double")
    probe = df.select(numeric.alias("_k"))
    bounds = probe.agg(F.percentile_approx("_k", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    edges = F.array(*[F.lit(float(b)) for b in sorted(set(bounds or []))])
    return df.withColumn(out, F.coalesce(F.size(F.filter(edges, lambda b: b <= numeric)), F.lit(0)))


def _is_timestamp(df: DataFrame, key: Column) -> bool:
    dtype = df.select(key.alias("_k")).schema["_k"].dataType.simpleString()
    return dtype.startswith("timestamp")


def page_keys(counts: DataFrame, size: int, offset: int) -> tuple[DataFrame, dt.date | None, dt.date | None]:
    """Which key values hold rows ``offset + 1`` to ``offset + size`` in ascending order.

    ``counts`` has ``key``, a ``timestamp_ntz``, and ``n``, its number of rows. Returns the page's
    keys with ``before``, the rows before each, and the first and last day that they lie in. The days'
    totals, one row each, are added up here; keys are added up within their days.
    """
    day = F.to_date("key")
    totals = counts.where(F.col("key").isNotNull()).groupBy(day.alias("day")).agg(F.sum("n").alias("n")).orderBy("day").collect()
    touched, before = [], 0
    for x in totals:
        if before < offset + size and before + x.n > offset:
            touched.append((x.day, before))
        before += x.n
    days = counts.sparkSession.createDataFrame(touched, "day date, day_before long")
    earlier = Window.partitionBy("day").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    keys = counts.withColumn("day", day).join(F.broadcast(days), "day")  # a row for each day of the page
    keys = keys.withColumn("before", F.col("day_before") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    keys = keys.where((F.col("before") < offset + size) & (F.col("before") + F.col("n") > offset)).select("key", "before")
    return keys, touched[0][0] if touched else None, touched[-1][0] if touched else None


def page(df: DataFrame, keys: DataFrame, key: str, ties: str, size: int, offset: int, out: str = "position") -> DataFrame:
    """The page's rows with their 1-based position in the order of ``key``, then ``ties``.

    ``keys`` comes from ``page_keys``. Only rows with these keys are shuffled and ranked.
    """
    found = df.join(bounded_broadcast(keys.withColumnRenamed("key", key), MAX_BROADCAST_KEYS), key)
    place = F.col("before") + F.row_number().over(Window.partitionBy(key).orderBy(ties))
    return found.withColumn(out, place.cast("bigint")).where((F.col(out) > offset) & (F.col(out) <= offset + size)).drop("before")
