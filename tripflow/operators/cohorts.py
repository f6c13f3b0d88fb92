"""Typed trips and the three historical cohorts a score is built from.

A cohort is a time-filtered subset of trips relative to a moment ``as_of``:

* recent: the last ``weeks`` weeks up to ``as_of`` (both ends inclusive), same
  hour of day as ``as_of``;
* month_weekday: earlier years, same month and same weekday, any hour;
* same_day: earlier years, same month and day of month, any hour.

Cohorts overlap; a trip can belong to several. "Earlier years" is written as
``ts < 1 January of as_of's year`` so that it is a range predicate Parquet can
use for pruning.

``weekday_mode='literal'`` keeps the first scoring rules' comparison of a
Sunday-first weekday number (1-7) with a Monday-first one (0-6): it selects the
weekday two days earlier and nothing when ``as_of`` is a Monday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import time as tf

COHORTS = ("recent", "month_weekday", "same_day")
DEFAULT_WEEKS = 10


def normalize_trips(prepared: DataFrame) -> DataFrame:
    """Prepared trips with typed timestamps and a Sunday-first ``day_of_week``.

    Both timestamps become wall-clock ``timestamp_ntz`` (unreadable text gives
    null). Zone bookkeeping columns of the geometry library are removed when
    present; ``cartodb_id`` stays.
    """
    typed = prepared.withColumns(
        {
            "trip_start_timestamp": tf.parse_timestamp(F.col("trip_start_timestamp")),
            "trip_end_timestamp": tf.parse_timestamp(F.col("trip_end_timestamp")),
        }
    ).drop("geometry", "index_right", "created_at", "updated_at", "__index_level_0__")
    return typed.withColumn("day_of_week", tf.day_of_week(F.col("trip_start_timestamp")))


def _weekday_target(as_of: Column, weekday_mode: str) -> Column:
    if weekday_mode == "aligned":
        return tf.day_of_week(as_of)
    if weekday_mode == "literal":
        return tf.monday_weekday(as_of)
    raise ValueError(f"unknown weekday mode: {weekday_mode!r}")


def recent_flag(ts: Column, as_of: Column, weeks: int = DEFAULT_WEEKS) -> Column:
    """Start within the last ``weeks`` weeks up to ``as_of``, in ``as_of``'s hour."""
    return ts.between(tf.lookback_cutoff(as_of, weeks), as_of) & (F.hour(ts) == F.hour(as_of))


def month_weekday_flag(ts: Column, as_of: Column, weekday_mode: str = "aligned") -> Column:
    """Start in an earlier year, in ``as_of``'s month, on its weekday."""
    return (
        (ts < tf.year_start(as_of))
        & (F.month(ts) == F.month(as_of))
        & (tf.day_of_week(ts) == _weekday_target(as_of, weekday_mode))
    )


def same_day_flag(ts: Column, as_of: Column) -> Column:
    """Start in an earlier year on ``as_of``'s month and day of month."""
    return (
        (ts < tf.year_start(as_of))
        & (F.month(ts) == F.month(as_of))
        & (F.dayofmonth(ts) == F.dayofmonth(as_of))
    )


def cohort_flags(
    ts: Column, as_of, weeks: int = DEFAULT_WEEKS, weekday_mode: str = "aligned"
) -> dict[str, Column]:
    """The three membership predicates, keyed by cohort name."""
    at = tf.as_ntz(as_of)
    return {
        "recent": recent_flag(ts, at, weeks),
        "month_weekday": month_weekday_flag(ts, at, weekday_mode),
        "same_day": same_day_flag(ts, at),
    }


def cohort_recent(trips: DataFrame, as_of, weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Trips of the recent cohort; all columns unchanged."""
    return trips.where(recent_flag(F.col("trip_start_timestamp"), tf.as_ntz(as_of), weeks))


def cohort_month_weekday(trips: DataFrame, as_of, weekday_mode: str = "aligned") -> DataFrame:
    """Trips of the month-weekday cohort; all columns unchanged."""
    return trips.where(month_weekday_flag(F.col("trip_start_timestamp"), tf.as_ntz(as_of), weekday_mode))


def cohort_same_day(trips: DataFrame, as_of) -> DataFrame:
    """Trips of the same-day cohort; all columns unchanged."""
    return trips.where(same_day_flag(F.col("trip_start_timestamp"), tf.as_ntz(as_of)))


def partition_predicate(year: Column, month: Column, as_of, weeks: int = DEFAULT_WEEKS) -> Column:
    """Which (year, month) partitions any cohort of ``as_of`` can touch.

    The recent window spans the months from its cutoff to ``as_of``; the
    earlier-year cohorts need ``as_of``'s month in earlier years. On a table
    partitioned by start year and month this prunes the listing to those
    folders before any file is opened.
    """
    at = tf.as_ntz(as_of)
    cut = tf.lookback_cutoff(at, weeks)
    ym = year * 12 + month
    recent_months = ym.between(F.year(cut) * 12 + F.month(cut), F.year(at) * 12 + F.month(at))
    earlier = (month == F.month(at)) & (year < F.year(at))
    return recent_months | earlier
