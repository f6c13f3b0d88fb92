"""Column functions for trip timestamps and request-time context.

All timestamps are wall-clock local time without zone (``timestamp_ntz``), so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_timestamp(text: Column) -> Column:
    """Trip timestamp text to a wall-clock ``timestamp_ntz``.

    The extract writes ``YYYY-MM-DD HH:MM:SS+00:00``; the offset is dropped and
    the written date and time kept. Text of another form, such as a date alone,
    and null give null, never an error (``try_cast`` under ANSI mode).
    """
    stated = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?$")
    return F.when(stated, F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def as_ntz(value) -> Column:
    """A wall-clock literal (string, datetime or column) as ``timestamp_ntz``."""
    c = value if isinstance(value, Column) else F.lit(str(value))
    return c.cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The full hour at or before a wall-clock time, also where the session's time zone skips that hour."""
    at = ts.cast("timestamp_ntz")
    return at - F.make_dt_interval(mins=F.minute(at), secs=F.extract(F.lit("SECOND"), at))


def day_of_week(ts: Column) -> Column:
    """Weekday number, Sunday 1 through Saturday 7."""
    return F.dayofweek(ts)


def monday_weekday(ts: Column) -> Column:
    """Weekday number, Monday 0 through Sunday 6."""
    return F.weekday(ts)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Calendar fields the cohorts filter on, keyed by output name."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": day_of_week(ts),
        "weekday": monday_weekday(ts),
    }


def year_start(ts: Column) -> Column:
    """1 January 00:00 of the timestamp's year, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def lookback_cutoff(ts: Column, weeks: int) -> Column:
    """``ts`` minus ``weeks`` whole weeks."""
    return ts - F.expr(f"INTERVAL {int(weeks) * 7} DAYS")


def time_context(as_of: Column, weeks: int = 10) -> dict[str, Column]:
    """Every value a scoring run derives from its moment ``as_of``.

    ``cutoff`` is the start of the recent window, ``year_start`` bounds the
    earlier-year cohorts, and the weekday is given in both numberings.
    """
    return {
        "cutoff": lookback_cutoff(as_of, weeks),
        "hour": F.hour(as_of),
        "weekday": monday_weekday(as_of),
        "day_of_week": day_of_week(as_of),
        "month": F.month(as_of),
        "day": F.dayofmonth(as_of),
        "year_start": year_start(as_of),
    }
