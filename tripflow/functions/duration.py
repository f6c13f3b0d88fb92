"""Reading driving durations out of stored routing responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON paths of a distance-matrix style response with one origin and one
# destination.
STATUS_PATH = "$.status"
ELEMENT_STATUS_PATH = "$.rows[0].elements[0].status"
DURATION_TEXT_PATH = "$.rows[0].elements[0].duration.text"


def json_field(response: Column, path: str) -> Column:
    """One scalar field of a JSON text column, null when absent."""
    return F.get_json_object(response, path)


def _number(text: Column, pattern: str) -> Column:
    """The whole number that ``pattern`` captures; null if there is none or it is too long for a bigint."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast("bigint"))


def _unit_minutes(text: Column, unit: str, minutes: int) -> Column:
    """The minutes written in ``unit`` (e.g. 120 for 'hour' in '2 hours'), 0 if the text doesn't name it."""
    pattern = rf"(\d+)\s*{unit}"
    return F.when(text.rlike(pattern), F.try_multiply(_number(text, pattern), F.lit(minutes))).otherwise(0)


def minutes_full(text: Column) -> Column:
    """Minutes from a duration text such as '1 day 3 hours' or '1 hour 5 mins'.

    Days, hours and minutes may appear in any combination; missing parts count
    as zero. Null when the text is null, names no unit at all or holds a number too long to count.
    """
    days, hours = _unit_minutes(text, "day", 1440), _unit_minutes(text, "hour", 60)
    total = F.try_add(F.try_add(days, hours), _unit_minutes(text, "min", 1))
    return F.when(text.rlike(r"\d+\s*(day|hour|min)"), total)


def minutes_first_number(text: Column) -> Column:
    """The first whole number anywhere in the text, whatever unit follows."""
    return _number(text, r"(\d+)")


def minutes_leading_number(text: Column) -> Column:
    """The whole number the text starts with, whatever unit follows.

    This is the literal reading used by the first scoring rules: '1 hour 5
    mins' gives 1. Null when the text does not start with a number.
    """
    return _number(text, r"^\s*(\d+)")


def duration_minutes(text: Column, mode: str = "full") -> Column:
    """Minutes from a duration text; ``mode`` is 'full' or 'first_token'."""
    if mode == "full":
        return minutes_full(text)
    if mode == "first_token":
        return minutes_leading_number(text)
    raise ValueError(f"unknown duration mode: {mode!r}")
