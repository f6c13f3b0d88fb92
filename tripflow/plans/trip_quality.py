"""Explicit rules for a raw extract, checked before it is prepared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import time as tf
from tripflow.operators.cleaning import is_missing
from tripflow.plans.publishing import EXPORT_END, EXPORT_START
from tripflow.session import run_dir
from tripflow.sources import tables
from tripflow.sources.files import write_parquet

AMOUNTS = ("fare", "tips", "tolls", "extras")


def rules(raw: DataFrame) -> dict[str, tuple[Column, Column]]:
    """For each rule, when a row can be checked and whether it then passes."""
    start, end = (tf.parse_timestamp(F.col(f"trip_{x}_timestamp")) for x in ("start", "end"))
    seconds, total = F.col("trip_seconds"), F.col("trip_total")

    def there(*columns: str) -> Column:
        missing = F.lit(False)
        for c in columns:
            missing = missing | is_missing(raw, c)
        return ~missing

    both = start.isNotNull() & end.isNotNull()
    none_negative = F.lit(True)
    numbers = ("trip_seconds", "trip_miles", *AMOUNTS, "trip_total")
    for c in numbers:
        none_negative = none_negative & (F.col(c) >= 0)
    parts = sum((F.col(c) for c in AMOUNTS[1:]), F.col(AMOUNTS[0]))
    return {
        "start_readable": (there("trip_start_timestamp"), start.isNotNull()),
        "end_readable": (there("trip_end_timestamp"), end.isNotNull()),
        "start_in_range": (start.isNotNull(), (start >= tf.as_ntz(EXPORT_START)) & (start < tf.as_ntz(EXPORT_END))),
        "end_not_before_start": (both, end >= start),
        "seconds_match_times": (both & there("trip_seconds"), F.abs(F.timestamp_diff("SECOND", start, end) - seconds) <= 900),
        "total_is_sum": (there(*AMOUNTS, "trip_total"), F.abs(total - parts) < 0.005),
        "paid_trip_has_time": (there("trip_seconds", "trip_total"), (total <= 0) | (seconds > 0)),
        "no_negatives": (there(*numbers), none_negative),
    }


def check_trip_quality(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """How many raw rows each rule could check and how many broke it.

    The ``ingest_seq`` of every failing row is written to ``output_path`` with each rule it breaks.
    """
    raw = tables.raw_trips(spark, data_dir)
    checks = rules(raw)
    broken = F.array_compact(F.array(*[F.when(usable & ~passes, F.lit(name)) for name, (usable, passes) in checks.items()]))
    write_parquet(raw.select("ingest_seq", F.explode(broken).alias("rule")), output_path or run_dir(spark, "trip_quality"))
    counts = [x for name, (usable, passes) in checks.items() for x in (F.count_if(usable).alias(f"n_{name}"), F.count_if(usable & ~passes).alias(f"failed_{name}"))]
    rows = [F.struct(F.lit(x).alias("rule"), F.col(f"n_{x}").alias("n_checked"), F.col(f"failed_{x}").alias("n_failed")) for x in checks]
    return raw.agg(*counts).select(F.inline(F.array(*rows)))
