"""Exports, published tables and catalog tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema
from tripflow.functions import time as tf
from tripflow.operators import cohorts as co
from tripflow.operators import scoring, travel
from tripflow.plans.preparation import typed
from tripflow.plans.recommendation import DEFAULT_AS_OF, answer_requests, matched_requests
from tripflow.session import PARQUET_COMPRESSION, run_dir, shared_dir
from tripflow.sources import catalog, files, tables

log = logging.getLogger(__name__)

EXPORT_START = "2020-11-01 00:00:00"
EXPORT_END = "2023-11-01 00:00:00"


def export_range(raw: DataFrame, start: str, end: str, path: str, compression: str = "none") -> None:
    """Write every raw row whose start lies in ``[start, end)`` to a CSV folder.

    One distributed scan and write (no paging): each task writes its own part
    file with a header line; rerunning overwrites the folder. Rows whose start
    text cannot be read are not exported. Columns and values are unchanged.
    """
    ts = tf.parse_timestamp(F.col("trip_start_timestamp"))
    chosen = tables.extract_range(raw.withColumn("_ts", ts), F.col("_ts"), start, end).select(*raw.columns)
    files.write_csv(chosen, path, compression=compression)


def export_trip_range(
    spark: SparkSession,
    data_dir: str,
    start: str = EXPORT_START,
    end: str = EXPORT_END,
    output_path: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export raw trips in a time range to compressed CSV files; returns the rows read back."""
    path = output_path or run_dir(spark, "trip_range")
    raw = tables.raw_trips(spark, data_dir)
    export_range(raw, start, end, path, compression)
    return files.read_csv(spark, path, raw.schema, null_tokens=())


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported trip CSV folder with the raw trip schema.

    The header must name every required column. Missing-value tokens become
    null and fields that do not fit their type become null; how many of them
    each column has is logged as a warning.
    """
    header = files.csv_header_columns(spark, path)
    missing = [c for c in schema.REQUIRED_TRIP_COLUMNS if c not in header]
    if missing:
        raise schema.MissingColumnsError(f"CSV header lacks required columns: {', '.join(missing)}")
    text = files.read_csv_text(spark, path, schema.RAW_TRIP_SCHEMA)  # once, as the records of large files are written for it
    misfits = files.misfits(text, schema.RAW_TRIP_SCHEMA).where("n_misfit > 0").collect()
    if misfits:
        log.warning("%s: fields that do not fit their type: %s", path, {x.column_name: x.n_misfit for x in misfits})
    return files.typed_fields(text, schema.RAW_TRIP_SCHEMA)


def trip_csv_misfits(spark: SparkSession, path: str) -> DataFrame:
    """One row: n_rows_misfit, the data lines with a field that did not fit its type."""
    text = files.read_csv_text(spark, path, schema.RAW_TRIP_SCHEMA)
    bad = F.lit(False)
    for f in schema.RAW_TRIP_SCHEMA.fields:
        if f.dataType.simpleString() == "string":
            continue
        raw = F.col(f.name)
        present = raw.isNotNull() & ~raw.isin(*files.NULL_TOKENS)
        bad = bad | (present & raw.try_cast(f.dataType).isNull())
    return text.agg(F.count_if(bad).alias("n_rows_misfit"))


def publish_by_month(trips: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write typed trips partitioned by start year and month (overwrite).

    Rows are range-partitioned by start time first, so each task holds a
    contiguous stretch of time and writes into one or two month folders:
    a few large files per month instead of one file per task and month, and
    a busy month is still spread over many tasks.
    """
    ts = F.col("trip_start_timestamp")
    ordered = trips.withColumns({"year": F.year(ts), "month": F.month(ts)}).repartitionByRange(ts)
    (
        ordered.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", PARQUET_COMPRESSION)
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_months(spark: SparkSession, path: str, as_of=None, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Read a month-partitioned trip folder; with ``as_of``, only the months
    any cohort of that moment can touch are listed and read."""
    df = spark.read.parquet(path)
    if as_of is None:
        return df
    return df.where(co.partition_predicate(F.col("year"), F.col("month"), as_of, weeks))


def publish_trips_by_month(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Publish typed trips by year and month; rows written per partition."""
    path = output_path or run_dir(spark, "trips_by_month")
    publish_by_month(typed(spark, data_dir, whole=True), path)
    return spark.read.parquet(path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))


COHORT_TABLES = {
    "recent": "past_4_weeks",
    "month_weekday": "same_month_last_years",
    "same_day": "same_day_prior_years",
}


def save_scoring_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    weeks: int = co.DEFAULT_WEEKS,
    database: str = "trip_scoring",
) -> DataFrame:
    """Persist the nine intermediate tables of one scoring run.

    Three cohort tables with the full trip rows and, per cohort, one table of
    paid rate and one of ride rate per zone. Old tables of the same names are
    dropped first. Rates are computed from the saved cohort tables. Returns
    one row per table with its row count.
    """
    catalog.ensure_database(spark, database, shared_dir(spark, "warehouse"))
    trips = typed(spark, data_dir, whole=True)
    # One pass over the trips: the rows of any cohort, flagged, checkpointed
    # (small next to the history), then split into the three tables.
    flags = co.cohort_flags(F.col("trip_start_timestamp"), as_of, weeks)
    flagged = (
        trips.withColumns({f"_in_{c}": f for c, f in flags.items()})
        .where(F.col("_in_recent") | F.col("_in_month_weekday") | F.col("_in_same_day"))
        .checkpoint(eager=True)
    )
    flag_cols = [f"_in_{c}" for c in flags]
    cohorts = {c: flagged.where(F.col(f"_in_{c}")).drop(*flag_cols) for c in flags}
    written = []
    for c, df in cohorts.items():
        name = f"{database}.{COHORT_TABLES[c]}"
        catalog.save_table(spark, df, name)
        written.append(name)
    for c, table in COHORT_TABLES.items():
        saved = catalog.load_table(spark, f"{database}.{table}")
        sums = saved.groupBy("name").agg(*scoring.rate_sums(saved))
        rates = scoring.with_rates(sums)
        paid = rates.select("name", F.col("paid_per_minute").alias("avg_paid_per_minute"))
        rides = rates.select("name", F.col("rides_per_minute").alias("avg_rides_per_minute"))
        for prefix, frame in (("avg_paid_per_minute", paid), ("avg_rides_per_minute", rides)):
            name = f"{database}.{prefix}_{table}"
            catalog.save_table(spark, frame, name)
            written.append(name)
    counts = [
        catalog.load_table(spark, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n.split(".", 1)[1]).alias("table_name"), "row_count"
        )
        for n in written
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def score_published(
    spark: SparkSession,
    months_path: str,
    routes: DataFrame,
    origin,
    as_of: str = DEFAULT_AS_OF,
    weeks: int = co.DEFAULT_WEEKS,
    horizon: int = scoring.DEFAULT_HORIZON,
    literal: bool = False,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Score zones from the month-partitioned published trips.

    The scoring path for a large history: preparation (and its shuffle) is
    paid once when the table is published, and each score lists and reads
    only the partitions its cohorts can touch: the months of the recent
    window and the same month of earlier years.
    """
    weekday_mode, duration_mode = ("literal", "first_token") if literal else ("aligned", "full")
    trips = read_months(spark, months_path, as_of, weeks)
    tt = travel.travel_times(routes, origin, duration_mode)
    return scoring.score_zones(trips, tt, as_of, weeks, horizon, weekday_mode, weights)


def recommend_published(
    spark: SparkSession,
    months_path: str,
    requests: DataFrame,
    zones: DataFrame,
    routes: DataFrame,
    weeks: int = co.DEFAULT_WEEKS,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Answer a batch of driver requests from the published trips.

    Any number of batches can be answered from one published table; none of
    them prepares raw trips again.
    """
    matched = matched_requests(requests, zones)
    return answer_requests(read_months(spark, months_path), matched, routes, weeks, weights=weights)
