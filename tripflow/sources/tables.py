"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Scan a Parquet file or folder."""
    return spark.read.parquet(uri)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip extract, checked for the columns preparation needs."""
    df = read_table(spark, data_dir, "taxi_trips")
    return schema.require_columns(df, schema.REQUIRED_TRIP_COLUMNS, "taxi_trips")


def neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood features with GeoJSON geometry text."""
    df = read_table(spark, data_dir, "neighborhoods")
    return schema.require_columns(df, schema.REQUIRED_ZONE_COLUMNS, "neighborhoods")


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored answers of a driving-time service."""
    df = read_table(spark, data_dir, "route_responses")
    return schema.require_columns(df, schema.REQUIRED_ROUTE_COLUMNS, "route_responses")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place gazetteer."""
    return read_table(spark, data_dir, "places")


def ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers' requests for a recommendation."""
    df = read_table(spark, data_dir, "ride_requests")
    return schema.require_columns(df, schema.REQUIRED_REQUEST_COLUMNS, "ride_requests")


def extract_range(df: DataFrame, ts: Column, start: str, end: str) -> DataFrame:
    """Rows whose timestamp lies in the half-open range ``[start, end)``.

    ``ts`` must be a timestamp column; the bounds are wall-clock literals.
    Rows whose timestamp is null never match.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.where((ts >= lo) & (ts < hi))
