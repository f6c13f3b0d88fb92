"""Declared schemas and column groups of the trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The raw extract, in table order.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.StringType()),
        T.StructField("trip_end_timestamp", T.StringType()),
        T.StructField("trip_seconds", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("pickup_census_tract", T.LongType()),
        T.StructField("dropoff_census_tract", T.LongType()),
        T.StructField("pickup_community_area", T.LongType()),
        T.StructField("dropoff_community_area", T.LongType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("extras", T.DoubleType()),
        T.StructField("trip_total", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_location", T.StringType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_location", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Tract and area columns are too sparse to require; cleaning removes them
# before the completeness filter so that they do not discard most rows.
SPARSE_COLUMNS = [
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
]

CLEAN_TRIP_COLUMNS = [c for c in RAW_TRIP_COLUMNS if c not in SPARSE_COLUMNS]

# Columns the preparation and scoring steps read by name.
REQUIRED_TRIP_COLUMNS = [
    "unique_key",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_total",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_location",
    "ingest_seq",
]

REQUIRED_ZONE_COLUMNS = ["cartodb_id", "name", "geometry"]

REQUIRED_ROUTE_COLUMNS = [
    "response_id",
    "origin_name",
    "destination_name",
    "requested_at",
    "response",
]

REQUIRED_REQUEST_COLUMNS = [
    "request_id",
    "taxi_id",
    "origin_name",
    "requested_at",
    "horizon_minutes",
]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> DataFrame:
    """Check up front that ``df`` has every named column; return it unchanged."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df
