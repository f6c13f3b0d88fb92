"""Whole-history views of the prepared trips per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import time as tf
from tripflow.operators import scoring, spatial
from tripflow.operators.geography import exact_mean
from tripflow.plans.preparation import deduplicated, typed
from tripflow.sources import tables
from tripflow.sources.geojson import load_neighborhoods as parse_zones
from tripflow.sources.geojson import log_unreadable, unreadable_features


def zone_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per zone: trips, time span, money, overall rates and centre."""
    trips = typed(spark, data_dir)
    ts = F.col("trip_start_timestamp")
    agg = trips.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.min(ts).alias("first_start"),
        F.max(ts).alias("last_start"),
        F.sum("trip_total").alias("total_paid"),
        F.sum("trip_seconds").alias("total_seconds"),
        exact_mean("pickup_longitude").alias("average_longitude"),
        exact_mean("pickup_latitude").alias("average_latitude"),
    )
    return scoring.with_rates(agg).select(
        "name",
        "n_trips",
        "first_start",
        "last_start",
        "total_paid",
        "total_seconds",
        "paid_per_minute",
        "rides_per_minute",
        "average_longitude",
        "average_latitude",
    )


def zone_hour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earning and ride rates per zone and hour of day over all history."""
    trips = typed(spark, data_dir)
    agg = trips.where(F.col("trip_start_timestamp").isNotNull()).groupBy(
        "name", F.hour("trip_start_timestamp").alias("hour")
    ).agg(*scoring.rate_sums(trips))
    return scoring.with_rates(agg)


def load_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighbourhood with its geometry as uniform nested coordinate arrays.

    Neighbourhoods whose geometry cannot be read are logged as a warning.
    """
    zones = tables.neighborhoods(spark, data_dir)
    log_unreadable(zones)
    return parse_zones(zones)


def neighborhood_geometry_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods whose geometry is not a readable Polygon or MultiPolygon."""
    return unreadable_features(tables.neighborhoods(spark, data_dir))


def zone_weekday_hour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earning and ride rates per zone, weekday (Sunday 1) and hour over all history.

    The weekday-and-hour counterpart of ``zone_hour_rates``: the shape of a
    zone's week, one partial-aggregated pass over the typed trips.
    """
    trips = typed(spark, data_dir)
    ts = F.col("trip_start_timestamp")
    agg = trips.where(ts.isNotNull()).groupBy(
        "name", F.col("day_of_week"), F.hour(ts).alias("hour")
    ).agg(*scoring.rate_sums(trips))
    return scoring.with_rates(agg)


def taxi_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi: trips, active days, money, occupied seconds and share of all trips.

    Counted on the deduplicated trips that lie in some zone (the keys of the
    prepared table), each trip once even when it lies in two zones. A few
    taxis drive far more than others; partial aggregation per task keeps a
    busy taxi from loading one task, and its distinct days are bounded by
    the calendar.
    """
    firsts = deduplicated(tables.raw_trips(spark, data_dir)).select(
        "taxi_id", "trip_start_timestamp", "trip_total", "trip_seconds", "pickup_longitude", "pickup_latitude"
    )
    zoned = spatial.zone_match_count(firsts, tables.neighborhoods(spark, data_dir)).where(F.col("n_zones") > 0)
    day = F.to_date(tf.parse_timestamp(F.col("trip_start_timestamp")))
    per_taxi = zoned.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct(day).alias("active_days"),
        F.sum("trip_total").alias("total_paid"),
        F.sum("trip_seconds").alias("total_seconds"),
    )
    total = per_taxi.agg(F.sum("n_trips").alias("total")).scalar()
    return per_taxi.withColumn("share", F.col("n_trips") / total)
