"""Jobs over the stored routing answers and zone centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import geography, spatial, travel
from tripflow.plans.preparation import prepared
from tripflow.plans.recommendation import _origin
from tripflow.sources import tables


def route_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response with its statuses and both duration readings."""
    return travel.route_durations(tables.route_responses(spark, data_dir)).drop("requested_at")


def route_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored responses counted by (status, element_status)."""
    d = travel.route_durations(tables.route_responses(spark, data_dir))
    return d.groupBy("status", "element_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("duration_text").alias("n_with_duration"),
    )


def travel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable driving minutes for every ordered pair of zones."""
    m = travel.travel_matrix(tables.route_responses(spark, data_dir))
    return m.select("origin", "destination", "requested_at", "travel_minutes")


def travel_times(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Driving minutes from one origin to every zone, durations read fully."""
    return travel.travel_times(tables.route_responses(spark, data_dir), _origin(spark, data_dir, origin))


def estimated_travel_times(
    spark: SparkSession, data_dir: str, origin: str | None = None, speed_kmh: float = travel.DEFAULT_SPEED_KMH
) -> DataFrame:
    """Great-circle minutes from the origin's centroid to every zone's."""
    centroids = geography.zone_centroids(prepared(spark, data_dir))
    return travel.estimate_travel_times(centroids, _origin(spark, data_dir, origin), speed_kmh)


def routing_request_batch(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """The origin-to-zone requests a routing service would be sent, as 'lat,lon' text."""
    centroids = geography.zone_centroids(prepared(spark, data_dir))
    return travel.routing_requests(centroids, _origin(spark, data_dir, origin))


def reverse_geocode_pickups(spark: SparkSession, data_dir: str, max_km: float = 0.5) -> DataFrame:
    """Each distinct prepared pickup position named by its nearest place."""
    positions = prepared(spark, data_dir).groupBy("pickup_longitude", "pickup_latitude").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    named = geography.nearest_places(positions, tables.places(spark, data_dir), max_km)
    return named.select(
        "pickup_longitude", "pickup_latitude", "n_trips", "place_id", "address", "distance_km"
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, money and median minutes between neighbourhoods, next to the stored routing minutes.

    Many trips end at one exact position, so the zones are looked up once per
    distinct position. A trip that ends in no zone has a null destination.
    """
    trips = prepared(spark, data_dir).withColumnRenamed("name", "origin").drop("cartodb_id")
    position = ["dropoff_longitude", "dropoff_latitude"]
    zoned = spatial.spatial_join(trips.select(*position).distinct(), tables.neighborhoods(spark, data_dir), *position)
    ends = zoned.select(*position, F.col("name").alias("destination")).distinct()
    flows = trips.join(ends, position, "left").groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_total").alias("total_paid"),
        F.percentile(F.col("trip_seconds") / 60, F.lit(0.5)).alias("median_minutes"),
    )
    stored = travel_matrix(spark, data_dir).select("origin", "destination", F.col("travel_minutes").alias("stored_minutes"))
    return flows.join(stored, ["origin", "destination"], "left")


def fill_travel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving minutes between all neighbourhoods, through other zones where no routing answer is usable.

    Scoring leaves out zones without travel minutes, so one failed answer hides a zone.
    """
    drives = travel.travel_matrix(tables.route_responses(spark, data_dir))
    return travel.fill_gaps(drives, tables.neighborhoods(spark, data_dir))
