"""Zone centres and naming positions by their nearest gazetteer place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.session import bounded_broadcast

MAX_BROADCAST_PLACES = 2_000_000


def exact_mean(column: str) -> Column:
    """Mean whose value does not depend on summation order.

    Degrees are summed exactly as decimals (18 places), the sum is rounded to
    a double once and divided by the count. A floating-point sum would change
    in its last digits with the partitioning, and so would any text made of
    the mean (routing requests carry positions as text).
    """
    total = F.sum(F.col(column).cast("decimal(38,18)")).cast("double")
    return total / F.count(F.col(column))


def zone_centroids(trips: DataFrame) -> DataFrame:
    """Mean pickup position per zone (not the polygon's centre).

    Columns: name, average_longitude, average_latitude, n_trips. Stays lazy;
    the result has one row per zone.
    """
    return trips.groupBy("name").agg(
        exact_mean("pickup_longitude").alias("average_longitude"),
        exact_mean("pickup_latitude").alias("average_latitude"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def _cell_width(band: Column, height: float, max_km: float) -> Column:
    """Degrees of longitude that ``max_km`` spans at most in a latitude band or next to it.

    By the haversine formula, sin(d / 2R) >= cos(lat) * sin(dlon / 2) for the latitude farthest
    from the equator. Around a pole a single cell spans half the circle.
    """
    farthest = F.greatest(F.abs(band - 1), F.abs(band + 2)) * height
    share = math.sin(max_km / (2 * geo.EARTH_RADIUS_KM)) / F.cos(F.radians(farthest))
    width = F.when((farthest < 90) & (share < 1), 2 * F.degrees(F.asin(share))).otherwise(180.0)
    return width * (1 + 1e-9)


def near_places(positions: DataFrame, places: DataFrame, max_km: float, lon: str, lat: str) -> DataFrame:
    """``positions`` with all places of the same or neighbouring cells, one row for each, or one without a place.

    Cells are bands of latitude cut into pieces as wide as ``max_km`` is there, so places near a
    pole don't widen the cells of a city. Places are copied into the 3x3 cells around them and
    meet positions by equality; those at the date line are copied to its other side too.
    """
    height = math.degrees(max_km / geo.EARTH_RADIUS_KM) * (1 + 1e-9)
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    width = _cell_width(F.col("_cy"), height, max_km)
    known = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    spread = known.select("place_id", "address", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"), F.explode(around).alias("_dy"))
    spread = spread.withColumn("_cy", F.floor(F.col("_plat") / height) + F.col("_dy")).withColumn("_w", width)
    turns = F.array(F.lit(0), F.when(F.col("_plon") + 180 <= F.col("_w"), 360), F.when(180 - F.col("_plon") <= F.col("_w"), -360))
    spread = spread.withColumn("_turn", F.explode(F.array_compact(turns))).withColumn("_dx", F.explode(around))
    spread = spread.withColumn("_cx", F.floor((F.col("_plon") + F.col("_turn")) / F.col("_w")) + F.col("_dx")).drop("_dx", "_dy", "_w", "_turn")
    spread = bounded_broadcast(spread, MAX_BROADCAST_PLACES)
    keyed = positions.withColumn("_cy", F.floor(F.col(lat) / height)).withColumn("_cx", F.floor(F.col(lon) / width))
    return keyed.join(spread, ["_cx", "_cy"], "left")


def nearest_places(
    positions: DataFrame,
    places: DataFrame,
    max_km: float = 0.5,
    lon: str = "pickup_longitude",
    lat: str = "pickup_latitude",
) -> DataFrame:
    """Each position with its nearest place within ``max_km``, or nulls.

    ``positions`` should hold distinct (lon, lat) pairs (other columns pass
    through); ``places`` has place_id, address, latitude, longitude. Each position
    only measures places of nearby cells (see ``near_places``). Ties go to the
    smallest place_id. Adds place_id, address and distance_km.
    """
    joined = near_places(positions, places, float(max_km), lon, lat)
    dist = geo.haversine_km(F.col(lat), F.col(lon), F.col("_plat"), F.col("_plon"))
    candidate = F.when(
        dist <= F.lit(float(max_km)),
        F.struct(dist.alias("distance_km"), F.col("place_id"), F.col("address")),
    )
    passthrough = [c for c in positions.columns]
    best = joined.groupBy(*passthrough).agg(F.min(candidate).alias("_best"))
    return best.select(
        *passthrough,
        F.col("_best.place_id").alias("place_id"),
        F.col("_best.address").alias("address"),
        F.col("_best.distance_km").alias("distance_km"),
    )
