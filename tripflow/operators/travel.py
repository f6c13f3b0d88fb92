"""Driving times between zones, from stored routing answers or estimated.

Routing answers are stored JSON texts, one per (origin, destination) request.
Only the latest usable answer of each pair counts. The duration text is read
fully ('1 hour 5 mins' is 65) by default; ``duration_mode='first_token'``
reads only its leading number (the literal rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import duration as du
from tripflow.functions import geo
from tripflow.session import stored

DEFAULT_SPEED_KMH = 30.0


def route_durations(routes: DataFrame) -> DataFrame:
    """Every stored response with its statuses, duration text and two readings."""
    text = du.json_field(F.col("response"), du.DURATION_TEXT_PATH)
    return routes.select(
        "response_id",
        "origin_name",
        "destination_name",
        "requested_at",
        du.json_field(F.col("response"), du.STATUS_PATH).alias("status"),
        du.json_field(F.col("response"), du.ELEMENT_STATUS_PATH).alias("element_status"),
        text.alias("duration_text"),
    ).withColumns(
        {
            "minutes_full": du.minutes_full(F.col("duration_text")),
            "minutes_first": du.minutes_first_number(F.col("duration_text")),
        }
    )


def travel_matrix(routes: DataFrame, duration_mode: str = "full") -> DataFrame:
    """Latest usable answer per ordered pair of zones.

    Usable means the response has a duration text. Latest is the largest
    requested_at, ties to the largest response_id. Columns: origin,
    destination, requested_at, duration_text, travel_minutes.
    """
    text = du.json_field(F.col("response"), du.DURATION_TEXT_PATH)
    usable = routes.select(
        F.col("origin_name").alias("origin"),
        F.col("destination_name").alias("destination"),
        "requested_at",
        "response_id",
        text.alias("duration_text"),
    ).where(F.col("duration_text").isNotNull())
    w = Window.partitionBy("origin", "destination").orderBy(
        F.col("requested_at").desc(), F.col("response_id").desc()
    )
    latest = usable.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select(
        "origin",
        "destination",
        "requested_at",
        "duration_text",
        du.duration_minutes(F.col("duration_text"), duration_mode).alias("travel_minutes"),
    )


def travel_times(routes: DataFrame, origin, duration_mode: str = "full") -> DataFrame:
    """Minutes from one origin (exact name, or a name column) to every zone.

    Columns: destination, duration_text, travel_minutes. The origin filter is
    applied before the ranking window, so only that origin's answers are read
    and ranked.
    """
    o = origin if not isinstance(origin, str) else F.lit(origin)
    mine = routes.where(F.col("origin_name") == o)
    return travel_matrix(mine, duration_mode).select("destination", "duration_text", "travel_minutes")


def estimate_travel_times(centroids: DataFrame, origin, speed_kmh: float = DEFAULT_SPEED_KMH) -> DataFrame:
    """Great-circle estimate of minutes from the origin's centroid to every zone.

    ``centroids`` has name, average_longitude and average_latitude. The
    origin's position is read with scalar subqueries, so no pairing of rows is
    built. Columns: destination, distance_km, travel_minutes (unrounded). An
    unknown origin gives no rows.
    """
    o = origin if not isinstance(origin, str) else F.lit(origin)
    at_origin = centroids.where(F.col("name") == o)
    o_lat = at_origin.select(F.max("average_latitude")).scalar()
    o_lon = at_origin.select(F.max("average_longitude")).scalar()
    dist = geo.haversine_km(o_lat, o_lon, F.col("average_latitude"), F.col("average_longitude"))
    out = centroids.select(F.col("name").alias("destination"), dist.alias("distance_km")).where(
        F.col("distance_km").isNotNull()
    )
    return out.withColumn("travel_minutes", F.col("distance_km") / F.lit(float(speed_kmh)) * 60)


def routing_requests(centroids: DataFrame, origin) -> DataFrame:
    """The batch of origin-to-zone requests a routing service would be sent.

    Positions are 'lat,lon' text. Columns: destination, origin_text,
    destination_text. An unknown origin gives no rows.
    """
    o = origin if not isinstance(origin, str) else F.lit(origin)
    at_origin = centroids.where(F.col("name") == o)
    o_text = at_origin.select(
        F.max(geo.format_latlon(F.col("average_latitude"), F.col("average_longitude")))
    ).scalar()
    return centroids.select(
        F.col("name").alias("destination"),
        o_text.alias("origin_text"),
        geo.format_latlon(F.col("average_latitude"), F.col("average_longitude")).alias("destination_text"),
    ).where(F.col("origin_text").isNotNull())


def quickest_chains(drives: DataFrame) -> DataFrame:
    """The least minutes over all chains of ``drives`` for every pair that a chain connects, and the fewest drives that take them.

    ``drives`` has origin, destination and travel_minutes (not negative). Each pass joins the
    chains found so far with each other, so their greatest length doubles and a few passes do,
    however long the longest chain is. Columns: origin, destination, travel_minutes, n_drives.
    """
    cost = F.min(F.struct("travel_minutes", "n_drives")).alias("cost")

    def least(chains: DataFrame) -> DataFrame:
        return stored(chains.groupBy("origin", "destination").agg(cost).select("origin", "destination", "cost.*"), "drive-chains")

    def size(chains: DataFrame) -> tuple:
        return tuple(chains.agg(F.count("*"), F.sum("travel_minutes"), F.sum("n_drives")).first())

    found = least(drives.where("travel_minutes is not null and origin != destination").select("origin", "destination", "travel_minutes", F.lit(1).alias("n_drives")))
    before, now = None, size(found)
    while now != before:
        first = found.select("origin", F.col("destination").alias("via"), F.col("travel_minutes").alias("m"), F.col("n_drives").alias("n"))
        longer = first.join(found.withColumnRenamed("origin", "via"), "via").where("origin != destination")
        longer = longer.select("origin", "destination", (F.col("m") + F.col("travel_minutes")).alias("travel_minutes"), (F.col("n") + F.col("n_drives")).alias("n_drives"))
        found = least(found.union(longer))
        before, now = now, size(found)
    return found


def fill_gaps(drives: DataFrame, names: DataFrame) -> DataFrame:
    """Driving minutes for every ordered pair of ``names`` (column name), with the number of drives they take.

    A pair with a drive of its own keeps that drive's minutes, even if a detour is quicker. A
    zone reaches itself in 0 minutes. Other pairs take the quickest chain of drives, through any
    zones; both values are null if none exists.
    """
    zones = names.select("name").distinct()
    pairs = zones.select(F.col("name").alias("origin")).crossJoin(zones.select(F.col("name").alias("destination")))  # the result has every pair
    own = drives.where("travel_minutes is not null").select("origin", "destination", F.col("travel_minutes").alias("own"))
    both = pairs.join(own, ["origin", "destination"], "left").join(quickest_chains(drives), ["origin", "destination"], "left")

    def first_of(answered, found):
        return F.when(F.col("own").isNotNull(), answered).when(F.col("origin") == F.col("destination"), 0).otherwise(F.col(found))

    return both.select(
        "origin", "destination", first_of(F.col("own"), "travel_minutes").cast("bigint").alias("travel_minutes"), first_of(F.lit(1), "n_drives").cast("int").alias("n_drives")
    )
