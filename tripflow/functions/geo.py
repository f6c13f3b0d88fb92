"""Column functions for positions: points, distances and the polygon test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def format_latlon(lat: Column, lon: Column) -> Column:
    """'lat,lon' text, each number in its shortest round-trip decimal form."""
    return F.concat(lat.cast("double").cast("string"), F.lit(","), lon.cast("double").cast("string"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cross(e: Column, x: Column, y: Column) -> Column:
    """Signed area of (edge start, edge end, point); zero when collinear."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def crossings(edges: Column, x: Column, y: Column) -> Column:
    """How many edges a ray from (x, y) towards +x crosses.

    ``edges`` is ``array<struct<x1,y1,x2,y2>>``. An edge counts when it
    straddles the horizontal line through the point (one end strictly above)
    and meets it to the right of the point.
    """

    def hit(acc: Column, e: Column) -> Column:
        straddles = (e["y1"] > y) != (e["y2"] > y)
        right = (_cross(e, x, y) > 0) == (e["y2"] > e["y1"])
        return acc + F.when(straddles & right, 1).otherwise(0)

    return F.aggregate(edges, F.lit(0), hit)


def on_boundary(edges: Column, x: Column, y: Column) -> Column:
    """True when the point lies on one of the edges (vertices included)."""

    def touches(e: Column) -> Column:
        return (
            (_cross(e, x, y) == 0)
            & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        )

    return F.exists(edges, touches)


def strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd point-in-polygon test over all rings of a (multi)polygon.

    Holes and separate parts are handled by the parity of the crossings;
    points on an edge or vertex are never inside. Planar coordinates.
    """
    return ((crossings(edges, x, y) % 2) == 1) & ~on_boundary(edges, x, y)
