"""GeoJSON geometry: parsing feature geometry text into nested arrays.

Polygons and multipolygons nest to different depths, so the geometry text is
read in two steps: the ``type`` member decides how the ``coordinates`` member
is parsed, and a polygon is wrapped as a one-part multipolygon. The result is
always ``array<array<array<array<double>>>>``: parts, rings, vertices, [lon, lat].
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"

log = logging.getLogger(__name__)


def geometry_type(geometry: Column) -> Column:
    """The GeoJSON ``type`` member of a geometry text."""
    return F.get_json_object(geometry, "$.type")


def parse_polygons(geometry: Column) -> Column:
    """Geometry text to a list of polygons, each a list of rings of [lon, lat].

    Rings keep their closing vertex; the first ring of a polygon is its outer
    ring and later rings are holes. Any other geometry type, or text that does
    not parse, gives null.
    """
    kind = geometry_type(geometry)
    coords = F.get_json_object(geometry, "$.coordinates")
    multi = F.from_json(coords, POLYGONS_TYPE)
    single = F.from_json(coords, POLYGON_TYPE)
    return (
        F.when(kind == "MultiPolygon", multi)
        .when(kind == "Polygon", F.when(single.isNotNull(), F.array(single)))
    )


def vertex_count(polygons: Column) -> Column:
    """Number of [lon, lat] pairs over all rings; 0 for null geometry."""
    per_ring = F.flatten(F.transform(polygons, lambda p: F.transform(p, lambda r: F.size(r))))
    return F.coalesce(
        F.aggregate(per_ring, F.lit(0).cast("bigint"), lambda acc, n: acc + n), F.lit(0).cast("bigint")
    )


def load_neighborhoods(zones: DataFrame) -> DataFrame:
    """Each feature with its geometry as uniform nested coordinate arrays.

    Columns: cartodb_id, name, polygons, n_vertices. Features whose geometry
    cannot be read keep their row with null polygons and n_vertices 0.
    """
    polygons = parse_polygons(F.col("geometry"))
    return zones.select(
        "cartodb_id",
        "name",
        polygons.alias("polygons"),
    ).withColumn("n_vertices", vertex_count(F.col("polygons")))


def unreadable_features(zones: DataFrame) -> DataFrame:
    """Features whose geometry is not a readable Polygon or MultiPolygon."""
    return (
        zones.select("cartodb_id", "name", "geometry")
        .withColumn("geometry_type", geometry_type(F.col("geometry")))
        .where(parse_polygons(F.col("geometry")).isNull())
    )


def log_unreadable(zones: DataFrame) -> None:
    """Log how many features have no readable geometry, and the first ones."""
    unreadable = unreadable_features(zones)
    if count := unreadable.count():
        log.warning("%d features have no readable geometry, the first ones: %s", count, unreadable.limit(10).collect())


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Scan a GeoJSON FeatureCollection file: one row per feature.

    Properties become a string map; geometry stays JSON text so that
    ``load_neighborhoods`` can parse it. The file is read whole (one JSON
    document per file), which suits zone files of a few megabytes.
    """
    doc = spark.read.option("multiLine", True).text(path, wholetext=True)
    features = doc.select(
        F.explode(
            F.from_json(F.col("value"), "struct<features: array<struct<properties: map<string,string>, geometry: string>>>")[
                "features"
            ]
        ).alias("f")
    )
    return features.select(
        F.col("f.properties")["cartodb_id"].cast("bigint").alias("cartodb_id"),
        F.col("f.properties")["name"].alias("name"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
