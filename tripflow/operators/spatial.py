"""Point-in-polygon join of pickups to neighbourhoods.

Spark has no spatial predicate or index, and a plain theta join on bounding
boxes plans as a broadcast nested loop. Instead the zones are compiled into a
small grid index that joins on an equality key:

* Each zone's bounding box is cut into square cells of ``cell_deg`` degrees.
* A cell that no zone edge comes near is uniformly inside or outside that
  zone; its centre decides which, outside cells are dropped and inside cells
  match without any further test.
* A cell that an edge comes near keeps the zone edges that can matter for a
  point in it: those crossing the cell's horizontal strip and not lying wholly
  to its left (a ray cast towards +x can only cross those).
* The index holds one row per cell with an array of candidate zones and is
  broadcast (its size is bounded by the zone file, not by the trips). Each
  point computes its cell, joins on it and evaluates the exact even-odd test
  only against the few candidate edges.

The join stays map-side for the trips: no shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.session import bounded_broadcast, shared_dir
from tripflow.sources.geojson import load_neighborhoods

DEFAULT_CELL_DEG = 0.005
# Widening of every cell when deciding which edges it needs; keeps the index
# exact under floating-point rounding of the cell number.
_EPS = 1e-9
# Above this many cells the index is joined by shuffle instead of broadcast.
MAX_BROADCAST_CELLS = 500_000

EDGE_TYPE = "struct<x1:double,y1:double,x2:double,y2:double>"


def zone_edges(parsed: DataFrame) -> DataFrame:
    """One row per polygon edge: cartodb_id, name, x1, y1, x2, y2.

    ``parsed`` has the ``polygons`` column of ``load_neighborhoods``. Every ring
    is closed: when its last vertex differs from its first, the closing edge
    is added.
    """
    return (
        parsed.where(F.col("polygons").isNotNull())
        .select("cartodb_id", "name", F.explode(_polygon_edges(F.col("polygons"))).alias("e"))
        .select("cartodb_id", "name", "e.x1", "e.y1", "e.x2", "e.y2")
    )


def _polygon_edges(polygons: Column) -> Column:
    """All edges of all rings of a polygons array, rings closed."""

    def ring_edges(r: Column) -> Column:
        n = F.size(r)
        inner = F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.struct(
                r[i][0].alias("x1"), r[i][1].alias("y1"), r[i + 1][0].alias("x2"), r[i + 1][1].alias("y2")
            ),
        )
        closing = F.array(
            F.struct(r[n - 1][0].alias("x1"), r[n - 1][1].alias("y1"), r[0][0].alias("x2"), r[0][1].alias("y2"))
        )
        open_ring = (r[0][0] != r[n - 1][0]) | (r[0][1] != r[n - 1][1])
        return F.when(n < 2, F.array().cast(f"array<{EDGE_TYPE}>")).otherwise(
            F.when(open_ring, F.concat(inner, closing)).otherwise(inner)
        )

    return F.flatten(F.flatten(F.transform(polygons, lambda p: F.transform(p, ring_edges))))


def zone_index(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Compile neighbourhood features into the grid index (one row per cell).

    ``zones`` holds cartodb_id, name and GeoJSON ``geometry`` text. Columns:
    cx, cy (cell numbers) and ``zones``, an array of candidate structs with
    cartodb_id, name, inside (the whole cell lies in the zone), the zone's
    bounding box and the edges to test.

    Everything up to the final grouping by cell is computed on each zone's
    own row with array functions (edges, bounding box, cells, the edges each
    cell needs), so the build has a single shuffle.
    """
    c = float(cell_deg)
    parsed = load_neighborhoods(zones).where(F.col("polygons").isNotNull())
    z = parsed.select("cartodb_id", "name", _polygon_edges(F.col("polygons")).alias("edges")).where(
        F.size("edges") > 0
    )
    z = z.withColumns(
        {
            "xmin": F.array_min(F.transform("edges", lambda e: F.least(e["x1"], e["x2"]))),
            "xmax": F.array_max(F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"]))),
            "ymin": F.array_min(F.transform("edges", lambda e: F.least(e["y1"], e["y2"]))),
            "ymax": F.array_max(F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"]))),
        }
    )

    def cell_range(lo: Column, hi: Column) -> Column:
        return F.sequence(F.floor((lo - _EPS) / c), F.floor((hi + _EPS) / c))

    ry_min = F.col("cy") * c - _EPS
    ry_max = (F.col("cy") + 1) * c + _EPS
    rx_min = F.col("cx") * c - _EPS
    rx_max = (F.col("cx") + 1) * c + _EPS
    strips = z.withColumn("cy", F.explode(cell_range(F.col("ymin"), F.col("ymax")))).withColumn(
        "strip",
        F.filter(
            "edges",
            lambda e: (F.least(e["y1"], e["y2"]) <= ry_max) & (F.greatest(e["y1"], e["y2"]) >= ry_min),
        ),
    ).drop("edges")
    cells = (
        strips.withColumn("cx", F.explode(cell_range(F.col("xmin"), F.col("xmax"))))
        .withColumn("edges", F.filter("strip", lambda e: F.greatest(e["x1"], e["x2"]) >= rx_min))
        .drop("strip")
        .where(F.size("edges") > 0)
        .withColumn("touched", F.exists("edges", lambda e: F.least(e["x1"], e["x2"]) <= rx_max))
    )
    centre_x = (F.col("cx") + 0.5) * c
    centre_y = (F.col("cy") + 0.5) * c
    classified = cells.withColumn(
        "inside", ~F.col("touched") & geo.strictly_inside(F.col("edges"), centre_x, centre_y)
    ).where(F.col("touched") | F.col("inside"))
    candidate = F.struct(
        "cartodb_id",
        "name",
        "inside",
        "xmin",
        "xmax",
        "ymin",
        "ymax",
        F.when(F.col("inside"), F.array().cast(f"array<{EDGE_TYPE}>")).otherwise(F.col("edges")).alias("edges"),
    )
    return classified.groupBy("cx", "cy").agg(F.collect_list(candidate).alias("zones"))


# Compiled indexes of file-backed zone tables, reused within an application.
_COMPILED: dict[tuple, DataFrame] = {}


def _source_key(zones: DataFrame, cell_deg: float) -> tuple | None:
    """Identity of a file-backed zone table: its plan, files and their versions."""
    files = zones.inputFiles()
    if not files:
        return None
    spark = zones.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((f, status.getModificationTime(), status.getLen()))
    return (spark.sparkContext.applicationId, zones.semanticHash(), float(cell_deg), tuple(stamps))


def compiled_index(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """The grid index, computed once and checkpointed to the shared folder.

    The checkpoint cuts the index's lineage (the GeoJSON parsing and edge
    work is not repeated by the size check or by the join), and the index
    is broadcast only when its row count is within ``MAX_BROADCAST_CELLS``.
    For zone tables read from files, the compiled index is reused by later
    jobs of the same application as long as the files are unchanged.
    """
    key = _source_key(zones, cell_deg)
    if key is not None and key in _COMPILED:
        return _COMPILED[key]
    shared_dir(zones.sparkSession)
    index = zone_index(zones, cell_deg).checkpoint(eager=True)
    compiled = bounded_broadcast(index, MAX_BROADCAST_CELLS)
    if key is not None:
        _COMPILED[key] = compiled
    return compiled


def _cell_of(v: Column, cell_deg: float) -> Column:
    usable = ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.when(usable, F.floor(v / float(cell_deg)))


def _containing(x: Column, y: Column) -> Column:
    """Candidates of the joined cell that strictly contain (x, y)."""

    def contains(z: Column) -> Column:
        in_box = (x > z["xmin"]) & (x < z["xmax"]) & (y > z["ymin"]) & (y < z["ymax"])
        return z["inside"] | (in_box & geo.strictly_inside(z["edges"], x, y))

    return F.filter("zones", contains)


def _with_candidates(
    points: DataFrame, zones: DataFrame, lon: str, lat: str, cell_deg: float, how: str
) -> DataFrame:
    index = compiled_index(zones, cell_deg)
    keyed = points.withColumns(
        {"_cx": _cell_of(F.col(lon), cell_deg), "_cy": _cell_of(F.col(lat), cell_deg)}
    )
    joined = keyed.join(
        index.withColumnsRenamed({"cx": "_cx", "cy": "_cy"}), ["_cx", "_cy"], how
    ).drop("_cx", "_cy")
    return joined


def spatial_join(
    points: DataFrame,
    zones: DataFrame,
    lon: str = "pickup_longitude",
    lat: str = "pickup_latitude",
    cell_deg: float = DEFAULT_CELL_DEG,
    how: str = "inner",
) -> DataFrame:
    """Join points to every zone that strictly contains them.

    Adds ``name`` and ``cartodb_id`` of the zone; a point in two overlapping
    zones gives two rows. Points on an edge or vertex, or in a hole, match
    nothing; so do null or NaN coordinates. With ``how='inner'`` a point in no
    zone gives no row; with ``how='left'`` it gives one row with null zone.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how!r}")
    joined = _with_candidates(points, zones, lon, lat, cell_deg, how)
    found = _containing(F.col(lon), F.col(lat))
    if how == "inner":
        matched = joined.withColumn("_z", F.explode(found))
    else:
        matched = joined.withColumn("_z", F.explode_outer(F.when(F.col("zones").isNotNull(), found)))
    return matched.drop("zones").withColumns(
        {"name": F.col("_z.name"), "cartodb_id": F.col("_z.cartodb_id")}
    ).drop("_z")


def zone_match_count(
    points: DataFrame,
    zones: DataFrame,
    lon: str = "pickup_longitude",
    lat: str = "pickup_latitude",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Every point with ``n_zones``, the number of zones strictly containing it.

    One output row per input row (a left join on the cell), so the count needs
    no shuffle.
    """
    joined = _with_candidates(points, zones, lon, lat, cell_deg, "left")
    n = F.coalesce(F.size(_containing(F.col(lon), F.col(lat))), F.lit(0))
    return joined.withColumn("n_zones", F.when(F.col("zones").isNull(), 0).otherwise(n)).drop("zones")
