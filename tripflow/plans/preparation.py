"""Preparation: from the raw extract to clean, deduplicated, zoned trips.

Frame-level steps (``prepare``, ``reject_reasons``) are lazy and compose;
the functions taking ``(spark, data_dir)`` read the input tables of a data
folder and run one job each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema
from tripflow.operators import cleaning, spatial
from tripflow.operators.cohorts import normalize_trips as normalize
from tripflow.session import run_dir
from tripflow.sources import geojson, tables
from tripflow.sources.files import write_parquet

PREPARED_COLUMNS = schema.CLEAN_TRIP_COLUMNS + ["name", "cartodb_id"]


def deduplicated(raw: DataFrame, whole: bool = False) -> DataFrame:
    """Complete trips, first row per unique_key by ingest_seq.

    By default one scan and one shuffle, which carries the columns that are used later. With
    ``whole``, for results with most columns, only rows of repeated keys are shuffled; that takes three scans.
    """
    complete = cleaning.complete_trips(raw)
    if not whole:
        return cleaning.dedup_first(complete, "unique_key", "ingest_seq")
    repeated, single = cleaning.split_by_repeats(complete, "unique_key", among=raw)
    return single.union(cleaning.dedup_first(repeated, "unique_key", "ingest_seq"))


def prepare(raw: DataFrame, zones: DataFrame, cell_deg: float = spatial.DEFAULT_CELL_DEG, whole: bool = False) -> DataFrame:
    """Clean, keep the first complete row per key, tag the containing zones.

    One shuffle (by unique_key, for the dedup; ``whole`` as there); the zone join is map-side
    against the broadcast grid index. One row per (unique_key, zone).
    """
    schema.require_columns(raw, schema.REQUIRED_TRIP_COLUMNS, "raw trips")
    schema.require_columns(zones, schema.REQUIRED_ZONE_COLUMNS, "zones")
    zoned = spatial.spatial_join(deduplicated(raw, whole), zones.select("cartodb_id", "name", "geometry"), cell_deg=cell_deg)
    return zoned.select(*PREPARED_COLUMNS)


def prepared(spark: SparkSession, data_dir: str, whole: bool = False) -> DataFrame:
    """Lazy prepared trips of a data folder."""
    return prepare(tables.raw_trips(spark, data_dir), tables.neighborhoods(spark, data_dir), whole=whole)


def typed(spark: SparkSession, data_dir: str, whole: bool = False) -> DataFrame:
    """Lazy normalized (typed) trips of a data folder."""
    return normalize(prepared(spark, data_dir, whole))


def reject_reasons(raw: DataFrame, zones: DataFrame, cell_deg: float = spatial.DEFAULT_CELL_DEG) -> DataFrame:
    """Every raw row that preparation drops, all raw columns plus ``reason``.

    The reason is the first failing step: missing_dropoff_location,
    missing_pickup_latitude, incomplete, duplicate_key (a complete row of the
    same key has a smaller ingest_seq) or outside_zones.
    """
    kept = [c for c in raw.columns if c not in schema.SPARSE_COLUMNS]
    any_missing = F.lit(False)
    for c in kept:
        any_missing = any_missing | cleaning.is_missing(raw, c)
    staged = raw.withColumn(
        "reason",
        F.when(F.col("dropoff_location").isNull(), "missing_dropoff_location")
        .when(cleaning.is_missing(raw, "pickup_latitude"), "missing_pickup_latitude")
        .when(any_missing, "incomplete"),
    )
    early = staged.where(F.col("reason").isNotNull())
    complete = staged.where(F.col("reason").isNull()).drop("reason")
    # The first sequence of each repeated key is aggregated (partial per task)
    # and stored. Both sides of the join back are then plain tables, which lets
    # adaptive execution split a key that holds a third of all rows.
    maybe, single = cleaning.split_by_repeats(complete, "unique_key", among=raw)
    repeated = maybe.groupBy("unique_key").agg(F.min("ingest_seq").alias("_first"), F.count("*").alias("_n"))
    path = run_dir(raw.sparkSession, "repeated_keys")
    write_parquet(repeated.where("_n > 1").drop("_n"), path)
    ranked = maybe.join(raw.sparkSession.read.parquet(path), "unique_key", "left").select(*complete.columns, "_first")
    later = F.coalesce(F.col("ingest_seq") > F.col("_first"), F.lit(False))
    dupes = ranked.where(later).drop("_first").withColumn("reason", F.lit("duplicate_key"))
    firsts = single.union(ranked.where(~later).drop("_first"))
    outside = (
        spatial.zone_match_count(firsts, zones.select("cartodb_id", "name", "geometry"), cell_deg=cell_deg)
        .where(F.col("n_zones") == 0)
        .drop("n_zones")
        .withColumn("reason", F.lit("outside_zones"))
    )
    return early.unionByName(dupes).unionByName(outside)


# ---------------------------------------------------------------- jobs


def prepare_trips(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Prepare the raw trips of ``data_dir`` and publish them as Parquet.

    The write goes through Spark's commit protocol, so readers never see
    partial files, and a rerun overwrites the folder with one complete copy.
    Returns the published table as read back.
    """
    path = output_path or run_dir(spark, "prepared_trips")
    write_parquet(prepared(spark, data_dir, whole=True), path)
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips with typed timestamps and a Sunday-first weekday number."""
    return typed(spark, data_dir, whole=True)


def drop_trips_missing_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a dropoff location and a usable pickup latitude."""
    return cleaning.drop_trips_missing_location(tables.raw_trips(spark, data_dir))


def drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips without sparse columns that have no null or NaN left."""
    raw = tables.raw_trips(spark, data_dir)
    return cleaning.drop_incomplete(cleaning.drop_columns(raw, schema.SPARSE_COLUMNS))


def dedup_first_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first complete row of every trip key in export order."""
    return deduplicated(tables.raw_trips(spark, data_dir), whole=True)


def sample_one_per_key(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One seeded pseudo-random complete row per trip key."""
    raw = tables.raw_trips(spark, data_dir)
    repeated, single = cleaning.split_by_repeats(cleaning.complete_trips(raw), "unique_key", among=raw)
    return single.union(cleaning.sample_per_key(repeated, "unique_key", "ingest_seq", seed))


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw pickup position with each zone that strictly contains it."""
    raw = tables.raw_trips(spark, data_dir).select("ingest_seq", "pickup_longitude", "pickup_latitude")
    zoned = spatial.spatial_join(raw, tables.neighborhoods(spark, data_dir))
    return zoned.select("ingest_seq", "pickup_longitude", "pickup_latitude", "name", "cartodb_id")


def zone_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deduplicated complete trips lie in no, one or several zones."""
    firsts = deduplicated(tables.raw_trips(spark, data_dir)).select(
        "unique_key", "pickup_longitude", "pickup_latitude"
    )
    counted = spatial.zone_match_count(firsts, tables.neighborhoods(spark, data_dir))
    n = F.col("n_zones")
    return counted.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(n == 0).alias("n_unmatched"),
        F.count_if(n == 1).alias("n_single"),
        F.count_if(n >= 2).alias("n_multi"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_rows_out"),
    )


def unmatched_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup positions of deduplicated complete trips that lie in no zone."""
    firsts = deduplicated(tables.raw_trips(spark, data_dir)).select("pickup_longitude", "pickup_latitude")
    counted = spatial.zone_match_count(firsts, tables.neighborhoods(spark, data_dir))
    return (
        counted.where(F.col("n_zones") == 0)
        .groupBy("pickup_longitude", "pickup_latitude")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def rejected_trips(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine every raw row preparation drops, with its first failing reason.

    All raw columns and the reason are written to the quarantine folder; the
    result is read back from it.
    """
    path = quarantine_path or run_dir(spark, "rejected_trips")
    rejects = reject_reasons(tables.raw_trips(spark, data_dir), tables.neighborhoods(spark, data_dir))
    write_parquet(rejects, path)
    return spark.read.parquet(path).select("ingest_seq", "unique_key", "reason")


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickup position per zone over all prepared trips."""
    from tripflow.operators.geography import zone_centroids as centroids

    return centroids(prepared(spark, data_dir))


def company_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips per company, each trip key counted once, largest first.

    Counted on the deduplicated trips that lie in at least one zone, which
    are exactly the keys of the prepared table, so no second shuffle by key
    is needed.
    """
    from tripflow.operators.profiling import value_counts

    firsts = deduplicated(tables.raw_trips(spark, data_dir)).select(
        "company", "pickup_longitude", "pickup_latitude"
    )
    zoned = spatial.zone_match_count(firsts, tables.neighborhoods(spark, data_dir)).where(
        F.col("n_zones") > 0
    )
    counts = value_counts(zoned, "company", keep_null=True).withColumnRenamed("count", "n_trips")
    total = counts.agg(F.sum("n_trips").alias("total")).scalar()
    return counts.withColumn("share", F.col("n_trips") / total)


def prepare_files(spark: SparkSession, trips_path: str, zones_path: str, output_path: str | None = None) -> DataFrame:
    """Prepare an exported trip CSV with the zones of a GeoJSON file and publish the result as Parquet.

    Both files are checked for their required columns. Fields that do not fit
    their type and features without readable geometry are logged. The files are
    parsed once and go on as Parquet. Each trip carries its zone's secondary name, area and perimeter too.
    """
    from tripflow.plans.publishing import read_trips_csv

    def parsed(df: DataFrame, name: str) -> DataFrame:
        folder = run_dir(spark, name)
        write_parquet(df, folder)
        return spark.read.parquet(folder)

    features = parsed(geojson.read_feature_collection(spark, zones_path), "zone_features")
    named = {x[0] for x in features.select(F.explode(F.map_keys("properties"))).distinct().collect()} | {"geometry"}
    if missing := [c for c in schema.REQUIRED_ZONE_COLUMNS if c not in named]:
        raise schema.MissingColumnsError(f"zone file lacks required columns: {', '.join(missing)}")
    geojson.log_unreadable(features)
    trips = prepare(parsed(read_trips_csv(spark, trips_path), "trip_rows"), features, whole=True)
    property_ = lambda name, kind: F.col("properties")[name].cast(kind).alias(name)
    labels = features.select("cartodb_id", property_("sec_name", "string"), property_("shape_area", "double"), property_("shape_len", "double"))
    path = output_path or run_dir(spark, "prepared_files")
    write_parquet(trips.join(labels, "cartodb_id", "left").select(*PREPARED_COLUMNS, "sec_name", "shape_area", "shape_len"), path)
    return spark.read.parquet(path)
