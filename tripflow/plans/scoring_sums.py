"""Stored sums behind all zone scores, which each new extract updates.

A score needs the trips, money and seconds of each zone by start time, not the trips
themselves. The store keeps these sums and the keys of all trips seen so far. Merging an
extract reads the extract and its keys' buckets of the store; scoring reads the sums alone. Both
parts of a merge appear together, so an interrupted one leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import time as tf
from tripflow.operators import scoring, spatial, travel
from tripflow.operators import cohorts as co
from tripflow.plans.preparation import deduplicated
from tripflow.plans.recommendation import DEFAULT_AS_OF
from tripflow.session import run_dir
from tripflow.sources import buckets
from tripflow.sources.files import write_parquet


def new_trips(spark: SparkSession, extract: DataFrame, store: str, n_buckets: int = buckets.BUCKETS) -> DataFrame:
    """The first complete row of each key of ``extract`` that the store hasn't seen; what sums need of it."""
    firsts = deduplicated(extract).select("unique_key", "trip_start_timestamp", "pickup_longitude", "pickup_latitude", "trip_total", "trip_seconds")
    seen = buckets.read_bucketed(spark, store, "keys", "unique_key", n_buckets)
    # The hint keeps the stored keys in place: Spark would otherwise try to broadcast them.
    return firsts if seen is None else firsts.join(seen.select("unique_key").hint("merge"), "unique_key", "left_anti")


def start_sums(trips: DataFrame) -> DataFrame:
    """Trips, money and seconds of typed trips by zone name and start time."""
    known = trips.where(F.col("name").isNotNull() & F.col("trip_start_timestamp").isNotNull())
    return known.groupBy("name", F.col("trip_start_timestamp").alias("start")).agg(*scoring.rate_sums(known))


def merge_sums(spark: SparkSession, extract: DataFrame, zones: DataFrame, store: str, batch_id: str, n_buckets: int = buckets.BUCKETS) -> bool:
    """Add an extract's trips to the stored sums as batch ``batch_id``.

    Extracts come in the order of their export. A key that an earlier one had adds nothing, also if
    that trip lay outside all zones. Returns False if the batch was merged before; nothing changes then.
    """

    def write(folder: str) -> None:
        rows = run_dir(spark, "new_trips")
        write_parquet(new_trips(spark, extract, store, n_buckets), rows)
        trips = spark.read.parquet(rows)
        buckets.write_bucketed(trips.select("unique_key"), f"{folder}/keys", "unique_key", n_buckets)
        zoned = spatial.spatial_join(trips, zones.select("cartodb_id", "name", "geometry"))
        typed = zoned.withColumn("trip_start_timestamp", tf.parse_timestamp(F.col("trip_start_timestamp")))
        write_parquet(start_sums(typed), f"{folder}/sums")

    return buckets.commit_parts(spark, store, batch_id, write)


def read_sums(spark: SparkSession, store: str) -> DataFrame:
    """The stored sums: one row for each zone name and start time."""
    parts = buckets.read_part(spark, store, "sums")
    if parts is None:
        raise FileNotFoundError(f"no merged extract in {store}")
    return parts.groupBy("name", "start").agg(*[F.sum(x).alias(x) for x in ("n_trips", "total_paid", "total_seconds")])


def score_from_sums(
    spark: SparkSession,
    store: str,
    routes: DataFrame,
    origin,
    as_of: str = DEFAULT_AS_OF,
    weeks: int = co.DEFAULT_WEEKS,
    horizon: int = scoring.DEFAULT_HORIZON,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Score every zone for an origin and moment from the stored sums; no trip is read."""
    starts = buckets.read_part(spark, store, "sums")
    if starts is None:
        raise FileNotFoundError(f"no merged extract in {store}")
    trips = starts.select("name", F.col("start").alias("trip_start_timestamp"), F.col("total_paid").alias("trip_total"), F.col("total_seconds").alias("trip_seconds"), "n_trips")
    blends = scoring.blends_from_sums(scoring.cohort_sums(trips, as_of, weeks, count_col="n_trips"), weights)
    return scoring.final_potential(blends, travel.travel_times(routes, origin), horizon).select(*scoring.SCORE_COLUMNS)
