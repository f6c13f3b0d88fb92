"""Plans for a whole shift, and what drivers did after an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cohorts as co
from tripflow.operators import scoring
from tripflow.plans import recommendation as rec
from tripflow.plans.preparation import typed
from tripflow.session import stored
from tripflow.sources import tables

FIRST_HOUR = 8
LAST_HOUR = 15


def best_plans(moves: DataFrame, hours: list[int]) -> DataFrame:
    """For every origin, the moves in consecutive ``hours`` whose final potentials add up to the most.

    ``moves`` has hour, origin, name (the zone to move to) and final_potential; a null potential
    rules a move out. Ties go to the smaller name in the first hour where plans differ. The
    hours are solved from the last to the first: a move is worth its own potential and that of
    the best plan from where it ends, so each hour takes one join with one row per zone.
    Columns: origin, hour, name, final_potential, plan_potential.
    """
    later = None
    for hour in sorted(hours, reverse=True):
        step = moves.where((F.col("hour") == hour) & F.col("final_potential").isNotNull())
        move, total = F.array(F.struct("hour", "name", "final_potential")), F.col("final_potential")
        if later is not None:
            step = step.join(later.withColumnRenamed("origin", "name"), "name")
            move, total = F.concat(move, "plan"), total + F.col("plan_potential")
        best = F.min_by(F.struct(total.alias("plan_potential"), move.alias("plan")), F.struct(-total, "name"))
        later = step.groupBy("origin").agg(best.alias("best")).select("origin", "best.*")
    return later.select("origin", "plan_potential", F.inline("plan")).select("origin", "hour", "name", "final_potential", "plan_potential")


def plan_shift(
    spark: SparkSession, data_dir: str, date: str = rec.DEFAULT_DATE, first_hour: int = FIRST_HOUR, last_hour: int = LAST_HOUR, weeks: int = co.DEFAULT_WEEKS
) -> DataFrame:
    """From every neighbourhood, the hourly moves that together promise the most.

    The best next zone may be a bad place to go on from. Each move is scored at half past its
    hour, from the zone where the one before it ended.
    """
    hours = list(range(first_hour, last_hour + 1))
    at = F.to_date(F.lit(str(date))).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"), mins=F.lit(30))
    moments = spark.range(first_hour, last_hour + 1).select(F.col("id").cast("int").alias("hour")).withColumn("as_of", at)
    blends = rec.batch_blends(typed(spark, data_dir), moments, ["hour"], weeks, "aligned")
    drives = rec.zone_matrix(spark, data_dir).select("origin", F.col("destination").alias("name"), "travel_minutes")
    potential = F.col("revenue_potential") * (scoring.DEFAULT_HORIZON - F.col("travel_minutes"))
    moves = blends.join(drives, "name").select("hour", "origin", "name", potential.alias("final_potential"))
    return best_plans(stored(moves, "shift-moves"), hours)


def next_trips(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """``requests`` with next_start, next_name and next_total of the taxi's first trip at or after requested_at, or nulls.

    Of trips with the same start the one with the smallest ingest_seq counts, then the smallest
    name. The last start of each of a taxi's days tells in which day the next trip lies, so a
    request meets the starts of that day only, however long the taxi's history is. Digests of 16
    bytes stand for the long taxi ids, as every trip is shuffled with one.
    """
    taxi = F.unhex(F.md5("taxi_id")).alias("_taxi")
    start = F.col("trip_start_timestamp")
    trip = F.min_by(F.struct(F.col("name").alias("next_name"), F.col("trip_total").alias("next_total")), F.struct("ingest_seq", "name"))
    starts = trips.where(start.isNotNull() & F.col("taxi_id").isNotNull()).groupBy(taxi, F.to_date(start).alias("day"), start.alias("next_start"))
    starts = stored(starts.agg(trip.alias("trip")), "taxi-starts")
    days = starts.groupBy("_taxi", "day").agg(F.max("next_start").alias("last")).groupBy("_taxi").agg(F.collect_list("last").alias("lasts"))
    asked = requests.select("request_id", taxi, "requested_at").join(days, "_taxi")
    day = F.to_date(F.array_min(F.filter("lasts", lambda last: last >= F.col("requested_at"))))
    met = asked.select("request_id", "_taxi", "requested_at", day.alias("day")).join(starts, ["_taxi", "day"]).where("next_start >= requested_at")
    first = met.groupBy("request_id").agg(F.min_by(F.struct("next_start", "trip"), "next_start").alias("next"))
    return requests.join(first, "request_id", "left").select(*requests.columns, "next.next_start", "next.trip.next_name", "next.trip.next_total")


def request_follow_up(spark: SparkSession, data_dir: str, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """For every answered request, the taxi's next trip, and whether it began in the recommended zone within the horizon."""
    columns = ["taxi_id", "ingest_seq", "name", "trip_start_timestamp", "trip_total", "trip_seconds"]
    trips = stored(typed(spark, data_dir, whole=True).select(*columns), "followed-trips")
    requests = rec.matched_requests(tables.ride_requests(spark, data_dir), tables.neighborhoods(spark, data_dir))
    answers = rec.answer_requests(trips, requests, tables.route_responses(spark, data_dir), weeks)
    answers = answers.select("request_id", "taxi_id", "requested_at", F.col("name").alias("recommended"))
    found = next_trips(stored(answers.join(requests.select("request_id", "horizon_minutes"), "request_id"), "answers"), trips)
    wait = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("next_start")) / 60_000_000
    followed = (F.col("next_name") == F.col("recommended")) & (F.col("wait_minutes") <= F.col("horizon_minutes"))
    return found.withColumn("wait_minutes", wait).withColumn("followed", F.coalesce(followed, F.lit(False))).drop("horizon_minutes")
