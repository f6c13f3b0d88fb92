"""Scoring and recommendation jobs over a data folder.

The default moment is 2023-10-25 08:30 and the default origin is the
neighbourhood with the smallest ``cartodb_id``; both are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import time as tf
from tripflow.operators import cohorts as co
from tripflow.operators import contexts as cx
from tripflow.operators import geography, scoring, travel
from tripflow.plans.preparation import typed
from tripflow.session import bounded_broadcast, stored
from tripflow.sources import tables

DEFAULT_AS_OF = "2023-10-25 08:30:00"
# Zone tables up to this many rows are broadcast; larger ones are shuffled.
MAX_BROADCAST_ZONES = 100_000
DEFAULT_DATE = "2023-10-25"


def default_origin(spark: SparkSession, data_dir: str) -> Column:
    """The first neighbourhood by cartodb_id, as a scalar subquery column."""
    zones = tables.neighborhoods(spark, data_dir)
    return zones.orderBy("cartodb_id").limit(1).select("name").scalar()


def _origin(spark: SparkSession, data_dir: str, origin: str | None):
    return origin if origin is not None else default_origin(spark, data_dir)


def _mode(literal: bool) -> tuple[str, str]:
    return ("literal", "first_token") if literal else ("aligned", "full")


def zone_scores(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    weeks: int = co.DEFAULT_WEEKS,
    horizon: int = scoring.DEFAULT_HORIZON,
    literal: bool = False,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Score every zone for an origin and moment (corrected or literal mode).

    ``weights`` are those of the cohorts in both blends, by cohort name."""
    weekday_mode, duration_mode = _mode(literal)
    trips = typed(spark, data_dir)
    tt = travel.travel_times(tables.route_responses(spark, data_dir), _origin(spark, data_dir, origin), duration_mode)
    return scoring.score_zones(trips, tt, as_of, weeks, horizon, weekday_mode, weights)


def score_zones(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Corrected scoring: aligned weekday, fully read durations."""
    return zone_scores(spark, data_dir, literal=False, **params)


def score_zones_literal(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Literal scoring: weekday two days off, first number of the duration
    text; reproduces earlier recommendations for comparison."""
    return zone_scores(spark, data_dir, literal=True, **params)


def recommend_zone(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The best zone for an origin and moment, with the sentence for the driver."""
    return scoring.recommend(score_zones(spark, data_dir, **params))


def recommend_zone_literal(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The recommendation under the literal scoring rules."""
    return scoring.recommend(score_zones_literal(spark, data_dir, **params))


def top_zones(spark: SparkSession, data_dir: str, k: int = 5, **params) -> DataFrame:
    """The k best zones for an origin and moment."""
    return scoring.top_zones(score_zones(spark, data_dir, **params), k)


def recommend_zone_estimated(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    weeks: int = co.DEFAULT_WEEKS,
    horizon: int = scoring.DEFAULT_HORIZON,
    speed_kmh: float = travel.DEFAULT_SPEED_KMH,
) -> DataFrame:
    """Recommendation with great-circle travel estimates instead of routing answers."""
    trips = typed(spark, data_dir)
    centroids = geography.zone_centroids(trips)
    est = travel.estimate_travel_times(centroids, _origin(spark, data_dir, origin), speed_kmh)
    blends = scoring.zone_rate_blends(trips, as_of, weeks)
    scored = scoring.final_potential(blends, est.select("destination", "travel_minutes"), horizon)
    return scoring.recommend(scored)


def zone_rate_blends(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """The paid and rides blends and their product per zone."""
    return scoring.zone_rate_blends(typed(spark, data_dir), as_of, weeks)


def cohort_zone_rates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Per cohort and zone, the sums and the two rates that feed the blends."""
    sums = scoring.cohort_sums(typed(spark, data_dir), as_of, weeks)
    return scoring.long_cohort_rates(sums)


def cohort_sizes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Trips and zones in each cohort (and the literal weekday cohort), in one pass."""
    trips = typed(spark, data_dir)
    ts = F.col("trip_start_timestamp")
    flags = co.cohort_flags(ts, as_of, weeks, "aligned")
    flags["month_weekday_literal"] = co.month_weekday_flag(ts, tf.as_ntz(as_of), "literal")
    aggs = []
    for c, f in flags.items():
        aggs += [F.count_if(f).alias(f"n_rows_{c}"), F.count_distinct(F.when(f, F.col("name"))).alias(f"n_zones_{c}")]
    wide = trips.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("cohort"), F.col(f"n_rows_{c}").alias("n_rows"), F.col(f"n_zones_{c}").alias("n_zones"))
        for c in flags
    ]
    return wide.select(F.inline(F.array(*rows)))


def recent_cohort(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Trips of the last ``weeks`` weeks in ``as_of``'s hour."""
    return co.cohort_recent(typed(spark, data_dir, whole=True), as_of, weeks)


def month_weekday_cohort(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Earlier-year trips in ``as_of``'s month on its weekday."""
    return co.cohort_month_weekday(typed(spark, data_dir, whole=True), as_of)


def same_day_cohort(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Earlier-year trips on ``as_of``'s month and day."""
    return co.cohort_same_day(typed(spark, data_dir, whole=True), as_of)


# ------------------------------------------------------ many moments at once


def batch_blends(
    trips: DataFrame | None,
    contexts: DataFrame,
    keys: list[str],
    weeks: int,
    weekday_mode: str,
    cube: DataFrame | None = None,
    cubes: dict[str, DataFrame] | None = None,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Blends per context and zone; keys come back under their own names."""
    sums = cx.context_sums(trips, contexts, keys, weeks, weekday_mode, cube=cube, cubes=cubes)
    blends = scoring.blends_from_sums(sums, weights)
    return blends.withColumnsRenamed({f"_key_{k}": k for k in keys})


def best_for_origins(blends: DataFrame, matrix: DataFrame, keys: list[str], horizon=scoring.DEFAULT_HORIZON) -> DataFrame:
    """Per context key and origin, the zone with the best final potential.

    ``matrix`` holds origin, destination and travel_minutes. The join is on
    the destination zone, so every origin of the matrix is scored.
    """
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    joined = blends.join(
        matrix.select("origin", F.col("destination").alias("name"), "travel_minutes"), "name"
    ).withColumn("final_potential", F.col("revenue_potential") * (h - F.col("travel_minutes")))
    return scoring.best_per_group(joined, keys + ["origin"])


def zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The travel matrix restricted to origins that are neighbourhoods."""
    names = tables.neighborhoods(spark, data_dir).select(F.col("name").alias("origin"))
    matrix = travel.travel_matrix(tables.route_responses(spark, data_dir))
    return matrix.join(bounded_broadcast(names, MAX_BROADCAST_ZONES), "origin", "left_semi")


def score_all_origins(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """For one moment, the recommended zone for every origin."""
    blends = scoring.zone_rate_blends(typed(spark, data_dir), as_of, weeks)
    matrix = zone_matrix(spark, data_dir)
    best = best_for_origins(blends.withColumn("_one", F.lit(1)), matrix, ["_one"])
    return best.select("origin", "name", "final_potential")


def hourly_recommendation_grid(
    spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE, weeks: int = co.DEFAULT_WEEKS
) -> DataFrame:
    """The recommended zone for every origin and every hour (at h:30) of a day."""
    day = dt.date.fromisoformat(str(date))
    moments = spark.range(24).select(
        F.col("id").cast("int").alias("hour"),
        (tf.as_ntz(f"{day.isoformat()} 00:30:00") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("as_of"),
    )
    blends = batch_blends(typed(spark, data_dir), moments, ["hour"], weeks, "aligned")
    best = best_for_origins(blends, zone_matrix(spark, data_dir), ["hour"])
    return best.select("origin", "hour", "name", "final_potential")


def _name_key(name: str) -> Column:
    """A zone name without case and surrounding white space of any kind."""
    return F.lower(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""))


def zone_name_lookup(zones: DataFrame) -> DataFrame:
    """Zone names keyed by their case- and space-insensitive form (broadcast
    when within ``MAX_BROADCAST_ZONES``). Of names that agree in it, the one
    with the smallest cartodb_id counts."""
    first = F.min_by("name", "cartodb_id").alias("origin")
    names = zones.groupBy(_name_key("name").alias("_match")).agg(first)
    return bounded_broadcast(names, MAX_BROADCAST_ZONES)


def matched_requests(requests: DataFrame, zones: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Distinct requests whose origin names a zone, ignoring case and outer spaces.

    Adds ``origin``, the zone's own name; unmatched or null origins drop out.
    Pass ``lookup`` (from ``zone_name_lookup``) to reuse one across batches.
    """
    distinct = requests.dropDuplicates(["request_id"])
    names = lookup if lookup is not None else zone_name_lookup(zones)
    return distinct.join(names, _name_key("origin_name") == F.col("_match")).drop("_match")


def answer_requests(
    trips: DataFrame | None,
    requests: DataFrame,
    routes: DataFrame,
    weeks: int = co.DEFAULT_WEEKS,
    literal: bool = False,
    cube: DataFrame | None = None,
    cubes: dict[str, DataFrame] | None = None,
    matrix: DataFrame | None = None,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """The best zone for each matched request (origin, requested_at, horizon).

    One batch scoring over the distinct request times, then each request is
    joined to its moment's blends and its origin's travel minutes. Both come as
    one row with an entry for each zone, so a request stays one row. ``cube``
    or ``cubes`` may replace ``trips`` (see ``contexts.trip_cube`` and
    ``contexts.history_cubes``), and a precomputed travel ``matrix`` (origin,
    destination, travel_minutes) may replace ``routes``.
    """
    weekday_mode, duration_mode = _mode(literal)
    moments = requests.select(F.col("requested_at").alias("as_of"), F.col("requested_at").alias("moment"))
    blends = batch_blends(trips, moments, ["moment"], weeks, weekday_mode, cube=cube, cubes=cubes, weights=weights)
    if matrix is None:
        matrix = travel.travel_matrix(routes, duration_mode)
    drive = F.struct(F.col("destination").alias("name"), "travel_minutes")
    drives = matrix.where(F.col("destination").isNotNull()).groupBy("origin").agg(F.map_from_entries(F.collect_list(drive)).alias("minutes"))
    known = blends.where(F.col("revenue_potential").isNotNull())
    options = known.groupBy(F.col("moment").alias("requested_at")).agg(F.collect_list(F.struct("name", "revenue_potential")).alias("options"))
    reqs = requests.select("request_id", "taxi_id", "origin", "requested_at", "horizon_minutes")

    def scored(zone: Column) -> Column:
        left = F.col("horizon_minutes") - F.try_element_at("minutes", zone["name"])
        return F.struct((zone["revenue_potential"] * left).alias("final_potential"), zone["name"].alias("name"))

    # Of the zones with the best potential, the first by name.
    asked = reqs.join(options, "requested_at").join(drives, "origin").withColumn("scores", F.transform("options", scored))
    best = asked.withColumn("final_potential", F.array_max("scores.final_potential")).where(F.col("final_potential").isNotNull())
    name = F.array_min(F.filter("scores", lambda x: x["final_potential"] == F.col("final_potential"))["name"])
    return best.select("request_id", "taxi_id", "origin", "requested_at", name.alias("name"), "final_potential")


def recommend_for_requests(spark: SparkSession, data_dir: str, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Answer every stored driver request in one batch."""
    reqs = matched_requests(tables.ride_requests(spark, data_dir), tables.neighborhoods(spark, data_dir))
    return answer_requests(typed(spark, data_dir), reqs, tables.route_responses(spark, data_dir), weeks)


def scoring_mode_comparison(spark: SparkSession, data_dir: str, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Corrected against literal recommendations for every request."""
    reqs = matched_requests(tables.ride_requests(spark, data_dir), tables.neighborhoods(spark, data_dir))
    cube = stored(cx.trip_cube(typed(spark, data_dir)), "trip-cube")
    routes = tables.route_responses(spark, data_dir)
    a = answer_requests(None, reqs, routes, weeks, literal=False, cube=cube).select(
        "request_id", F.col("name").alias("name_default"), F.col("final_potential").alias("potential_default")
    )
    b = answer_requests(None, reqs, routes, weeks, literal=True, cube=cube).select(
        "request_id", F.col("name").alias("name_literal"), F.col("final_potential").alias("potential_literal")
    )
    both = a.join(b, "request_id", "full")
    return both.withColumn("differs", ~F.equal_null(F.col("name_default"), F.col("name_literal")))


def request_time_context(spark: SparkSession, data_dir: str, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Per distinct request, the time values its cohorts depend on."""
    reqs = tables.ride_requests(spark, data_dir).dropDuplicates(["request_id"])
    a = F.col("requested_at").cast("timestamp_ntz")
    ctx = tf.time_context(a, weeks)
    return reqs.select(
        "request_id",
        a.alias("as_of"),
        ctx["cutoff"].alias("cutoff"),
        ctx["hour"].alias("hour"),
        ctx["weekday"].alias("weekday"),
        ctx["day_of_week"].alias("day_of_week"),
        ctx["month"].alias("month"),
        ctx["day"].alias("day"),
        ctx["year_start"].alias("year_start"),
    )



def backtest(answers: DataFrame, trips: DataFrame | None, cube: DataFrame | None = None) -> DataFrame:
    """What each answered request would actually have met.

    For every answer (request_id, origin, requested_at, horizon_minutes,
    name), the trips that started in the recommended zone and in the origin
    zone during the planning horizon after the request: counts and money.
    Trips are reduced to per (zone, date, hour, start) sums first and each
    answer joins the one or few hours its horizon spans on (zone, date,
    hour), so the work per answer is bounded by the horizon, not by trips.
    These sums may be given as ``cube`` instead of the trips.
    """
    if cube is None:
        cube = cx.trip_cube(trips)
    start = F.col("requested_at")
    end = start + F.make_dt_interval(mins=F.col("horizon_minutes"))
    hours = F.sequence(tf.hour_start(start), tf.hour_start(end), F.expr("INTERVAL 1 HOUR"))
    base = answers.select("request_id", "origin", "name", "requested_at", "horizon_minutes")
    probes = base.select(
        "request_id", "origin", "name", start.alias("_from"), end.alias("_to"), F.explode(hours).alias("_hour")
    ).withColumns({"d": F.to_date("_hour"), "h": F.hour("_hour")})

    def met(zone_col: str, prefix: str) -> DataFrame:
        side = probes.select("request_id", F.col(zone_col).alias("name"), "_from", "_to", "d", "h")
        hit = side.join(cube, ["name", "d", "h"]).where((F.col("ts") > F.col("_from")) & (F.col("ts") <= F.col("_to")))
        return hit.groupBy("request_id").agg(
            F.sum("n").alias(f"{prefix}_trips"), F.sum("paid").alias(f"{prefix}_paid")
        )

    out = base.join(met("name", "zone"), "request_id", "left").join(met("origin", "origin"), "request_id", "left")
    return out.select(
        "request_id",
        "origin",
        "name",
        "requested_at",
        "horizon_minutes",
        F.coalesce("zone_trips", F.lit(0)).cast("bigint").alias("zone_trips"),
        F.coalesce("zone_paid", F.lit(0.0)).alias("zone_paid"),
        F.coalesce("origin_trips", F.lit(0)).cast("bigint").alias("origin_trips"),
        F.coalesce("origin_paid", F.lit(0.0)).alias("origin_paid"),
    )


def recommendation_backtest(spark: SparkSession, data_dir: str, weeks: int = co.DEFAULT_WEEKS) -> DataFrame:
    """Every stored request's answer checked against the trips that followed it."""
    reqs = matched_requests(tables.ride_requests(spark, data_dir), tables.neighborhoods(spark, data_dir))
    cube = stored(cx.trip_cube(typed(spark, data_dir)), "trip-cube")
    answers = answer_requests(None, reqs, tables.route_responses(spark, data_dir), weeks, cube=cube)
    # The answers are stored, as three steps read them.
    with_horizon = stored(answers.join(reqs.select("request_id", "horizon_minutes"), "request_id"), "answers")
    return backtest(with_horizon, None, cube)


def weightings(step: int = 10) -> list[tuple[int, int, int]]:
    """Every triple of positive multiples of ``step`` percent that adds up to 100."""
    return [(a, b, 100 - a - b) for a in range(step, 100, step) for b in range(step, 100 - a, step)]


def cohort_weight_backtest(
    spark: SparkSession, data_dir: str, first: str = "2022-11-01 00:00:00", last: str = "2023-10-31 23:00:00", weeks: int = co.DEFAULT_WEEKS
) -> DataFrame:
    """How well each weighting of the cohorts predicts what zones earn in the next hour.

    For every full hour from ``first`` to ``last`` and every zone with trips in the hour after
    it, the money that its occupied minutes would bring at the blended rate is compared with
    what they brought. The rates of an hour don't depend on the weighting, so they are summed
    once and all weightings are compared in one aggregation.
    """
    trips = typed(spark, data_dir)
    start = F.col("trip_start_timestamp")
    hour = tf.hour_start(start - F.expr("INTERVAL 1 MICROSECOND"))
    met = trips.where(start.isNotNull()).groupBy(hour.alias("moment"), "name").agg(
        F.sum("trip_total").alias("money"), (F.sum("trip_seconds") / 60).alias("minutes")
    ).where(F.col("moment").between(tf.as_ntz(first), tf.as_ntz(last)))
    moments = met.select("moment", F.col("moment").alias("as_of")).distinct()
    sums = cx.context_sums(trips, moments, ["moment"], weeks).withColumnRenamed("_key_moment", "moment")
    pairs = met.join(sums, ["moment", "name"], "left")
    rates = {c: scoring.paid_per_minute(F.col(f"paid_{c}"), F.col(f"secs_{c}")) for c in co.COHORTS}
    errors = []
    for i, shares in enumerate(weightings()):
        weights = {c: share / 100 for c, share in zip(co.COHORTS, shares, strict=True)}
        blended = scoring.blend(rates, weights, nulls_as_zero=True)
        errors.append(F.coalesce(F.sum(F.abs(blended * F.col("minutes") - F.col("money"))), F.lit(0.0)).alias(f"error_{i}"))
    wide = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.coalesce(F.sum("money"), F.lit(0.0)).alias("total_paid"), *errors)
    rows = [
        F.struct(*[F.lit(x).cast("int").alias(f"{c}_pct") for c, x in zip(co.COHORTS, shares, strict=True)], "n_pairs", "total_paid", F.col(f"error_{i}").alias("total_error"))
        for i, shares in enumerate(weightings())
    ]
    return wide.select(F.inline(F.array(*rows))).withColumn("error_share", F.try_divide("total_error", "total_paid"))
