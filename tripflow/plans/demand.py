"""How many trips will start in each neighbourhood in each hour."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import time as tf
from tripflow.plans.preparation import typed
from tripflow.session import stored

RECENT_DAYS = 70
YEAR_DAYS = 364
FOLD_DAYS = 30
FOLDS = 4
RATES = ("baseline", "shaped", "year_hour", "year_weekday")


def _hours(names: DataFrame, first: dt.datetime, count: int) -> DataFrame:
    """Every name with ``count`` full hours from ``first``."""
    hours = names.select("name", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_at"))
    return hours.select("name", (tf.as_ntz(first) + F.make_dt_interval(hours=F.col("_at"))).alias("hour_start"))


def with_rates(hours: DataFrame, counts: DataFrame, first: dt.datetime) -> DataFrame:
    """``hours`` (name, hour_start) with four estimates of their trips, from trips before ``first`` alone.

    * baseline: the zone's mean in this hour of the day over the last ten weeks;
    * shaped: the zone's mean over all hours of these weeks, times how busy the city is in this
      hour of the week: less exact, but steady where trips are few;
    * year_hour, year_weekday: the zone's mean of the last year in this hour of the day, or of the week.

    ``counts`` has name, hour_start and n.
    """
    at = F.col("hour_start")
    weekday, hour = F.dayofweek(at).alias("weekday"), F.hour(at).alias("hour")
    year = counts.where((at < tf.as_ntz(first)) & (at >= tf.as_ntz(first - dt.timedelta(YEAR_DAYS))))
    recent = year.where(at >= tf.as_ntz(first - dt.timedelta(RECENT_DAYS)))
    total = year.select(F.sum("n")).scalar()
    tables = [
        (["name", "hour"], recent.groupBy("name", hour).agg((F.sum("n") / RECENT_DAYS).alias("baseline"))),
        (["name"], recent.groupBy("name").agg((F.sum("n") / (24 * RECENT_DAYS)).alias("_level"))),
        (["weekday", "hour"], year.groupBy(weekday, hour).agg((F.sum("n") * 168 / total).alias("_shape"))),
        (["name", "hour"], year.groupBy("name", hour).agg((F.sum("n") / YEAR_DAYS).alias("year_hour"))),
        (["name", "weekday", "hour"], year.groupBy("name", weekday, hour).agg((F.sum("n") * 7 / YEAR_DAYS).alias("year_weekday"))),
    ]
    out = hours.withColumns({"weekday": weekday, "hour": hour})
    for on, rates in tables:
        out = out.join(rates, on, "left")
    out = out.withColumn("shaped", F.col("_level") * F.col("_shape"))
    return out.select("name", "hour_start", *[F.coalesce(x, F.lit(0.0)).alias(x) for x in RATES])


def fit_weights(rows: DataFrame) -> np.ndarray:
    """The weights of the four estimates that miss ``n_trips`` least, by least squares.

    Spark adds up the products of each pair of columns; only these sums reach the driver. Equal
    weights are the starting point, so few rows change little.
    """
    columns = [*RATES, "n_trips"]
    sums = rows.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).cast("double") for a in RATES for b in columns]).first()
    products = np.array(sums, float).reshape(len(RATES), len(columns))
    return np.linalg.solve(products[:, :-1] + np.eye(len(RATES)), products[:, -1] + 1 / len(RATES))


def forecast(trips: DataFrame, first: dt.datetime, n_hours: int) -> DataFrame:
    """For each zone with trips before ``first`` and each of ``n_hours`` hours from then: n_trips, baseline and predicted.

    The weights of the estimates are learned on the months before ``first``, each with the
    estimates that were possible at its beginning. Trips from ``first`` on only count in n_trips.
    """
    start = F.col("trip_start_timestamp")
    known = trips.where(start.isNotNull() & F.col("name").isNotNull())
    counts = stored(known.groupBy("name", tf.hour_start(start).alias("hour_start")).agg(F.count(F.lit(1)).alias("n")), "hourly-trips")
    names = counts.where(F.col("hour_start") < tf.as_ntz(first)).select("name").distinct()

    def observed(hours: DataFrame) -> DataFrame:
        return hours.join(counts, ["name", "hour_start"], "left").withColumn("n_trips", F.coalesce("n", F.lit(0))).drop("n")

    folds = None
    for i in range(1, FOLDS + 1):
        begin = first - dt.timedelta(i * FOLD_DAYS)
        fold = observed(with_rates(_hours(names, begin, 24 * FOLD_DAYS), counts, begin))
        folds = fold if folds is None else folds.union(fold)
    weights = fit_weights(folds)
    predicted = sum((F.col(x) * float(w) for x, w in zip(RATES, weights, strict=True)), F.lit(0.0))
    out = observed(with_rates(_hours(names, first, n_hours), counts, first))
    return out.select("name", "hour_start", "n_trips", "baseline", F.greatest(predicted, F.lit(0.0)).alias("predicted"))


def forecast_zone_rides(spark: SparkSession, data_dir: str, first: str = "2023-10-01 00:00:00", days: int = 31) -> DataFrame:
    """Trips per neighbourhood and hour of a month, forecast from the history before it.

    Rides per occupied minute say how long trips are, not how many passengers ask for one.
    """
    return forecast(typed(spark, data_dir).select("name", "trip_start_timestamp"), dt.datetime.fromisoformat(first), 24 * days)
