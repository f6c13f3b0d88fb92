"""Zone scoring: cohort rates, weighted blends and final potential.

For zone z and cohort c:

    paid(z, c)  = sum(trip_total) / (sum(trip_seconds) / 60)
    rides(z, c) = count(*)        / (sum(trip_seconds) / 60)

both null when the seconds sum to zero. "Rides per minute" is one over the
mean trip length, not a demand measure, so a zone with one short trip can
rank high; the formula is kept because the recommendations depend on it.

    paid_blend  = sum over c of weight(c) * paid(z, c), missing rates as 0
    rides_blend = the same over non-null rates, null when all are null
    revenue_potential = rides_blend * paid_blend
    final_potential   = revenue_potential * (horizon - travel_minutes)

Negative final potentials (destinations beyond the horizon) are kept.

The three cohorts are computed in one scan and one aggregation: each trip is
flagged for every cohort it belongs to and conditional sums are taken per
zone. Partial aggregation before the shuffle absorbs busy-zone skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import text as tx
from tripflow.operators import cohorts as co

DEFAULT_WEIGHTS = {"recent": 0.20, "month_weekday": 0.40, "same_day": 0.40}
DEFAULT_HORIZON = 60
SCORE_COLUMNS = ("name", "paid_blend", "rides_blend", "revenue_potential", "travel_minutes", "final_potential")


def paid_per_minute(total_paid: Column, total_seconds: Column) -> Column:
    """Money per occupied minute; null when the seconds are zero or null."""
    return F.try_divide(total_paid, total_seconds / F.lit(60.0))


def rides_per_minute(n_trips: Column, total_seconds: Column) -> Column:
    """Trips per occupied minute; null when the seconds are zero or null."""
    return F.try_divide(n_trips.cast("double"), total_seconds / F.lit(60.0))


def rate_sums(group: DataFrame) -> list[Column]:
    """n_trips, total_paid and total_seconds of a grouped trip frame."""
    return [
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_total").alias("total_paid"),
        F.sum("trip_seconds").alias("total_seconds"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add paid_per_minute and rides_per_minute from the three sums."""
    return df.withColumns(
        {
            "paid_per_minute": paid_per_minute(F.col("total_paid"), F.col("total_seconds")),
            "rides_per_minute": rides_per_minute(F.col("n_trips"), F.col("total_seconds")),
        }
    )


def cohort_sums(
    trips: DataFrame, as_of, weeks: int = co.DEFAULT_WEEKS, weekday_mode: str = "aligned", count_col: str | None = None
) -> DataFrame:
    """Per zone, the trip count, money and seconds of each cohort, in one pass.

    ``count_col`` names how many trips a row stands for, if rows are sums of trips with the same start.

    Columns: name, then ``n_<c>``, ``paid_<c>``, ``secs_<c>`` for each cohort c.
    A zone appears when at least one of its trips is in some cohort; the sums
    of a cohort it has no trip in are null (counts 0).
    """
    flags = co.cohort_flags(F.col("trip_start_timestamp"), as_of, weeks, weekday_mode)
    any_flag = flags["recent"] | flags["month_weekday"] | flags["same_day"]
    flagged = trips.select(
        "name",
        "trip_total",
        "trip_seconds",
        (F.col(count_col) if count_col else F.lit(1)).alias("_n"),
        *[f.alias(f"_in_{c}") for c, f in flags.items()],
    ).where(F.col("name").isNotNull() & any_flag)
    aggs = []
    for c in co.COHORTS:
        inside = F.col(f"_in_{c}")
        aggs += [
            (F.coalesce(F.sum(F.when(inside, F.col("_n"))), F.lit(0)) if count_col else F.count_if(inside)).alias(f"n_{c}"),
            F.sum(F.when(inside, F.col("trip_total"))).alias(f"paid_{c}"),
            F.sum(F.when(inside, F.col("trip_seconds"))).alias(f"secs_{c}"),
        ]
    return flagged.groupBy("name").agg(*aggs)


def long_cohort_rates(sums: DataFrame) -> DataFrame:
    """Wide cohort sums to one row per (cohort, name) with a trip in it.

    Columns: cohort, name, n_trips, total_paid, total_seconds,
    paid_per_minute, rides_per_minute.
    """
    parts = [
        sums.select(
            F.lit(c).alias("cohort"),
            "name",
            F.col(f"n_{c}").alias("n_trips"),
            F.col(f"paid_{c}").alias("total_paid"),
            F.col(f"secs_{c}").alias("total_seconds"),
        ).where(F.col(f"n_{c}") > 0)
        for c in co.COHORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_rates(out)


def blend(rates: dict[str, Column], weights: dict[str, float], nulls_as_zero: bool) -> Column:
    """Weighted sum of per-cohort rates in cohort order.

    With ``nulls_as_zero`` a missing rate adds 0 and the blend is never null;
    otherwise the blend is null when every rate is null.
    """
    terms = [rates[c] * F.lit(float(weights[c])) for c in co.COHORTS]
    total = F.coalesce(terms[0], F.lit(0.0))
    for t in terms[1:]:
        total = total + F.coalesce(t, F.lit(0.0))
    if nulls_as_zero:
        return total
    any_present = terms[0].isNotNull()
    for t in terms[1:]:
        any_present = any_present | t.isNotNull()
    return F.when(any_present, total)


def blends_from_sums(sums: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """name, paid_blend, rides_blend, revenue_potential from cohort sums."""
    w = weights or DEFAULT_WEIGHTS
    paid = {c: paid_per_minute(F.col(f"paid_{c}"), F.col(f"secs_{c}")) for c in co.COHORTS}
    rides = {
        c: F.when(F.col(f"n_{c}") > 0, rides_per_minute(F.col(f"n_{c}"), F.col(f"secs_{c}")))
        for c in co.COHORTS
    }
    extra = [c for c in sums.columns if c.startswith("_key_")]
    out = sums.select(
        *extra,
        "name",
        blend(paid, w, nulls_as_zero=True).alias("paid_blend"),
        blend(rides, w, nulls_as_zero=False).alias("rides_blend"),
    )
    return out.withColumn("revenue_potential", F.col("rides_blend") * F.col("paid_blend"))


def zone_rate_blends(
    trips: DataFrame,
    as_of,
    weeks: int = co.DEFAULT_WEEKS,
    weekday_mode: str = "aligned",
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """The two blends and their product per zone scored for ``as_of``."""
    return blends_from_sums(cohort_sums(trips, as_of, weeks, weekday_mode), weights)


def final_potential(blends: DataFrame, travel: DataFrame, horizon=DEFAULT_HORIZON) -> DataFrame:
    """Join blends to travel minutes by destination and scale by minutes left.

    ``travel`` has destination and travel_minutes, one row per destination (a
    few hundred rows at most), so the planner broadcasts it. Zones without a
    travel time drop out. ``horizon`` is a number or a column.
    """
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    t = travel.select(F.col("destination").alias("name"), "travel_minutes")
    return blends.join(t, "name").withColumn(
        "final_potential", F.col("revenue_potential") * (h - F.col("travel_minutes"))
    )


def score_zones(
    trips: DataFrame,
    travel: DataFrame,
    as_of,
    weeks: int = co.DEFAULT_WEEKS,
    horizon: int = DEFAULT_HORIZON,
    weekday_mode: str = "aligned",
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Score every zone for one moment.

    Columns: name, paid_blend, rides_blend, revenue_potential,
    travel_minutes, final_potential.
    """
    blends = zone_rate_blends(trips, as_of, weeks, weekday_mode, weights)
    return final_potential(blends, travel, horizon).select(*SCORE_COLUMNS)


def top_zones(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k zones with the largest non-null final potential, ties by name.

    A top-k: Spark keeps k rows per partition and merges them; ``rank`` is
    numbered on those k rows only.
    """
    best = (
        scores.where(F.col("final_potential").isNotNull())
        .orderBy(F.col("final_potential").desc(), F.col("name").asc())
        .limit(int(k))
    )
    w = Window.orderBy(F.col("final_potential").desc(), F.col("name").asc())
    return best.select(F.row_number().over(w).alias("rank"), "name", "final_potential")


def recommend(scores: DataFrame) -> DataFrame:
    """At most one row: the best zone, its final potential and the sentence."""
    best = (
        scores.where(F.col("final_potential").isNotNull())
        .orderBy(F.col("final_potential").desc(), F.col("name").asc())
        .limit(1)
    )
    return best.select(
        "name",
        "final_potential",
        tx.recommendation_text(F.col("name"), F.col("final_potential")).alias("message"),
    )


def best_per_group(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the row with the largest non-null final potential, ties by name."""
    w = Window.partitionBy(*keys).orderBy(F.col("final_potential").desc(), F.col("name").asc())
    return (
        scored.where(F.col("final_potential").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
