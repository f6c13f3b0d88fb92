"""Jobs against their DuckDB reference statements on the sf0.01 and odd tables."""

import pytest

from oracle import compare, duckdb_rows
from tripflow.plans import history, preparation, profiling, publishing, recommendation, routing
from tripflow.plans import reference_sql as R

PAIRS = {
    "prepared": (preparation.prepared, R.PREPARED_TRIPS),
    "zone_centroids": (preparation.zone_centroids, R.ZONE_CENTROIDS),
    "pickup_zones": (preparation.pickup_zones, R.PICKUP_ZONES),
    "zone_join_report": (preparation.zone_join_report, R.ZONE_JOIN_REPORT),
    "dedup_first_complete": (preparation.dedup_first_complete, R.DEDUP_FIRST_COMPLETE),
    "travel_matrix": (routing.travel_matrix, R.TRAVEL_MATRIX),
    "travel_times": (routing.travel_times, R.TRAVEL_TIMES),
    "route_duration_minutes": (routing.route_duration_minutes, R.ROUTE_DURATION_MINUTES),
    "reverse_geocode_pickups": (routing.reverse_geocode_pickups, R.REVERSE_GEOCODE_PICKUPS),
    "zone_rate_blends": (recommendation.zone_rate_blends, R.ZONE_RATE_BLENDS),
    "cohort_zone_rates": (recommendation.cohort_zone_rates, R.COHORT_ZONE_RATES),
    "score_zones": (recommendation.score_zones, R.SCORE_ZONES),
    "score_zones_literal": (recommendation.score_zones_literal, R.SCORE_ZONES_LITERAL),
    "recommend_zone": (recommendation.recommend_zone, R.RECOMMEND_ZONE),
    "recommend_zone_literal": (recommendation.recommend_zone_literal, R.RECOMMEND_ZONE_LITERAL),
    "top_zones": (recommendation.top_zones, R.TOP_ZONES),
    "recommend_for_requests": (recommendation.recommend_for_requests, R.RECOMMEND_FOR_REQUESTS),
    "null_counts": (profiling.null_counts, R.NULL_COUNTS),
    "duplicate_keys": (profiling.duplicate_keys, R.DUPLICATE_KEYS),
    "describe_trips": (profiling.describe_trips, R.DESCRIBE_TRIPS),
    "late_arrival_report": (profiling.late_arrival_report, R.LATE_ARRIVAL_REPORT),
    "drop_trips_missing_location": (preparation.drop_trips_missing_location, R.DROP_TRIPS_MISSING_LOCATION),
    "drop_incomplete_trips": (preparation.drop_incomplete_trips, R.DROP_INCOMPLETE_TRIPS),
    "unique_key_frequencies": (profiling.unique_key_frequencies, R.UNIQUE_KEY_FREQUENCIES),
    "distinct_counts": (profiling.distinct_counts, R.DISTINCT_COUNTS),
    "column_info": (profiling.column_info, R.COLUMN_INFO),
    "cleaning_null_report": (profiling.cleaning_null_report, R.CLEANING_NULL_REPORT),
    "table_shape": (profiling.table_shape, R.TABLE_SHAPE),
    "parse_trip_timestamps": (profiling.parse_trip_timestamps, R.PARSE_TRIP_TIMESTAMPS),
    "calendar_parts": (profiling.calendar_parts, R.CALENDAR_PARTS),
    "first_rows": (profiling.first_rows, R.FIRST_ROWS),
    "trip_page": (profiling.trip_page, R.TRIP_PAGE),
    "lookup_trip_key": (profiling.lookup_trip_key, R.LOOKUP_TRIP_KEY),
    "export_trip_range": (publishing.export_trip_range, R.EXPORT_TRIP_RANGE),
    "request_time_context": (recommendation.request_time_context, R.REQUEST_TIME_CONTEXT),
    "route_response_status": (routing.route_response_status, R.ROUTE_RESPONSE_STATUS),
    "normalize_trips": (preparation.normalize_trips, R.NORMALIZE_TRIPS),
    "zone_history_profile": (history.zone_history_profile, R.ZONE_HISTORY_PROFILE),
    "zone_hour_rates": (history.zone_hour_rates, R.ZONE_HOUR_RATES),
    "publish_trips_by_month": (publishing.publish_trips_by_month, R.PUBLISH_TRIPS_BY_MONTH),
    "company_trip_counts": (preparation.company_trip_counts, R.COMPANY_TRIP_COUNTS),
    "unmatched_pickup_points": (preparation.unmatched_pickup_points, R.UNMATCHED_PICKUP_POINTS),
    "rejected_trips": (preparation.rejected_trips, R.REJECTED_TRIPS),
    "recent_cohort": (recommendation.recent_cohort, R.RECENT_COHORT),
    "month_weekday_cohort": (recommendation.month_weekday_cohort, R.MONTH_WEEKDAY_COHORT),
    "same_day_cohort": (recommendation.same_day_cohort, R.SAME_DAY_COHORT),
    "cohort_sizes": (recommendation.cohort_sizes, R.COHORT_SIZES),
    "save_scoring_tables": (publishing.save_scoring_tables, R.SAVE_SCORING_TABLES),
    "score_all_origins": (recommendation.score_all_origins, R.SCORE_ALL_ORIGINS),
    "estimated_travel_times": (routing.estimated_travel_times, R.ESTIMATED_TRAVEL_TIMES),
    "recommend_zone_estimated": (recommendation.recommend_zone_estimated, R.RECOMMEND_ZONE_ESTIMATED),
    "hourly_recommendation_grid": (recommendation.hourly_recommendation_grid, R.HOURLY_RECOMMENDATION_GRID),
    "scoring_mode_comparison": (recommendation.scoring_mode_comparison, R.SCORING_MODE_COMPARISON),
    "load_neighborhoods": (history.load_neighborhoods, R.LOAD_NEIGHBORHOODS),
    "recommendation_backtest": (recommendation.recommendation_backtest, R.RECOMMENDATION_BACKTEST),
    "zone_weekday_hour_rates": (history.zone_weekday_hour_rates, R.ZONE_WEEKDAY_HOUR_RATES),
    "taxi_activity_profile": (history.taxi_activity_profile, R.TAXI_ACTIVITY_PROFILE),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    problems = compare([tuple(r) for r in df.collect()], ref)
    assert not problems, problems[:3]


def test_approx_describe_within_rank_error(spark, sf001):
    exact = {r.column_name: r for r in profiling.describe_trips(spark, sf001).collect()}
    approx = {r.column_name: r for r in profiling.describe_trips_approx(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    assert set(exact) == set(approx)
    for c, a in approx.items():
        e = exact[c]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        assert a.mean == pytest.approx(e.mean, rel=1e-9)
        n = a["count"]
        col = raw.where(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))")
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(a, name)
            below = col.where(f"CAST({c} AS DOUBLE) < {v!r}").count()
            at_most = col.where(f"CAST({c} AS DOUBLE) <= {v!r}").count()
            assert at_most > 0 and below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    exact = {r.column_name: r.n_distinct for r in profiling.distinct_counts(spark, sf001).collect()}
    approx = {r.column_name: r.n_distinct for r in profiling.distinct_counts_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        assert abs(approx[c] - e) <= (1 if e < 20 else 0.05 * e), c


def test_sample_one_per_key_picks_an_existing_row_per_key(spark, odd):
    from tripflow.operators import cleaning
    from tripflow.sources import tables

    picked = preparation.sample_one_per_key(spark, odd, seed=11)
    complete = cleaning.complete_trips(tables.raw_trips(spark, odd))
    assert picked.count() == complete.select("unique_key").distinct().count()
    assert picked.select("unique_key").distinct().count() == picked.count()
    assert picked.subtract(complete).count() == 0
    again = preparation.sample_one_per_key(spark, odd, seed=11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, picked.collect()))


def test_routing_request_text_reads_back_to_the_centroids(spark, sf001):
    batch = {r.destination: r for r in routing.routing_request_batch(spark, sf001).collect()}
    centroids = {r.name: r for r in preparation.zone_centroids(spark, sf001).collect()}
    assert set(batch) == set(centroids)
    for name, r in batch.items():
        lat, lon = (float(x) for x in r.destination_text.split(","))
        assert (lat, lon) == (centroids[name].average_latitude, centroids[name].average_longitude)
        assert r.destination_text == f"{lat!r},{lon!r}"
    assert len({r.origin_text for r in batch.values()}) == 1
