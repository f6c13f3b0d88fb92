"""Lossless CSV, jobs on published trips, large request batches, and inputs with odd text or coordinates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions import time as tf
from tripflow.operators import contexts, scoring, spatial
from tripflow.plans import preparation, publishing, recommendation, routing
from tripflow.sources import tables


def test_exported_trips_keep_text(spark, sf0001, tmp_dir):
    raw = tables.raw_trips(spark, sf0001).limit(50)
    company = F.when(F.col("ingest_seq") % 3 == 0, "  two\nlines ").when(F.col("ingest_seq") % 3 == 1, "").otherwise(F.col("company"))
    raw = raw.withColumn("company", company).cache()
    publishing.export_range(raw, publishing.EXPORT_START, publishing.EXPORT_END, f"{tmp_dir}/trips")
    back = publishing.read_trips_csv(spark, f"{tmp_dir}/trips").select("ingest_seq", "company")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.select("ingest_seq", "company").collect()))


def test_only_the_stated_timestamp_form_is_read(spark):
    texts = ["2023-10-05 08:15:00+00:00", "2023", "2023-10", "2023-10-05", "2023-13-05 08:15:00+00:00", " 2023-10-05 08:15:00+00:00", None]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [x[0] for x in df.select(tf.parse_timestamp(F.col("t"))).collect()] == [dt.datetime(2023, 10, 5, 8, 15), *[None] * 6]


def test_origins_match_without_case_and_outer_white_space(spark):
    zones = spark.createDataFrame([(2, "old town"), (1, "Old Town"), (3, "Lake")], "cartodb_id long, name string")
    requests = spark.createDataFrame([(1, "\tOLD town\n"), (2, "lake "), (3, "Old  Town"), (4, None)], "request_id long, origin_name string")
    found = recommendation.matched_requests(requests, zones).select("request_id", "origin").collect()
    assert sorted(map(tuple, found)) == [(1, "Old Town"), (2, "Lake")]


def test_second_run_leaves_the_first_result(spark, sf0001, odd):
    first = preparation.prepare_trips(spark, sf0001)
    count = first.count()
    preparation.prepare_trips(spark, odd)
    assert first.count() == count


def test_zones_in_projected_metres(spark):
    square = '{"type": "Polygon", "coordinates": [[[5000000, 2000000], [5000900, 2000000], [5000900, 2000900], [5000000, 2000900], [5000000, 2000000]]]}'
    zones = spark.createDataFrame([(1, "far", square)], "cartodb_id long, name string, geometry string")
    points = [(1, 5000450.0, 2000450.0), (2, 5001000.0, 2000450.0), (3, float("nan"), 1.0), (4, float("inf"), 1.0), (5, None, 1.0)]
    df = spark.createDataFrame(points, "k long, pickup_longitude double, pickup_latitude double")
    assert [x.k for x in spatial.spatial_join(df, zones, cell_deg=100.0).collect()] == [1]


def test_many_moments_after_a_very_large_fare(spark):
    start = dt.datetime(2023, 5, 1, 8, 0)
    trips = [("A", start, 1e12, 600)] + [("A", start + dt.timedelta(days=d, minutes=15 * (d % 4)), 10.01, 600) for d in range(80, 160)]
    trips = spark.createDataFrame(trips, "name string, trip_start_timestamp timestamp_ntz, trip_total double, trip_seconds long").withColumn("trip_miles", F.lit(1.0))
    moments = spark.range(12_000).select(F.col("id").alias("k"), (F.lit(dt.datetime(2023, 9, 20, 8, 0)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("as_of"))
    blends = scoring.blends_from_sums(contexts.context_sums(trips, moments, ["k"]))
    found = {x["_key_k"]: x for x in blends.where("_key_k % 3000 = 7").collect()}
    assert sorted(found) == [7, 3007]  # later moments lie in hours without trips
    for k, row in found.items():
        single = scoring.zone_rate_blends(trips, str(dt.datetime(2023, 9, 20, 8, 0) + dt.timedelta(seconds=k))).first()
        assert row.paid_blend == pytest.approx(single.paid_blend, rel=1e-14)


def test_published_trips_answer_like_raw_ones(spark, sf0001, tmp_dir):
    publishing.publish_by_month(preparation.typed(spark, sf0001), f"{tmp_dir}/months")
    zones, routes, requests = tables.neighborhoods(spark, sf0001), tables.route_responses(spark, sf0001), tables.ride_requests(spark, sf0001)
    rounded = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in x) for x in df.select("request_id", "name", "final_potential").collect())
    answers = publishing.recommend_published(spark, f"{tmp_dir}/months", requests, zones, routes)
    assert rounded(answers) == rounded(recommendation.recommend_for_requests(spark, sf0001))
    weights = {"recent": 1.0, "month_weekday": 0.0, "same_day": 0.0}
    origin = recommendation.default_origin(spark, sf0001)
    scored = publishing.score_published(spark, f"{tmp_dir}/months", routes, origin, weights=weights)
    plain = recommendation.score_zones(spark, sf0001, weights=weights)
    assert {x.name: x.paid_blend for x in scored.collect()} == pytest.approx({x.name: x.paid_blend for x in plain.collect()})


def test_weight_backtest_of_one_hour(spark, sf0001):
    trips = preparation.typed(spark, sf0001).toPandas()
    hours = (trips.trip_start_timestamp - dt.timedelta(microseconds=1)).dt.floor("h")
    moment = hours[hours.dt.year == 2023].mode()[0]
    met = trips[hours == moment].groupby("name")[["trip_total", "trip_seconds"]].sum()
    weights = {"recent": 0.5, "month_weekday": 0.3, "same_day": 0.2}
    blends = {x.name: x.paid_blend for x in scoring.zone_rate_blends(preparation.typed(spark, sf0001), str(moment), weights=weights).collect()}
    error = sum(abs(blends.get(name, 0.0) * x.trip_seconds / 60 - x.trip_total) for name, x in met.iterrows())
    rows = recommendation.cohort_weight_backtest(spark, sf0001, str(moment), str(moment)).collect()
    assert len(rows) == 36 and {x.n_pairs for x in rows} == {len(met)}
    (row,) = (x for x in rows if (x.recent_pct, x.month_weekday_pct) == (50, 30))
    assert (row.total_paid, row.total_error) == pytest.approx((met.trip_total.sum(), error))


def test_zone_flows_cover_every_prepared_trip(spark, sf0001):
    trips = preparation.prepared(spark, sf0001).toPandas()
    flows = routing.zone_flow_matrix(spark, sf0001).toPandas()
    assert flows.n_trips.sum() == len(trips) and not flows.duplicated(["origin", "destination"]).any()
    assert flows.groupby("origin").total_paid.sum().to_dict() == pytest.approx(trips.groupby("name").trip_total.sum().to_dict())
    stays = flows[flows.destination.isna()].set_index("origin").n_trips.to_dict()
    inside = spatial.spatial_join(preparation.prepared(spark, sf0001).drop("name", "cartodb_id"), tables.neighborhoods(spark, sf0001), "dropoff_longitude", "dropoff_latitude")
    assert sum(stays.values()) == len(trips) - inside.count()


def test_exported_range_is_compressed(spark, sf0001, tmp_dir):
    rows = publishing.export_trip_range(spark, sf0001, output_path=f"{tmp_dir}/range")
    assert rows.inputFiles() and all(x.endswith(".csv.gz") for x in rows.inputFiles())
