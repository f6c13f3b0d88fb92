"""Files, the batch store, incremental merges and catalog tables."""

from pathlib import Path

import pytest

from tripflow import schema
from tripflow.plans import publishing
from tripflow.sources import catalog
from tripflow.sources import tables


def test_read_trips_csv_checks_the_header(spark, tmp_dir):
    path = f"{tmp_dir}/bad"
    spark.createDataFrame([(1, "x")], "ingest_seq bigint, other string").write.option("header", True).csv(path)
    with pytest.raises(schema.MissingColumnsError):
        publishing.read_trips_csv(spark, path)


def test_publish_by_month_round_trip_and_pruning(spark, sf0001, tmp_dir):
    from tripflow.plans.preparation import typed

    trips = typed(spark, sf0001)
    path = f"{tmp_dir}/months"
    publishing.publish_by_month(trips, path)
    back = spark.read.parquet(path).drop("year", "month")
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
    pruned = publishing.read_months(spark, path, "2023-10-25 08:30:00")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    months = {(r.year, r.month) for r in pruned.select("year", "month").distinct().collect()}
    assert months <= {(2023, 8), (2023, 9), (2023, 10), (2022, 10), (2021, 10), (2020, 10)}


def test_catalog_tables_replace(spark):
    catalog.ensure_database(spark, "tripflow_test", spark.conf.get("spark.sql.warehouse.dir"))
    for n in (3, 5):
        catalog.save_table(spark, spark.range(n), "tripflow_test.t")
        assert catalog.load_table(spark, "tripflow_test.t").count() == n
    catalog.drop_table(spark, "tripflow_test.t")
    catalog.drop_table(spark, "tripflow_test.t")


def test_scoring_from_published_months_equals_scoring_from_raw(spark, sf0001, tmp_dir):
    from tripflow.plans import recommendation
    from tripflow.plans.preparation import typed

    path = f"{tmp_dir}/months"
    publishing.publish_by_month(typed(spark, sf0001), path)
    origin = recommendation.default_origin(spark, sf0001)
    routes = tables.route_responses(spark, sf0001)
    for literal in (False, True):
        a = publishing.score_published(spark, path, routes, origin, literal=literal)
        b = recommendation.zone_scores(spark, sf0001, literal=literal)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_feature_collection_and_unreadable_features(spark, tmp_dir):
    import json

    from tripflow.operators import spatial
    from tripflow.sources import geojson

    square = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"cartodb_id": 7, "name": "Square"}, "geometry": square},
            {"type": "Feature", "properties": {"cartodb_id": 8, "name": "Dot"}, "geometry": {"type": "Point", "coordinates": [1, 1]}},
        ],
    }
    path = f"{tmp_dir}/zones.geojson"
    with open(path, "w") as f:
        json.dump(doc, f)
    zones = geojson.read_feature_collection(spark, path)
    assert sorted((r.cartodb_id, r.name) for r in zones.collect()) == [(7, "Square"), (8, "Dot")]
    bad = [(r.cartodb_id, r.geometry_type) for r in geojson.unreadable_features(zones).collect()]
    assert bad == [(8, "Point")]
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 1.0)], "ingest_seq bigint, pickup_longitude double, pickup_latitude double")
    assert [(r.ingest_seq, r.name) for r in spatial.spatial_join(pts, zones, cell_deg=0.5).collect()] == [(1, "Square")]


def test_trip_csv_misfits_counts_rows(spark, tmp_dir):
    import os

    path = f"{tmp_dir}/misfit"
    os.makedirs(path)
    header = ",".join(schema.RAW_TRIP_COLUMNS)
    good = ",".join(["k", "t", "2023-01-01 10:00:00+00:00", "", "600"] + ["1"] * 18 + ["5"])
    bad = ",".join(["k", "t", "2023-01-01 10:00:00+00:00", "", "six hundred"] + ["1"] * 18 + ["NA"])
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("\n".join([header, good, bad]) + "\n")
    assert publishing.trip_csv_misfits(spark, path).first().n_rows_misfit == 1
    rows = publishing.read_trips_csv(spark, path).collect()
    assert [r.trip_seconds for r in rows] == [600, None] and [r.ingest_seq for r in rows] == [5, None]
