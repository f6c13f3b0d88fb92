"""Stored scoring sums and stores in buckets."""

import pytest
from pyspark.sql import functions as F

from tripflow.plans import preparation, recommendation, scoring_sums
from tripflow.sources import tables


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in x) for x in df.collect())


@pytest.fixture(scope="module")
def store(spark, sf0001, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('sums')}/it's a store"
    raw, zones = tables.raw_trips(spark, sf0001), tables.neighborhoods(spark, sf0001)
    seq, (a, b) = F.col("ingest_seq"), raw.approxQuantile("ingest_seq", [0.1, 0.6], 0.01)
    for name, part in {"a": seq <= a, "b": (seq > a) & (seq <= b), "c": seq > b}.items():
        assert scoring_sums.merge_sums(spark, raw.where(part), zones, folder, name, n_buckets=8)
    assert not scoring_sums.merge_sums(spark, raw.where(seq > b), zones, folder, "c", n_buckets=8)
    return folder


def test_sums_equal_those_of_all_trips(spark, sf0001, store):
    assert rounded(scoring_sums.read_sums(spark, store)) == rounded(scoring_sums.start_sums(preparation.typed(spark, sf0001)))


@pytest.mark.parametrize("as_of", ["2023-10-25 08:30:00", "2022-02-28 17:00:00"])
def test_scores_from_sums_equal_scores_from_trips(spark, sf0001, store, as_of):
    origin = recommendation.default_origin(spark, sf0001)
    found = scoring_sums.score_from_sums(spark, store, tables.route_responses(spark, sf0001), origin, as_of)
    assert rounded(found) == rounded(recommendation.score_zones(spark, sf0001, as_of=as_of))
    assert "unique_key" not in found._jdf.queryExecution().toString()


def test_stored_keys_stay_in_their_buckets(spark, sf0001, store):
    plan = scoring_sums.new_trips(spark, tables.raw_trips(spark, sf0001), store, 8)._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.rindex("Exchange") :]
    assert "Bucketed: true" in stored_side and stored_side.count("FileScan") == 2  # the extract below its exchange, then the store
    assert plan[: plan.index("Bucketed: true")].count("Exchange") == plan.count("Exchange")


def test_new_keys_alone_are_new(spark, sf0001, store):
    raw = tables.raw_trips(spark, sf0001)
    assert scoring_sums.new_trips(spark, raw, store, 8).count() == 0
    other = raw.withColumn("unique_key", F.concat(F.lit("x"), "unique_key"))
    assert scoring_sums.new_trips(spark, other, store, 8).count() == preparation.deduplicated(raw).count()
