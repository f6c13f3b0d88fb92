"""A key, a zone and a position holding a third of all rows."""


from pyspark.sql import functions as F

from tripflow import schema
from tripflow.operators import cleaning
from tripflow.plans.preparation import deduplicated, prepare, reject_reasons

from test_cleaning import raw_row

ZONES = [
    (1, "hot", '{"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,1],[0,0]]]}'),
    (2, "cold", '{"type": "Polygon", "coordinates": [[[2,0],[3,0],[3,1],[2,1],[2,0]]]}'),
]


def skewed_raw(spark, n=3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:  # a third of all rows repeat one key at one position
            rows.append(raw_row(i, "hot-key", trip_total=float(i % 17)))
        else:
            x = 0.5 if i % 2 else 2.5
            rows.append(raw_row(i, f"k{i}", pickup_longitude=x, pickup_location=f"POINT ({x} 0.5)"))
    return spark.createDataFrame(rows, schema.RAW_TRIP_SCHEMA).repartition(16)


def test_hot_key_keeps_its_first_row(spark):
    raw = skewed_raw(spark)
    firsts = deduplicated(raw)
    hot = firsts.where(F.col("unique_key") == "hot-key").collect()
    assert [r.ingest_seq for r in hot] == [0]
    assert firsts.count() == 1 + 2000


def test_hot_key_plan_limits_before_the_shuffle(spark):
    raw = skewed_raw(spark)
    text = deduplicated(raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_hot_zone_and_rejects(spark):
    raw = skewed_raw(spark)
    zones = spark.createDataFrame(ZONES, "cartodb_id bigint, name string, geometry string")
    prepared = prepare(raw, zones)
    counts = {r.name: r["count"] for r in prepared.groupBy("name").count().collect()}
    assert counts == {"hot": 1 + 1000, "cold": 1000}
    reasons = {r.reason: r["count"] for r in reject_reasons(raw, zones).groupBy("reason").count().collect()}
    assert reasons == {"duplicate_key": 999}


def test_sample_per_key_with_a_hot_key(spark):
    raw = skewed_raw(spark)
    picked = cleaning.sample_per_key(cleaning.complete_trips(raw), "unique_key", "ingest_seq", 3)
    assert picked.where(F.col("unique_key") == "hot-key").count() == 1


def test_only_rows_of_repeated_keys_are_shuffled_whole(spark, tmp_dir):
    skewed_raw(spark).withColumn("unique_key", F.expr("if(ingest_seq > 2990, null, unique_key)")).write.parquet(f"{tmp_dir}/raw")
    raw = spark.read.parquet(f"{tmp_dir}/raw")
    complete = cleaning.complete_trips(raw)
    repeated, single = cleaning.split_by_repeats(complete, "unique_key", among=raw)
    assert repeated.count() < 1100 and repeated.count() + single.count() == complete.count()
    assert single.where("unique_key = 'hot-key'").isEmpty()
    whole = deduplicated(raw, whole=True)
    assert whole.columns == schema.CLEAN_TRIP_COLUMNS
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, deduplicated(raw).collect()))
    assert "Exchange hashpartitioning(unique_key" not in single._jdf.queryExecution().executedPlan().toString()
