"""Physical plans: what runs where."""

from tripflow.plans import preparation, recommendation


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_join_is_a_hash_join_without_python(spark, sf0001):
    plan = plan_text(preparation.prepared(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_scans_the_trips_once(spark, sf0001):
    df = recommendation.score_zones(spark, sf0001)
    plan = plan_text(df)
    assert plan.count("taxi_trips.parquet") == 1
    assert "NestedLoopJoin" not in plan


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_shuffles_carry_only_needed_columns(spark, sf0001):
    # Completeness needs every column at the scan; nothing unused may reach a shuffle.
    text = formatted(recommendation.zone_rate_blends(spark, sf0001))
    sections = text.split("\n\n")
    exchanges = [s for s in sections if s.strip() and ") Exchange" in s.strip().splitlines()[0]]
    assert exchanges
    for s in exchanges:
        assert "taxi_id" not in s and "company" not in s and "pickup_location" not in s


def test_batch_scoring_has_no_pair_explosion(spark, sf0001):
    df = recommendation.recommend_for_requests(spark, sf0001)
    plan = plan_text(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
