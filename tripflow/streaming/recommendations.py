"""Answering driver requests as they arrive.

The trip history is reduced once to the scoring cubes (see
``tripflow.operators.contexts``) and the routing answers to the travel
matrix; both are written to the shared folder when the stream starts. Every
micro-batch of requests is scored against them with equi-joins only, so a
batch never re-reads or re-aggregates the history. Answers are committed as
one store batch per micro-batch; a request id answered by an earlier batch
is not answered again, and a replayed batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators import contexts, travel
from tripflow.plans.recommendation import answer_requests, matched_requests, zone_name_lookup
from tripflow.sources import store as st
from tripflow.sources.files import write_parquet
from tripflow.streaming.prepare import stream_batch_id

ANSWER_COLUMNS = ["request_id", "taxi_id", "origin", "requested_at", "name", "final_potential"]


def materialize_history(spark: SparkSession, typed_trips: DataFrame, routes: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write the history cubes and the travel matrix once; return them read back."""
    cube_path = f"{path}/cube"
    write_parquet(contexts.trip_cube(typed_trips), cube_path)
    out = {}
    for name, frame in contexts.history_cubes(spark.read.parquet(cube_path)).items():
        if name != "fine":
            write_parquet(frame, f"{path}/{name}")
        out[name] = spark.read.parquet(cube_path if name == "fine" else f"{path}/{name}")
    write_parquet(travel.travel_matrix(routes).select("origin", "destination", "travel_minutes"), f"{path}/matrix")
    out["matrix"] = spark.read.parquet(f"{path}/matrix")
    return out


def start_recommendation_stream(
    requests: DataFrame,
    history: dict[str, DataFrame],
    zones: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer a stream of ride requests into ``store``, once per request id."""
    lookup = zone_name_lookup(zones)

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = stream_batch_id(batch_id)
        if st.has_batch(spark, store, name):
            return
        reqs = matched_requests(batch, lookup=lookup)
        done = st.read_store(spark, store)
        if done is not None:
            seen = done.where(F.col(st.BATCH_COLUMN) != F.lit(name)).select("request_id")
            reqs = reqs.join(seen, "request_id", "left_anti")
        cubes = {k: v for k, v in history.items() if k != "matrix"}
        answers = answer_requests(None, reqs, None, cubes=cubes, matrix=history["matrix"]).select(*ANSWER_COLUMNS)
        st.write_batch(spark, answers, store, name)

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def answers(spark: SparkSession, store: str) -> DataFrame:
    """All answers committed so far."""
    df = st.read_store(spark, store)
    if df is None:
        raise FileNotFoundError(f"no committed batch in {store}")
    return df.select(*ANSWER_COLUMNS)
