"""Running per-zone, per-day earning and ride rates over a stream of prepared trips.

The aggregation is a streaming ``groupBy(name, trip_date)``: its sums live in
the state store of the checkpoint, so a restart resumes them without double
counting, and a late trip updates its day however late it arrives (no
watermark: the state is bounded by zones x calendar days, not by trips).
Each micro-batch writes the complete, current table as one committed batch
of the output store; readers take the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions import time as tf
from tripflow.operators import scoring
from tripflow.sources import store as st
from tripflow.streaming.prepare import start_with, stream_batch_id

RATE_COLUMNS = ["name", "trip_date", "n_trips", "total_paid", "total_seconds", "paid_per_minute", "rides_per_minute"]


def daily_sums(prepared: DataFrame) -> DataFrame:
    """Per zone and start date: n_trips, total_paid, total_seconds."""
    ts = tf.parse_timestamp(F.col("trip_start_timestamp"))
    return (
        prepared.where(F.col("name").isNotNull())
        .withColumn("trip_date", F.to_date(ts))
        .where(F.col("trip_date").isNotNull())
        .groupBy("name", "trip_date")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("trip_total").alias("total_paid"),
            F.sum("trip_seconds").alias("total_seconds"),
        )
    )


def start_daily_rates_stream(
    prepared: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the daily rate table in ``output`` from a prepared-trip stream.

    ``state_partitions`` sets how many partitions the sums are kept in when
    the stream first starts (default: the session's shuffle partitions).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        st.write_batch(batch.sparkSession, scoring.with_rates(batch).select(*RATE_COLUMNS), output, stream_batch_id(batch_id))

    writer = (
        daily_sums(prepared)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(int(state_partitions))}
    return start_with(writer, prepared.sparkSession, settings)


def latest_rates(spark: SparkSession, output: str) -> DataFrame:
    """The current daily rate table: the newest committed batch."""
    df = st.read_store(spark, output)
    if df is None:
        raise FileNotFoundError(f"no committed batch in {output}")
    newest = df.select(F.max(st.BATCH_COLUMN)).scalar()
    return df.where(F.col(st.BATCH_COLUMN) == newest).select(*RATE_COLUMNS)
