"""Continuous preparation: extract rows arrive as a stream and are merged
into the prepared trip store one micro-batch at a time.

Seen keys live in the stream's state store (``dedup='state'``, the default),
which holds the keys alone, not their rows: every complete row also sends its
key through a streaming deduplication, which lets a key pass once, ever. A
micro-batch thus holds its rows and a mark for each key that is new in it. Of
each marked key the first row is zoned and committed. The work per batch
is bounded by the batch, not by the history, and the seen keys are part of
the checkpoint, so a restart resumes them. They are kept in RocksDB, on the
executors' disks: Spark's default store holds every key on the heap, where
tens of millions of them leave tasks waiting for the garbage collector.

``dedup='store'`` instead checks each batch's keys against every key already
in the store (an anti-join); simpler, but each batch then reads all keys.

Either way each micro-batch is committed as batch ``s<batch id>`` of the
store (see ``tripflow.sources.store``); a batch replayed after a failure
finds its folder committed and writes nothing, so restarts neither lose nor
duplicate rows. Rows must arrive in export order across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow import schema
from tripflow.operators import cleaning, spatial
from tripflow.plans.incremental import merge_extract
from tripflow.plans.preparation import PREPARED_COLUMNS
from tripflow.sources import store as st

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
KEY_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BOUND_SETTING = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"


def stream_batch_id(batch_id: int) -> str:
    """Store batch name of a micro-batch; zero-padded so names sort by batch."""
    return f"s{int(batch_id):012d}"


def start_with(writer: DataStreamWriter, spark: SparkSession, settings: dict[str, str]) -> StreamingQuery:
    """Start a stream under ``settings``, which the session itself keeps as they were.

    The stream copies the session's settings when it starts.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_and_new_keys(extract: DataFrame) -> DataFrame:
    """The complete rows of a streaming extract, and one row with ``_new`` and only its key for each key never seen before."""
    rows = cleaning.complete_trips(extract).select(*schema.CLEAN_TRIP_COLUMNS)
    keys = rows.select("unique_key").dropDuplicates(["unique_key"]).withColumn("_new", F.lit(True))
    return rows.withColumn("_new", F.lit(False)).unionByName(keys, allowMissingColumns=True)


def first_rows_of_new_keys(batch: DataFrame) -> DataFrame:
    """Of a micro-batch of ``rows_and_new_keys``, the row with the smallest ``ingest_seq`` of each key marked as new.

    The mark sorts first, so the wanted row is the second one of its key.
    """
    order = Window.partitionBy("unique_key").orderBy(F.col("_new").desc(), "ingest_seq")
    ranked = batch.withColumns({"_place": F.row_number().over(order), "_marked": F.first("_new").over(order)})
    return ranked.where((F.col("_place") == 2) & F.col("_marked")).select(*schema.CLEAN_TRIP_COLUMNS)


def start_prepare_stream(
    extract: DataFrame,
    zones: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    dedup: str = "state",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start merging a streaming extract into ``store``.

    ``extract`` is a streaming DataFrame with the raw trip columns; ``zones``
    a static neighbourhood frame. With ``available_now`` the query processes
    everything available and stops; otherwise it runs on ``processing_time``.
    ``state_partitions`` sets how many partitions the key state is split into
    when the stream first starts (default: the session's shuffle partitions);
    a restart keeps the number recorded in its checkpoint. Seen keys are kept in
    ``KEY_STORE``, unless the session names a state store of its own.
    """
    zones = zones.select("cartodb_id", "name", "geometry")
    if dedup == "store":

        def merge(batch: DataFrame, batch_id: int) -> None:
            merge_extract(batch.sparkSession, batch, zones, store, stream_batch_id(batch_id))

        writer = extract.writeStream.foreachBatch(merge)
    elif dedup == "state":

        def commit_new(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            name = stream_batch_id(batch_id)
            if st.has_batch(spark, store, name):
                return
            zoned = spatial.spatial_join(first_rows_of_new_keys(batch), zones, how="left")
            st.write_batch(spark, zoned.select(*PREPARED_COLUMNS), store, name)

        writer = rows_and_new_keys(extract).writeStream.foreachBatch(commit_new)
    else:
        raise ValueError(f"unknown dedup mode: {dedup!r}")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf = extract.sparkSession.conf
    # One bound for all state partitions of an executor, whose memory would else grow with their number.
    settings = {PROVIDER_SETTING: conf.get(PROVIDER_SETTING, None) or KEY_STORE, BOUND_SETTING: conf.get(BOUND_SETTING, None) or "true"}
    if state_partitions is not None:
        # The shuffle partitions that the stream sees become its state partitions.
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    return start_with(writer, extract.sparkSession, settings)
