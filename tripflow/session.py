"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys and taxi ids are long hexadecimal texts, which take half the space of Spark's default compression.
PARQUET_COMPRESSION = "zstd"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that write intermediate or output tables without an explicit path put
    them here. The directory comes from ``spark.checkpoint.dir`` (or
    ``SparkContext.setCheckpointDir``). Without that setting, a folder in the
    warehouse is taken and registered, as all executors can see that too.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    path = base.rstrip("/")
    for p in parts:
        path = f"{path}/{p}"
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique per call."""
    return shared_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return the written table, for rows that several steps read."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", PARQUET_COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check is one cheap action on a small dimension-like frame (zones,
    grid cells, travel times). Beyond the bound the frame is returned as is
    and the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
