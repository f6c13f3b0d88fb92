"""Tables that a job writes for itself, and the size-bounded filters built from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import run_dir

KEY_BITS = 26


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    Cuts the lineage: later steps reread the files instead of computing the rows
    again, values such as row ids stay fixed, and a lost executor costs no work.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bitmap(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A filter of 2**bits bits with one bit set for each hash in ``column``.

    The bit is the hash's upper ``bits`` bits. Spark merges the bits, so at most
    2**(bits - 6) words reach the driver, whatever the number of hashes. A full
    filter lets more rows through; it never drops one.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = (
        hashes.where(F.col(column).isNotNull())
        .select(place.alias("place"))
        .groupBy(F.expr("shiftrightunsigned(place, 6)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("mask"))
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    found = words.toArrow()
    out[found["word"].to_numpy()] = found["mask"].to_numpy()
    return out.view(np.uint64)


def in_bitmap(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` have their bit set."""
    bits = int(len(filter_words)).bit_length() - 1 + 6
    place = hashes >> np.uint64(64 - bits)
    return (filter_words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def separate(rows: DataFrame, keys: DataFrame, column: str, key_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``column`` may be among ``keys`` and those where it surely isn't.

    Wide rows that no key concerns are then passed on where they are read, and only the
    others are shuffled for a join. The executors get a filter of 2**KEY_BITS bits.
    ``key_column`` is the column's name in ``keys``, if it has another one there.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(bitmap(keys.select(F.xxhash64(key_column or column).alias("hash")), "hash", KEY_BITS))

    @F.arrow_udf("boolean")
    def may_be_there(hashes: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(wanted.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    marked = rows.withColumn("__there", may_be_there(F.xxhash64(column)))
    return marked.where("__there").drop("__there"), marked.where("not __there").drop("__there")
