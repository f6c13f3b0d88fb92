"""Cleaning and deduplication of raw trips.

Preparation order matters: rows missing a dropoff location or a pickup
latitude go first, then the four sparse tract/area columns are removed, then
every row with a null or NaN left anywhere is dropped, and only then is the
first row per trip key kept. So the first *complete* row of a key wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import SPARSE_COLUMNS

FILTER_BITS = 25


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_missing(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset``.

    One condition for each column: Spark copies a condition on many columns once for every way to rename them.
    """
    present = F.lit(True)
    for c in subset:
        present = present & ~is_missing(df, c)
    return df.where(present)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns; names that are not present are ignored."""
    return df.drop(*columns)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty text is present."""
    return drop_missing(df, df.columns)


def drop_trips_missing_location(raw: DataFrame) -> DataFrame:
    """First cleaning steps: no null dropoff location, no null/NaN pickup latitude."""
    return drop_missing(drop_missing(raw, ["dropoff_location"]), ["pickup_latitude"])


def complete_trips(raw: DataFrame) -> DataFrame:
    """Raw trips that are complete once the sparse columns are removed."""
    located = drop_trips_missing_location(raw)
    return drop_incomplete(drop_columns(located, SPARSE_COLUMNS))


def dedup_first(df: DataFrame, key: str = "unique_key", order_by: str = "ingest_seq") -> DataFrame:
    """Keep, for every key, the one row with the smallest ``order_by``.

    A ranking window with ``row_number() == 1``; Spark plans it with a partial
    group limit before the shuffle, so a key repeated on many rows sends at
    most one row per input partition across the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def split_by_repeats(df: DataFrame, key: str, among: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` as the rows whose ``key`` may occur more than once, and the rows whose key surely doesn't.

    Wide rows with a key of their own then stay where they are read, and only the others are shuffled.
    Keys are counted in ``among``, which holds all rows of ``df`` and perhaps more (default: ``df``), by
    their hashes alone. A filter of 2**FILTER_BITS bits, 64 a row, tells the repeated ones to all tasks; a
    full filter only sends more rows to the first part.
    """
    place = lambda hash_: F.shiftrightunsigned(hash_, 64 - FILTER_BITS)
    word = lambda hash_: F.shiftrightunsigned(hash_, 64 - FILTER_BITS + 6)
    counts = (df if among is None else among).groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.where("_n > 1").select(word("_hash").alias("_word"), place("_hash").alias("_place"))
    words = repeated.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_bits"))
    marked = df.withColumn("_word", word(F.xxhash64(key))).join(F.broadcast(words), "_word", "left")
    bit = F.getbit("_bits", place(F.xxhash64(key)).bitwiseAND(F.lit(63)).cast("int"))
    marked = marked.withColumn("_there", F.coalesce(bit == 1, F.lit(False)))
    return marked.where("_there").select(*df.columns), marked.where("not _there").select(*df.columns)


def sample_per_key(df: DataFrame, key: str, row_id: str, seed: int) -> DataFrame:
    """Keep one pseudo-randomly chosen row per key, reproducible for a seed.

    Each row gets a hash of (seed, key, row id); the smallest wins. The hash
    depends only on the row's own values, so the choice does not depend on
    partitioning, and every row of a key is equally likely across seeds.
    """
    draw = F.xxhash64(F.lit(int(seed)), F.col(key), F.col(row_id))
    w = Window.partitionBy(key).orderBy(draw.asc(), F.col(row_id).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
