"""Profiling: shapes, types, missing values, distinct counts and statistics.

Every profile is one aggregation over the table (not one job per column),
unpivoted to one row per column at the end. Exact quartiles take a second scan that
ranks only the values near them, instead of collecting or sorting a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators import ordering
from tripflow.operators.cleaning import is_missing

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
QUARTILES = (0.25, 0.5, 0.75)
#: Exact quartiles rank about 12 values in ``BRACKET_ACCURACY`` of each column.
BRACKET_ACCURACY = 100_000
#: The filter of ``rows_of_keys`` then has at most a million rows of 64 bits.
KEY_FILTER_BITS = 26


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _unpivot_one_row(wide: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    return wide.unpivot([], columns, "column_name", value_name)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))


def column_info(df: DataFrame) -> DataFrame:
    """Per column: position (1-based), column_name, data_type, non_null.

    NaN counts as present here, as a value that is not null.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    long = _unpivot_one_row(counts, df.columns, "non_null")
    meta = F.create_map(
        *[
            x
            for i, f in enumerate(df.schema.fields)
            for x in (F.lit(f.name), F.struct(F.lit(i + 1).alias("p"), F.lit(f.dataType.simpleString()).alias("t")))
        ]
    )
    m = meta[F.col("column_name")]
    return long.select(
        m["p"].alias("position"), "column_name", m["t"].alias("data_type"), F.col("non_null").cast("bigint")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: missing, the rows holding null (or NaN for floats)."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    return _unpivot_one_row(counts, df.columns, "missing")


def staged_null_counts(df: DataFrame, stages: list[tuple[str, Column, list[str]]]) -> DataFrame:
    """Missing counts per column at several cumulative filter stages, one pass.

    ``stages`` lists (stage name, row filter, columns present). Columns:
    stage, column_name, missing.
    """
    aggs = []
    keys = []
    for s, keep, cols in stages:
        for c in cols:
            alias = f"{s}\u0001{c}"
            aggs.append(F.count_if(keep & is_missing(df, c)).alias(alias))
            keys.append((s, c, alias))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(s).alias("stage"), F.lit(c).alias("column_name"), F.col(f"`{a}`").alias("missing"))
        for s, c, a in keys
    ]
    return wide.select(F.inline(F.array(*rows)))


def _sketch_input(df: DataFrame, column: str) -> Column:
    """A column in a type the HLL sketch accepts; -0.0 folds into 0.0."""
    c = F.col(column)
    t = df.schema[column].dataType
    if isinstance(t, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)):
        return c
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def distinct_counts(df: DataFrame, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """Per column: n_distinct, the number of distinct non-null values.

    Exact counts use Spark's distinct aggregation (partial distinct per task
    before the shuffle). ``exact=False`` builds one HLL sketch per column
    (2^lg_config_k buckets, about 0.8% standard error at 14) in a single pass
    with constant memory; sketches are mergeable, so per-partition sketches
    of a large history can be combined later.
    """
    if exact:
        aggs = [F.count_distinct(F.col(c)).alias(c) for c in df.columns]
    else:
        aggs = [
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_config_k)).alias(c)
            for c in df.columns
        ]
    return _unpivot_one_row(df.agg(*aggs), df.columns, "n_distinct").withColumn(
        "n_distinct", F.col("n_distinct").cast("bigint")
    )


def value_counts(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Frequency of each value, largest first (ties by value): column, count."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(column).count().orderBy(F.col("count").desc(), F.col(column).asc())


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among ``keys``: all that are, and few others.

    ``keys`` becomes a filter of 2**KEY_FILTER_BITS bits, 64 to a row, that is broadcast to the
    scan of ``df``; its size doesn't grow with the number of keys. A full filter lets all rows through.
    """
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_FILTER_BITS)
    word, bit = F.shiftrightunsigned(place, 6), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(`{key}`), {64 - KEY_FILTER_BITS}) & 63 as int))")
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_mask"))
    marked = df.withColumns({"_word": word, "_bit": bit})
    return marked.join(F.broadcast(words), "_word").where(F.col("_mask").bitwiseAND(F.col("_bit")) != 0).select(*df.columns)


def duplicate_keys(df: DataFrame, key: str = "unique_key", order_by: str = "ingest_seq") -> DataFrame:
    """Keys held by two or more rows: n_rows, n_versions, first_seq, last_seq.

    A version is a distinct row when ``order_by`` is ignored; nulls compare
    equal and NaN equals NaN (Spark normalises both in grouping). Keys are
    counted first, so that only rows of repeated ones are shuffled whole.
    """
    others = [c for c in df.columns if c not in (key, order_by)]
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    return (
        rows_of_keys(df, repeated, key)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*others)).alias("n_versions"),
            F.min(order_by).alias("first_seq"),
            F.max(order_by).alias("last_seq"),
        )
        .where(F.col("n_rows") >= 2)
    )


def _column_stats(df: DataFrame, columns: list[str], probes: list[float], accuracy: int) -> list[Row]:
    """count, mean, std, min, max and sketched quantiles of each column, in one scan and one aggregation."""
    stats = []
    for c in columns:
        value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        count = F.count(value)
        found = (
            count.alias("count"),
            F.avg(value).alias("mean"),
            F.when(count >= 2, F.stddev_samp(value)).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.percentile_approx(value, probes, accuracy).alias("probes"),
        )
        stats.append(F.struct(F.lit(c).alias("column_name"), *found))
    return df.agg(F.array(*stats).alias("all")).first()["all"] if columns else []


def _bracketed(df: DataFrame, stats: list[Row]) -> DataFrame:
    """Count the values inside each column's brackets one by one and those of each gap between them together.

    ``probes`` of a column holds the lower and upper ends of its brackets. Columns: column_name, low and
    high (equal inside a bracket) and n.
    """
    known = [x for x in stats if x.probes]
    ends = [f"end_{i}" for i in range(max((len(x.probes) for x in known), default=0))]
    schema = ", ".join(["column_name string", *(f"{x} double" for x in ends)])
    brackets = df.sparkSession.createDataFrame([(x.column_name, *x.probes) for x in known], schema)
    long = df.select(*[F.col(x.column_name).cast("double").alias(x.column_name) for x in stats]).unpivot([], [x.column_name for x in stats], "column_name", "value")
    value = F.col("value")
    values = long.where(value.isNotNull() & ~F.isnan("value")).join(F.broadcast(brackets), "column_name")  # a row for each column
    inside, gap = F.lit(False), F.lit(0)
    for low, high in zip(ends[::2], ends[1::2], strict=True):
        inside = inside | value.between(F.col(low), F.col(high))
        gap = gap + (value > F.col(high)).cast("int")
    values = values.select("column_name", "value", F.when(inside, value).alias("own"), F.when(~inside, gap).alias("gap"))
    return values.groupBy("column_name", "own", "gap").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, stats: list[Row], probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Linearly interpolated quantiles of each column, as pandas gives them: column_name and quantiles, an array.

    ``stats`` brackets every quantile by sketched values (see ``describe_numeric``). One scan counts what lies
    in and between the brackets; ranks follow from these counts, and only values in a bracket, a tiny
    share of all, are ranked.
    """
    counts = _bracketed(df, stats)
    upto = Window.partitionBy("column_name").orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("end", F.sum("n").over(upto)).withColumn("first", F.col("end") - F.col("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    ranked = ranked.withColumn("total", total)
    ends = []
    for q in probs:
        place = F.lit(float(q)) * (F.col("total") - 1)
        for rank in (F.floor(place), F.ceil(place)):
            here = (rank >= F.col("first")) & (rank < F.col("end"))
            # Of a gap only its first and last value can be next to a quantile.
            ends.append(F.max(F.when(here, F.when(rank == F.col("first"), F.col("low")).otherwise(F.col("high")))))
    found = ranked.groupBy("column_name").agg(F.first("total").alias("total"), F.array(*ends).alias("ends"))
    quantiles = []
    for i, q in enumerate(probs):
        low, high = F.col("ends")[2 * i], F.col("ends")[2 * i + 1]
        place = F.lit(float(q)) * (F.col("total") - 1)
        quantiles.append(low + (high - low) * (place - F.floor(place)))
    return found.select("column_name", F.array(*quantiles).alias("quantiles"))


def describe_numeric(df: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per numeric column.

    Over non-null, non-NaN values. One scan gives everything but the exact quartiles. For these its
    sketches, with a rank error of at most count / ``BRACKET_ACCURACY``, bracket each quartile, and a second scan
    ranks the values in the brackets. ``exact=False`` takes the quartiles from the sketches (rank error at
    most count / ``accuracy``) without a second scan.
    """
    names = ("p25", "p50", "p75")
    margin = 2 / BRACKET_ACCURACY
    probes = [y for q in QUARTILES for y in (q - margin, q + margin)] if exact else list(QUARTILES)
    stats = _column_stats(df, numeric_columns(df), probes, BRACKET_ACCURACY if exact else accuracy)
    head = "column_name string, count bigint, mean double, std double, min double, max double, probes array<double>"
    out = df.sparkSession.createDataFrame(stats, head)
    if exact:
        out = out.join(exact_quantiles(df, stats), "column_name", "left") if stats else out.withColumn("quantiles", F.col("probes"))
    found = F.col("quantiles" if exact else "probes")
    return out.select("column_name", "count", "mean", "std", "min", *[found[i].alias(x) for i, x in enumerate(names)], "max")


def arrival_lag_buckets(df: DataFrame, order_col: str, ts: Column, blocks: int | None = None) -> DataFrame:
    """How far rows arrive behind the latest earlier timestamp, bucketed.

    For each row, lag = (latest ``ts`` among rows with a smaller ``order_col``)
    minus its own ``ts``, or 0 when that is negative, missing or there is no
    earlier row. Buckets: '0', 'under_1d', '1d_7d', '7d_30d', 'over_30d'.

    The running maximum is distributed: rows are cut into ``order_col`` ranges
    (``ordering.with_range``), each range takes its running maximum in its
    own task, and the maximum of all earlier ranges comes from a small
    per-range table.
    """
    rows = df.select(F.col(order_col).alias("_o"), ts.alias("_t"))
    blocked = ordering.with_range(rows, F.col("_o"), blocks, out="_blk")
    block_max = blocked.groupBy("_blk").agg(F.max("_t").alias("_bmax"))
    w_prev = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.withColumn("_before", F.max("_bmax").over(w_prev)).select("_blk", "_before")
    w_in = Window.partitionBy("_blk").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max("_t").over(w_in))
    both = local.join(F.broadcast(prior), "_blk")  # one row per range
    latest = F.greatest(F.col("_before"), F.col("_local"))
    lag_s = F.timestamp_diff("SECOND", F.col("_t"), latest)
    lag = F.when(lag_s > 0, lag_s).otherwise(F.lit(0))
    day = 86400
    bucket = (
        F.when(lag == 0, "0")
        .when(lag < day, "under_1d")
        .when(lag < 7 * day, "1d_7d")
        .when(lag < 30 * day, "7d_30d")
        .otherwise("over_30d")
    )
    return both.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
