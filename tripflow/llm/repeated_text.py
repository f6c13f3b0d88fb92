"""Long strings that occur more than once, within or across documents, found and removed byte by byte."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, texts

LENGTH = 400
SPACING = 64
GRAM = 8
FILTER_BITS = 26


def _slide(x: np.ndarray, op, width: int) -> np.ndarray:
    """``op`` over the ``width`` values (a power of two) from each place on; the last ones stay as they are."""
    out, step = x, 1
    while step < width:
        out = op(out[:-step], out[step:])
        step *= 2
    return np.append(out, x[len(out) :])


def anchors(data: np.ndarray, spacing: int = SPACING) -> np.ndarray:
    """Places chosen by the text around them, at most ``spacing`` apart.

    A place is chosen if the hash of its next bytes is the least in some run of ``spacing``
    places. That depends on the bytes nearby alone, so copies of a text have the same places.
    """
    grams, step = data.astype(np.uint64), 1
    while step < GRAM:
        grams[:-step] |= grams[step:] << np.uint64(8 * step)
        step *= 2
    hashes = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    least = _slide(hashes, np.minimum, spacing)
    return np.flatnonzero(_slide(least[::-1], np.maximum, spacing)[::-1] == hashes)


@dataclass
class _Windows:
    """The windows of ``length`` bytes in a block, grouped by the first anchor well inside each.

    All windows of an anchor share its ``core``. The ``whole`` is the text from the first one's
    start to the last one's end. Both names are hashes of bytes; ``low`` to ``high`` are the
    windows' starts within their row.
    """

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    core: np.ndarray
    whole: np.ndarray
    begins: np.ndarray
    hasher: texts.SpanHasher

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int, spacing: int) -> _Windows:
        at = anchors(data, spacing)
        rows = np.searchsorted(offsets, at, "right") - 1
        begins, ends = offsets[:-1][rows], offsets[1:][rows]
        before = np.append(-1, at[:-1])
        low = np.maximum(begins, np.where(before >= begins, before - spacing + 2, 0))
        high = np.minimum(at - spacing + 1, ends - length)
        there = high >= low
        at, rows, begins, low, high = (x[there] for x in (at, rows, begins, low, high))
        hasher = texts.SpanHasher(data)
        core = hasher.of(at - spacing + 1, at + length - 2 * spacing + 1)
        whole = texts.mix(hasher.of(low, high + length) + (at - low).astype(np.uint64))
        return cls(rows, low - begins, high - begins, core, whole, begins, hasher)


def _member(core: np.ndarray, whole: np.ndarray, key: pa.Array) -> np.ndarray:
    """A hash of a core, the text around it and the digest of the text that holds them."""
    halves = np.frombuffer(b"".join(key.to_pylist()), np.uint64)[::2]
    return texts.mix(texts.mix(core ^ (whole << np.uint64(1))) ^ halves)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _per_block(each):
    """Run ``each`` (bytes, offsets, keys) over the blocks of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texts.blocks(batch.column("text")):
                yield each(data, offsets, batch.column("key").slice(first, end - first))

    return run


def text_key(text: Column) -> Column:
    """A digest of 16 bytes that stands for a text."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def repeated_spans(source: DataFrame, length: int = LENGTH, spacing: int = SPACING) -> DataFrame:
    """The covered parts of each text: ``key`` and ``spans`` (start times 2**32 plus end), which may overlap.

    ``source`` has the columns ``text`` and ``key``, its ``text_key``. A part is covered by strings of ``length`` bytes that
    also start elsewhere. Every such string belongs to one anchor, the same in all its copies,
    and is settled in three steps, each on what the one before left open:

    1. An anchor whose core occurs once has no repeated string.
    2. If the text around all strings of an anchor occurs again, they are all repeated.
    3. Else, near the ends of a common passage, each string is counted by itself. Of equal
       surroundings, settled by step 2, one copy takes part for the others to meet.

    Counts are summed before the shuffle, so that a passage in many texts costs no more than one.
    """
    if 3 * spacing + GRAM > length:
        raise ValueError("anchors must be less than a third of the length apart")
    send = source.sparkSession.sparkContext.broadcast

    def cores(data: np.ndarray, offsets: np.ndarray, _: pa.Array) -> pa.RecordBatch:
        found, counts = np.unique(_Windows.of(data, offsets, length, spacing).core, return_counts=True)
        return pa.record_batch([_signed(found), pa.array(counts)], names=["core", "n"])

    repeated = source.mapInArrow(_per_block(cores), "core long, n long").groupBy("core").agg(F.sum("n").alias("n")).where("n > 1")
    shared = send(tables.bitmap(repeated, "core", FILTER_BITS))

    def places(data: np.ndarray, offsets: np.ndarray, keys: pa.Array) -> pa.RecordBatch:
        x = _Windows.of(data, offsets, length, spacing)
        hit = np.flatnonzero(tables.in_bitmap(shared.value, x.core))
        return pa.record_batch([_signed(x.core[hit]), _signed(x.whole[hit]), keys.take(pa.array(x.rows[hit])), pa.array(x.low[hit]), pa.array(x.high[hit])], names=["core", "whole", "key", "low", "high"])

    located = tables.stored(source.mapInArrow(_per_block(places), "core long, whole long, key binary, low long, high long"), "repeated-cores")
    wholes = located.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("key").alias("key"))
    wholes = tables.stored(wholes, "repeated-wholes")
    mixed = wholes.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("core")
    mixed = tables.stored(wholes.join(mixed, "core"), "mixed-cores")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core, whole = (batch.column(x).to_numpy().view(np.uint64) for x in ("core", "whole"))
            yield pa.record_batch([_signed(_member(core, whole, batch.column("key")))], names=["member"])

    unsettled = send(tables.bitmap(mixed.mapInArrow(names, "member long"), "member", FILTER_BITS))

    def strings(data: np.ndarray, offsets: np.ndarray, keys: pa.Array) -> pa.RecordBatch:
        x = _Windows.of(data, offsets, length, spacing)
        hit = np.flatnonzero(tables.in_bitmap(shared.value, x.core))
        hit = hit[tables.in_bitmap(unsettled.value, _member(x.core[hit], x.whole[hit], keys.take(pa.array(x.rows[hit]))))]
        sizes = x.high[hit] - x.low[hit] + 1
        owner = np.repeat(hit, sizes)
        start = x.low[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begins = x.begins[owner] + start
        return pa.record_batch([_signed(x.core[owner]), _signed(x.hasher.of(begins, begins + length)), keys.take(pa.array(x.rows[owner])), pa.array(start)], names=["core", "string", "key", "start"])

    single = tables.stored(source.mapInArrow(_per_block(strings), "core long, string long, key binary, start long"), "single-strings")
    again = single.groupBy("core", "string").count().where("count > 1").drop("count")
    again = tables.stored(again, "repeated-strings")

    def span(first: Column, last: Column) -> Column:
        return (first * (1 << 32) + last + length).alias("span")

    parts = single.join(again, ["core", "string"]).select("key", span(F.col("start"), F.col("start")))
    full = located.join(tables.stored(wholes.where("n > 1").select("core", "whole"), "common-wholes"), ["core", "whole"]).select("key", span(F.col("low"), F.col("high")))
    return full.union(parts).groupBy("key").agg(F.collect_set("span").alias("spans"))


def cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The text without its spans (start times 2**32 plus end), the bytes removed and the runs they form."""
    if not len(spans):
        return text, 0, 0
    spans = np.sort(spans)
    starts, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    first = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[first], ends[np.append(first[1:], True)]
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True))
    return kept, len(text) - len(kept), len(starts)


def remove_repeated_strings(docs: DataFrame, text_col: str = "text", length: int = LENGTH, spacing: int = SPACING) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``docs`` with the added columns ``kept`` (the remaining bytes, joined), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs), which replace columns of these names. Overlapping occurrences count, also
    within one text, and all strings are judged on the input. Texts are UTF-8 bytes; null
    counts as empty. Repeated rows are copies like any others. An empty table stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(text.alias("text"), text_key(text).alias("key"))
    spans = tables.stored(repeated_spans(source, length, spacing).toDF("__key", "__spans"), "repeated-spans")

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def remove(column: pa.Array, found: pa.Array) -> pa.Array:
        none = np.empty(0, np.int64)
        done = [cut(x.as_py().encode(), y.values.to_numpy() if y.is_valid else none) for x, y in zip(column, found, strict=True)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))], ["kept", "n_removed", "n_spans"])

    added = ("kept", "n_bytes", "n_removed", "n_spans")

    def result(rows: DataFrame, kept: Column, removed: Column, runs: Column) -> DataFrame:
        found = (kept, F.octet_length(text).cast("long"), removed, runs)
        return rows.select(*[F.col(f"`{x}`") for x in docs.columns if x not in added], *[x.alias(name) for x, name in zip(found, added, strict=True)])

    affected, others = tables.separate(docs.withColumn("__key", text_key(text)), spans, "__key")
    changed = affected.join(spans, "__key", "left").withColumn("__cut", remove(text, F.col("__spans")))
    none = F.lit(0).cast("long")
    return result(changed, F.col("__cut.kept"), F.col("__cut.n_removed"), F.col("__cut.n_spans")).union(result(others, text.cast("binary"), none, none))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the long strings that occur elsewhere too."""
    found = remove_repeated_strings(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
