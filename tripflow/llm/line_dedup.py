"""Repeated passages found as overlapping windows of lines and of words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, texts

WINDOW_LINES = 3
WINDOW_WORDS = 51
SPACING = 32
CORE_WORDS = WINDOW_WORDS - SPACING + 1

_WORD_BYTES = texts.byte_set((0, 8), (14, 31), (33, 255))
_SPACE = " \t\n\v\f\r"
_WORD = re.compile(f"[^{_SPACE}]+[{_SPACE}]*")
_LOW = np.uint64(0xFFFFFFFF)


class Windows(NamedTuple):
    """Windows of a block: their rows, first words and ends (as places in the row) and two hashes of their words."""

    rows: np.ndarray
    at: np.ndarray
    to: np.ndarray
    core: np.ndarray
    window: np.ndarray

    def take(self, which: np.ndarray) -> Windows:
        return Windows(*(x[which] for x in self))


class _Block:
    """The words of a block and their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, ends, self.firsts = texts.word_spans(data, offsets, _WORD_BYTES)
        self.rows = np.repeat(np.arange(len(offsets) - 1), np.diff(self.firsts))
        self.newlines = np.flatnonzero(data == ord("\n"))
        self.words = texts.span_hashes(data, self.starts, ends)
        self.hasher = texts.SpanHasher(self.words)

    def lines(self, size: int) -> Windows:
        """Each ``size`` consecutive lines that aren't blank."""
        line = np.searchsorted(self.newlines, self.starts)
        begins = (np.diff(line, prepend=-1) != 0) | (np.diff(self.rows, prepend=-1) != 0)
        marked = texts.SpanHasher(texts.mix(self.words + begins))
        places = np.append(np.flatnonzero(begins), len(self.starts))
        low, high = places[:-size], places[size:]
        whole = self.rows[low] == self.rows[high - 1]
        low, high = low[whole], high[whole]
        rows = self.rows[low]
        return Windows(rows, low - self.firsts[rows], high - self.firsts[rows], marked.of(low, high), self.hasher.of(low, high))

    def groups(self) -> Windows:
        """The windows of ``WINDOW_WORDS`` words, grouped by an anchor that each one chooses by its own words.

        Equal windows have equal anchors. ``core`` is the hash of the ``CORE_WORDS`` words at
        the anchor, ``window`` that of all words of the group.
        """
        places = np.arange(max(0, len(self.starts) - CORE_WORDS + 1))
        if len(self.starts) < WINDOW_WORDS:
            return Windows(places[:0], places[:0], places[:0], self.words[:0], self.words[:0])
        cores = self.hasher.of(places, places + CORE_WORDS)
        least, step = cores & ~_LOW | places.astype(np.uint64), 1  # the place settles ties
        while step < SPACING:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        windows = np.flatnonzero(places[: len(least)] + WINDOW_WORDS <= self.firsts[1:][self.rows[: len(least)]])
        anchors = (least[windows] & _LOW).astype(np.int64)
        begins = np.flatnonzero(np.diff(anchors, prepend=-1))
        low, high = windows[begins], windows[np.append(begins[1:], len(windows))[: len(begins)] - 1] + WINDOW_WORDS
        anchors, rows = anchors[begins], self.rows[low]
        whole = texts.mix(self.hasher.of(low, high) + (anchors - low).astype(np.uint64))
        return Windows(rows, low - self.firsts[rows], high - self.firsts[rows], cores[anchors], whole)

    def members(self, groups: Windows) -> Windows:
        """The single windows of each group."""
        sizes = groups.to - groups.at - WINDOW_WORDS + 1
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows, at = np.repeat(groups.rows, sizes), np.repeat(groups.at, sizes) + within
        places = at + self.firsts[rows]
        return Windows(rows, at, at + WINDOW_WORDS, np.repeat(groups.core, sizes), self.hasher.of(places, places + WINDOW_WORDS))


def _all_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> Windows:
    """Windows of lines and groups of windows of words."""
    block = _Block(data, offsets)
    return Windows(*map(np.concatenate, zip(block.lines(size), block.groups(), strict=True)))


def _records(batch: pa.RecordBatch, first: int, found: Windows) -> pa.RecordBatch:
    rows = pa.array(found.rows + first)
    columns = {"id": batch.column("id").take(rows), "key": batch.column("key").take(rows), "at": pa.array(found.at.astype(np.int32)), "to": pa.array(found.to.astype(np.int32))}
    columns |= {"core": pa.array(found.core.view(np.int64)), "window": pa.array(found.window.view(np.int64))}
    return pa.record_batch(list(columns.values()), names=list(columns))


def _repeatable_windows(source: DataFrame, size: int, schema: str) -> DataFrame:
    """All windows but those whose core surely occurs once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column("text")):
                cores, counts = np.unique(_all_windows(data, offsets, size).core, return_counts=True)
                yield pa.record_batch([pa.array(cores.view(np.int64)), pa.array(counts)], names=["core", "n"])

    repeated = source.mapInArrow(count, "core long, n long").groupBy("core").agg(F.sum("n").alias("n")).where("n > 1")
    shared = source.sparkSession.sparkContext.broadcast(tables.bitmap(repeated, "core", tables.KEY_BITS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in texts.blocks(batch.column("text")):
                found = _all_windows(data, offsets, size)
                hit = np.flatnonzero(tables.in_bitmap(shared.value, found.core))
                yield _records(batch, first, found.take(hit))

    return tables.stored(source.mapInArrow(search, schema), "windows")


def _with_first(windows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Each different window's first place, and the windows that lie at another place than their first."""
    place = F.struct("id", "key", "at")
    firsts = windows.groupBy("core", "window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    firsts = tables.stored(firsts.select("core", "window", "first.*", "n"), name)
    repeated = firsts.where("n > 1").select("core", "window", F.col("key").alias("first_key"), F.col("at").alias("first_at"))
    later = windows.join(repeated, ["core", "window"]).where("key != first_key or at != first_at")
    return firsts, later.select("id", "key", "at", "to")


def _single_windows(source: DataFrame, firsts: DataFrame, schema: str) -> DataFrame:
    """The windows of words in groups that share their core, but not all their words, with another group.

    Inside a common passage the groups around an anchor are equal, so only groups near its ends
    come here. Of equal groups the first one is enough: the others are repeated as a whole.
    """
    mixed = firsts.groupBy("core").agg(F.min("window").alias("a"), F.max("window").alias("b")).where("a != b").select("core")
    places = firsts.join(mixed, "core", "left_semi").groupBy("id", "key").agg(F.collect_set("at").alias("places"))
    places = tables.stored(places, "mixed-groups").withColumnsRenamed({"id": "__id", "key": "__key"})
    holders = tables.separate(source, places, "key", "__key")[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("places")
            for first, end, data, offsets in texts.blocks(batch.column("text")):
                block = _Block(data, offsets)
                groups = block.groups()
                lists = wanted.slice(first, end - first)
                asked = np.repeat(np.arange(end - first), pc.list_value_length(lists).to_numpy()) << 32 | lists.flatten().to_numpy()
                yield _records(batch, first, block.members(groups.take(np.isin(groups.rows << 32 | groups.at, asked))))

    joined = holders.join(places, F.col("key").eqNullSafe(F.col("__key")) & F.col("id").eqNullSafe(F.col("__id")))
    return tables.stored(joined.select("id", "key", "text", "places").mapInArrow(run, schema), "single-windows")


def without_words(text: str, spans: list[int]) -> tuple[str, int]:
    """``text`` without the words in ``spans`` (first word times 2**32 plus end), and how many lines lost any.

    A line goes if all its words do; blank lines go or stay with the line before them.
    """
    covered = bytearray(max(x & 0xFFFFFFFF for x in spans))
    done = 0
    for start, end in sorted(divmod(x, 1 << 32) for x in spans):
        if end > done:
            start = max(start, done)
            covered[start:end] = b"\1" * (end - start)
            done = end
    kept, changed, at, gone = [], 0, 0, False
    for line in text.split("\n"):
        if count := len(line.encode().split()):
            flags = covered[at : at + count].ljust(count, b"\0")
            at += count
            lost = flags.count(1)
            changed += lost > 0
            gone = lost == count
            if lost and not gone:
                indent = line[: len(line) - len(line.lstrip(_SPACE))]
                line = indent + "".join(x for x, flag in zip(_WORD.findall(line), flags, strict=True) if not flag)
                line = line.rstrip(_SPACE) if flags[-1] else line
        if not gone:
            kept.append(line)
    return "\n".join(kept), changed


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_LINES, removed_col: str | None = None) -> DataFrame:
    """Remove what lies in a repeated window of ``size`` lines or ``WINDOW_WORDS`` words, but for the window's first occurrence.

    Returns ``docs`` with the same columns and rows and new texts; ``removed_col`` names an
    added column with the number of lines removed in whole or in part. The first occurrence is
    the one with the smallest id (null first), then the one nearest to the text's start;
    repeats within a text count too. Whatever is removed stays somewhere: a word goes only if
    an earlier copy exists.

    Windows of words begin and end anywhere, also within lines. White space around lines and
    words is ignored, and blank lines aren't counted. Texts shorter than both windows, empty
    ones and nulls stay as they are. Rows with the same id and text are one document and are
    changed alike.

    Only texts that pass a filter of fixed size, built from those to change, are shuffled to
    meet their repeated windows; the others are passed on where they are read.
    """

    @F.arrow_udf("struct<text: string, removed: int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [(x.as_py(), 0) if not at.is_valid else without_words(x.as_py(), at.as_py()) for x, at in zip(texts, spans, strict=True)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.int32())], ["text", "removed"])

    key = F.xxhash64(F.col(id_col), F.col(text_col))
    source = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, key long, at int, to int, core long, window long"
    windows = _repeatable_windows(source, size, schema)
    firsts, later = _with_first(windows, "first-windows")
    single = _single_windows(source, firsts, schema)

    later = later.union(_with_first(single, "first-single-windows")[1])
    spans = later.groupBy("id", "key").agg(F.collect_set(F.expr("shiftleft(cast(at as long), 32) + to")).alias("__spans"))
    spans = tables.stored(spans.withColumnsRenamed({"id": "__id", "key": "__of"}), "later-windows")

    def result(rows: DataFrame, text: Column, removed: Column) -> DataFrame:
        out = [text.alias(x) if x == text_col else F.col(f"`{x}`") for x in docs.columns]
        return rows.select(*out, *([removed.alias(removed_col)] if removed_col else []))

    affected, others = tables.separate(docs.withColumn("__key", key), spans, "__key", "__of")
    same = (F.col("__key") == F.col("__of")) & F.col(f"`{id_col}`").eqNullSafe(F.col("__id"))
    changed = affected.join(spans, same, "left").withColumn("__cut", cut(F.col(text_col), F.col("__spans")))
    return result(changed, F.col("__cut.text"), F.col("__cut.removed")).union(result(others, F.col(text_col), F.lit(0)))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that an earlier one has, and the number of lines that lost any."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="n_removed").select("doc_id", "n_removed", "text")
