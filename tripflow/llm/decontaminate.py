"""Benchmark passages in documents, found by a prefix-filtered set join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, texts

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
LEAST_WORDS = 5
FILTER_BITS = 24

#: Digits, lower-case ASCII letters and every byte of other characters.
WORD_BYTES = texts.byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


class _Words:
    """The lower-cased words of a block of texts and the hashes of their shingles."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = texts.LOWER[data]
        self.starts, self.ends, self.firsts = texts.word_spans(self.data, offsets, WORD_BYTES)
        self.hashes = texts.span_hashes(self.data, self.starts, self.ends)
        self.row_ends = np.repeat(self.firsts[1:], np.diff(self.firsts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``width`` words within a row."""
        at = np.flatnonzero(np.arange(len(self.starts)) + width <= self.row_ends)
        out = np.full(len(at), width, np.uint64)
        for i in range(width):
            out = texts.mix(out + self.hashes[at + i])
        return at, out

    def text(self, first: int, end: int) -> list[bytes]:
        return [self.data[self.starts[i] : self.ends[i]].tobytes() for i in range(first, end)]


def _windows(window: int, shingle: int):
    """A row for each shingle of each window of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texts.blocks(batch.column("text")):
                words = _Words(data, offsets)
                hashes = {width: dict(zip(*(x.tolist() for x in words.shingles(width)), strict=True)) for width in range(1, shingle + 1)}
                rows = []
                for row in range(first, end):
                    low, high = words.firsts[row - first : row - first + 2].tolist()
                    size = min(window, high - low)
                    width = min(shingle, size)
                    for at in range(low, high - size + 1 if size else low):
                        body = words.text(at, at + size)
                        rows += [(row, body, width, i, hashes[width][at + i]) for i in range(size - width + 1)]
                took, bodies, widths, places, marks = zip(*rows, strict=True) if rows else ((),) * 5
                yield pa.record_batch(
                    [batch.column("id").take(pa.array(took, pa.int64())), pa.array(bodies, pa.list_(pa.binary())), pa.array(widths, pa.int32()), pa.array(places, pa.int32()), pa.array(np.array(marks, np.uint64).view(np.int64))],
                    names=["item", "words", "width", "place", "shingle"],
                )

    return run


def _counts(wanted, widths: list[int]):
    """How often each shingle that passes the filter occurs, by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column("text")):
                words = _Words(data, offsets)
                found = [x[tables.in_bitmap(wanted.value, x)] for x in (words.shingles(w)[1] for w in widths)]
                marks, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(marks.view(np.int64)), pa.array(counts.astype(np.int64))], names=["shingle", "n"])

    return run


_PLACES = pa.list_(pa.struct([("at", pa.int32()), ("lead", pa.int32()), ("shingle", pa.int64()), ("words", pa.list_(pa.binary()))]))


def _places(wanted, widths: list[int], window: int):
    """A row for each text, with the places of its shingles that pass the filter and the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in texts.blocks(batch.column("text")):
                words = _Words(data, offsets)
                places: list[list[dict]] = [[] for _ in range(first, end)]
                for width in widths:
                    at, marks = words.shingles(width)
                    hit = np.flatnonzero(tables.in_bitmap(wanted.value, marks))
                    rows = np.searchsorted(words.firsts, at[hit], "right") - 1
                    for i, mark, row in zip(at[hit].tolist(), marks[hit].view(np.int64).tolist(), rows.tolist(), strict=True):
                        low, high = max(int(words.firsts[row]), i + width - window), min(int(words.firsts[row + 1]), i + window)
                        places[row].append({"at": i - int(words.firsts[row]), "lead": i - low, "shingle": mark, "words": words.text(low, high)})
                yield pa.record_batch(
                    [batch.column(x).slice(first, end - first) for x in ("row", "id")] + [pa.array(np.diff(words.firsts).astype(np.int64)), pa.array(places, _PLACES)],
                    names=["row", "id", "n_words", "places"],
                )

    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Find every occurrence of ``window`` consecutive benchmark words in documents.

    One row for each document row: ``row`` (a number for it in this result), ``id``,
    ``n_words``, ``n_hit`` (words inside an occurrence, each counted once), ``items`` (sorted
    ids, as text, of the items with an occurring window). An item of fewer words, but not
    none, is one window. Case of A-Z doesn't matter. Null and empty texts have no words;
    repeated rows count for themselves; items without id mark words but aren't listed.

    A window can only occur where all its shingles do, so it is looked for by its rarest
    one alone. Rarity is counted over all documents, and a window with a shingle that never
    occurs drops out. The join of places and windows then checks that the window fits in
    the document at that place, and compares its words one by one. Documents send only the
    places that pass a filter of fixed size, built from the windows' shingles.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    windows = tables.stored(asked.mapInArrow(_windows(window, shingle), "item string, words array<binary>, width int, place int, shingle long"), "windows")
    widths = [x[0] for x in windows.select("width").distinct().collect()]  # at most ``shingle`` values

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not widths:
        widths = [shingle]
    send = spark.sparkContext.broadcast
    counts = source.select("text").mapInArrow(_counts(send(tables.bitmap(windows, "shingle", FILTER_BITS)), widths), "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = (
        windows.select("words", "place", "shingle")
        .distinct()
        .join(counts, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("first"))
        .where("first.n > 0")
        .select("words", "first.shingle", "first.place", F.size("words").alias("size"))
    )
    rarest = tables.stored(rarest, "rarest-shingles")

    id_type = source.schema["id"].dataType.simpleString()
    schema = f"row long, id {id_type}, n_words long, places array<struct<at: int, lead: int, shingle: long, words: array<binary>>>"
    found = tables.stored(source.mapInArrow(_places(send(tables.bitmap(rarest, "shingle", FILTER_BITS)), widths, window), schema), "places")

    places = found.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*").withColumnRenamed("words", "around")
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.expr("slice(around, lead - place + 1, size) = words")
    hits = tables.stored(places.join(rarest, "shingle").where(fits & same).select("row", start.alias("start"), "size", "words"), "hits")

    covered = hits.groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    covered = covered.select("row", F.expr("size(array_distinct(flatten(transform(spans, x -> sequence(x.start, x.start + x.size - 1)))))").cast("long").alias("n_hit"))
    named = hits.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
    named = named.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        found.select("row", "id", "n_words")
        .join(covered, "row", "left")
        .join(named, "row", "left")
        .select("row", "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
    )


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", least: int = 1) -> DataFrame:
    """``docs`` without the rows that hold an occurrence of a benchmark window.

    Items of fewer than ``least`` words are left out; an answer like "yes" stands in most
    documents. Rows with null or empty texts stay, as do repeated rows and all columns.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))
    items = items.where(F.size(words) >= least)
    keyed = docs.withColumn("__key", F.md5(F.coalesce(F.col(text_col), F.lit(""))))
    hits = benchmark_hits(keyed.select("__key", F.col(text_col).alias("text")), items, id_col="__key")
    keys = tables.stored(hits.where("n_hit > 0").select(F.col("id").alias("__key")).distinct(), "contaminated")
    maybe, others = tables.separate(keyed, keys, "__key")
    return others.union(maybe.join(keys, "__key", "left_anti").select(*others.columns)).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = benchmark_hits(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
