"""Near duplicates by SimHash fingerprints that meet through Golay codewords."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import components, tables, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_SPACES = bytes(32 if x in (9, 10, 11, 12, 13, 32) else int(texts.LOWER[x]) for x in range(256))
_LANES = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first.

    Eight counters of a byte each share a word, so 255 hashes are added at a time.
    """
    out = np.zeros((8, 8), np.int64)
    firsts = np.arange(0, len(hashes), 255)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, firsts)
        out[:, shift] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return out.reshape(64)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer words
    than ``width`` is one shingle; one without words has fingerprint 0.
    """
    words = text.translate(_SPACES).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) > width else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, SEED) for x in shingles], np.uint64)
    most = bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for first, end, data, offsets in texts.blocks(batch.column("text")):
                block = data.tobytes()
                for row in range(first, end):
                    found[row] = fingerprint(block[offsets[row - first] : offsets[row - first + 1]], width)
            yield pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return run


# The perfect binary Golay code of length 23: every word lies within 3 bits of exactly
# one of 4,096 codewords, and codewords differ in at least 7 bits.
GENERATOR = 0b101011100011
LENGTH = 23


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words by the generator: 0 for codewords, and the same for the same error."""
    words = words.copy()
    for bit in range(LENGTH - 1, 10, -1):
        words ^= (words >> bit & 1) * (GENERATOR << (bit - 11))
    return words


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error of at most 3 bits, and the errors of 4 bits (-1 where there are none)."""
    near = np.zeros(1 << 11, np.int32)
    further = np.full((1 << 11, 5), -1, np.int32)
    filled = np.zeros(1 << 11, np.int32)
    for weight in range(1, 5):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << x for x in bits)
            s = int(_syndromes(np.array([error]))[0])
            if weight < 4:
                near[s] = error
            else:
                further[s, filled[s]] = error
                filled[s] += 1
    return near, further


def codewords(segments: np.ndarray) -> np.ndarray:
    """The indices of the codewords within 4 bits of each 23-bit segment, the nearest first, -1 where there are no more.

    Segments that differ in one bit share a codeword: the nearest one of either is within 4 bits of the other.
    """
    near, further = _code()
    s = _syndromes(segments)
    errors = np.column_stack([near[s], further[s]])
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


# Of 3 segments with at most 3 wrong bits in all, two have at most one each. Both have one
# only if the third has one too, so the first pair alone needs to allow for that.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
PAIRS = ((0, 1, True), (0, 2, False), (1, 2, False))


def _keys(stored: bool):
    """Rows of key and fingerprint: nearest codewords only, or all the keys that a link may meet by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 8192):
                prints = batch.column("fingerprint").slice(first, 8192).to_numpy().view(np.uint64)
                near = [codewords(((prints >> np.uint64(low)) & np.uint64((1 << size) - 1)).astype(np.int64)) for low, size in SEGMENTS]
                keys, rows = [], []
                for pair, (a, b, both) in enumerate(PAIRS):
                    for i in range(6 if stored else 1):
                        for j in range(6 if stored else 1):
                            if i and j and not both:
                                continue
                            x, y = near[a][:, i], near[b][:, j]
                            there = np.flatnonzero((x >= 0) & (y >= 0))
                            keys.append((pair << 24 | x[there] << 12 | y[there]).astype(np.int32))
                            rows.append(there)
                yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(prints[np.concatenate(rows)].view(np.int64))], names=["key", "two" if stored else "one"])

    return run


def links(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Pairs ``one``, ``two`` of the distinct fingerprints in ``prints`` that differ in at most ``most`` bits, some more than once."""
    near = prints.select("fingerprint").mapInArrow(_keys(False), "key int, one long")
    # Spark takes the keys to be as small as the fingerprints and would broadcast them, but there are dozens for each.
    wide = prints.select("fingerprint").mapInArrow(_keys(True), "key int, two long").hint("merge")
    close = F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= most
    return near.join(wide, "key").where((F.col("one") < F.col("two")) & close).select("one", "two")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """Group texts whose SimHash fingerprints differ in at most ``most`` (up to 3) bits, directly or by way of others.

    One row for each input row: ``id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable, its own included. Null text counts as empty; texts without
    words share fingerprint 0. Null ids get a component but never name one unless it has
    no other id. Repeated rows are kept. Other columns are ignored.

    Equal fingerprints are one node from the start, so copies never form pairs. Different
    ones meet by the Golay codewords near two of their three segments: one side sends its
    nearest codewords, the other all those that a permitted error may lead to. The join
    itself counts the differing bits, so only links leave it.
    """
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"the codewords cover at most {MAX_BITS} differing bits")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    marks = tables.stored(source.mapInArrow(_fingerprints(width), f"id {id_type}, fingerprint long"), "simhash")
    prints = tables.stored(marks.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")

    roots = components.connected(links(prints, most)).withColumnRenamed("node", "fingerprint")

    members = roots.join(prints, "fingerprint")
    least = members.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = tables.stored(members.join(least, "root").select("fingerprint", F.col("component_id").alias("linked_id")), "simhash-components")
    named = tables.stored(prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("linked_id", "least").alias("component_id")), "simhash-named")
    return marks.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, null first.

    Rows that share this id stand in the order of their digests, and of equal rows one stays.
    """
    digest = F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"), F.coalesce(F.col(text_col), F.lit(""))))
    keyed = docs.withColumn("__key", digest)
    groups = near_duplicates(keyed.select(F.struct(F.col(id_col).alias("id"), "__key").alias("id"), F.col(text_col).alias("text")), "id", "text")
    copies = groups.groupBy("id", (F.col("id") != F.col("component_id")).alias("__goes")).count().where("__goes or count > 1")
    copies = tables.stored(copies.select(F.col("id.__key").alias("__key"), "__goes"), "simhash-copies")
    maybe, others = tables.separate(keyed, copies, "__key")
    checked = maybe.join(copies, "__key", "left")
    once = checked.where("not __goes").dropDuplicates(["__key"])
    return others.select(*docs.columns).union(checked.where("__goes is null").select(*docs.columns)).union(once.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    found = near_duplicates(tables.read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
