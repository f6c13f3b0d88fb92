"""Exact duplicates by composable polynomial fingerprints and chunkwise comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, texts

PRIME = (1 << 31) - 1
BASES = (1_000_003, 805_306_457)
CHUNK_BYTES = 1 << 16
FILTER_BITS = 26
PIECES_BYTES = 1 << 21
_POWERS = {}


def _chunk_powers(base: int, chunk: int) -> np.ndarray:
    if (base, chunk) not in _POWERS:
        out = np.ones(chunk, np.uint64)
        for i in range(chunk - 2, -1, -1):
            out[i] = int(out[i + 1]) * base % PRIME
        _POWERS[base, chunk] = out
    return _POWERS[base, chunk]


def combine(left: int, right: int, right_bytes: int, base: int) -> int:
    """The fingerprint of two joined texts from theirs: the left one moves up by the right one's length."""
    return (left * pow(base, right_bytes, PRIME) + right) % PRIME


def fingerprint(text: np.ndarray, chunk: int = CHUNK_BYTES) -> int:
    """A 62-bit polynomial fingerprint of a text's bytes.

    The text is laid out as a matrix with a chunk in each row. All chunks are hashed
    side by side and then combined, so a huge text needs no long chain of steps.
    """
    parts = []
    width = min(chunk, max(len(text), 1))
    lead = -len(text) % width  # leading zeros change neither hash nor combination
    for base in BASES:
        powers = _chunk_powers(base, chunk)[chunk - width :]
        total = int((text[: width - lead].astype(np.uint64) * powers[lead:]).sum() % PRIME) if len(text) else 0
        rest = text[width - lead :].reshape(-1, width)
        for first in range(0, len(rest), 64):
            for value in (rest[first : first + 64] * powers).sum(axis=1) % PRIME:
                total = combine(total, int(value), width, base)
        parts.append(total)
    return parts[0] << 31 | parts[1]


def _normalised(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for first, end, data, offsets in texts.blocks(batch.column("text")):
        data = texts.LOWER[data]
        for row in range(first, end):
            yield row, data[offsets[row - first] : offsets[row - first + 1]]


def _digests(prints):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(prints(x), len(x), hashlib.sha256(x).hexdigest()) for _, x in _normalised(batch)]
            hashes, sizes, digests = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch(
                [batch.column("row"), batch.column("id"), pa.array(hashes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                names=["row", "id", "hash", "n_bytes", "sha256"],
            )

    return run


def _spread(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return texts.mix(hashes.astype(np.uint64) ^ (sizes.astype(np.uint64) << np.uint64(40)))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _spread(batch.column("hash").to_numpy(), batch.column("n_bytes").to_numpy())
        yield pa.record_batch([pa.array(keys.view(np.int64))], names=["key"])


def _pieces(prints, repeated, chunk: int):
    """The chunks of each text whose fingerprint occurs more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = repeated.value
        for batch in batches:
            rows, held = [], 0
            for _, text in _normalised(batch):
                mark = prints(text)
                if not tables.in_bitmap(wanted, _spread(np.array([mark]), np.array([len(text)])))[0]:
                    continue
                rows += [(mark, len(text), i, text[i : i + chunk].tobytes()) for i in range(0, len(text), chunk)]
                held += len(text)
                if held > PIECES_BYTES:
                    yield _piece_batch(rows)
                    rows, held = [], 0
            yield _piece_batch(rows)

    return run


def _piece_batch(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds)], names=["hash", "n_bytes", "at", "piece"])


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prints=fingerprint, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z, and choose the row that stays.

    One row for each input row: ``id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` (true for one row of the group, also when ids repeat) and
    ``sha256`` of the lower-cased text. Null counts as empty text. A null id is the
    smallest. Other columns are ignored; an empty table gives an empty result.

    Texts first meet by fingerprint and length. Those of a repeated fingerprint are then
    compared chunk by chunk: a chunk's least and greatest bytes over the group are equal
    only if all its members agree. Spark reduces both before the shuffle, so a large group
    sends one copy from each task. Groups that disagree are told apart by their digest.
    """
    spark = docs.sparkSession
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    marks = tables.stored(source.mapInArrow(_digests(prints), f"row long, id {id_type}, hash long, n_bytes long, sha256 string"), "exact-digests")

    repeated = marks.groupBy("hash", "n_bytes").count().where("count > 1")
    wanted = spark.sparkContext.broadcast(tables.bitmap(repeated.mapInArrow(_keys, "key long"), "key", FILTER_BITS))
    mixed = (
        source.select("text")
        .mapInArrow(_pieces(prints, wanted, chunk), "hash long, n_bytes long, at long, piece binary")
        .groupBy("hash", "n_bytes", "at")
        .agg(F.min("piece").alias("least"), F.max("piece").alias("greatest"))
        .where("least != greatest")
        .select("hash", "n_bytes", F.lit(True).alias("mixed"))
        .distinct()
    )
    mixed = tables.stored(mixed, "exact-mixed")
    marks = marks.join(mixed, ["hash", "n_bytes"], "left").withColumn("part", F.when(F.col("mixed"), F.col("sha256")).otherwise(""))

    key = ["hash", "n_bytes", "part"]
    groups = marks.groupBy(*key).agg(F.count("*").alias("size"), F.max(F.struct("id", "row")).alias("keep")).where("size > 1")
    groups = tables.stored(groups, "exact-groups")
    alone = F.col("size").isNull()
    return marks.join(groups, key, "left").select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept"),
        "sha256",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's duplicate group and whether the document stays."""
    found = duplicate_groups(tables.read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))
