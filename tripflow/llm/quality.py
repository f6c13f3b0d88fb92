"""Text quality from how well dictionaries of good and bad text compress it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import samples, tables, texts

PIECE_BYTES = 2048
DICTIONARY_BYTES = 112_640
LEVEL = 3
TEXTS_PER_CLASS = 2000
TEXT_CHARS = 20_000
FOLDS, HELD_OUT = 3, 1


def _pieces(text: bytes) -> list[bytes]:
    """The whole text in pieces of about equal size, short enough for a dictionary to matter in each."""
    size = max(1, -(-len(text) // max(1, -(-len(text) // PIECE_BYTES))))
    return [text[i : i + size] for i in range(0, len(text), size)]


def _dictionary(found: list[str]) -> bytes:
    pieces = [x for text in found for x in _pieces(text.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: use it as it is
        return b"".join(pieces)[:DICTIONARY_BYTES]


class Compressors:
    """Compressed sizes of a text under the dictionary of good and of bad text."""

    def __init__(self, good: bytes, bad: bytes):
        self.each = []
        for content in (good, bad):
            words = zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None
            self.each.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))

    def features(self, text: bytes) -> tuple[float, float, float]:
        """The normalised size difference over the text, in its worst piece, and the least share of a piece that remains."""
        sizes = [(*(len(x.compress(piece)) for x in self.each), len(piece)) for piece in _pieces(text)]
        if not sizes:
            return 0.0, 0.0, 1.0
        good, bad, _ = map(sum, zip(*sizes, strict=True))
        return (bad - good) / max(bad, good), min((b - g) / max(b, g) for g, b, _ in sizes), min(min(1.0, g / (n + 8)) for g, _, n in sizes)


def quality_model(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> tuple[bytes, bytes, np.ndarray]:
    """Build both dictionaries and calibrate the score on a bounded sample of labelled texts.

    The dictionaries come from half of the sample and the calibration from the other half, as
    a dictionary flatters the texts that it was made of. At most ``TEXTS_PER_CLASS`` texts of
    each class, of ``TEXT_CHARS`` characters or fewer, are used.
    """
    found, marks = samples.labelled_texts(docs, labels, label, usable, TEXTS_PER_CLASS, TEXT_CHARS, id_col, text_col)
    first = np.arange(len(found)) % 2 == 0
    good, bad = (_dictionary([x for x, mark, use in zip(found, marks, first, strict=True) if use and mark == value]) for value in (1, 0))
    rest = [x for x, use in zip(found, first, strict=True) if not use]
    both = Compressors(good, bad)
    features = np.array([both.features(x.encode()) for x in rest]).reshape(-1, 3)
    return good, bad, samples.fit_logistic(features, marks[~first])


def score_quality(docs: DataFrame, model: tuple[bytes, bytes, np.ndarray], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability in ``score_col`` that a text is good.

    Whole texts are scored from their own bytes alone. Null counts as empty, and empty texts
    get the score of equal sizes. Repeated rows and other columns stay; an earlier column of
    that name is replaced.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        good, bad, weights = model
        both = Compressors(good, bad)
        found = [both.features(x.encode()) for _, _, block in texts.strings(column) for x in block]
        return pa.array(samples.probability(np.array(found).reshape(-1, 3), weights))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learned from two of three folds of the labelled ones."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = samples.fold("doc_id", FOLDS) == HELD_OUT
    model = quality_model(docs, tables.read(spark, data_dir, "labels"), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
