"""Toxicity of texts from a recurrent network over characters and words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import recurrent, samples, tables, texts

WINDOW_WORDS = 32
STRIDE_WORDS = 16
GRAM_BYTES = (4, 6)
LEXICON_BITS = 22
HIDDEN = 8
STEPS = 500
TEXTS_PER_CLASS = 2000
TEXT_CHARS = 20_000
FOLDS, HELD_OUT = 5, 0
WINDOWS_AT_ONCE = 2048

#: ASCII letters, digits and every byte of other characters.
WORD_BYTES = texts.byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


class _Words:
    """The words of a block with the lexicon places of each and of its character sequences."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = texts.LOWER[data]
        starts, ends, self.firsts = texts.word_spans(data, offsets, WORD_BYTES)
        self.count = len(starts)
        top = np.uint64(64 - LEXICON_BITS)
        hashes = texts.span_hashes(data, starts, ends)
        self.words = (hashes >> top).astype(np.int32)
        _, one, same = np.unique(hashes, return_index=True, return_inverse=True)
        self.distinct = same
        starts, ends = starts[one], ends[one]
        self.grams = []
        for size in GRAM_BYTES:
            counts = np.maximum(ends - starts - size + 1, 0)
            begins = np.cumsum(counts) - counts
            owner = np.repeat(np.arange(len(starts)), counts)
            at = starts[owner] + np.arange(len(owner)) - begins[owner]
            edges = (at == starts[owner]).astype(np.uint64) + np.uint64(2) * (at + size == ends[owner]) + np.uint64(4)
            places = (texts.mix(texts.span_hashes(data, at, at + size) + edges) >> top).astype(np.int32)
            self.grams.append((places, np.flatnonzero(counts), begins[counts > 0]))

    def places(self) -> np.ndarray:
        """All lexicon places, each once; for a block of one text."""
        return np.unique(np.concatenate([self.words, *(x for x, _, _ in self.grams)]))

    def inputs(self, weigh) -> np.ndarray:
        """For each word: its own weight, and the highest weight of its character sequences of each size."""
        out = np.zeros((self.count + 1, 1 + len(GRAM_BYTES)), np.float32)  # the last row fills up short windows
        out[:-1, 0] = weigh(self.words)
        for i, (places, having, begins) in enumerate(self.grams):
            highest = np.zeros(int(self.distinct.max(initial=-1)) + 1, np.float32)
            if len(places):
                highest[having] = np.maximum.reduceat(weigh(places), begins)
            out[:-1, 1 + i] = highest[self.distinct]
        return out


def _windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the windows that cover each row's words; each row has one at least."""
    sizes = np.diff(firsts)
    counts = np.maximum(-(-(sizes - WINDOW_WORDS) // STRIDE_WORDS), 0) + 1
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = firsts[:-1][rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE_WORDS
    return starts, np.minimum(starts + WINDOW_WORDS, firsts[1:][rows]), rows


def _sequences(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = starts + np.arange(WINDOW_WORDS)[:, None]
    there = at < ends
    return inputs[np.where(there, at, len(inputs) - 1)], there[..., None].astype(np.float32)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    return (np.log((toxic + 1.0) / (n_toxic + 2.0)) - np.log((clean + 1.0) / (n_clean + 2.0))).astype(np.float32)


@dataclass
class ToxicityModel:
    """A lexicon of weights by hash, the network that reads them, and the calibration of its highest window."""

    lexicon: np.ndarray
    network: recurrent.Weights
    calibration: np.ndarray

    def features(self, data: np.ndarray, offsets: np.ndarray, weigh=None) -> np.ndarray:
        """The highest and the mean output over all overlapping windows of each text."""
        words = _Words(data, offsets)
        inputs = words.inputs(weigh or self.lexicon.__getitem__)
        starts, ends, rows = _windows(words.firsts)
        found = np.concatenate([recurrent.logits(self.network, *_sequences(inputs, starts[i : i + WINDOWS_AT_ONCE], ends[i : i + WINDOWS_AT_ONCE])) for i in range(0, len(rows), WINDOWS_AT_ONCE)])
        begins = np.searchsorted(rows, np.arange(len(offsets) - 1))
        return np.column_stack([np.maximum.reduceat(found, begins), np.add.reduceat(found, begins) / np.bincount(rows)])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return samples.probability(self.features(data, offsets), self.calibration)


def fit(found: list[str], marks: np.ndarray) -> ToxicityModel:
    """Train on texts with labels 0 and 1.

    The lexicon counts in how many toxic and clean texts each word and character sequence
    occurs. While a text is learned from, it is left out of these counts, or else rare words
    would give it away. The network learns from each text's window of highest weights, which
    in a toxic text is the likeliest cause of its label, and from another one of clean texts.
    """
    blocks = [(np.frombuffer(x.encode(), np.uint8), np.array([0, len(x.encode())])) for x in found]
    counts = np.zeros((2, 1 << LEXICON_BITS), np.int32)
    for block, mark in zip(blocks, marks, strict=True):
        counts[int(mark), _Words(*block).places()] += 1
    totals = np.array([(marks == 0).sum(), (marks == 1).sum()])

    def without(mark: int):
        others = totals - (np.arange(2) == mark)
        return lambda places: _log_odds(np.maximum(counts[1, places] - (mark == 1), 0), np.maximum(counts[0, places] - (mark == 0), 0), others[1], others[0])

    rng = np.random.default_rng(0)
    inputs, masks, labels = [], [], []
    for block, mark in zip(blocks, marks, strict=True):
        words = _Words(*block)
        values = words.inputs(without(int(mark)))
        starts, ends, _ = _windows(words.firsts)
        sums = np.append(0, np.cumsum(np.maximum(values[:-1], 0).sum(axis=1)))
        chosen = {int(np.argmax(sums[ends] - sums[starts]))} | ({int(rng.integers(len(starts)))} if mark == 0 else set())
        sequence, mask = _sequences(values, starts[[*chosen]], ends[[*chosen]])
        inputs.append(sequence)
        masks.append(mask)
        labels += [mark] * len(chosen)
    lexicon = _log_odds(counts[1], counts[0], totals[1], totals[0])
    if not found:
        return ToxicityModel(lexicon, recurrent.initial(1 + len(GRAM_BYTES), HIDDEN, 0), np.zeros(3))
    network = recurrent.train(np.concatenate(inputs, axis=1), np.concatenate(masks, axis=1), np.array(labels, np.float32), HIDDEN, STEPS)
    model = ToxicityModel(lexicon, network, np.zeros(3))
    features = np.concatenate([model.features(*block, without(int(mark))) for block, mark in zip(blocks, marks, strict=True)])
    model.calibration = samples.fit_logistic(features, marks)
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on a bounded sample of labelled texts: at most ``TEXTS_PER_CLASS`` of each class, of ``TEXT_CHARS`` characters or fewer."""
    usable = F.lit(True) if usable is None else usable
    return fit(*samples.labelled_texts(docs, labels, label, usable, TEXTS_PER_CLASS, TEXT_CHARS, id_col, text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability in ``score_col`` that a text is toxic.

    All overlapping windows of the whole text are scored, whatever its length. Null counts as
    empty; an empty text is one window without words. Repeated rows and other columns stay; an
    earlier column of that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [sent.value.scores(data, offsets) for _, _, data, offsets in texts.blocks(column)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from four of five folds of the labelled ones."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = samples.fold("doc_id", FOLDS) == HELD_OUT
    model = toxicity_model(docs, tables.read(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
