"""Scores learned from labels: accuracy on texts that were held out, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import quality, recurrent, samples, toxicity

SCHEMA = "doc_id long, text string, score string, label string"
ODD = [(None, "text without id", "s", "l"), (9001, None, "s", "l"), (9002, "", "s", "l"), (9003, "  \n", "s", "l"), (9003, "  \n", "s", "l")]


def corpus(kind, n=400):
    """Invented texts; in half of them, some words are insults or the words are broken up."""
    rng = random.Random(kind)
    rows, labels = [], []
    for i in range(n):
        found = ["".join(rng.choice("abdeginorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 300))]
        bad = i % 2
        if bad and kind == "toxic":
            found[rng.randrange(len(found))] = "zounderkite" + rng.choice(["", "s", "ry"])
        elif bad:
            found = [x.upper() + "!!" for x in found]
        rows.append((i, " ".join(found), "s", "l"))
        labels.append((i, 1 - bad, bad))
    return rows, [*labels, (None, 1, 1), (9001, None, None), (7, 1 - 7 % 2, 7 % 2)]


def test_gradients():
    rng = np.random.default_rng(0)
    x, labels = rng.normal(size=(5, 4, 3)), np.array([0, 1, 1, 0.0])
    mask = np.ones((5, 4, 1))
    mask[3:, 1] = mask[:, 3] = 0
    weights = {k: v.astype(float) for k, v in recurrent.initial(3, 4, 1).items()}
    gradient = recurrent.gradients(weights, x, mask, labels)[1]
    for name, value in weights.items():
        place = tuple(rng.integers(n) for n in value.shape)
        moved = [recurrent.gradients({**weights, name: value + step * (np.indices(value.shape).T == place).all(axis=-1).T}, x, mask, labels)[0] for step in (-0.01, 0.01)]
        assert (moved[1] - moved[0]) / 0.02 == pytest.approx(gradient[name][place], abs=2e-4)


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_held_out_accuracy(spark, kind):
    rows, labels = corpus(kind)
    docs = spark.createDataFrame([*rows, *ODD], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    usable = samples.fold("doc_id", 4) != 0
    if kind == "toxic":
        scored = toxicity.score_toxicity(docs, toxicity.toxicity_model(docs, marks, usable))
    else:
        scored = quality.score_quality(docs, quality.quality_model(docs, marks, usable))
    assert scored.columns == ["doc_id", "text", "score", "label"]
    found = scored.withColumn("held_out", ~usable).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(0 <= x.score <= 1 for x in found)
    truth = {i: (toxic if kind == "toxic" else good) for i, good, toxic in labels}
    right = [(x.score >= 0.5) == truth[x.doc_id] for x in found if x.held_out and x.doc_id is not None and x.doc_id < 9000]
    assert len(right) > 50 and np.mean(right) > 0.95


def test_without_labels(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.toxicity_model(docs, marks)).where(F.col("score").between(0, 1)).count() == len(ODD)
    assert quality.score_quality(docs, quality.quality_model(docs, marks, F.lit(True))).where(F.col("score").between(0, 1)).count() == len(ODD)
