"""Bounded samples of labelled texts, and the logistic fit that calibrates scores on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fold from 0 to ``folds`` - 1 by the checksum of an id's text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, most_chars: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Up to ``per_class`` texts of each class 0 and 1 with their labels, on the driver.

    ``usable`` says which ids may be learned from. Ids are chosen by their hash; texts of more
    than ``most_chars`` characters, null ids and null labels are left out of the sample.
    """
    ids = labels.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1) & usable).groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label"))
    chosen = None
    for value in (0, 1):
        part = ids.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= most_chars)
    rows = found.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.max("text").alias("text")).orderBy("id").collect()
    return [x.text for x in rows], np.array([x.label for x in rows], np.float64)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of the features and, last, the intercept, by Newton's method with a small ridge."""
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    scale = features.std(axis=0) + 1e-9
    inputs = np.column_stack([features / scale, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    penalty = ridge * np.eye(len(weights))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curvature = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + penalty
        weights += np.linalg.solve(curvature, inputs.T @ (labels - p) - penalty @ weights)
    return weights / np.append(scale, 1)


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
