"""Clusters and hard negatives against plain loops over all pairs."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripflow.llm import clusters, negatives, vectors

NAN, INF = float("nan"), float("inf")


def clustered(rows, count, rounds, scale, size, seed=1):
    kept = [(i, np.floor(scale * np.array(v, float)).astype(int)) for i, v, _ in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda x: (hashlib.sha256(f"{seed}:{x[0]}".encode()).hexdigest(), x[1].tolist()))
    places = np.array([v for _, v in drawn[:count]])
    points = np.array([v for _, v in kept])
    for last in [False] * rounds + [True]:
        distance = ((points[:, None] - places[None]) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)
        for j in np.unique(best) if not last else []:
            places[j] = points[best == j].sum(axis=0) // (best == j).sum()
    return sorted((i, int(b), int(d)) for (i, _), b, d in zip(kept, best, distance.min(axis=1), strict=True)), places


@pytest.mark.parametrize("copies", [0, 300])
def test_clusters_equal_plain_assignment(spark, copies):
    rng = np.random.default_rng(1)
    rows = [(i, np.round(rng.normal(size=4), 1).tolist(), "x") for i in range(400)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5], "x") for i in range(copies)]
    rows += [(1, None, "x"), (2, [1.0], "x"), (3, [], "x"), (4, [1.0, None, 1.0, 1.0], "x"), (5, [1.0, NAN, 1.0, 1.0], "x"), (6, [INF, 0.0, 0.0, 0.0], "x"), (7, [9.0, 0.0, 0.0, -9.0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    found, places = clusters.centroid_clusters(df, count=7, rounds=4, scale=10, size=4)
    expected, centroids = clustered(rows, 7, 4, 10, 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert (places == centroids).all()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [5.0, 2.0])], "vec_id long, embedding array<float>")
    found, places = clusters.centroid_clusters(df, size=2)
    assert {x.id: x.distance for x in found.collect()} == {1: 0, 2: 0, None: 0} and len(places) == 3
    found, places = clusters.centroid_clusters(df.where("false"), size=2)
    assert found.count() == 0 and len(places) == 0


def test_too_large_components_are_refused():
    with pytest.raises(OverflowError):
        vectors.matrix(pa.array([[1 << 40, 0]]), 2)


def mined(rows, anchor, positives, most, band, scale):
    size = max((len(v) for _, _, v, _ in rows if v is not None), default=0)
    kept = [
        (i, label, np.floor(scale * np.array(v + [0.0] * (size - len(v)))).astype(int))
        for i, label, v, _ in rows
        if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)
    ]
    out = []
    for i, label, v in kept:
        if not anchor(i):
            continue
        ranked = sorted((-int(v @ w), j, other) for j, other, w in kept)
        for score, j, _ in [x for x in ranked if x[2] == label and x[1] != i][:positives]:
            fits = [x for x in ranked if x[2] != label and band[0] * -score <= 100 * -x[0] <= band[1] * -score]
            out += [(i, j, rank, x[1], -score, -x[0]) for rank, x in enumerate(fits[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [negatives.ANCHORS, 25])
def test_negatives_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHORS", block)
    monkeypatch.setattr(negatives, "FIRST_ROWS", 100)
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(5, 6))
    rows = [(i, i % 5, np.round(middles[i % 5 if i % 7 else 0] + rng.normal(size=6) * (1 + i % 3) / 2, 1).tolist(), "x") for i in range(600)]
    rows += [(1000 + i, 1, middles[0].round(1).tolist(), "x") for i in range(200)]
    rows += [(2000, None, [1.0] * 6, "x"), (2010, 1, None, "x"), (2020, 1, [NAN] * 6, "x"), (2030, 1, [None] * 6, "x"), (2040, 2, [3.0, 1.0], "x"), (2050, 2, [0.0] * 6, "x"), (2060, 3, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, id string").repartition(5)
    found = negatives.hard_negatives(df, F.col("vec_id") % 20 == 0, scale=10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda i: i % 20 == 0, 5, 3, (50, 95), 10)


def test_no_anchors_and_no_rows(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(df, F.col("vec_id") > 5).count() == 0
    assert negatives.hard_negatives(df.where("false"), F.lit(True)).count() == 0
    assert negatives.hard_negatives(df, F.lit(True)).count() == 0


def test_pruning_keeps_all_rows_that_reach_the_score():
    rng = np.random.default_rng(3)
    points = np.floor(100 * rng.normal(size=(500, 3))).astype(np.int64)
    batch = pa.record_batch([pa.array(range(500)), pa.array([0] * 500), pa.array(points.tolist())], names=["id", "label", "vector"])
    bucket = negatives.Bucket(batch, 3)
    pruned = 0
    for anchor in points[:50]:
        scores = points @ anchor
        for least in np.sort(scores)[-20::6]:
            found = bucket.candidates(anchor.astype(float), int(least))
            assert found is None or set(np.flatnonzero(scores >= least)) <= set(found)
            pruned += found is not None and len(found) < 250
    assert pruned > 50
