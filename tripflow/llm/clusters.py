"""Clusters of vectors around centroids that move to their members' mean.

Each vector finds its nearest centroid by walking lists (Orchard's search). Every centroid has a
list of the others, the nearest first. From the centroid at hand the search goes down its list,
jumps to the list of any closer centroid that it meets, and stops at the first entry more than
twice as far from the centroid at hand as the vector is: no later one can be closer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables, vectors


class Centroids:
    """Centroids with their sorted neighbour lists. Squared distances are exact whole numbers."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.gaps = np.array([((places - x) ** 2).sum(axis=1) for x in places]).reshape(len(places), len(places))
        self.lists = np.argsort(self.gaps, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point, the smaller number on a tie, and the squared distance."""
        best = np.zeros(len(points), np.int64)
        distance = ((points - self.places[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.places)), bool)
        visited[:, 0] = True
        step = np.zeros(len(points), np.int64)
        walking = np.arange(len(points))
        while len(walking):
            here = best[walking]
            met = self.lists[here, step[walking]]
            near = self.gaps[here, met] <= 4 * distance[walking]
            walking, met = walking[near], met[near]
            step[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = ((points[rows] - self.places[met]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows, met = rows[closer], met[closer]
            best[rows], distance[rows], step[rows] = met, found[closer], 0
            walking = walking[step[walking] < len(self.places)]
        return best, distance


def _sums(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task, the number and the sum of the vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size = centroids.places.shape
        members, total = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            points = vectors.matrix(batch.column("vector"), size)
            best, _ = centroids.nearest(points)
            members += np.bincount(best, minlength=count)
            np.add.at(total, best, points)
        there = np.flatnonzero(members)
        yield pa.record_batch([pa.array(there), pa.array(members[there]), pa.array(total[there].tolist(), pa.list_(pa.int64()))], names=["cluster", "members", "total"])

    return run


def _assigned(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = centroids.nearest(vectors.matrix(batch.column("vector"), centroids.places.shape[1]))
            yield pa.record_batch([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return run


def moved(points: DataFrame, centroids: Centroids) -> Centroids:
    """The centroids after one round: each at its vectors' mean, rounded down; those without vectors stay.

    Tasks send one row for each centroid, so a cluster of any size is summed everywhere at once.
    """
    size = centroids.places.shape[1]
    parts = points.select("vector").mapInArrow(_sums(centroids), "cluster long, members long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total"))
    places = centroids.places.copy()
    for row in sums.collect():  # one row a centroid
        places[row.cluster] = np.array(row.total) // row.members
    return Centroids(places)


def centroid_clusters(
    rows: DataFrame, count: int = 16, rounds: int = 3, scale: int = 64, size: int = 64, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``count`` centroids that move ``rounds`` times, and return both.

    The first result has a row for each vector: ``id``, ``cluster`` and ``distance``, squared and in
    units of 1/``scale``. The second has a centroid a row. Vectors with another number of components
    than ``size``, or with null or non-finite ones, take no part. The centroids start at the vectors whose
    ids have the smallest seeded hashes; null ids come last. With fewer vectors than ``count`` there
    are fewer centroids, and none for an empty table. Repeated rows count as often as they occur, ties
    go to the smaller centroid number, and other columns are ignored.

    The centroids and their lists go to the driver and to all tasks: ``count`` rows of ``count`` entries.
    """
    kept = rows.where((F.size(vector_col) == size) & vectors.usable(vector_col))
    points = tables.stored(kept.select(F.col(id_col).alias("id"), vectors.whole(vector_col, scale).alias("vector")), "cluster-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").toArrow()
    centroids = Centroids(vectors.matrix(first["vector"].combine_chunks(), size))
    id_type = points.schema["id"].dataType.simpleString()
    if not len(centroids.places):
        return points.selectExpr("id", "0 as cluster", "0L as distance"), centroids.places
    for _ in range(rounds):
        centroids = moved(points, centroids)
    return points.mapInArrow(_assigned(centroids), f"id {id_type}, cluster int, distance long"), centroids.places


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster, with how closely the cluster and all clusters together fit."""
    found, centroids = centroid_clusters(tables.read(spark, data_dir, "embeddings"))
    found = tables.stored(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for i, x in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    fits = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    whole = inertia.agg(F.sum("cluster_inertia")).scalar()
    return found.join(F.broadcast(fits), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", whole.alias("inertia"), "centroid_sha256")
