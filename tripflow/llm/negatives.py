"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products, searched by pruning coordinates. Rows lie in buckets of similar length.
Every bucket has a sorted list for each coordinate of its unit vectors. A row can only reach a given
score if the angle between it and the anchor is small enough, which limits each of its coordinates
to a range. The ranges of the anchor's largest coordinates are looked up in the sorted lists, and
rows found in all of them are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import tables, vectors
from tripflow.session import run_dir

#: Anchors that are searched for at once; their vectors go to all tasks.
ANCHORS = 1 << 16
#: About so many rows are searched first, so that all tasks start with good lower bounds.
FIRST_ROWS = 1 << 13
#: Coordinates looked up for an anchor.
FOCUS = 4
LEAST = np.iinfo(np.int64).min


class Bucket:
    """Rows of similar length with sorted lists of their unit vectors' coordinates."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.ids = batch.column("id").to_numpy()
        self.labels = batch.column("label").to_numpy()
        self.points = vectors.matrix(batch.column("vector"), size)
        largest = int(np.abs(self.points).max(initial=0))
        self.exact = self.points.astype(np.float64) if size * largest**2 < 1 << 50 else None
        lengths = np.linalg.norm(self.points.astype(np.float64), axis=1)
        self.longest = lengths.max(initial=0.0)
        self.unit = self.points / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: int) -> np.ndarray | None:
        """The rows whose product with ``anchor`` may reach ``least``; None stands for all."""
        if least <= 0:
            return None
        length = np.linalg.norm(anchor)
        if length * self.longest == 0 or least > length * self.longest * (1 + 1e-9):
            return np.empty(0, np.int64)
        widest = np.arccos(min(1.0, least / (length * self.longest))) + 1e-6
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angles = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(angles + widest, np.pi)) - 1e-9, np.cos(np.maximum(angles - widest, 0)) + 1e-9
        ranges = [(np.searchsorted(self.lists[:, f], a), np.searchsorted(self.lists[:, f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        shortest = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        if 2 * (ranges[shortest][1] - ranges[shortest][0]) > len(self.ids):
            return None
        found = self.order[slice(*ranges[shortest]), focus[shortest]]
        values = self.unit[found][:, focus]
        return found[((values >= low) & (values <= high)).all(axis=1)]

    def scores(self, anchor: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
        points = self.points if self.exact is None else self.exact
        found = (points if rows is None else points[rows]) @ anchor.astype(points.dtype)
        return found.astype(np.int64)


class Search:
    """What to find for a block of anchors: the ``most`` best rows in each of an anchor's windows of scores.

    ``low`` and ``high`` have a row for each anchor and a column for each window; ``wanted`` marks the
    windows that count. ``same`` asks for rows of the anchor's label other than itself, otherwise for
    rows of other labels.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, same: bool, most: int):
        self.ids, self.labels, self.points = ids, labels, points
        self.low, self.high, self.wanted, self.same, self.most = low, high, wanted, same, most

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's best rows: anchor and window numbers, the row's id and its score."""
        low = self.low.copy()
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            if batch.num_rows:
                bucket = Bucket(batch, self.points.shape[1])
                for i in range(len(self.ids)):
                    self._visit(bucket, i, low, best)
        for (i, window), (scores, ids) in best.items():
            yield pa.record_batch(
                [pa.array(np.full(len(ids), i, np.int32)), pa.array(np.full(len(ids), window, np.int32)), pa.array(ids), pa.array(scores)],
                names=["anchor", "window", "id", "score"],
            )

    def _visit(self, bucket: Bucket, i: int, low: np.ndarray, best: dict) -> None:
        windows = np.flatnonzero(self.wanted[i])
        if not len(windows):
            return
        rows = bucket.candidates(self.points[i].astype(np.float64), int(low[i, windows].min()))
        scores = bucket.scores(self.points[i], rows)
        there = np.flatnonzero(scores >= low[i, windows].min())
        rows, scores = there if rows is None else rows[there], scores[there]
        fits = (bucket.labels[rows] == self.labels[i]) & (bucket.ids[rows] != self.ids[i]) if self.same else bucket.labels[rows] != self.labels[i]
        ids, scores = bucket.ids[rows[fits]], scores[fits]
        for window in windows.tolist():
            inside = (scores >= low[i, window]) & (scores <= self.high[i, window])
            if not inside.any():
                continue
            found, their = scores[inside], ids[inside]
            if (i, window) in best:
                found, their = np.append(best[i, window][0], found), np.append(best[i, window][1], their)
            first = np.lexsort((their, -found))[: self.most]
            best[i, window] = found[first], their[first]
            if len(first) == self.most:
                low[i, window] = max(low[i, window], found[first[-1]])


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows for each anchor and window over all tasks, ranked from 1."""
    found = rows.mapInArrow(search.run, "anchor int, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.most)


def _table(found: DataFrame, search: Search) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, scores and presence of the best rows of each anchor's first window."""
    rows = found.toArrow()  # at most ``most`` rows for each anchor of the block
    ids, scores = (np.zeros((len(search.ids), search.most), np.int64) for _ in range(2))
    there = np.zeros(ids.shape, bool)
    at = rows["anchor"].to_numpy(), rows["rank"].to_numpy() - 1
    ids[at], scores[at], there[at] = rows["id"].to_numpy(), rows["score"].to_numpy(), True
    return ids, scores, there


def _raised(found: DataFrame, search: Search) -> np.ndarray:
    """The windows' lower ends after a first search: what comes in below the rows found there is not needed."""
    rows = found.where(F.col("rank") == search.most).toArrow()
    low = search.low.copy()
    low[rows["anchor"].to_numpy(), rows["window"].to_numpy()] = rows["score"].to_numpy()
    return low


def _searched(rows: DataFrame, first: DataFrame, search: Search) -> DataFrame:
    search.low = _raised(_best(first, search), search)
    return _best(rows, search)


def _named(search: Search, positives: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the numbers of anchors and windows by their ids and scores."""
    ids, scores = positives

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            at = anchor, batch.column("window").to_numpy()
            yield pa.record_batch(
                [pa.array(search.ids[anchor]), pa.array(ids[at]), batch.column("rank"), batch.column("id"), pa.array(scores[at]), batch.column("score")],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
            )

    return run


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score just below the positive.

    ``anchors`` is a condition on ``rows``. An anchor's positives are the ``positives`` rows of its label
    with the highest scores. Its negatives for one of them are the ``negatives`` highest rows of other
    labels whose scores lie within ``band`` percent of the positive's. Scores are inner products of the vectors in units of
    1/``scale``, rounded down; on a tie the smaller id comes first.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    Rows with a null id, label or vector, or with a null or non-finite component, take no part; of
    vectors with different numbers of components the shorter ones count as followed by zeros. Ids and labels are
    whole numbers. Rows that repeat an id are not positives of each other, but count one by one otherwise.
    An empty table, or one without anchors, gives an empty result; other columns are ignored.

    Every anchor is searched for in all rows. Anchors go to the tasks in blocks of ``ANCHORS``, so
    neither the driver nor a task holds more, and the vectors themselves are shuffled once.
    """
    kept = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vectors.usable(vector_col))
    kept = kept.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vectors.whole(vector_col, scale).alias("vector"), anchors.alias("is_anchor"))
    kept, size = vectors.padded(kept, "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # Vectors of equal length are dealt by their id, so that no bucket takes them all.
    kept = kept.withColumn("length", length).repartitionByRange(F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length"))
    kept = tables.stored(kept, "negatives-rows")
    points = kept.select("id", "label", "vector")

    folder = run_dir(rows.sparkSession, "negatives-anchors")
    chosen = kept.where("is_anchor")
    count = chosen.count()
    chosen.select("id", "label", "vector").repartition(max(1, -(-count // ANCHORS))).write.option("maxRecordsPerFile", ANCHORS).parquet(folder)
    first = points.where(F.pmod(F.xxhash64("id"), F.lit(max(1, kept.count() // FIRST_ROWS))) == 0)

    out = run_dir(rows.sparkSession, "negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], columns).write.parquet(f"{out}/block=0")
    for number, file in enumerate(sorted(rows.sparkSession.read.parquet(folder).inputFiles()), 1):
        block = rows.sparkSession.read.parquet(file).toArrow()  # at most ANCHORS rows
        if not block.num_rows:
            continue
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        places = vectors.matrix(block["vector"].combine_chunks(), size)
        column = lambda value: np.full((len(ids), 1), value)
        search = Search(ids, labels, places, column(LEAST), column(np.iinfo(np.int64).max), column(True), True, positives)
        their, scores, there = _table(_searched(points, first, search), search)
        low, high = -(-scores * band[0] // 100), scores * band[1] // 100
        search = Search(ids, labels, places, low, high, there & (low <= high), False, negatives)
        found = _searched(points, first, search)
        found.select("anchor", "window", "rank", "id", "score").mapInArrow(_named(search, (their, scores)), columns).write.parquet(f"{out}/block={number}")
    return rows.sparkSession.read.parquet(out).drop("block")
