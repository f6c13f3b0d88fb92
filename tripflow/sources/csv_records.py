"""Records of large CSV files, found by many tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a file can't tell whether
its first line begins a record. The number of quotes before it can: it is odd inside a
quoted field, as quotes within text are doubled. One light scan counts the quotes of each block; a second one
joins the lines of each record. Records that cross blocks leave a piece in each, and the few
pieces are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import run_dir
from tripflow.sources.store import _fs


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file of a CSV file or folder."""
    fs, place, _ = _fs(spark, path)
    return max((x.getLen() for x in fs.listStatus(place) if x.isFile() and x.getPath().getName()[0] not in "_."), default=0)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    block = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    return spark.read.option("lineSep", "\n").text(path).select("value", *block)


def _begin_inside(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """For each block of each file, whether its first line lies inside a quoted field."""
    quotes = F.regexp_count("value", F.lit('"'))
    blocks = lines.groupBy("file", "start").agg((F.sum(quotes) % 2 == 1).alias("odd")).orderBy("file", "start").collect()  # a row for each block
    inside, file, now = {}, None, False
    for x in blocks:
        now = now and x.file == file
        inside[x.file, x.start] = now
        file, now = x.file, now != x.odd
    return inside


class _Records:
    """Joins the lines of one block after another to records and pieces of records."""

    names = ("text", "file", "start", "piece")

    def __init__(self, inside: dict[tuple[str, int], bool]):
        self.inside = inside

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, open_lines, within, first = None, [], False, False
        for batch in batches:
            places = batch.column("start").to_numpy()
            files = batch.column("file").to_pylist()
            cuts = [0, *(1 + i for i in range(len(files) - 1) if places[i] != places[i + 1] or files[i] != files[i + 1]), len(files)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if block != (files[a], int(places[a])):
                    yield from self._rest(block, open_lines, first)
                    block = files[a], int(places[a])
                    open_lines, within = [], self.inside[block]
                    first = within  # lines up to the next record continue one of an earlier block
                values = batch.column("value").slice(a, b - a)
                after = np.cumsum(pc.count_substring(values, '"').to_numpy()) % 2 != within
                before = np.append(within, after[:-1])
                yield self._batch(values.filter(pa.array(~before & ~after)), block, 0)
                for i in np.flatnonzero(before | after).tolist():
                    open_lines.append(values[i].as_py())
                    if not after[i]:
                        yield self._batch(pa.array(["\n".join(open_lines)]), block, 1 if first else 0)
                        open_lines, first = [], False
                within = bool(after[-1])
        yield from self._rest(block, open_lines, first)

    def _rest(self, block, lines: list[str], first: bool) -> Iterator[pa.RecordBatch]:
        """What the next block goes on with: a whole block inside one field, or the start of a record."""
        if lines:
            yield self._batch(pa.array(["\n".join(lines)]), block, 1 if first else 2)

    def _batch(self, texts: pa.Array, block: tuple[str, int], piece: int) -> pa.RecordBatch:
        same = lambda value, kind: pa.array([value] * len(texts), kind)
        return pa.record_batch([texts, same(block[0], pa.string()), same(block[1], pa.int64()), same(piece, pa.int32())], names=self.names)


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file or folder with their line breaks, one a row: ``text``. Header lines are among them.

    Any number of tasks share a file. Quotes must be paired, as they are where text with quotes is quoted and
    its own quotes are doubled. Records are written once, so later steps don't search for them again.
    """
    lines = _lines(spark, path)
    folder = run_dir(spark, "csv_records")
    found = lines.mapInArrow(_Records(_begin_inside(lines)).run, "text string, file string, start long, piece int")
    found.write.partitionBy("piece").parquet(folder)
    stored = spark.read.schema("text string, file string, start long, piece int").parquet(folder)
    # Pieces in a file's order: 2 begins a record, and each 1 after it goes on with it.
    order = Window.partitionBy("file").orderBy("start", "piece")
    pieces = stored.where("piece > 0").withColumn("record", F.count_if(F.col("piece") == 2).over(order))
    joined = pieces.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "text"))).alias("all"))
    return stored.where("piece = 0").select("text").union(joined.select(F.concat_ws("\n", "all.text")))
