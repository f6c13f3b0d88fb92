"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import tables


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two columns of one type) with their component's least node.

    Returns ``node`` and ``root``, a row for each node that has a link to another one.
    Every round ties each node's neighbours to the least of them, first the higher and
    then the lower ones, until each component is a star around its least node. That takes
    about as many rounds as the logarithm of the longest path. Each round is written, so
    neither lineage nor the driver grows with the graph.
    """
    a, b = (F.col(x) for x in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = tables.stored(edges, "links")
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = tables.stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
        tied = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        tied = tables.stored(tied, "links")
        lower = tables.stored(tied.groupBy("high").agg(F.min("low").alias("least")), "least")
        moved = tied.join(lower, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = tables.stored(moved.union(lower).distinct(), "links")
        before, now = now, _state(edges)
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
