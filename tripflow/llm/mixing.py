"""Mix documents so that their sources reach target shares of the words.

Every document gets a number of copies to expect. Its whole part is certain; Pareto order sampling
settles the rest. Each document draws a random number, and its odds are divided by the odds of the
part that is left. Documents are then taken in the order of that quotient until the source's words
are reached, so the mix has a fixed size although documents have unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.session import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: Sources up to this number are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
#: Slices of a source's order of documents. Only the slice in which its words are reached is sorted.
SLICES = 1 << 16
#: Documents of each source that are chosen for their size, to come close to its target.
CLOSING = 3


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """Add each row's ``place`` in the order of a column, from 0, null last.

    Spark sorts by ranges; each row's place in its range and the ranges' sizes give the whole
    order, so no task sees more than one range.
    """
    ordered = rows.orderBy(F.col(column).asc_nulls_last())
    within = F.monotonically_increasing_id()
    kept = tables.stored(ordered.select("*", F.shiftright(within, 33).alias("__range"), within.bitwiseAND((1 << 33) - 1).alias("__row")), "mix-order")
    sizes = kept.groupBy("__range").agg(F.count("*").alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("__range", before.alias("__before"))  # a row for each range
    return kept.join(F.broadcast(starts), "__range").withColumn("place", F.col("__before") + F.col("__row")).drop("__range", "__row", "__before")


def targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, but at most ``most`` times its own.

    ``sources`` has ``source`` and ``words``. Weights go to the sources in their order and start again
    after the last one. What a limited source leaves goes to the others by weight, until none is above
    its limit.
    """
    cycle = F.array(*[F.lit(x).cast("long") for x in weights])
    weighed = tables.stored(numbered(sources, "source").withColumn("weight", F.get(cycle, (F.col("place") % len(weights)).cast("int"))), "mix-sources")
    total = weighed.agg(F.sum("words")).first()[0] or 0
    limit = F.col("words") * most
    share, full = 0.0, -1
    while True:
        # Sources above their limit at the last share stay there, as the share only grows.
        above = limit <= F.col("weight") * share if full >= 0 else F.lit(False)
        count, used, left = weighed.agg(F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0)), F.sum(F.when(~above, F.col("weight")))).first()
        if count == full or not left:
            break
        full, share = count, (total - used) / left
    return weighed.select("source", "words", F.least(limit.cast("double"), F.col("weight") * F.lit(float(share))).alias("target"))


def copies_to_expect(classes: DataFrame, most: int) -> DataFrame:
    """For each source and class of documents, how often a document is to be taken on average.

    ``classes`` has ``source``, ``target``, ``class``, ``likes`` (how much a document of the class is
    preferred) and ``words``. Copies follow the preference, but none exceeds ``most``: the most preferred classes
    are filled first, as many as it takes for the others to stay below. A source has few classes.
    """
    liked_first = Window.partitionBy("source").orderBy(F.col("likes").desc())
    filled = F.coalesce(F.sum("words").over(liked_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    others = F.sum(F.col("likes") * F.col("words")).over(liked_first.rowsBetween(0, Window.unboundedFollowing))
    rate = F.greatest(F.try_divide(F.col("target") - filled, others), F.lit(0.0))
    rated = classes.withColumn("rate", rate).withColumn("fits", F.col("rate") * F.col("likes") <= most)
    # The first class that stays below its limit sets the rate of all later ones.
    first = F.first(F.when(F.col("fits"), F.col("rate")), ignorenulls=True).over(liked_first.rowsBetween(Window.unboundedPreceding, 0))
    expected = F.coalesce(F.least(first * F.col("likes"), F.lit(float(most))), F.lit(float(most)))
    return rated.select("source", "class", F.round(expected, 9).alias("expected"))


def _draw(id_col: str, seed: int) -> Column:
    """A number between 0 and 1, never either, that depends on the id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 12) + 0.5) / float(1 << 52)


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most: int = 3,
    preference: float = 0.25,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 1,
) -> DataFrame:
    """How often each document enters a mix in which sources have given shares of the words.

    One row for each input row: ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` (the
    source's words in the mix) and ``copies``, from 0 to ``most``. The mix has as many words as ``docs``.
    Longer documents are preferred: the copies to expect grow with the number of words, by classes of doubling
    length, to the power of ``preference``; 0 treats all alike.

    Null texts have no words and, like empty ones, are never taken. A null source is a source of its own, the last one.
    Rows with equal ids draw the same number but count one by one. An empty table gives an empty result,
    and other columns are ignored. A source misses its target by less than one document, as
    long as others of its documents fit the words that are left.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    sized = tables.stored(sized.withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")), "mix-sizes")

    classes = tables.stored(sized.groupBy("source", "class").agg(F.sum("size").alias("words")), "mix-classes")
    goals = tables.stored(targets(classes.groupBy("source").agg(F.sum("words").alias("words")), weights, most), "mix-targets")
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    liked = classes.alias("a").join(goals.alias("b"), same("a", "b")).select("a.source", "b.target", "class", F.pow(2.0, F.col("class") * preference).alias("likes"), "a.words")
    expected = copies_to_expect(liked, most)
    plan = expected.alias("a").join(goals.alias("b"), same("a", "b")).select("a.source", "class", "expected", F.col("b.words").alias("source_size"), "target")
    plan = bounded_broadcast(tables.stored(plan, "mix-plan"), BROADCAST_SOURCES)

    planned = sized.alias("a").join(plan.alias("b"), same("a", "b") & (F.col("a.class") == F.col("b.class"))).select("id", "a.source", "size", "source_size", "target", "expected")
    whole = F.floor("expected")
    chance = F.when(F.col("size") > 0, F.col("expected") - whole)
    draw = _draw("id", seed)
    quotient = (draw / (1 - draw)) / (chance / (1 - chance))
    ranked = planned.withColumns({"certain": F.when(F.col("size") > 0, whole).otherwise(0), "order": F.when(chance > 0, quotient / (1 + quotient))})
    ranked = tables.stored(ranked.withColumns({"slice": F.floor(F.col("order") * SLICES), "row": F.monotonically_increasing_id()}), "mix-ranked")
    return _taken(ranked)


def _taken(ranked: DataFrame) -> DataFrame:
    """Take each source's documents in their order until its words are reached.

    The last ``CLOSING`` places go to the documents that come nearest to the words still missing.
    """
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    place = F.struct("order", "id", "row")
    source = Window.partitionBy("source")
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("certain"), F.max("target").alias("target"))
    earlier = source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = slices.withColumn("wanted", F.max("target").over(source) - F.sum("certain").over(source)).where("slice is not null")
    reached = reached.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = reached.where("before < wanted and before + words >= wanted").select("source", F.col("slice").alias("last"), "wanted", "before")
    last = bounded_broadcast(tables.stored(last, "mix-last"), BROADCAST_SOURCES)

    opened = ranked.alias("a").join(last.alias("b"), same).select("a.*", "last", "wanted", "before")
    sum_to_here = F.col("before") + F.sum("size").over(source.orderBy(place).rowsBetween(Window.unboundedPreceding, 0))
    cut = opened.where("slice = last").withColumn("sum", sum_to_here)
    ends = cut.groupBy("source").agg(
        F.first("last").alias("last"),
        F.max(F.when(F.col("sum") <= F.col("wanted"), place)).alias("end"),
        (F.first("wanted") - F.coalesce(F.max(F.when(F.col("sum") <= F.col("wanted"), F.col("sum"))), F.first("before"))).alias("missing"),
    )
    none = F.array().cast("array<long>")
    ends = bounded_broadcast(tables.stored(ends.withColumn("closing", none), "mix-ends"), BROADCAST_SOURCES)
    first = (F.col("slice") < F.col("last")) | ((F.col("slice") == F.col("last")) & F.coalesce(place <= F.col("end"), F.lit(False)))
    inside = first | F.array_contains("closing", F.col("row"))
    for _ in range(CLOSING):
        open_rows = ranked.where("slice is not null").alias("a").join(ends.alias("b"), same).select("a.*", "last", "end", "missing", "closing").where(~inside)
        fit = F.abs(F.col("size") - F.col("missing"))
        nearest = open_rows.where(fit < F.abs("missing")).groupBy("source").agg(F.min_by(F.struct("row", "size"), F.struct(fit, place)).alias("nearest"))
        found = ends.alias("a").join(nearest.alias("b"), same, "left").select("a.*", "nearest")
        more = F.when(F.col("nearest").isNotNull(), F.array("nearest.row")).otherwise(none)
        closed = found.select("source", "last", "end", (F.col("missing") - F.coalesce("nearest.size", F.lit(0))).alias("missing"), F.concat("closing", more).alias("closing"))
        ends = bounded_broadcast(tables.stored(closed, "mix-ends"), BROADCAST_SOURCES)

    copies = F.col("certain") + F.when(F.col("slice").isNotNull() & F.coalesce(inside, F.lit(False)), 1).otherwise(0)
    joined = ranked.alias("a").join(ends.alias("b"), same, "left").select("a.*", "last", "end", "closing")
    return joined.select("id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that enter a mix of all sources."""
    found = mix(tables.read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
