"""Mixes against the shares they should reach."""

import random
from collections import defaultdict

import pytest

from tripflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"


def shares(words, weights=(5, 2, 1), most=3):
    """What each source gets: limited sources stay at their limit, the others share the rest by weight."""
    order = sorted(words, key=lambda x: (x is None, (x or "").encode()))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    full = set()
    while True:
        left = sum(words.values()) - sum(most * words[x] for x in full)
        open_sources = [x for x in words if x not in full]
        share = left / max(1, sum(weight[x] for x in open_sources))
        above = {x for x in open_sources if weight[x] * share > most * words[x]}
        if not above:
            return {x: most * words[x] if x in full else weight[x] * share for x in words}
        full |= above


@pytest.mark.parametrize("preference", [0.0, 0.25, 1.5])
def test_sources_reach_their_targets(spark, preference):
    rng = random.Random(1)
    sources = ["hot"] * 20 + ["b", "é", "Z", "tiny", None]
    rows = [(i, " ".join(["w"] * rng.choice([1, 3, 20, 90, 400])), rng.choice(sources) if i % 500 else "small", "x", "y") for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(df, preference=preference).collect()
    assert len(found) == len(rows)
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for x in found:
        assert 0 <= x.copies <= 3
        words[x.source] += x.size
        taken[x.source] += x.size * x.copies
        target[x.source] = x.target
    assert {x.source: x.source_size for x in found} == words
    assert target == pytest.approx(shares(words))
    for source, goal in target.items():
        assert abs(taken[source] - goal) <= max(3, 0.01 * goal), source
    again = mixing.mix(df.repartition(11), preference=preference).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "w " * (1 if i % 2 else 256), "a" if i % 4 < 2 else "b", "x", "y") for i in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    mean = found.groupby(["source", "size"]).copies.mean()
    assert mean["b", 256] / mean["b", 1] == pytest.approx(4, rel=0.25)


def test_odd_rows(spark):
    rows = [(1, None, None, "x", "y"), (2, "", "a", "x", "y"), (3, " \t", "a", "x", "y"), (4, "one", "a", None, None), (4, "one", "a", None, None), (None, "two words", None, "x", "y")]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(x.id), x.size, x.source_size) for x in found) == [("1", 0, 2), ("2", 0, 2), ("3", 0, 2), ("4", 1, 2), ("4", 1, 2), ("None", 2, 2)]
    assert all(x.copies == 0 for x in found if not x.size)
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mixing.mix(spark.createDataFrame(rows[:3], SCHEMA)).collect()
    assert [(x.size, x.target, x.copies) for x in blank] == [(0, 0.0, 0)] * 3
