"""Exact and near duplicates, repeated lines and repeated strings against plain counting."""

import hashlib
import random

import numpy as np
import pytest

from tripflow.llm import components, exact_dedup, line_dedup, repeated_text, simhash

SCHEMA = "doc_id long, text string, id string, kept string, row string"


def frame(spark, rows):
    """Documents with extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [(1, None), (2, ""), (3, "Same TEXT"), (3, "Same TEXT"), (None, "same text"), (4, "ÄB"), (5, "äB"), (6, "  ")]


def expected_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    out = []
    for i, text in rows:
        ids = groups[(text or "").encode().lower()]
        out.append((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256((text or "").encode().lower()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("prints", [exact_dedup.fingerprint, len], ids=["fingerprints", "colliding fingerprints"])
def test_exact_groups(spark, prints):
    rng = random.Random(1)
    long = words(rng, 60_000)
    rows = [*ODD, (7, long), (8, long), (9, long[:-1] + "!"), *((10 + i, "copy") for i in range(50))]
    found = exact_dedup.duplicate_groups(frame(spark, rows), prints=prints, chunk=1000 if prints is len else exact_dedup.CHUNK_BYTES).collect()
    assert sorted(((x.id, x.keep_id, x.group_size, x.sha256) for x in found), key=str) == expected_groups(rows)
    assert sum(x.kept for x in found) == len({x.sha256 for x in found})


def test_fingerprints_combine():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 256, 10_000).astype(np.uint8)
    whole = exact_dedup.fingerprint(text)
    assert whole == exact_dedup.fingerprint(text, chunk=64) == exact_dedup.fingerprint(text, chunk=4096)
    left, right = (exact_dedup.fingerprint(x) for x in (text[:3333], text[3333:]))
    split = lambda x: (x >> 31, x & exact_dedup.PRIME)
    assert split(whole) == tuple(exact_dedup.combine(a, b, 6667, base) for a, b, base in zip(split(left), split(right), exact_dedup.BASES, strict=True))


def test_codewords_of_near_segments_meet():
    rng = np.random.default_rng(3)
    segments = rng.integers(0, 1 << 23, 3000)
    for bit in [None, *range(23)]:
        other = segments if bit is None else segments ^ (1 << bit)
        assert (simhash.codewords(segments)[:, :1] == simhash.codewords(other)).any(axis=1).all()


def test_links_within_three_bits(spark):
    rng = random.Random(4)
    prints = [0, *(rng.getrandbits(64) for _ in range(60))]
    for x in list(prints):
        for bits in (1, 2, 3, 4):
            prints.append(x ^ sum(1 << b for b in rng.sample(range(64), bits)))
    distinct = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in set(prints)], "fingerprint long")
    near = distinct.mapInArrow(simhash._keys(False), "key int, one long")
    wide = distinct.mapInArrow(simhash._keys(True), "key int, two long")
    met = {(a & (1 << 64) - 1, b & (1 << 64) - 1) for _, a, b in near.join(wide, "key").collect()}
    for a in set(prints):
        for b in set(prints):
            assert (a ^ b).bit_count() > 3 or (a, b) in met


def test_keys_of_links_are_not_broadcast(spark):
    # There are dozens of keys for each fingerprint, so the driver can't hold them where it can hold the fingerprints.
    found = simhash.links(spark.createDataFrame([(0,), (1,), (1 << 40,)], "fingerprint long"))
    assert {(x.one, x.two) for x in found.collect()} == {(0, 1), (0, 1 << 40), (1, 1 << 40)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates(spark):
    rng = random.Random(5)
    base = words(rng, 2000).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (100, 900)]
    rows = [*ODD, (20, " ".join(base)), (21, near[0]), (22, near[1]), (23, words(rng, 2000)), (24, "two words"), (25, "Two\twords")]
    found = {}
    for x in simhash.near_duplicates(frame(spark, rows)).collect():
        found.setdefault(x.id, []).append((x.fingerprint & (1 << 64) - 1, x.component_id))
    for i, text in rows:
        assert simhash.fingerprint((text or "").encode()) in [x for x, _ in found[i]]
    label = {f: f for x in found.values() for f, _ in x}
    for _ in label:
        for a in label:
            label[a] = min(label[b] for b in label if (a ^ b).bit_count() <= 3)
    for i, marks in found.items():
        for mark, component in marks:
            ids = [j for j, x in found.items() for f, _ in x if label[f] == label[mark] and j is not None]
            assert component == min(ids), i
    kept = simhash.one_of_each(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "kept", "row"]
    assert kept.count() == len({label[f] for x in found.values() for f, _ in x})


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = dict(components.connected(links).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_lines(spark):
    passage = "one\n  two  \n\nthree\nfour"
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd"), (3, "one\ntwo"), (4, None), (5, ""), (6, "x\nx\nx\nx\nx"), (2, f"c\n{passage}\nd")]
    out = line_dedup.remove_repeated_lines(frame(spark, rows), removed_col="n")
    assert out.columns == ["doc_id", "text", "id", "kept", "row", "n"]
    found = sorted({(x.doc_id, x.text, x.n) for x in out.collect()}, key=str)
    assert found == sorted([(1, rows[0][1], 0), (2, "c\nd", 4), (3, "one\ntwo", 0), (4, None, 0), (5, "", 0), (6, "x", 4)], key=str)
    assert out.count() == len(rows)


def without_repeated_words(rows, length):
    seen = set()
    for i, text in sorted(rows):
        found, gone = text.split(), set()
        for at in range(len(found) - length + 1):
            window = tuple(found[at : at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        yield i, " ".join(x for at, x in enumerate(found) if at not in gone)


def test_repeated_words_within_lines(spark):
    rng = random.Random(8)
    shared = [words(rng, n) for n in (50, 51, 52, 70, 200)]
    rows = [(i, " ".join([words(rng, rng.randrange(40)), shared[i % 5], words(rng, rng.randrange(1, 9)), rng.choice(shared)[rng.randrange(9) :], "end"])) for i in range(60)]
    rows += [(60, "a " * 99 + "a"), (61, rows[4][1]), (62, shared[4].replace(" ", "\n", 1))]
    out = line_dedup.remove_repeated_lines(frame(spark, rows), removed_col="n").collect()
    assert {x.doc_id: " ".join(x.text.split()) for x in out} == dict(without_repeated_words(rows, 51))
    passage = words(rng, 51)
    rows = [(1, f"First. {passage} More."), (2, f"Other  words. {passage}\n\nand a line"), (3, passage)]
    out = line_dedup.remove_repeated_lines(frame(spark, rows), removed_col="n").collect()
    assert sorted((x.doc_id, x.text, x.n) for x in out) == [(1, rows[0][1], 0), (2, "Other  words.\n\nand a line", 1), (3, "", 1)]


def brute_removal(texts, length):
    starts = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            starts[text[i : i + length]] = starts.get(text[i : i + length], 0) + 1
    for text in texts:
        covered = set()
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                covered.update(range(i, i + length))
        yield bytes(x for i, x in enumerate(text) if i not in covered), len(covered), sum(i - 1 not in covered for i in covered)


def test_repeated_strings(spark):
    rng = random.Random(6)
    shared = [words(rng, n) for n in (10, 12, 15, 30, 80)]
    rows = [*ODD, (30, "ab" * 100), (31, "é" * 90)]
    for i in range(60):
        parts = [words(rng, rng.randrange(30)), rng.choice(shared), words(rng, rng.randrange(5)), rng.choice(shared)[rng.randrange(9) :]]
        rows.append((100 + i, " ".join(parts)))
    rows += rows[-3:]
    df = spark.createDataFrame([(*x, "a", "b", "c") for x in rows], "doc_id long, text string, spans string, kept string, key string")
    out = repeated_text.remove_repeated_strings(df, length=56, spacing=16).collect()
    assert {(x.spans, x.key) for x in out} == {("a", "c")}
    expected = brute_removal([(t or "").encode() for _, t in rows], 56)
    assert sorted((str(i), *x) for (i, _), x in zip(rows, expected, strict=True)) == sorted((str(x.doc_id), bytes(x.kept), x.n_removed, x.n_spans) for x in out)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert repeated_text.remove_repeated_strings(none.select("doc_id", "text")).count() == 0
