"""Stages of the corpus pipeline over small rows: what each one drops, and what it leaves alone."""

import corpus_pipeline

PASSAGE = "the quick brown fox jumps over the lazy dog while twelve grey geese fly south"
SCHEMA = "doc_id long, text string, n_chars long, note string"


def documents(spark, texts):
    rows = [(i, x, None if x is None else len(x), "n") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)  # one row comes twice


def test_benchmark_passages_go_but_short_answers_stay(spark, tmp_dir):
    items = [("a", PASSAGE.upper()), ("b", "Yes"), ("c", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = documents(spark, ["yes, it is", None, "", f"See: {PASSAGE}, it says.", "a fox jumps"])
    out = corpus_pipeline.drop_contaminated(spark, docs, tmp_dir)
    assert out.columns == docs.columns
    assert sorted(x.doc_id for x in out.collect()) == [0, 0, 1, 2, 4]
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), tmp_dir).count() == 0


def test_repeated_passages_go(spark):
    passage = "first line\nsecond line\nthird line"
    docs = documents(spark, [f"top\n{passage}", None, "", f"{passage}\nend", passage])
    out = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    kept = [(0, f"top\n{passage}", 37), (1, None, None), (2, "", 0), (3, "end", 3)]
    assert sorted({tuple(x[:3]) for x in out.collect()}) == kept
    assert out.count() == 5
