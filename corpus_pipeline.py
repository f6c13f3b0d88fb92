"""Clean a text corpus for training and encode it, stage by stage.

``documents`` passes through the stages in order. Each stage is written as Parquet and read
again by the next one, so a failure costs one stage at most and no plan grows with the number
of stages. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, decontaminate, line_dedup, simhash, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.toxicity_model(docs, tables.read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score_col="__toxic").where(F.col("__toxic") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents of which nothing remains go."""
    changed = line_dedup.remove_repeated_lines(docs, removed_col="__removed").where("__removed = 0 or text rlike '\\\\S'")
    return changed.select(*[F.length("text").cast("long").alias(x) if x == "n_chars" else x for x in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, tables.read(spark, data_dir, "benchmark"), least=decontaminate.LEAST_WORDS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document that is left, and a digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    found = bpe.encode_texts(docs, path, decoded=True)
    return found.select(F.col("id").alias("doc_id"), "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
