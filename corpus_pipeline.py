"""Prepare a corpus for training: drop toxic texts, near copies and benchmark leaks, mix sources, write token files.

``run`` reads ``documents`` (doc_id, text, lang, source, n_chars, and any other
columns) and passes it through ``STAGES``.  Each stage takes what its predecessor
kept, written as parquet, and returns the same columns; the last returns one row
per document of the token files.  Rows with the same id stay or go together; rows
without an id are judged for toxicity and mixed, and otherwise stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import decontamination, mixing, simhash, token_files, toxicity
from cinerank.storage import fresh_dir, materialize, shared_root

#: From this probability on, a text counts as toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic by a model learned from ``labels``."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, docs.columns).where(F.col("score") < TOXIC).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near_copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain an item of ``benchmark``."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(materialize(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at weights 3, 1, 2 and 150% of all words; a document that the mix takes twice is there twice."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    quality = labels.groupBy("doc_id").agg(F.when(F.max("quality") == 1, 2.0).when(F.max("quality") == 0, 0.5).otherwise(1.0).alias("quality"))
    mixed = mixing.mix_sources(docs, [3, 1, 2], share=1.5, max_epochs=2, quality=quality)
    taken = materialize(mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("epochs").alias("epochs")).where("epochs > 0"), "taken")
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("epochs").cast("int")))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns each document's place and digest, read back from them."""
    path = fresh_dir(f"{shared_root(spark)}/cinerank/token_files", "corpus")
    token_files.write_token_files(docs, path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    return token_files.token_digests(token_files.read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
