"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import exact_dedup, mixing, simhash
from cinerank.llm.chunk_encoding import decode_ids, encode_texts
from cinerank.llm.decontamination import benchmark_leaks
from cinerank.llm.lattice_model import score_texts
from cinerank.llm.repeated_text import remove_repeats
from cinerank.llm.target_resampling import resample_to_target
from cinerank.llm.token_counts import count_tokens
from cinerank.llm.token_files import read_token_files, token_digests, write_token_files
from cinerank.llm.toxicity import fit_toxicity, score_toxicity
from cinerank.storage import fresh_dir, shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 3, 1, 2 and 150% of all words.

    Good documents by ``labels.quality`` are drawn first: they weigh 2, bad ones 0.5
    and documents without a label 1.
    """
    quality = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.when(F.max("quality") == 1, 2.0).when(F.max("quality") == 0, 0.5).otherwise(1.0).alias("quality"))
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), [3, 1, 2], share=1.5, max_epochs=2, quality=quality)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, white space aside."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under models learned from six sevenths of them, one per language."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    model_path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    scored = score_texts(_table(spark, data_dir, "documents"), ~held_out, model_path, kind=F.col("lang"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and return each document's place and digest."""
    path = fresh_dir(f"{shared_root(spark)}/cinerank/token_files", "documents")
    write_token_files(_table(spark, data_dir, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    return token_digests(read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from three quarters of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = _table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model).select("row.doc_id", "score", "n_words", "passages")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_words", F.size("passages").alias("n_passages"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains, numbers, names and units aside."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur twice."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents that resembles the benchmark texts most, drawn by importance."""
    return resample_to_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level token ids, and the digest of the text they decode to."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    read = decode_ids(encode_texts(_table(spark, data_dir, "documents"), path), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
