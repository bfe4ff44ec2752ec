"""Exact duplicates found by sorting the contents of all texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import SPACES
from cinerank.storage import materialize


#: Characters of a text that the sampled splitters see.
START = 64


def exact_duplicates(docs: DataFrame, parts: int = 64) -> DataFrame:
    """One row per document: the id that stays for its text, the group's size and the text's digest.

    Texts are equal when identical after each run of ASCII white space became one
    space; null counts as empty.  Of equal texts the smallest ``doc_id`` stays.

    Sampled splitters deal the normalised texts out by ranges of their first characters and a
    hash, an external sort puts equal texts next to each other, and one pass compares neighbours in full.  The
    documents of one text are spread over ``parts`` runs, so thousands of copies of a
    long text don't meet in one task; the few runs of a repeated text are then
    merged under its SHA-256.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  Other columns of
    ``docs`` are ignored.  A null ``doc_id`` stays only when its text has no other.
    """
    texts = docs.select(
        "doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ").alias("content")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")
    # The splitters are sampled on the driver, so they hold no whole texts.
    order = ["start", "hash", "part"]
    # first(content) makes the aggregate follow the sort instead of hashing whole texts.
    runs = (
        texts.select("doc_id", "content", part, F.substring("content", 1, START).alias("start"), F.xxhash64("content").alias("hash"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "content")
        .groupBy(*order, "content")
        .agg(F.first("content").alias("text"), F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "first_id", "size")
    )
    repeated = materialize(
        runs.groupBy("text_sha256")
        .agg(F.min("first_id").alias("first_id"), F.sum("size").alias("size"))
        .where("size > 1"),
        "repeated_texts",
    )
    keep = F.coalesce("first_id", "doc_id")
    return (
        texts.select("doc_id", F.sha2("content", 256).alias("text_sha256"))
        .join(repeated, "text_sha256", "left")
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            keep.eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )
