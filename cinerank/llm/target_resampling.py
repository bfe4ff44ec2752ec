"""Draw the documents that most resemble a target text collection, by the importance of their words."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import slices, split_words
from cinerank.operators.keys import assign_dense_ids
from cinerank.storage import materialize

#: A word in lower-cased text: ASCII digits and letters and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_splitter():
    """A pre-tokenizer that returns the words of a text with their offsets.  It needs no vocabulary."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def run_hashes(texts: pa.Array, splitter, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the text that each run stands in, and the run's CRC-32.

    The words of a run are joined by one space.  Words never reach across white
    space, so each distinct piece between white space is split only once.
    """
    rows, pieces = split_words(texts, lower=True)
    coded = pieces.dictionary_encode()
    listed = coded.dictionary.to_pylist()
    found = splitter.pre_tokenize_str("\n".join(listed))
    words = [word.encode() for word, _ in found]
    # Offsets tell which piece a word stands in.
    piece_ends = np.cumsum([len(piece) + 1 for piece in listed], dtype=np.int64)
    owner = np.searchsorted(piece_ends, np.array([start for _, (start, _) in found], np.int64), "right")
    held = np.bincount(owner, minlength=len(listed))
    codes = coded.indices.to_numpy()
    each = held[codes]
    spots = np.arange(each.sum()) + np.repeat((np.cumsum(held) - held)[codes] - np.cumsum(each) + each, each)
    rows = np.repeat(rows, each)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))[spots]
    yield rows, hashes
    for run in range(2, longest + 1):
        # A checksum goes on from that of the run without its last word.
        steps, back = np.unique(hashes[:-1] << np.uint64(32) | spots[run - 1 :].astype(np.uint64), return_inverse=True)
        longer = (zlib.crc32(b" " + words[s & 0xFFFFFFFF], s >> 32) for s in steps.tolist())
        hashes = np.fromiter(longer, np.uint64, len(steps))[back]
        inside = rows[: len(hashes)] == rows[run - 1 :]
        yield rows[: len(hashes)][inside], hashes[inside]


def text_features(rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, n_features, features`` per row of (doc_id, text); ``features`` holds each feature's bucket."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for batch in slices(batches, limit=16 << 20):
            runs = list(run_hashes(batch["text"], splitter, longest))
            row = np.concatenate([r for r, _ in runs])
            order = np.argsort(row, kind="stable")
            bucket = (np.concatenate([h for _, h in runs]) % np.uint64(buckets)).astype(kind)[order]
            n_features = np.bincount(row, minlength=batch.num_rows)
            ends = np.concatenate([[0], np.cumsum(n_features)]) * kind.itemsize
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(bucket)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.bincount(runs[0][0], minlength=batch.num_rows)), pa.array(n_features), packed.cast(pa.binary())],
                ["doc_id", "n_words", "n_features", "features"],
            )

    return rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        split, "doc_id long, n_words long, n_features long, features binary"
    )


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket.  Tasks count first, and ``buckets`` numbers come back."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Weigh every row of ``docs`` by its likeness to ``target`` and draw ``percent`` % of them without replacement.

    Both tables have doc_id and text.  A text's features are its runs of 1 to
    ``longest`` words, repeats included, hashed into ``buckets``.  A bucket gains as
    much as it is more common in all of ``target`` than in all of ``docs``, and a
    document's weight is the sum over its features.  Adding Gumbel noise to the
    weights and taking the highest scores draws documents in proportion to their
    importance.  The noise comes from ``seed`` and doc_id, so reruns agree.

    Only documents of ``least_words`` words or more take part.  Columns: doc_id,
    n_features, weight, score and rank (1 for the highest score, ties to the smaller
    doc_id; null if not drawn).  Null and empty texts have no features and weight 0.
    Repeated rows are separate documents with equal scores; a null doc_id has its own
    noise and comes first among ties.  Other columns are ignored.
    """
    features = materialize(text_features(docs, longest, buckets), "text_features")
    wanted = text_features(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(packed.as_buffer(), kind)].sum()) for packed in batch["features"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(weights, pa.int64())], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    weighed = features.mapInArrow(weigh, ", ".join(f"{n} long" for n in names))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "target_scores")

    able = scored.where(F.col("n_words") >= least_words).withColumn("behind", -F.col("score"))
    drawn = able.count() * percent // 100
    # Rows equal in all of these columns are interchangeable.
    ranked = assign_dense_ids(able, ["behind", "doc_id", "n_features"], "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))
