"""Join the words of all documents to a table of words, and sum what the table says.

The frequent words of the table go to every task, in a number that a parameter
bounds; most words of a text are among them and are summed where the text is read.
Only the other words are shuffled to the table.  Which words count as frequent
changes the work, never the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import slices, split_words


def word_counts(docs: DataFrame, kinds: int = 0, lower: bool = False) -> DataFrame:
    """``word, times, learned_0, learned_1, ...``: how often each word occurs, and how often in rows of each kind.

    ``docs`` has columns text and learn: the row's kind, from 0 to ``kinds - 1``, or
    null.  Tasks count their own words first.
    """
    names = ["times", *(f"learned_{k}" for k in range(kinds))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=16 << 20):
            learn = pc.fill_null(batch["learn"], -1).to_numpy()
            rows, words = split_words(batch["text"], lower)
            coded = words.dictionary_encode()
            codes, n = coded.indices.to_numpy(), len(coded.dictionary)
            learned = [np.bincount(codes[learn[rows] == k], minlength=n) for k in range(kinds)]
            yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, (np.bincount(codes, minlength=n), *learned))], ["word", *names])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("learn").cast("int"))
    counted = texts.mapInArrow(count, ", ".join(["word string", *(f"{c} long" for c in names)]))
    return counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in names))


def frequent_words(table: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows of ``table`` with the largest ``times``; all rows when there are no more."""
    rows = table.count()
    if rows <= limit:
        return table
    (least,) = table.approxQuantile("times", [1 - limit / rows], 0.1 * limit / rows)
    return table.where(F.col("times") > least)


def sum_over_words(docs: DataFrame, table: DataFrame, values: list[str], lower: bool = False, frequent: int = 200_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_words and the sum of each of ``values`` over its words.

    ``table`` has one row per word (word, times, *values) and holds every word of
    ``docs``.  Repeats count each time.  Repeated ids stay separate rows.
    """
    known = frequent_words(table, frequent).select("word", *values).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(known.combine_chunks())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = shared.value
        listed = near["word"].combine_chunks() if near.num_rows else pa.array([], pa.string())
        worth = [near[v].to_numpy() for v in values]
        for batch in slices(batches):
            rows, words = split_words(batch["text"], lower)
            coded = words.dictionary_encode()
            found = pc.fill_null(pc.index_in(coded.dictionary, value_set=listed), -1).to_numpy()[coded.indices.to_numpy()]
            hit = found >= 0
            n = batch.num_rows
            sums = [np.bincount(rows[hit], w[found[hit]], n).astype(float) for w in worth]
            # The sums so far travel under a key that no word can have: it holds a space.
            ids = batch["row"]
            own = pc.binary_join_element_wise("", ids.cast(pa.string()), " ")
            yield pa.RecordBatch.from_arrays(
                [ids, batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(np.bincount(rows, minlength=n)), own, pa.array(np.zeros(n, np.int64)), *map(pa.array, sums)],
                names,
            )
            pairs = rows[~hit].astype(np.int64) * len(coded.dictionary) + coded.indices.to_numpy()[~hit]
            pairs, times = np.unique(pairs, return_counts=True)
            if len(pairs):
                none, zero = pa.nulls(len(pairs), pa.int64()), pa.array(np.zeros(len(pairs)))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(pairs // len(coded.dictionary))), none, none, none, coded.dictionary.take(pa.array(pairs % len(coded.dictionary))), pa.array(times), *[zero] * len(values)],
                    names,
                )

    names = ["row", "doc_id", "n_bytes", "n_words", "word", "times", *(f"sum_{v}" for v in values)]
    kinds = ["long", "long", "long", "long", "string", "long", *["double"] * len(values)]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = numbered.mapInArrow(look_up, schema).join(table.select("word", *values), "word", "left")
    total = lambda v: F.sum(F.col(f"sum_{v}") + F.col("times") * F.coalesce(v, F.lit(0))).alias(v)
    own = [F.max(c).alias(c) for c in ("doc_id", "n_bytes", "n_words")]
    return found.groupBy("row").agg(*own, *map(total, values)).drop("row")
