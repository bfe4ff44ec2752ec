"""Near-duplicates by SimHash: fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.text import slices, split_words
from cinerank.storage import materialize

#: Fingerprints have 64 bits in four blocks of 16.
BLOCK = 16
BLOCKS = 4
#: The largest number of differing bits that two linked fingerprints may have.
RADIUS = 3


def _majority(hashes: np.ndarray, step: int = 1 << 16) -> int:
    """The 64 bits that are set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[i : i + step].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every row.

    Words are runs without ASCII white space, A-Z lower-cased.  Each run of
    ``shingle`` words, joined by single spaces, is hashed with XXH64; a bit of the
    fingerprint is set when it is set in over half of the hashes, repeats included.
    A text with fewer words is one shingle; without words the fingerprint is zero.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in slices(batches):
            rows, words = split_words(batch["text"], lower=True)
            data = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer().to_pybytes() if len(words) else b""
            ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            found = np.zeros(batch.num_rows, np.uint64)
            for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if lo < hi:
                    width = min(shingle, hi - lo)
                    spans = zip(starts[lo : hi - width + 1].tolist(), ends[lo + width - 1 : hi].tolist())
                    found[i] = _majority(np.array([xxh64_intdigest(data[a:b], seed) for a, b in spans], np.uint64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _without_block(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The 48 bits outside a block, moved together, and the 16 bits inside."""
    low = np.uint64(BLOCK * block)
    below = values & ((np.uint64(1) << low) - np.uint64(1))
    above = (values >> low >> np.uint64(BLOCK)) << low
    return above | below, (values >> low) & np.uint64(0xFFFF)


def _ball(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under its variants: one block left out, at most one of the other bits flipped."""
    flips = np.concatenate([[0], 1 << np.arange(48, dtype=np.uint64)]).astype(np.uint64)
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            values = batch["fingerprint"].slice(at, 2048).to_numpy().view(np.uint64)
            for block in range(BLOCKS):
                keys = (_without_block(values, block)[0][:, None] ^ flips) | np.uint64(block << 48)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(values, len(flips)).view(np.int64))],
                    ["variant", "fingerprint"],
                )


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints that share a variant, as few as keep all near ones connected.

    Under one variant, fingerprints with the same left-out block differ in at most
    two bits, and those whose blocks differ in one bit in at most three.  Three
    differing bits inside one block are looked up among fingerprints that reach the
    variant without a flip.  The work is in proportion to the rows, not to pairs.
    """
    parts = [(b["variant"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    variants, values = (np.concatenate(x).view(np.uint64) for x in zip(*parts))
    del parts
    order = np.argsort(variants)
    variants, values = variants[order], values[order]
    same = variants[1:] == variants[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    variants, values = variants[shared], values[shared]
    if not len(values):
        return
    inside = np.empty(len(values), np.uint64)
    exact = np.empty(len(values), bool)
    for block in range(BLOCKS):
        own = variants >> np.uint64(48) == block
        outside, inside[own] = _without_block(values[own], block)
        exact[own] = outside == variants[own] & np.uint64((1 << 48) - 1)
    group = np.cumsum(np.concatenate([[0], variants[1:] != variants[:-1]])).astype(np.uint64)
    place = group << np.uint64(BLOCK) | inside
    links = []

    def near(rows: np.ndarray, flips: list[int]) -> None:
        """Link each place among ``rows`` to the places whose left-out bits differ by one of ``flips``."""
        places, first = np.unique(place[rows], return_index=True)
        ids = values[rows][first]
        for flip in flips:
            other = places ^ np.uint64(flip)
            at = np.minimum(np.searchsorted(places, other), len(places) - 1)
            hit = (places[at] == other) & (places < other)
            links.append(np.stack([ids[hit], ids[at[hit]]]))

    order = np.lexsort((values, place))
    tied = place[order][1:] == place[order][:-1]
    links.append(np.stack([values[order][:-1][tied], values[order][1:][tied]]))
    near(np.arange(len(values)), [1 << b for b in range(BLOCK)])
    if np.count_nonzero(exact) > 1:
        rows = np.flatnonzero(exact)
        crowded = np.isin(group[rows], group[rows][1:][group[rows][1:] == group[rows][:-1]])
        if crowded.any():
            near(rows[crowded], [sum(1 << b for b in bits) for bits in combinations(range(BLOCK), 3)])
    a, b = np.concatenate(links, axis=1)
    differ = np.bitwise_count(a ^ b)
    keep = (differ > 0) & (differ <= RADIUS)
    pairs = np.unique(np.stack([a[keep], b[keep]]), axis=1) if keep.any() else np.empty((2, 0), np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x).view(np.int64)) for x in pairs], ["a", "b"])


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of at most three differing bits.

    Meet in the middle: both ends of a link emit what lies within half the distance
    and meet under a common variant.  Three is odd, so one block of 16 bits is left
    out in turn and each end flips at most one of the other 48: 196 rows per distinct
    fingerprint instead of 2,081.  Meetings are verified against the whole
    fingerprints.  A variant can gather 49 * 65,536 fingerprints at most, however
    many documents there are.
    """
    variants = distinct.select("fingerprint").mapInArrow(_ball, "variant long, fingerprint long")
    return variants.repartition("variant").mapInArrow(_meetings, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in three bits or fewer;
    ``component_id`` is the smallest id that a document reaches over links, itself
    included.  Copies share a fingerprint and take part once.  Texts without words
    have fingerprint zero and link like any other.  Other columns are ignored, and
    repeated ids are separate rows.
    """
    marked = materialize(fingerprints(docs, shingle, seed), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(marked.select("fingerprint").distinct())).withColumnRenamed("node", "fingerprint")
    rooted = materialize(
        classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint_roots"
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint_components")
    return marked.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
