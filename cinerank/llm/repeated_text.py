"""Remove long passages that occur more than once, wherever they start."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import slices
from cinerank.storage import materialize

#: Names with more occurrences are compared by further names, which any number of tasks can share.
COMPARED = 20_000

#: Bytes of joined texts that are hashed at one time; longer texts are taken in overlapping stretches.
STRETCH = 4 << 20


def sliding(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    done = 1
    while 2 * done <= width:
        values = combine(values[:-done], values[done:])
        done *= 2
    return combine(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def sample_places(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places of joined texts (their last bytes before ``ends``), and a hash of the ``gram`` bytes there.

    A place is sampled when its hash is the smallest in some stretch of ``length``
    bytes of its text.  Equal stretches thus have a sampled place in common, as with
    a difference cover, at about two places per ``length - gram`` bytes.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    done = 1
    while done < gram:
        hashes = hashes[:-done] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[done:]
        hashes ^= hashes >> np.uint64(31)
        done *= 2
    hashes = hashes * np.uint64(0x165667B19E3779F9) | np.uint64(1)
    width = length - gram + 1
    smallest = sliding(np.minimum, hashes, width)
    left = np.repeat(ends, np.diff(ends, prepend=0))[: len(smallest)] - np.arange(len(smallest))
    smallest[left < length] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero(sliding(np.maximum, padded, width) == hashes)
    return places, hashes[places]


def all_sample_places(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """``sample_places``, a stretch at a time: each stretch of ``length`` bytes lies whole in one of them."""
    found = []
    for start in range(0, len(data), STRETCH):
        part = data[start : start + STRETCH + length - 1]
        inside = np.append(ends[(ends > start) & (ends < start + len(part))], start + len(part)) - start
        places, names = sample_places(part, inside, length, gram)
        found.append((places + start, names))
    places, first = np.unique(np.concatenate([p for p, _ in found] or [np.empty(0, np.int64)]), return_index=True)
    return places, np.concatenate([n for _, n in found] or [np.empty(0, np.uint64)])[first]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length``-byte string of some bytes."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    done = 1
    while done < length:
        # The last step joins two overlapping halves.
        step = min(done, length - done)
        hashes = hashes[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + (hashes[step:] ^ hashes[step:] >> np.uint64(29))
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x165667B19E3779F9)
        done += step
    return hashes ^ hashes >> np.uint64(31)


def common_start(a: bytes, b: bytes) -> int:
    """The number of bytes with which both begin."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle
    return low


def reaches(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far repeats of at least ``length`` bytes reach to both sides of a place, for each of its occurrences.

    ``before`` runs backwards from the place.  Occurrences in order of ``before`` form
    nested groups that share ever more bytes there.  Each group is put in order of
    what follows, where neighbours have the longest common text.
    """
    n = len(after)
    rank = [0] * n
    for r, i in enumerate(sorted(range(n), key=after.__getitem__)):
        rank[i] = r
    order = sorted(range(n), key=before.__getitem__)
    shared = [common_start(before[i], before[j]) for i, j in zip(order, order[1:])]
    found = [(0, 0)] * n
    groups = [(0, n)]
    while groups:
        start, stop = groups.pop()
        left = min(shared[start : stop - 1])
        members = sorted(order[start:stop], key=rank.__getitem__)
        for i, j in zip(members, members[1:]):
            right = common_start(after[i], after[j])
            if left + right >= length:
                for k in (i, j):
                    found[k] = max(found[k][0], left), max(found[k][1], right)
        for k in range(start, stop - 1):
            if shared[k] == left:
                if k - start:
                    groups.append((start, k + 1))
                start = k + 1
        if stop - start > 1:
            groups.append((start, stop))
    return found


def window_hashes(texts: list[bytes], places: list[int], lefts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``width`` bytes that start ``lefts`` bytes before a place of each text: the text's number, left and hash.

    Strings that reach beyond a text are left out.
    """
    found = []
    for i, (text, place, left) in enumerate(zip(texts, places, lefts)):
        left = left[(left <= place) & (place - left + width <= len(text))]
        if len(left):
            first = place - int(left.max())
            stop = place - int(left.min()) + width
            hashes = string_hashes(np.frombuffer(text, np.uint8)[first:stop], width)
            found.append((np.full(len(left), i), left, hashes[place - left - first]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def merge_join(rows: DataFrame, others: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """A join that never broadcasts.

    Strings around common places repeat so much that millions of rows take a few MB as
    files.  Going by that size, Spark would send them all through the driver's memory.
    """
    return rows.join(others.hint("merge"), by, how)


def remove_repeats(docs: DataFrame, length: int = 400, compared: int = COMPARED) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    Works on the UTF-8 bytes of ``docs`` (doc_id, text; null text: empty).  Repeats may
    overlap, may lie in one text, and are judged on the input; they never cross
    texts.  Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (the remaining bytes).  Other columns are ignored; repeated rows are
    separate texts and hence repeats of each other.

    The suffixes to compare are sampled like a difference cover: every string of ``length``
    bytes holds a sampled place, at the same offset wherever the string occurs.  Sampled places get
    names by their first bytes, and those whose name occurs once are done.  Places
    with the same ``length`` bytes on both sides are settled together, and a run of such places
    is one row.  For the others, the order of what precedes and follows them tells how far
    neighbours agree.

    A name with more than ``compared`` occurrences doesn't go to one task for this.  Its places
    are named again by what surrounds them: first by every ``step``-th string that holds them, a little shorter
    than ``length``, since one that occurs once rules out all strings around it; then by
    whole strings, next to the outermost shared ones first.  Only where these turn out
    unshared do the inner ones follow.
    """
    gram = 1 << (length // 2).bit_length() - 1
    step = max(1, length // 25)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in slices(batches, limit=1 << 20):
            coded = [t.encode() for t in batch["text"].to_pylist()]
            data, ends = b"".join(coded), np.cumsum([len(t) for t in coded])
            places, names = all_sample_places(np.frombuffer(data, np.uint8), ends, length, gram)
            rows = np.searchsorted(ends, places, "right")
            own = places - np.concatenate([[0], ends])[rows]
            found = (xxh3_64_intdigest(coded[r][max(0, p - length) : p + length], min(p, length)) for r, p in zip(rows.tolist(), own.tolist()))
            contexts = np.fromiter(found, np.uint64, len(own))
            # Neighbours with equal surroundings, as in a long run of one character, are one row.
            first = np.ones(len(own), bool)
            first[1:] = (np.diff(places) > 1) | (np.diff(rows) > 0) | (names[1:] != names[:-1]) | (contexts[1:] != contexts[:-1])
            at = np.flatnonzero(first)
            runs, of = np.diff(at, append=len(own)), pa.array(rows[at])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), batch["key"].take(of), *map(pa.array, (own[at], runs, names[at].view(np.int64), contexts[at].view(np.int64)))],
                ["doc_id", "key", "place", "run", "name", "context"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            found = []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                data = text.encode()
                found += [(p["name"], p["context"], p["common"], min(p["place"], length), data[max(0, p["place"] - length) : p["place"] + length]) for p in places]
            kinds = pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], ["name", "context", "common", "place", "around"])

    def hashed(width: int, lefts):
        """A task's function that names the strings of ``width`` bytes around places; ``lefts`` says where they start."""

        def name_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "around", limit=1 << 20):
                row, left, string = window_hashes(batch["around"].to_pylist(), batch["place"].to_pylist(), lefts(batch), width)
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays([batch["name"].take(at), batch["context"].take(at), pa.array(left), pa.array(string.view(np.int64))], ["name", "context", "left", "string"])

        return name_strings

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("name", "context", "place", "around"))))
        done = []
        for name, group in groupby(rows, lambda r: r[0]):
            _, contexts, places, around = zip(*group)
            before, after = [a[:p][::-1] for a, p in zip(around, places)], [a[p:] for a, p in zip(around, places)]
            done += [(name, c, *reach) for c, reach in zip(contexts, reaches(before, after, length)) if reach[1]]
            if len(done) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*done)], reach_names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*done)], reach_names)

    place = ["name", "context"]
    reach_names = [*place, "left", "right"]
    # A string holds the place's name, so it starts at most this many bytes before it.
    coarse = np.arange(0, length - gram + 1, step)
    fine = lambda batch: [np.unique(np.minimum(np.add.outer(np.array(b), np.arange(step)), length - gram)) for b in batch["blocks"].to_pylist()]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
                last = -1
                for start, stop in sorted((max(0, s["start"]), min(s["stop"], len(data))) for s in spans or ()):
                    runs += start > last
                    last = max(last, stop)
                    if stop > at:
                        kept.append(data[at:start])
                        removed += stop - max(start, at)
                        at = stop
                kept.append(data[at:])
                out.append((len(data), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def reach_of_common(around: DataFrame) -> DataFrame:
        """How far repeats reach around places of common names."""
        strings = "name long, context long, left long, string long"

        def shared(rows: DataFrame) -> DataFrame:
            """Rows whose string occurs around another place too, at the same offset."""
            by = ["name", "left", "string"]
            return merge_join(rows, rows.groupBy(by).count().where("count > 1").select(by), by)

        parts = materialize(shared(materialize(around.mapInArrow(hashed(length - step + 1, lambda batch: [coarse] * batch.num_rows), strings), "string_parts")), "shared_parts")
        ends = parts.groupBy(place).agg(F.min("left").alias("low"), F.max("left").alias("high"))

        def whole_strings(asked: DataFrame) -> DataFrame:
            """Shared strings that hold any of the ``asked`` parts, wherever these occur."""
            blocks = merge_join(parts, asked.select("name", "left", "string").distinct(), ["name", "left", "string"]).groupBy(place).agg(F.collect_set("left").alias("blocks"))
            found = materialize(merge_join(around, blocks, place).mapInArrow(hashed(length, fine), strings), "whole_strings")
            return materialize(shared(found).select("name", "context", "left"), "shared_strings")

        outer = whole_strings(merge_join(parts, ends, place).where("left = low OR left = high"))
        reached = outer.groupBy(place).agg(F.min("left").alias("least"), F.max("left").alias("most"))
        known = (F.col("least") < F.col("low") + step) & (F.col("most") >= F.col("high"))
        unsure = merge_join(ends, reached, place, "left").where(~F.coalesce(known, F.lit(False))).where("low < high").select(place)
        inner = whole_strings(merge_join(parts, unsure, place))
        return outer.unionByName(inner).select("name", "context", "left", (length - F.col("left")).alias("right"))

    of_doc = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    sampled = materialize(
        texts.where(F.octet_length("text") >= length).mapInArrow(sample, f"{of_doc}, key long, place long, run long, name long, context long"), "sampled_places"
    )
    names = sampled.groupBy("name").agg(F.sum("run").alias("places"), (F.min("context") < F.max("context")).alias("differ")).where("places > 1")
    classes = materialize(
        sampled.groupBy("name", "context").agg(F.sum("run").alias("times"), F.min(F.struct("doc_id", "key", "place")).alias("one")).join(names, "name"),
        "repeated_places",
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key"))

    # The bytes around one place of each class that has to be compared.
    asked = classes.where("differ").withColumn("common", F.col("places") > compared)
    wanted = asked.groupBy(F.col("one.doc_id").alias("of_doc"), F.col("one.key").alias("of_key")).agg(
        F.collect_list(F.struct("one.place", "name", "context", "common")).alias("places")
    )
    around = texts.join(wanted, same).select("text", "places").mapInArrow(cut, "name long, context long, common boolean, place long, around binary")
    any_common = not asked.where("common").isEmpty()
    if any_common:
        # Both ways to compare read them, so that the texts are shuffled once.
        around = materialize(around, "place_surroundings", "zstd")
    few = around.where("NOT common").drop("common")
    reach = few.repartition("name").sortWithinPartitions("name").mapInArrow(compare, "name long, context long, left long, right long")
    if any_common:
        reach = reach.unionByName(reach_of_common(around.where("common").drop("common")))
    settled = classes.where("times > 1").select("name", "context", F.lit(length).cast("long").alias("left"), F.lit(length).cast("long").alias("right"))
    reach = materialize(reach.unionByName(settled).groupBy(place).agg(F.max("left").alias("left"), F.max("right").alias("right")), "repeat_reaches")
    spans = (
        sampled.join(reach, place)
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key"))
        .agg(F.collect_set(F.struct((F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("run") - 1 + F.col("right")).alias("stop"))).alias("spans"))
    )
    return texts.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(remove, f"{of_doc}, n_bytes long, n_removed long, n_spans long, kept binary")
