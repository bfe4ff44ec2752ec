"""A trie of conversations: what their beginnings have in common, and what sharing them would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.storage import materialize

ROOT = bytes(16)


def prefix_names(turns: list[bytes]) -> list[bytes]:
    """A name for each beginning of a sequence of ``turns`` (digests of one length), from none to all of them.

    A sequence is cut at half depth again and again.  Each beginning is named after the cut
    above it and the turns since, so beginnings of equal sequences get equal names.
    """
    names = [ROOT]
    for depth in range(1, len(turns) + 1):
        cut = depth & (depth - 1)
        names.append(hashlib.blake2b(names[cut] + b"".join(turns[cut:depth]), digest_size=16).digest())
    return names


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns: array of role and text).

    The root is the empty beginning, which all conversations share.  Members of a node
    are the conversations that start with it.  Columns: conv_id (its smallest member),
    depth (in turns), parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in its subtree, itself included), saved_tokens (code
    points that a cache of its subtree saves: for each node its last text, for every member
    but one) and ends_sha256 (digest of the ids of members that end there, in ascending
    order, joined by commas).

    Tries are put together like a van Emde Boas layout: depths are cut in half down to
    single turns, and all upper tries and lower forests of one size are worked on at once.
    The total of a lower tree is then grafted onto the nodes above its root up to the next cut.  A node
    thus reports once, to log(depth) nodes on average, and not to everything above it.

    Null arrays, roles and texts count as empty.  Repeated rows are members of their own.
    A null conv_id is counted but never named.  Without conversations there is no root.
    One conversation must fit into a row; the ids that end at one node only pass through a task.
    """

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told, out = set(), []

            def add(conv_id, names, sizes):
                for depth, name in enumerate(names):
                    # One member of a node says what lies above it, up to the next cut.
                    above = None if name in told else names[depth & (depth - 1) if depth else 0 : depth]
                    told.add(name)
                    out.append((name, depth, conv_id, sizes[depth - 1] if depth else 0, depth == len(names) - 1, above))

            for conv_id, turns, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "digests", "sizes"))):
                add(conv_id, prefix_names(turns), sizes)
                if len(out) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                    out.clear()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["name"].to_pylist(), b["conv_id"].to_pylist()))
        done = []
        for name, group in groupby(rows, lambda r: r[0]):
            digest, comma = hashlib.sha256(), ""
            for _, conv_id in group:
                digest.update(f"{comma}{conv_id}".encode())
                comma = ","
            done.append((name, digest.hexdigest()))
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["name", "ends_sha256"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["name", "ends_sha256"])

    schema = pa.schema(
        [("name", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("chars", pa.int64()), ("last", pa.bool_()), ("above", pa.list_(pa.binary()))]
    )
    none = F.lit("")
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role = lambda t: F.coalesce(t["role"], none)
    text = lambda t: F.coalesce(t["text"], none)
    digest = lambda t: F.unhex(F.sha2(F.concat(F.char_length(role(t)), F.lit(" "), role(t), text(t)), 256))
    sequences = conversations.select(
        F.col("conv_id").cast("long"), F.transform(turns, digest).alias("digests"), F.transform(turns, lambda t: F.char_length(text(t)).cast("long")).alias("sizes")
    )
    members = materialize(
        sequences.mapInArrow(beginnings, "name binary, depth long, conv_id long, chars long, last boolean, above array<binary>"), "conversation_beginnings"
    )
    nodes = materialize(
        members.groupBy("name").agg(
            F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.count_if("last").alias("n_ends"), F.max("chars").alias("chars"), F.max("above").alias("above"),
        ),
        "trie_nodes",
    )

    own = nodes.select(
        "name", "depth", "above",
        # All members of a leaf end there.
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    totals, height = own, nodes.agg(F.max("depth")).first()[0] or 0
    size = 1
    while size <= height:
        # Roots of lower trees of this size: what is below them in their tree has been added.
        roots = totals.where(F.pmod("depth", F.lit(2 * size)) == size).groupBy("name", "depth").agg(F.max("above").alias("above"), *sums)
        grafted = roots.select(F.posexplode("above").alias("place", "name"), (F.col("depth") - size).alias("cut"), "n_leaves", "saved_tokens")
        grafted = grafted.groupBy("name", (F.col("cut") + F.col("place")).alias("depth")).agg(*sums)
        totals = totals.unionByName(materialize(grafted, "grafted_totals"), allowMissingColumns=True)
        size *= 2

    ends = members.where("last AND conv_id IS NOT NULL").select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    ends = ends.mapInArrow(digest_ends, "name binary, ends_sha256 string")
    parent = F.element_at("above", -1)
    children = nodes.where("depth > 0").groupBy(parent.alias("name")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    described = (
        nodes.withColumn("parent", F.when(F.col("depth") > 0, parent))
        .join(totals.groupBy("name").agg(*sums), "name").join(children, "name", "left").join(ends, "name", "left").join(parents, "parent", "left")
    )
    return described.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(none, 256)).alias("ends_sha256"),
    )
