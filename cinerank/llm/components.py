"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.storage import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``node, least``: the smallest end of all links of a node, itself included; written so that joins can split hot nodes."""
    return materialize(links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "smallest")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: every node of ``links`` (columns a, b) with the smallest node that it reaches.

    Alternates the large-star and small-star steps, each of which ties a node's
    neighbours to the smallest of them, until nothing changes.  That takes a number
    of steps that grows with the logarithm of the longest path, keeps the number of
    links from growing, and works on any ordered type.  Nulls and self-links are
    ignored; no links give no rows.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    seen = None
    while True:
        # Large star: larger neighbours go to the smallest neighbour.
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = materialize(
            both.where("other > node").join(_smallest_neighbour(both), "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct(), "large_star",
        )
        # Small star: smaller neighbours and the node itself go to the smallest neighbour.
        tied = edges.join(_smallest_neighbour(edges), "node")
        edges = materialize(
            tied.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(tied.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct(), "small_star",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select("node", F.col("other").alias("root"))
        seen = state
