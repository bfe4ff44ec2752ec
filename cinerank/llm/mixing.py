"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.text import WORD
from cinerank.storage import materialize


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """A token target for every source: ``source, source_size, target``.

    ``sizes`` has one row per source (source, source_size).  Sources in code point
    order, null last, weigh ``weights`` in turn and share ``share`` times all sizes.
    No target exceeds ``max_epochs`` times its source's size; what is cut off goes to
    the others by weight.  All targets then lie at one common level times their
    weight or at their cap, so the level follows from running sums over the sources
    ordered by the level at which each reaches its cap.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(position, F.lit(len(weights))).cast("int") + 1)
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open_weight"))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    # Without such a level the budget exceeds what all sources may give.
    target = F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    max_epochs: float = 2.0,
    quality: DataFrame | None = None,
    seed: int = 0,
    key_ranges: int = 4096,
) -> DataFrame:
    """How often the mix takes each document, and how many words that makes.

    A document's size is its number of words (null text: 0).  Every source first
    gives as many complete epochs as fit its target.  The rest is drawn by
    Efraimidis-Spirakis sampling: each document gets the key ``-ln(u) / quality``,
    with ``u`` from a hash of its id, and documents are taken in key order until
    their running sum of words is nearest to the rest.  Reruns give the same mix.

    Keys are cut into ``key_ranges`` ranges.  Sums per range tell which ranges are
    taken whole; only the one range that holds the end of the budget is sorted, so a
    source with most of all documents is never sorted in one task.

    ``quality`` has one row per known document (doc_id, quality; at least 1e-6 is
    used); the others have quality 1.  Columns: doc_id, source, size, source_size,
    target, epochs, taken.  Repeated ids are separate documents with equal keys.
    """
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    sized = sized.withColumn("quality", F.lit(1.0)) if quality is None else sized.join(quality.select("doc_id", "quality"), "doc_id", "left")
    worth = F.greatest(F.coalesce("quality", F.lit(1.0)).cast("double"), F.lit(1e-6))
    keyed = sized.select("doc_id", "source", "size", (-F.log(u) / worth).alias("key"))
    key_range = F.floor(F.col("key") / (F.col("key") + 1) * key_ranges)
    keyed = materialize(keyed.withColumn("key_range", key_range), "mix_keys")

    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (
        source_targets(sizes, weights, share, max_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "of_source")
    )
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keyed.groupBy("source", "key_range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    )
    last = (
        ranges.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .where("before < rest")
        .groupBy("source")
        .agg(F.max_by(F.struct("key_range", "before"), "key_range").alias("last"))
        .withColumnRenamed("source", "last_source")
    )
    plan = materialize(
        targets.join(last, F.col("of_source").eqNullSafe(F.col("last_source")), "left").select(
            "of_source", "source_size", "target", "whole", "rest",
            F.coalesce("last.key_range", F.lit(-1)).alias("last_range"), F.coalesce("last.before", F.lit(0)).alias("before"),
        ),
        "mix_targets",
    )
    planned = keyed.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    at_end = planned.where("key_range = last_range").withColumn("drawn", (middle <= F.col("rest")).cast("long"))
    others = planned.where("key_range <> last_range").withColumn("drawn", (F.col("key_range") < F.col("last_range")).cast("long"))
    epochs = F.col("whole") + F.col("drawn")
    return others.unionByName(at_end).select(
        "doc_id", "source", "size", "source_size", "target", epochs.alias("epochs"), (epochs * F.col("size")).alias("taken")
    )
