"""Find benchmark passages in documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.storage import materialize

#: Marks that are dropped at either end of a word, white space, and what lies between words.
MARKS = ".,;:!?\"'()[]{}|*_"
SPACE = r"\x20\x09-\x0D\x85\xA0\u2000-\u200A\u2028\u2029\u202F\u3000"
MARK = r""".,;:!?"'()\[\]{}|*_"""
BETWEEN = rf"[{MARK}]*+[{SPACE}][{SPACE}{MARK}]*+"
#: Words that are no names when a sentence starts with them.
OPENERS = (
    "A|An|The|This|That|These|Those|There|Here|It|Its|He|His|She|Her|They|Their|We|Our|You|Your|I|My|If|When|While|Then|Than|And|But|Or|So|As|At|"
    "By|For|From|In|Into|Of|On|To|With|After|Before|During|Each|Every|Both|All|Some|Any|No|Not|One|How|What|Which|Who|Whose|Whom|Where|Why|Is|Are|"
    "Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Will|Would|Should|Let|Given|Suppose|Find"
)
NAME = rf"(?=\p{{Lu}})(?<![^{SPACE}{MARK}])(?!(?:{OPENERS})(?![^{SPACE}{MARK}]))"
#: Words that are a unit when they follow a number.
UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|yards?|miles?|mg|g|kg|tons?|pounds?|ounces?|ml|l|lit(?:er|re)s?|gallons?|"
    "s|secs?|seconds?|mins?|minutes?|h|hours?|days?|weeks?|months?|years?|percent|%|cents?|dollars?|euros?|degrees?"
)
#: Most benchmark windows that are sent to every task; more are joined by a shuffle.
SENT_WINDOWS = 2_000_000


def words_and_templates(text: Column) -> tuple[Column, Column, Column]:
    """The words of a text without marks and in lower case, and two templates, in which typed placeholders stand for slots.

    In both, a number is ``0`` and a unit after a number ``%``.  The first also has ``@``
    for names: capitalised words other than ``OPENERS``, wherever they stand.  The second
    keeps all other words in lower case, so it doesn't depend on how a text is
    capitalised.  All arrays have one entry per word.
    """
    named = F.regexp_replace(F.coalesce(text, F.lit("")), NAME, "@")
    marked = F.btrim(F.regexp_replace(F.lower(named), BETWEEN, " "), F.lit(f"{MARKS} "))
    # Only texts with digits pay for these two patterns.
    numbered = F.regexp_replace(marked, r"(?<![^ ])[$€£]?[0-9][^ ]*", "0")
    numbered = F.regexp_replace(numbered, rf"(?<=(?:^| )0 )@?(?:{UNITS})(?![^ ])", "%")
    numbered = F.when(marked.rlike("[0-9]"), numbered).otherwise(marked)
    plain = lambda column: F.split(F.replace(column, F.lit("@"), F.lit("")), " ")
    return plain(marked), F.split(F.regexp_replace(numbered, r"@[^ ]+", "@"), " "), plain(numbered)


def window_hashes(template: str, width: int) -> Column:
    """A hash of every run of ``width`` words of a column; a shorter template is one run, an empty one none.

    Takes a column's name: an expression would be evaluated again for every run.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(template) - (width - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(template, i, width)))
    return F.when(F.get(template, F.lit(0)) != "", hashes)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id, item_id, share, slots, consistent``.

    ``docs`` has columns doc_id and text, ``benchmark`` item_id and text.  A document
    leaks an item when it holds at least ``least`` of the item's template windows of
    ``width`` words and fills the slots consistently: where the item says the same
    name, number or unit twice, so does the document, for at least ``least`` of
    them.  ``slots`` counts the compared values.  Every occurrence is judged on its
    own, and the result describes the fullest consistent one.

    Templates are equal for questions that were only given other values, if their new
    names are capitalised; copies with the same names may differ in case.  Windows
    of documents meet those of the benchmark in a hash join; a benchmark of up to
    ``SENT_WINDOWS`` windows is sent to every task, a larger one is shuffled.

    Null and empty texts leak nothing.  Rows with the same id count as one document,
    rows without an id are left out, and other columns are ignored.
    """
    words, template, lowered = words_and_templates(F.col("text"))
    templates = [template.alias("template"), lowered.alias("lowered")]
    items = benchmark.where("item_id IS NOT NULL").select("item_id", words.alias("words"), *templates)
    slots = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.struct(k.alias("at"), F.get("template", F.col("place") + k).alias("kind"), F.get("words", F.col("place") + k).alias("value"))),
        lambda s: s["kind"].isin("@", "0", "%"),
    )
    windows = materialize(
        items.select("*", F.posexplode(F.arrays_zip(window_hashes("template", width).alias("named"), window_hashes("lowered", width).alias("plain"))).alias("place", "hashes"))
        .select("item_id", "place", "hashes.named", "hashes.plain", slots.alias("slots"))
        .select("item_id", "place", F.col("plain").alias("part"), F.explode(F.array_distinct(F.array("named", "plain"))).alias("window"), "slots"),
        "benchmark_windows",
    )
    sizes = windows.groupBy("item_id").agg(
        F.countDistinct("part").alias("n_windows"), F.max(F.size("slots") > 0).alias("has_slots"), F.greatest(F.max("place") / 2, F.lit(1)).cast("long").alias("reach")
    )
    few = windows.count() <= SENT_WINDOWS
    sent = F.broadcast(windows) if few else windows

    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    parts = windows.select("item_id", "part", "window").distinct()
    every = F.array_distinct(F.concat(window_hashes("template", width), window_hashes("lowered", width)))
    found = known.select("doc_id", *templates).select("doc_id", F.explode(every).alias("window")).join(F.broadcast(parts) if few else parts, "window")
    # Per item and window, not per pair of places: a passage that repeats in a document counts once.
    held = found.groupBy("doc_id", "item_id", "part").count().groupBy("doc_id", "item_id").agg(F.count("*").alias("n_held"))
    leaks = materialize(
        held.join(sizes, "item_id").withColumn("share", F.col("n_held") / F.col("n_windows")).where(F.col("share") >= least), "held_items"
    )
    plain = leaks.where("NOT has_slots").select("doc_id", "item_id", "share", F.lit(0).cast("long").alias("slots"), F.lit(1.0).alias("consistent"))
    filled = leaks.where("has_slots").select("doc_id", "item_id", "n_windows", "reach")
    if filled.isEmpty():
        return plain
    # Rows with the same id lie far apart, so that no occurrence spans two of them.
    opened = known.join(filled.select("doc_id").distinct(), "doc_id").select(
        "doc_id", F.pmod(F.xxhash64("text"), F.lit(1 << 20)).alias("row"), words.alias("words"), *templates
    )
    both = F.zip_with(window_hashes("template", width), window_hashes("lowered", width), lambda a, b: F.array_distinct(F.array(a, b)))
    runs = F.transform(both, lambda hashes, i: F.struct(hashes.alias("hashes"), F.slice("words", i + 1, width).alias("own")))
    hits = (
        opened.select("doc_id", "row", F.posexplode(runs).alias("at", "run"))
        .select("doc_id", (F.col("row") * (1 << 32) + F.col("at")).alias("doc_place"), "run.own", F.explode("run.hashes").alias("window"))
        .join(sent, "window").join(filled, ["doc_id", "item_id"])
        .withColumn("values", F.transform("slots", lambda s: F.struct(s["value"].alias("value"), F.get("own", s["at"]).alias("doc_value"))))
    )
    return plain.unionByName(consistent_occurrences(hits, width, least))


def consistent_occurrences(hits: DataFrame, width: int, least: float) -> DataFrame:
    """The fullest occurrence of each item in each document that fills the slots consistently.

    ``hits`` are the places where a document has a window of an item: doc_id, item_id,
    n_windows, reach, part, place, doc_place and values (value, doc_value).  Hits of one
    occurrence have about the same shift between both places.  Around the commonest
    shift of every ``reach`` words, each window of the item is read where the shift
    differs least: not at all, by up to ``width`` words, or by more.  The last reading
    takes the whole document, for items that other text interrupts.
    """
    pair = ["doc_id", "item_id"]
    whole = F.lit(-(1 << 62))
    hits = hits.withColumn("shift", F.col("doc_place") - F.col("place")).withColumn("near", F.floor(F.col("shift") / F.col("reach")))
    middles = (
        hits.groupBy(*pair, "near", "shift").count().select(*pair, "shift", "count", F.explode(F.array("near", whole)).alias("around"))
        .groupBy(*pair, "around").agg(F.max_by("shift", F.struct("count", -F.col("shift"))).alias("middle"))
    )
    off = F.abs(F.col("shift") - F.col("middle"))
    chosen = (
        hits.withColumn("around", F.explode(F.array(F.col("near") - 1, "near", F.col("near") + 1, whole))).join(middles, [*pair, "around"])
        .groupBy(*pair, "n_windows", "around", "place").agg(F.min(F.struct(off.alias("off"), "doc_place", "part", "values")).alias("hit"))
    )
    limits = F.filter(F.array(F.lit(0), F.lit(width), F.lit(1 << 62)), lambda limit: limit >= F.col("hit.off"))
    reading = [*pair, "around", "limit", "share"]
    readings = (
        chosen.withColumn("limit", F.explode(limits)).groupBy(*pair, "n_windows", "around", "limit")
        .agg(F.size(F.collect_set("hit.part")).alias("n_held"), F.array_distinct(F.flatten(F.collect_list("hit.values"))).alias("values"))
        .withColumn("share", F.col("n_held") / F.col("n_windows")).where(F.col("share") >= least)
    )
    return (
        readings.select(*reading, F.explode_outer("values").alias("slot")).groupBy(*reading, "slot.value").agg((F.count("*") == 1).cast("double").alias("same"))
        .groupBy(*reading).agg(F.count("value").alias("slots"), F.avg("same").alias("consistent")).where(F.col("consistent") >= least)
        .groupBy(*pair).agg(F.max(F.struct("share", "consistent", "slots")).alias("best")).select(*pair, "best.share", "best.slots", "best.consistent")
    )
