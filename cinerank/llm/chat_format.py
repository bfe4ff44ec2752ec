"""Write conversations as training text that parses back into the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What opens a turn of each common role; any other role is named after ``[ROLE]``.
OPENINGS = {"system": "<<SYS>>", "user": "[INST]", "assistant": "[/INST]"}
OTHER = "[ROLE]"
END = "</s>"
#: Every control string of the template, and one turn of a formatted text.
CONTROL = r"(</?s>|<</?SYS>>|\[/?INST\]|\[ROLE\])"
TURN = r"(?s)(<<SYS>>|\[/?INST\]|\[ROLE\] (.*?) </s>) (.*?) </s>"


def escape(text: Column) -> Column:
    """Put a backslash before every control string."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash from before every control string: the reverse of ``escape``."""
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def _opening(role: Column, name: Column) -> Column:
    known = F.lit(None).cast("string")
    for common, mark in OPENINGS.items():
        known = F.when(role == common, F.lit(mark)).otherwise(known)
    return F.coalesce(known, F.concat(F.lit(f"{OTHER} "), name, F.lit(f" {END}")))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, in order: an array of (role, text)."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group))
    zipped = F.arrays_zip(part(1).alias("opening"), part(2).alias("name"), part(3).alias("text"))

    def turn(t: Column) -> Column:
        role = unescape(t["name"])
        for common, mark in OPENINGS.items():
            role = F.when(t["opening"] == mark, F.lit(common)).otherwise(role)
        return F.struct(role.alias("role"), unescape(t["text"]).alias("text"))

    return F.transform(zipped, turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text per conversation of ``rows`` (conv_id, turn, role, text).

    A turn is its role's opening, a space, its text, a space and ``</s>``.  Every
    turn is first written as it is and parsed again; where that doesn't give the
    same role and text, or the text holds a control string that would read as a
    mark, its control strings are escaped with a backslash.  A text that looks
    escaped already thus gets one more backslash and comes back unchanged.

    Columns: conv_id, formatted, loss_spans (start and length in code points of each
    assistant text, as it stands in ``formatted``), and identical, which tells
    whether all turns came back from the whole text.  Rows are ordered by turn, null
    first, then by role and text; repeated rows are repeated turns.  Null roles and
    texts count as empty.
    """
    plain = rows.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    render = lambda name, text: F.concat(_opening(F.col("role"), name), F.lit(" "), text, F.lit(f" {END}"))
    same = F.array(F.struct("role", "text"))
    as_is = ~F.concat("role", F.lit(" "), "text").rlike(CONTROL) & parse_turns(render(F.col("role"), F.col("text"))).eqNullSafe(same)
    written = plain.withColumn("as_is", as_is).select(
        "conv_id", "turn", "role", "text",
        _opening(F.col("role"), F.when(F.col("as_is"), F.col("role")).otherwise(escape(F.col("role")))).alias("opening"),
        F.when(F.col("as_is"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"),
    )
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("opening") + F.char_length("body") + F.lit(2 + len(END))
    placed = written.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)))
    turn = F.struct("start", "turn", "role", "text", "opening", "body")
    joined = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == "assistant"),
        lambda t: F.struct((t["start"] + F.char_length(t["opening"]) + 1).alias("start"), F.char_length(t["body"]).cast("long").alias("length")),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], F.lit(" "), t["body"], F.lit(f" {END}"))), "")
    formatted = joined.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"), "turns")
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return formatted.select("conv_id", "formatted", "loss_spans", parse_turns(F.col("formatted")).eqNullSafe(source).alias("identical"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: turns by the parser, and the text under the loss mask.

    Columns: conv_id, n_turns, turns_sha256 (role and text, each ended by a line
    feed), loss_chars, loss_sha256, formatted_chars, identical.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    read = formatted.select("conv_id", "formatted", "identical", parse_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )
