"""Column functions that read fetched HTML with Java regular expressions.

Spark's XPath functions need well-formed XML, which fetched pages are not, so
the extractors below match the few tag shapes the pages use.  Everything stays
a JVM expression inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character entities decoded in page text; "&amp;" is replaced last so that
# "&amp;lt;" becomes the literal text "&lt;".
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]

PRE_OPEN = r"<pre(?:\s[^>]*)?>"

#: Elements without content or end tag.
VOID = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Spark repeats an expression wherever a later one refers to it, unless a lambda binds it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without_comments(html: Column) -> Column:
    """The markup without ``<!-- -->`` comments, whose tags don't count."""
    return F.when(html.contains("<!--"), F.regexp_replace(html, "(?s)<!--.*?(?:-->|$)", "")).otherwise(html)


def top_element(text: Column, name: str | Column, k: int = 1, same_name_only: bool = False) -> Column:
    """The ``k``-th ``name`` element of a text that no other element of the text encloses, or null.

    Given as its opening tag and its content.  The text is taken tag by tag, with a counter
    of open elements, so elements may nest to any depth.  With ``same_name_only``
    other tags aren't counted: that finds the end of an element that the text starts
    with even if tags inside are left open.
    """
    name = name if isinstance(name, Column) else F.lit(name)

    def named(tag: Column, start: Column) -> Column:
        return F.startswith(tag, start) & ~F.substr(tag, F.length(start) + 1, F.lit(1)).rlike("[A-Za-z0-9]")

    def kind(tag: Column) -> Column:
        """2: opens a ``name`` element, 1: opens another one, -1: closes one, 0: changes nothing."""
        if same_name_only:
            return F.when(named(tag, name), 2).when(named(tag, F.concat(F.lit("/"), name)), -1).otherwise(0)
        empty = ~tag.rlike("^[A-Za-z]") | tag.rlike(rf"^(?:{VOID})\b|^[^>]*/>")
        return F.when(named(tag, name), 2).when(tag.rlike("^/[A-Za-z]"), -1).when(empty, 0).otherwise(1)

    def count(state: Column, tag: Column) -> Column:
        starts = (tag == 2) & (state["open"] == 0)
        still_open = F.greatest(state["open"] + F.when(tag == 2, 1).otherwise(tag), F.lit(0))
        ends = (state["end"] == 0) & (state["first"] > 0) & (tag < 0) & (state["open"] == 1)
        return F.struct(
            (state["at"] + 1).alias("at"),
            still_open.alias("open"),
            (state["seen"] + starts.cast("int")).alias("seen"),
            F.when(starts & (state["seen"] == k - 1), state["at"] + 1).otherwise(state["first"]).alias("first"),
            F.when(ends, state["at"] + 1).otherwise(state["end"]).alias("end"),
        )

    def cut(state: Column, tags: Column) -> Column:
        size = F.when(state["end"] > 0, state["end"] - state["first"]).otherwise(state["at"])
        return F.when(state["first"] > 0, F.concat(F.lit("<"), F.array_join(F.slice(tags, state["first"], size), "<")))

    start = F.struct(*(F.lit(0).alias(c) for c in ("at", "open", "seen", "first", "end")))
    # One character splits fast; what follows it tells tags from text.
    return once(F.split(text, "<"), lambda tags: once(F.aggregate(F.transform(tags, kind), start, count), lambda state: cut(state, tags)))


def text_of(markup: Column) -> Column:
    """Text without its tags, entities decoded."""
    return decode_entities(F.regexp_replace(markup, "</?[A-Za-z][^>]*>", ""))


def decode_entities(col: Column) -> Column:
    """Decode the five basic HTML entities, ``&amp;`` last."""
    for entity, char in ENTITIES:
        col = F.replace(col, F.lit(entity), F.lit(char))
    return col


def has_pre(col: Column) -> Column:
    """True when the text holds a ``<pre ...>`` element."""
    return col.rlike(PRE_OPEN + r"(?s:.*?)</pre>")


def pre_text(col: Column) -> Column:
    """Entity-decoded text between the first ``<pre ...>`` tag and the next ``</pre>``."""
    return decode_entities(F.regexp_extract(col, "(?s)" + PRE_OPEN + "(.*?)</pre>", 1))


def first_tag_attrs(col: Column, tag: str) -> Column:
    """The attribute text of the first ``<tag ...>`` opening tag ('' when absent)."""
    return F.regexp_extract(col, rf"(?s)<{tag}\b([^>]*)>", 1)


def attr_value(attrs: Column, name: str) -> Column:
    """The double-quoted value of attribute ``name`` in an attribute text, or null."""
    value = F.regexp_extract(attrs, rf'(?:^|\s){name}="([^"]*)"', 1)
    return F.when(attrs.rlike(rf'(?:^|\s){name}="'), value)


def first_link_text(col: Column) -> Column:
    """Text of the first ``<a>`` element without tags, entities decoded, untrimmed; null when none."""
    text = F.regexp_extract(col, r"(?s)<a\b[^>]*>(.*?)</a>", 1)
    return F.when(col.rlike(r"(?s)<a\b[^>]*>.*?</a>"), text_of(text))


def first_link_href(col: Column) -> Column:
    """``href`` of the first ``<a>`` element, or null."""
    return attr_value(first_tag_attrs(col, "a"), "href")


def path_segment_from_end(url: Column, k: int = 2) -> Column:
    """The k-th '/'-separated segment from the end (k=2: the profile name of ``.../people/NAME/``)."""
    return F.try_element_at(F.split(url, "/"), F.lit(-k))


def first_class_with_token(col: Column, token: str) -> Column:
    """Class attribute of the first element whose class list holds ``token``, or null."""
    pattern = rf'<[A-Za-z][^>]*?\sclass="((?:[^"]*\s)?{token}(?:\s[^"]*)?)"'
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1))


def star_rating(css_class: Column) -> Column:
    """Characters 8-9 of a star class as a number (``allstar40`` -> 40), null unless two digits."""
    digits = F.substring(css_class, 8, 2)
    return F.when(digits.rlike(r"^[0-9]{2}\z"), digits.cast("int"))


def first_digit_run(col: Column) -> Column:
    """The first run of ASCII digits as BIGINT, or null."""
    digits = F.regexp_extract(col, "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("bigint"))


def whole_integer(col: Column, dtype: str = "bigint") -> Column:
    """The text as an integer when it is one exactly (optional sign, digits, nothing trimmed)."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast(dtype))


def all_digits(col: Column) -> Column:
    """True when the text consists of ASCII digits and nothing else, no line break either."""
    return col.rlike(r"^[0-9]+\z")
