"""Building fetch URLs from templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(col: Column) -> Column:
    """UTF-8 percent-encoding of every byte outside ``A-Z a-z 0-9 - _ . ~`` (upper-case hex).

    ``url_encode`` is form encoding: it writes a space as ``+`` and keeps ``*``
    while encoding ``~``; three replacements turn it into strict percent-encoding.
    A literal ``+`` is already ``%2B`` at that point, so the first replacement is safe.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` by the string value of its column."""
    out = F.lit(template)
    for name, value in values.items():
        out = F.replace(out, F.lit("{" + name + "}"), value.cast("string"))
    return out
