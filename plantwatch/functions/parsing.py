"""Strict, zone-free parsing of date and time strings into timestamp_ntz.

Each layout is a regular expression whose groups are the calendar parts;
``try_make_timestamp_ntz`` rejects impossible dates (31 February, hour 25)
by returning null, and no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.functions.units import _c

# Layouts: name -> (pattern, group index of year, month, day, hour, minute, second; 0 = absent).
LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3, 0, 0, 0)),
    "dd/MM/yyyy": (r"^(\d{2})/(\d{2})/(\d{4})$", (3, 2, 1, 0, 0, 0)),
    "dd/MM/yyyy HH:mm": (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", (3, 2, 1, 4, 5, 0)),
    "dd/MM/yyyy HH.mm.ss or HH:mm:ss":
        (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2})[.:](\d{2})[.:](\d{2})$", (3, 2, 1, 4, 5, 6)),
}


def parse_layout(s, layout: str) -> Column:
    """timestamp_ntz from a string in one layout; null when it does not match or is impossible."""
    pattern, groups = LAYOUTS[layout]
    col = _c(s)
    parts = [F.regexp_extract(col, pattern, g).try_cast("int") if g else F.lit(0)
             for g in groups]
    matched = col.rlike(pattern)
    return F.when(matched, F.try_make_timestamp_ntz(*parts))


def parse_first(s, layouts: list[str]) -> Column:
    """First layout that parses wins."""
    return F.coalesce(*[parse_layout(s, layout) for layout in layouts])


def epoch_seconds_ntz(seconds) -> Column:
    """timestamp_ntz of epoch seconds (wall clock of UTC), independent of the session zone."""
    micros = F.round(_c(seconds) * 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_as_item(text) -> Column:
    """Variant of an array whose text holds ``text`` as its only element, see :func:`whole_item`."""
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("]")))


def whole_item(text, parsed) -> Column:
    """The JSON value that makes up ``text`` from its first to its last character; null if
    none does. ``parsed`` is :func:`parse_as_item` of the text: the parser stops after the first
    value, and an array shows what follows. A text that could close it is parsed as a field too."""
    c, alone = _c(text), _c(parsed)
    closes = c.contains("]") & c.rlike(r"[}\]]\s*\]")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    whole = F.try_variant_get(alone, "$[1]", "variant").isNull() & (~closes | field.isNotNull())
    return F.when(whole, F.try_variant_get(alone, "$[0]", "variant"))


def parse_whole_json(text) -> Column:
    """Variant of a text that is one JSON value from its first to its last character; null for all others."""
    return whole_item(text, parse_as_item(text))
