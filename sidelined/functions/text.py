"""White-space and blank handling for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The white-space characters stripped from the ends of texts: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included (``trim`` removes only spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Strip surrounding white space and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def blank_to(c: Column, default: str) -> Column:
    """The text stripped of surrounding white space, or ``default`` when null or empty after that."""
    s = strip_ws(c)
    return F.when(c.isNull() | (s == ""), F.lit(default)).otherwise(s)


def text_or_default(c: Column, default: str) -> Column:
    """The text unchanged, or ``default`` when it is null or blank after stripping."""
    return F.when(c.isNull() | (strip_ws(c) == ""), F.lit(default)).otherwise(c)


def is_blank(c: Column) -> Column:
    """True for null or for text that is empty after stripping white space."""
    return c.isNull() | (strip_ws(c) == "")


def contains_ci(c: Column, pattern: str | None) -> Column:
    """Case-insensitive substring test; an empty or missing pattern matches every row."""
    if not pattern:
        return F.lit(True)
    return F.coalesce(F.lower(c).contains(pattern.lower()), F.lit(False))
