"""Typing of dirty whole-number texts such as days missed, games missed, age and minutes.

The rule: delete every ``+``, replace every ``-`` with ``0``, strip surrounding white space, and
accept the rest only if it is one or more ASCII digits that fit a signed 64-bit integer. So
``30+`` is 30, ``-`` is 0, ``-5`` is 5 and ``3-4`` is 304, while ``21 days``, ``21.0``, ``?`` and
blanks take the default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sidelined.functions.text import strip_ws


def parse_count(c: Column, default: int = 0) -> Column:
    s = strip_ws(F.translate(c, "-+", "0"))
    parsed = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
    return F.coalesce(parsed, F.lit(default).cast("bigint"))
