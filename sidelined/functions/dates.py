"""Typing of the mixed-format date texts found in scraped and hand-entered spells.

Supported, after stripping and collapsing white space (month names in any case):

* ``2024-3-5``        year-month-day with dashes
* ``5/3/2024``        day/month/year with slashes
* ``Mar 5, 2024``     abbreviated month, day, comma, year
* ``5 Mar 2024``      day, abbreviated month, year
* ``March 5, 2024``   full month name, day, comma, year

Day and month have one or two digits and the year exactly four. Everything else, impossible
calendar days included, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sidelined.functions.text import collapse_ws

# English month names and their three-letter abbreviations, January first (used by the
# reference SQL, which restates the rules without Spark's date patterns).
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Whole-text shapes of the supported forms, tested on the raw text (any white space around and
# between the parts), each with the Spark pattern that parses the collapsed text. Spark's month
# names are case-insensitive and its calendar check turns impossible days into null. Year 0000
# does not exist in the supported forms, so the shapes exclude it.
_YEAR = r"(?!0000)[0-9]{4}"
_DM = r"[0-9]{1,2}"
DATE_FORMS = (
    (rf"^\s*{_YEAR}-{_DM}-{_DM}\s*$", "yyyy-M-d"),
    (rf"^\s*{_DM}/{_DM}/{_YEAR}\s*$", "d/M/yyyy"),
    (rf"^\s*[A-Za-z]{{3}}\s+{_DM},\s+{_YEAR}\s*$", "MMM d, yyyy"),
    (rf"^\s*{_DM}\s+[A-Za-z]{{3}}\s+{_YEAR}\s*$", "d MMM yyyy"),
    (rf"^\s*[A-Za-z]+\s+{_DM},\s+{_YEAR}\s*$", "MMMM d, yyyy"),
)


def normalize_date(c: Column) -> Column:
    """Parse a date text in one of the supported forms; null for anything else.

    Only the branch whose shape matches collapses the white space, so the expression stays cheap
    when Spark evaluates it again in a pushed-down filter.
    """
    expr = None
    for shape, pattern in DATE_FORMS:
        parsed = F.try_to_date(collapse_ws(c), pattern)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr.otherwise(F.lit(None).cast("date"))
