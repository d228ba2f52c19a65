"""Rounding that reproduces the service's published numbers.

Spark's ``round`` rounds halves up, which would move scores that land exactly on .5. The
service rounds halves to even, in three flavours:

* whole numbers (score, workload): ``rint`` on the binary value;
* ``scale_round``: multiply by 10^k, round half to even, divide (mean days, probabilities);
* ``decimal_round``: correct decimal rounding of the exact binary value (rates, accuracy).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_whole(x: Column) -> Column:
    """Nearest whole number, halves to even, as a bigint."""
    return F.rint(x).cast("bigint")


def scale_round(x: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back."""
    factor = float(10**digits)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def decimal_round(x: Column, digits: int) -> Column:
    """Round the exact binary value to ``digits`` decimals, exact ties to even.

    ``format_number`` formats the exact double with half-even rounding, which is what correct
    decimal formatting does; the text is read back as a double.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).try_cast("double")
