"""How far the inputs of the tier model have moved between two days.

A day's inputs are summarised by evenly spaced quantiles. The largest difference between two such summaries is the
Kolmogorov-Smirnov distance, off by at most one step of either summary and the error of the quantiles themselves.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.operators.model import feature_array
from sidelined.settings import FEATURE_NAMES

STEPS = 1000
ACCURACY = 10_000  # quantiles are off by at most one rank in this many


def summarise_inputs(features: DataFrame) -> DataFrame:
    """One row per snapshot_date and input: players and the input's quantiles."""
    shares = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    inputs = features.select("snapshot_date", feature_array().alias("inputs"))
    found = inputs.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.percentile_approx(F.col("inputs")[i], shares, ACCURACY).alias(name) for i, name in enumerate(FEATURE_NAMES)],
    )
    return found.select(
        "snapshot_date", "players",
        F.inline(F.array(*[F.struct(F.lit(n).alias("input"), F.col(n).alias("quantiles")) for n in FEATURE_NAMES])),
    )


def largest_gap(then: np.ndarray, now: np.ndarray) -> float:
    """The largest difference between the shares of two sorted samples at or below any value."""
    values = np.union1d(then, now)
    shares = [np.searchsorted(x, values, "right") / max(len(x), 1) for x in (then, now)]
    return float(np.abs(shares[0] - shares[1]).max(initial=0.0))


def compare_inputs(summaries: DataFrame, then: dt.date, now: dt.date) -> DataFrame:
    """One row per input: players on both days and how far the input has moved (0 to 1)."""
    wanted = summaries.filter(F.col("snapshot_date").isin(then, now))
    rows = {(r["snapshot_date"], r["input"]): r for r in wanted.collect()}  # one row per day and input
    result = []
    for name in FEATURE_NAMES:
        days = [rows.get((day, name)) for day in (then, now)]
        quantiles = [np.array(r["quantiles"] if r else [], dtype=float) for r in days]
        result.append((name, *[r["players"] if r else 0 for r in days], largest_gap(*quantiles)))
    return summaries.sparkSession.createDataFrame(
        result, "input string, players_then bigint, players_now bigint, drift double"
    )
