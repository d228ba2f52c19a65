"""Positions in a total order, computed without funnelling rows through one task.

A window with no partition key would move every row into a single task. Instead the rows are
range-partitioned and sorted, each partition's row count is taken, and a row's position is the
number of rows in earlier partitions plus its index inside its own partition. The per-partition
table has one row per partition, so broadcasting it is bounded by the partition count, not by
the data.

The sorted rows are first written as a scratch table in the shared workspace, so the ids that
encode partition and index stay fixed even if a task is recomputed after an executor is lost.
Positions come from the stored ids, not from how the table is split when it is read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidelined.sources.storage import write_scratch

_PART = "__part"
_ROW = "__row"


def _tag_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id().cast("bigint"))
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    return write_scratch(tagged, "ordered")


def _offsets(tagged: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.sum(c).alias(f"__s_{c}") for c in sum_cols]
    per_part = tagged.groupBy(_PART).agg(*aggs)
    out = per_part.select(
        _PART,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        *[F.coalesce(F.sum(f"__s_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in sum_cols],
    )
    return F.broadcast(out)


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add a 1-based position of every row in the order ``order``."""
    tagged = _tag_sorted(df, order)
    local = F.col(_ROW) - F.shiftleft(F.col(_PART), 33)
    return (
        tagged.join(_offsets(tagged), _PART)
        .withColumn(pos_col, F.col("__offset") + local + F.lit(1))
        .drop(_PART, _ROW, "__offset")
    )


def with_running_sums(
    df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str], pos_col: str = "pos"
) -> DataFrame:
    """Add the position and, for each of ``sum_cols``, its running total up to and including the row.

    Running totals inside a partition use a window over that partition only; earlier partitions
    contribute through the broadcast offsets.
    """
    tagged = _tag_sorted(df, order)
    local = F.col(_ROW) - F.shiftleft(F.col(_PART), 33)
    within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(_offsets(tagged, sum_cols), _PART).withColumn(
        pos_col, F.col("__offset") + local + F.lit(1)
    )
    for c in sum_cols:
        out = out.withColumn(f"running_{c}", F.col(f"__o_{c}") + F.sum(c).over(within))
    return out.drop(_PART, _ROW, "__offset", *[f"__o_{c}" for c in sum_cols])


def top_n(df: DataFrame, order: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with their positions; a top-k report, not a sample."""
    limited = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return limited.withColumn(pos_col, F.row_number().over(w).cast("bigint"))
