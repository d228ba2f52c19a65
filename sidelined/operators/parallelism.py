"""Spreading narrow inputs before CPU-heavy row-local work.

A table stored as one large row group is read by a single task. Typing spells and parsing pages
cost microseconds to milliseconds per row, so such a scan would run on one core while the rest
wait. When a batch input comes straight from a scan with fewer partitions than the cluster has
cores, it is spread round robin over all of them first. Inputs that already have enough
partitions, as large tables do, and inputs that already went through a shuffle (whose width
the shuffle settings decide) are left as they are and cost nothing extra.

The check looks only at the physical plan; it never runs the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _after_shuffle(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def spread_narrow_input(df: DataFrame) -> DataFrame:
    if df.isStreaming or _after_shuffle(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
