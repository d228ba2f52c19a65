"""Connected components of a link table, by alternating star steps.

A step moves every node's larger neighbours to its smallest one, then the same for smaller neighbours; each is one
grouping and one join, so a node with very many links is never held in one task. The number of steps grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidelined.sources.storage import write_scratch


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a, b) with b below a; returns links to each node's smallest neighbour."""
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    lowest = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = sides.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select("b", "m").unionByName(lowest.select(F.col("a").alias("b"), "m")).toDF("a", "b")
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node but the smallest of its component: node, component (the smallest node reachable)."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = write_scratch(links, "links")
    sign = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), sign).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = write_scratch(_stars(_stars(links, larger=True), larger=False), "links")
