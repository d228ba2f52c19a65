"""How much each input of a random forest raised or lowered a player's chance of being at high risk.

The contributions are Shapley values. The chance that a tree gives with only some inputs known follows both branches of a split on
an unknown input, weighted by the training rows that took them. A leaf then adds its value times one factor per input on its path:
whether the player's value leads there, or the share of rows that did. Few inputs lie on one path, so the exact value for
each combination of answers is worked out once per leaf and looked up for every player.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.operators.model import TIER_INDEX, TierModel, feature_array
from sidelined.settings import FEATURE_NAMES

# Contributions are added up in Python workers; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIGH_RISK = ("Critical", "High")


def tree_table(spark: SparkSession, model: TierModel, path: str) -> DataFrame:
    """The nodes of a forest, read from a copy of it saved at ``path``.

    Columns: tree, node, left and right (-1 in leaves), input, threshold (values up to it go left), rows (training rows),
    shares (of these by tier).
    """
    if model.forest is None:
        raise ValueError("only a random forest can be explained")
    model.forest.write().overwrite().save(path)
    rows = F.aggregate("nodeData.impurityStats", F.lit(0.0), lambda a, b: a + b)
    inner = F.col("nodeData.leftChild") >= 0
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.when(inner, F.col("nodeData.split.featureIndex")).alias("input"),
        F.when(inner, F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"),
        rows.alias("rows"),
        F.transform("nodeData.impurityStats", lambda n: n / rows).alias("shares"),
    )


@dataclass
class Leaf:
    """A leaf seen from the inputs on its path: the range (low, high] of each that leads there, and what every combination of
    answers, one bit per input, contributes to the chance."""

    inputs: list[int]
    low: list[float]
    high: list[float]
    contributions: np.ndarray  # combinations x inputs


def _leaf(value: float, ranges: dict[int, tuple[float, float, float]]) -> Leaf:
    """``ranges`` gives for each input its range and the share of training rows that stayed on the path."""
    inputs, shares = list(ranges), [r[2] for r in ranges.values()]
    size = len(inputs)
    table = np.zeros((2**size, size))
    for answers in range(2**size):
        leads = [answers >> i & 1 for i in range(size)]
        for i in range(size):
            others = [j for j in range(size) if j != i]
            for n in range(size):
                weight = factorial(n) * factorial(size - n - 1) / factorial(size)
                for known in combinations(others, n):
                    rest = prod(leads[j] if j in known else shares[j] for j in others)
                    table[answers, i] += weight * value * (leads[i] - shares[i]) * rest
    return Leaf(inputs, [r[0] for r in ranges.values()], [r[1] for r in ranges.values()], table)


def forest_leaves(nodes: DataFrame) -> tuple[list[Leaf], float]:
    """The leaves of all trees, and the chance of high risk with all inputs unknown.

    The trees come to this process; the model's settings bound their number and depth.
    """
    rows = {(r["tree"], r["node"]): r for r in nodes.collect()}
    trees = {tree for tree, _ in rows}
    wanted = [TIER_INDEX[t] for t in HIGH_RISK]
    leaves, base = [], 0.0
    stack = [((tree, 0), {}) for tree in trees]
    while stack:
        (tree, node), ranges = stack.pop()
        row = rows[tree, node]
        if row["left"] < 0:
            value = sum(row["shares"][i] for i in wanted if i < len(row["shares"])) / len(trees)
            base += value * prod(r[2] for r in ranges.values())
            leaves.append(_leaf(value, ranges))
            continue
        low, high, share = ranges.get(row["input"], (-np.inf, np.inf, 1.0))
        for side, bounds in (("left", (low, min(high, row["threshold"]))), ("right", (max(low, row["threshold"]), high))):
            child = (tree, row[side])
            taken = share * rows[child]["rows"] / row["rows"]
            stack.append((child, ranges | {row["input"]: (*bounds, taken)}))
    return leaves, base


def explain_players(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per player and input: player_name, input, value, contribution, base, probability."""
    leaves, base = forest_leaves(nodes)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.stack(batch["features"].to_numpy())
            total = np.zeros_like(values)
            for leaf in leaves:
                if leaf.inputs:
                    own = values[:, leaf.inputs]
                    answers = ((own > leaf.low) & (own <= leaf.high)) @ (1 << np.arange(len(leaf.inputs)))
                    total[:, leaf.inputs] += leaf.contributions[answers]
            width = values.shape[1]
            yield pd.DataFrame({
                "player_name": np.repeat(batch["player_name"].to_numpy(), width),
                "input": np.tile(np.array(FEATURE_NAMES, dtype=object), len(batch)),
                "value": values.ravel(),
                "contribution": total.ravel(),
                "base": base,
                "probability": np.repeat(base + total.sum(axis=1), width),
            })

    return features.select("player_name", feature_array().alias("features")).mapInPandas(
        rows, "player_name string, input string, value double, contribution double, base double, probability double"
    )
