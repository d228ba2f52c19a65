"""Multiclass gradient-boosted trees, several models grown side by side.

Every stage adds one tree per class and model. The training rows stay in partitions of binned inputs
with their current scores; a tree level costs one Spark job, which sums residuals by node, input and
bin for all trees at once. Only those sums (bounded by trees x nodes x inputs x bins) reach the
driver, which picks the splits. Models for validation leave out one fold each and share every job
with the final model.

Below the root only the smaller side of each split is summed; the other side is what it leaves of the node above.
Two inputs are counted in one go, by the pair of their bins, and told apart when a partition is done.

Rows are sampled per stage by a hash of their key, so a lost partition is rebuilt the same and the
result does not depend on partitioning.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidelined.sources import storage

BINS = 32
BLOCK_ROWS = 65536
LEAST_PARTITION_ROWS = 16384
PARTITION_ROWS = 524288
DIRECT_PARTITIONS = 32  # sums of so many partitions go straight to the driver
STAGES_PER_CHECKPOINT = 50
TIE = 1e-9  # gains that differ by a smaller share are equal but for rounding
KEPT = StorageLevel.MEMORY_AND_DISK_DESER  # blocks are bytes already; writing them once more would double the time to read them
TREE_SCHEMA = (
    "stage int, class int, features array<int>, thresholds array<double>, values array<double>, gains array<double>"
)


@dataclass
class Ensemble:
    """Trees of one model: arrays over (stage, class, node), nodes numbered level by level from the root.

    A row goes left when its input is at most the threshold; a node that was not split sends all rows left.
    """

    start: np.ndarray  # (classes,) scores before the first tree
    features: np.ndarray  # (stages, classes, inner nodes)
    thresholds: np.ndarray  # (stages, classes, inner nodes)
    values: np.ndarray  # (stages, classes, leaves)
    gains: np.ndarray  # (stages, classes, inner nodes)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Class probabilities of every row of ``inputs``."""
        columns = np.ascontiguousarray(inputs.T)
        scores = np.repeat(self.start[:, None], len(inputs), axis=1)
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            _add_trees(scores, columns, features, thresholds, values)
        return _softmax(scores).T

    def importances(self, n_inputs: int) -> list[float]:
        """Share of the total gain won by splits on each input."""
        totals = np.bincount(self.features.ravel(), weights=self.gains.ravel(), minlength=n_inputs)
        return list(totals / totals.sum()) if totals.sum() > 0 else list(totals)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores of shape (..., classes, rows)."""
    e = scores - scores.max(axis=-2, keepdims=True)
    np.exp(e, out=e)
    e /= e.sum(axis=-2, keepdims=True)
    return e


def _nodes(columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray, depth: int) -> np.ndarray:
    """Position within level ``depth`` of one tree of every row; ``columns`` has shape (inputs, rows)."""
    node = np.zeros(columns.shape[1], dtype=np.min_scalar_type(2**depth))
    features, thresholds = features.tolist(), thresholds.tolist()  # plain numbers are compared in the type of the column
    for level in range(depth):
        right = np.zeros(len(node), dtype=bool)
        for k in range(2**level):
            at = 2**level - 1 + k
            right |= (node == k) & (columns[features[at]] > thresholds[at])
        node = 2 * node + right
    return node


def _add_trees(scores: np.ndarray, columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray, values: np.ndarray) -> None:
    """Add to each row of ``scores`` (trees, rows) what its tree gives."""
    depth = int(np.log2(values.shape[-1]))
    for t in range(len(values)):
        scores[t] += values[t][_nodes(columns, features[t], thresholds[t], depth)]


def _sampled(keys: np.ndarray, seed: int, stage: int, share: float) -> np.ndarray:
    """Whether each row takes part in a stage: a uniform number mixed from its key, below ``share``."""
    with np.errstate(over="ignore"):
        x = keys ^ (np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stage) * np.uint64(0xD1B54A32D192ED03))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53) < share


@dataclass
class _Block:
    bins: np.ndarray  # (inputs, rows)
    label: np.ndarray  # (rows,)
    fold: np.ndarray  # (rows,)
    key: np.ndarray  # (rows,)
    scores: np.ndarray  # (models x classes, rows)


def _blocks(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], start: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of (features, label, fold, key) as pickled blocks of binned inputs."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        features, label, fold, key = (rows[name].combine_chunks() for name in ("features", "label", "fold", "key"))
        values = features.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(features), -1)
        bins = np.stack([np.searchsorted(c, values[:, i], side="left").astype(np.uint8) for i, c in enumerate(cuts)])
        made = _Block(
            bins,
            label.to_numpy().astype(np.int32),
            fold.to_numpy().astype(np.int32),
            key.to_numpy().astype(np.int64).view(np.uint64),
            np.repeat(start.reshape(-1, 1), len(features), axis=1),
        )
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(made, pickle.HIGHEST_PROTOCOL)], pa.binary())], ["block"])

    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, BLOCK_ROWS - n)
            batch = batch.slice(taken.num_rows)
            held.append(taken)
            n += taken.num_rows
            if n == BLOCK_ROWS:
                yield block(held)
                held, n = [], 0
    if held:
        yield block(held)


def _advance(block: _Block, features: np.ndarray, thresholds: np.ndarray, values: np.ndarray) -> _Block:
    """The block with a finished stage's trees added to its scores."""
    scores = block.scores.copy()
    _add_trees(scores, block.bins, features, thresholds, values)
    return _Block(block.bins, block.label, block.fold, block.key, scores)


def _pairs(bins: np.ndarray) -> np.ndarray:
    """Inputs two by two, as one number for both bins; the last of an odd number is paired with nothing."""
    both = bins[::2].astype(np.int16) * BINS
    both[: len(bins) // 2] += bins[1::2]
    return both.astype(np.intp)


def _by_input(sums: np.ndarray, inputs: int) -> np.ndarray:
    """Sums by pair of bins, shape (..., pairs, bins x bins), told apart as (..., inputs, bins)."""
    both = sums.reshape(*sums.shape[:-1], BINS, BINS)
    apart = np.stack([both.sum(axis=-1), both.sum(axis=-2)], axis=-2)
    return apart.reshape(*sums.shape[:-2], 2 * sums.shape[-2], BINS)[..., :inputs, :]


def _sums(
    blocks: Iterator[_Block], level: int, last: bool, features: np.ndarray, thresholds: np.ndarray, right: np.ndarray,
    left_out: np.ndarray, seed: int, stage: int, share: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Residuals and counts by tree, input and bin for one partition, and on the last level curvatures.

    Residuals and counts are of the root, or of one side of each node above: the right one where ``right`` (trees, nodes above) says
    so. Curvatures are of every node of the level.
    """
    total = None
    for block in blocks:
        trees, models = len(block.scores), len(left_out)
        classes, pairs = trees // models, _pairs(block.bins)
        cells, above, nodes = BINS * BINS, max(2**level // 2, 1), 2**level
        if total is None:
            total = np.zeros((trees, 2, len(pairs), above * cells))
            curved = np.zeros((trees, len(pairs), nodes * cells if last else 0))
        p = _softmax(block.scores.reshape(models, classes, -1)).reshape(trees, -1)
        sampled = _sampled(block.key, seed, stage, share)
        for m in range(models):
            used = sampled & (block.fold != left_out[m])
            for t in range(m * classes, (m + 1) * classes):
                if level == 0:  # every class has the same rows at its root
                    residual = ((block.label == t % classes) - p[t]) * used
                    for i, pair in enumerate(pairs):
                        total[t, 0, i] += np.bincount(pair, residual, minlength=cells)
                        if t == m * classes:
                            total[t : t + classes, 1, i] += np.bincount(pair, used, minlength=cells)
                node = _nodes(block.bins, features[t], thresholds[t], level)
                if level:
                    summed = np.arange(nodes) % 2 == np.repeat(right[t], 2)
                    rows = np.flatnonzero(used & summed[node])
                    residual = (block.label[rows] == t % classes) - p[t][rows]
                    offset = (node[rows] // 2).astype(np.intp) * cells
                    for i, pair in enumerate(pairs):
                        at = pair[rows]
                        at += offset
                        total[t, 0, i] += np.bincount(at, residual, minlength=above * cells)
                        total[t, 1, i] += np.bincount(at, minlength=above * cells)
                if last:
                    curvature, offset = p[t] * (1 - p[t]) * used, node.astype(np.intp) * cells
                    for i, pair in enumerate(pairs):
                        curved[t, i] += np.bincount(pair + offset, curvature, minlength=nodes * cells)
    if total is None:
        return
    inputs = block.bins.shape[0]
    total = np.moveaxis(total.reshape(trees, 2, len(pairs), above, cells), 2, 3)
    curved = np.moveaxis(curved.reshape(trees, len(pairs), nodes if last else 0, cells), 1, 2)
    yield _by_input(total, inputs), _by_input(curved, inputs)


def _both_sides(summed: np.ndarray, above: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level, (trees, 2, nodes, inputs, bins), from one side of each node above."""
    other = above - summed
    is_right = right[:, None, :, None, None]
    sides = np.stack([np.where(is_right, other, summed), np.where(is_right, summed, other)], axis=3)
    return sides.reshape(*above.shape[:2], -1, *above.shape[3:])


def _best_splits(sums: np.ndarray, min_rows: int, min_split: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best input, bin and gain per tree and node, and whether its right side has fewer rows.

    ``sums`` has shape (trees, 2, nodes, inputs, bins). The gain is the fall in squared error; of equal gains the first counts.
    """
    left = np.cumsum(sums, axis=-1)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[:, 0] ** 2 / left[:, 1] + right[:, 0] ** 2 / right[:, 1] - whole[:, 0] ** 2 / whole[:, 1]
    allowed = (left[:, 1] >= min_rows) & (right[:, 1] >= min_rows) & (whole[:, 1] >= min_split)
    gain = np.where(allowed, gain, 0.0)
    trees, nodes, inputs, bins = gain.shape
    gain = gain.reshape(trees, nodes, -1)
    best = (gain >= gain.max(axis=-1, keepdims=True) * (1 - TIE)).argmax(axis=-1)
    feature, cut = best // bins, best % bins
    t, k = np.arange(trees)[:, None], np.arange(nodes)[None, :]
    won = gain[t, k, best]
    split = won > 1e-12
    feature, cut = np.where(split, feature, 0), np.where(split, cut, bins - 1)
    return feature, cut, np.where(split, won, 0.0), right[t, 1, k, feature, cut] < left[t, 1, k, feature, cut]


def _leaf_sums(sums: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Sums of both sides of every node's split, (trees, leaves), from those by (trees, nodes, inputs, bins)."""
    left = np.cumsum(sums, axis=-1)
    t, k = np.arange(len(sums))[:, None], np.arange(sums.shape[1])[None, :]
    low = left[t, k, feature, cut]
    return np.stack([low, left[t, k, feature, -1] - low], axis=-1).reshape(len(sums), -1)


def _added(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return one[0] + other[0], one[1] + other[1]


def _cuts(rows: DataFrame, inputs: int) -> list[np.ndarray]:
    """Bin edges of every input: up to 31 distinct quantiles over all rows."""
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    found = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 10000) for i in range(inputs)]).first()
    return [np.unique(np.array(q if q is not None else [0.0], dtype=float)) for q in found]


def _partitions(n_rows: int, cores: int) -> int:
    """Partitions of at most ``PARTITION_ROWS`` rows that keep all cores busy to the end of a job; few rows need fewer."""
    if n_rows < cores * LEAST_PARTITION_ROWS:
        return -(-n_rows // LEAST_PARTITION_ROWS)
    return cores * -(-n_rows // (cores * PARTITION_ROWS))


def grow(
    rows: DataFrame, classes: int, left_out: list[int], *, stages: int, depth: int, rate: float, min_rows: int,
    share: float, seed: int, min_split: int = 2,
) -> list[Ensemble]:
    """One ensemble per entry of ``left_out``, each trained without the rows of that fold.

    ``rows`` has ``features`` (array of numbers), ``label`` (class index), ``fold`` and ``key`` (a stable
    64-bit number). A fold that no row has, such as -1, leaves nothing out. Leaves hold at least ``min_rows`` rows, and a node of
    fewer than ``min_split`` is not split. Without rows every class is equally likely.
    """
    spark = rows.sparkSession
    storage.checkpoint_dir(spark)
    counts = rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("w"))
    counts = counts.collect()
    models, skipped = len(left_out), np.array(left_out)
    inputs = max((r["w"] for r in counts), default=1)
    held = np.array([[sum(r["n"] for r in counts if r["fold"] != f and r["label"] == c) for c in range(classes)]
                     for f in left_out], dtype=float)
    start = np.log(np.maximum(held, 1e-9) / np.maximum(held.sum(axis=1, keepdims=True), 1e-9))
    n_rows = sum(r["n"] for r in counts)
    if n_rows == 0:
        empty = np.zeros((0, classes, 2**depth - 1))
        return [Ensemble(np.zeros(classes), empty.astype(int), empty, np.zeros((0, classes, 2**depth)), empty)] * models

    cuts = _cuts(rows, inputs)
    edges = np.stack([np.concatenate([c, np.full(BINS - len(c), np.inf)]) for c in cuts])
    parts = _partitions(n_rows, spark.sparkContext.defaultParallelism)
    data = rows.select("features", "label", "fold", "key").repartition(parts, "key")
    blocks = data.mapInArrow(lambda part: _blocks(part, cuts, start), "block binary").rdd
    state = blocks.map(lambda row: pickle.loads(row["block"])).persist(KEPT)

    trees, inner = models * classes, 2**depth - 1
    grown, spent = [], None
    for stage in range(stages):
        features, bins = np.zeros((trees, inner), dtype=int), np.full((trees, inner), BINS - 1)
        gains, sums, right = np.zeros((trees, inner)), None, np.zeros((trees, 1), dtype=bool)
        for level in range(depth):
            def add_up(part, level=level, features=features.copy(), bins=bins.copy(), right=right, stage=stage):
                return _sums(part, level, level == depth - 1, features, bins, right, skipped, seed, stage, share)

            found = state.mapPartitions(add_up)
            summed, curved = found.reduce(_added) if parts <= DIRECT_PARTITIONS else found.treeReduce(_added)
            if spent is not None:
                spent.unpersist()
                spent = None
            sums = _both_sides(summed, sums, right) if level else summed
            at = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[:, at], bins[:, at], gains[:, at], right = _best_splits(sums, min_rows, min_split)
        residual, curvature = (_leaf_sums(s, features[:, at], bins[:, at]) for s in (sums[:, 0], curved))
        step = np.divide(residual, curvature, out=np.zeros_like(residual), where=curvature > 1e-9)
        values = rate * (classes - 1) / classes * step
        grown.append((features, edges[features, bins], values, gains))

        def add_trees(part, features=features, bins=bins, values=values):
            return (_advance(block, features, bins, values) for block in part)

        spent, state = state, state.mapPartitions(add_trees).persist(KEPT)
        if (stage + 1) % STAGES_PER_CHECKPOINT == 0:
            state.checkpoint()
    if spent is not None:
        spent.unpersist()

    shaped = [np.stack(a).reshape(stages, models, classes, -1) for a in zip(*grown)]
    return [Ensemble(start[m], *[a[:, m] for a in shaped]) for m in range(models)]


def probability_column(ensemble: Ensemble, features: Column) -> Column:
    """Class probabilities (array of doubles) of a column of inputs."""

    @F.pandas_udf("array<double>")
    def score(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(ensemble.probabilities(np.stack(batch.to_numpy()).astype(float))))

    return score(features)


def save_trees(spark: SparkSession, ensemble: Ensemble, path: str) -> None:
    """Write one row per tree, and stage -1 with each class's starting score."""
    rows = [(-1, c, [], [], [float(s)], []) for c, s in enumerate(ensemble.start)]
    for stage in range(len(ensemble.features)):
        for c in range(len(ensemble.start)):
            parts = (ensemble.features, ensemble.thresholds, ensemble.values, ensemble.gains)
            rows.append((stage, c, *[a[stage, c].tolist() for a in parts]))
    spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.parquet(path)


def load_trees(spark: SparkSession, path: str) -> Ensemble:
    rows = spark.read.schema(TREE_SCHEMA).parquet(path).orderBy("stage", "class").collect()
    start = np.array([r["values"][0] for r in rows if r["stage"] < 0])
    trees = [r for r in rows if r["stage"] >= 0]
    shape = (-1, len(start))
    return Ensemble(start, *[
        np.array([r[name] for r in trees]).reshape(*shape, len(trees[0][name]) if trees else 0)
        for name in ("features", "thresholds", "values", "gains")
    ])
