"""Boosted trees against plain expectations, on rows made up for the test."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from sidelined.operators import boosting

OPTIONS = dict(stages=30, depth=2, rate=0.3, min_rows=2, share=1.0, seed=1)
SCHEMA = "features array<double>, label int, fold int, key bigint"


def made_up_rows(spark, n=600):
    values = np.random.default_rng(5).uniform(size=(n, 3))
    labels = (values[:, 0] > 0.5).astype(int) + (values[:, 1] > 0.7)
    return values, labels, spark.createDataFrame(
        [(v.tolist(), int(c), i % 3, i) for i, (v, c) in enumerate(zip(values, labels))], SCHEMA
    )


def test_learns_a_rule_and_ignores_an_input_without_use(spark):
    values, labels, rows = made_up_rows(spark)
    (trees,) = boosting.grow(rows, 3, [-1], **OPTIONS)
    assert (trees.probabilities(values).argmax(axis=1) == labels).mean() > 0.97
    shares = trees.importances(3)
    assert sum(shares) == pytest.approx(1) and shares[2] < 0.05


def test_models_grown_together_equal_models_grown_alone_without_the_fold(spark):
    values, _, rows = made_up_rows(spark)
    options = OPTIONS | {"share": 0.8}
    _, without_one = boosting.grow(rows, 3, [-1, 1], **options)
    (alone,) = boosting.grow(rows.repartition(5), 3, [1], **options)
    np.testing.assert_allclose(without_one.probabilities(values), alone.probabilities(values), atol=1e-9)


def test_a_class_without_rows_a_single_class_and_an_empty_table(spark):
    values, _, rows = made_up_rows(spark, 40)
    (trees,) = boosting.grow(rows, 4, [-1], **OPTIONS)
    assert trees.probabilities(values)[:, 3].max() < 1e-6
    (trees,) = boosting.grow(rows.filter("label = 1"), 3, [-1], **OPTIONS)
    assert trees.probabilities(values)[:, 1].min() > 0.999
    (trees,) = boosting.grow(rows.limit(0), 4, [-1], **OPTIONS)
    assert trees.probabilities(values) == pytest.approx(0.25)


def test_one_side_of_a_split_gives_the_sums_of_both():
    """A made-up block with an odd number of inputs, whose root is split at bin 9 of its second input."""
    pick = np.random.default_rng(3)
    n = 5000
    block = boosting._Block(
        pick.integers(0, boosting.BINS, (3, n)).astype(np.uint8), pick.integers(0, 2, n), np.zeros(n, int),
        np.arange(n, dtype=np.uint64), np.zeros((2, n)),
    )
    features, bins, right = np.array([[1], [1]]), np.array([[9], [9]]), np.array([[True], [False]])

    def sums(level, last):
        ((summed, curved),) = boosting._sums(iter([block]), level, last, features, bins, right, np.array([-1]), 1, 0, 1.0)
        return summed, curved

    both = boosting._both_sides(sums(1, True)[0], sums(0, False)[0], right)
    for node, rows in enumerate((block.bins[1] <= 9, block.bins[1] > 9)):
        for i in range(3):
            counts = np.bincount(block.bins[i][rows], minlength=boosting.BINS)
            for c in (0, 1):
                residuals = np.bincount(block.bins[i][rows], (block.label[rows] == c) - 0.5, minlength=boosting.BINS)
                np.testing.assert_allclose(both[c, :, node, i], [residuals, counts], atol=1e-9)
            np.testing.assert_allclose(sums(1, True)[1][0, node, i], counts / 4)


def test_blocks_do_not_depend_on_how_rows_arrive(monkeypatch):
    """Made-up rows that arrive in uneven batches, one of them empty."""
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 4)
    values = np.random.default_rng(4).uniform(size=(11, 2))
    rows = pa.RecordBatch.from_pydict({
        "features": values.tolist(), "label": [i % 3 for i in range(11)], "fold": [i % 2 for i in range(11)],
        "key": [i - 5 for i in range(11)],
    })
    cuts, start = [np.array([0.5]), np.array([0.2, 0.6])], np.array([[0.1, 0.2, 0.3]])
    batches = [rows.slice(0, 1), rows.slice(1, 0), rows.slice(1, 9), rows.slice(10)]
    blocks = [pickle.loads(b["block"][0].as_py()) for b in boosting._blocks(iter(batches), cuts, start)]
    assert [len(b.label) for b in blocks] == [4, 4, 3]
    bins = np.concatenate([b.bins for b in blocks], axis=1)
    assert (bins == [values[:, 0] > 0.5, (values[:, 1] > 0.2).astype(int) + (values[:, 1] > 0.6)]).all()
    assert np.concatenate([b.label for b in blocks]).tolist() == [i % 3 for i in range(11)]
    assert np.concatenate([b.fold for b in blocks]).tolist() == [i % 2 for i in range(11)]
    assert np.concatenate([b.key for b in blocks]).view(np.int64).tolist() == list(range(-5, 6))
    assert all((b.scores == start.T).all() for b in blocks)


@pytest.mark.parametrize("rows, cores", [(1, 8), (600_000, 8), (6_400_000, 8), (37_000_000, 12)])
def test_every_core_has_as_many_partitions_of_a_large_table(rows, cores):
    parts = boosting._partitions(rows, cores)
    assert rows / parts <= boosting.PARTITION_ROWS
    assert parts % cores == 0 if rows >= cores * boosting.LEAST_PARTITION_ROWS else parts < cores
