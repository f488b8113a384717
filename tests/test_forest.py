"""Random forests: the same fit from any partitioning, many trees per pass, exact shares in the leaves."""

from __future__ import annotations

import numpy as np
import pytest

from cancelscope.operators import forest, models
from cancelscope.operators.prepare import FeatureSpec

SCHEMA = "booking_id long, split string, label int, features array<double>"


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=3000), rng.integers(0, 2, 3000), rng.integers(0, 5, 3000), np.zeros(3000)])
    label = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(scale=0.3, size=3000) > 1.0).astype(int)
    return spark.createDataFrame([(i, "train", int(y), v.tolist()) for i, (y, v) in enumerate(zip(label, x))], SCHEMA)


def test_any_partitioning_gives_the_same_trees(rows):
    one, many = (forest.fit(rows.repartition(n), trees=6, depth=5, seed=1) for n in (1, 13))
    assert one == many and len(one.trees) == 6 and one.trees[0] != one.trees[1]


def test_fits_what_the_label_follows(rows):
    scored = forest.score(forest.fit(rows, trees=30, depth=8, seed=1), rows).join(rows.select("booking_id", "label"), "booking_id")
    assert scored.where("(cancel_prob > 0.5) = (label = 1)").count() > 0.93 * rows.count()


def test_best_split_is_that_of_least_gini_impurity():
    rng = np.random.default_rng(3)
    bins, labels = rng.integers(0, 4, (2, 500)).astype(np.uint8), rng.integers(0, 2, 500).astype(np.int8)
    features, n_bins, weights = np.array([[0], [1]]), np.array([4, 4]), rng.integers(1, 4, 500).astype(np.uint8)
    seen = [(np.arange(500, dtype=np.uint16), weights, np.zeros(500, np.uint16))]
    [(_, found)] = forest._count([(bins, labels, seen)], [features], n_bins)
    feature, cut, n, ones, left_n, left_ones = (v[0] for v in forest._best(found, features, n_bins))

    def impurity(side):
        share = np.average(labels[side], weights=weights[side])
        return weights[side].sum() * 2 * share * (1 - share)

    splits = {(f, c): impurity(bins[f] <= c) + impurity(bins[f] > c) for f in (0, 1) for c in (0, 1, 2)}
    assert (feature, cut) == min(splits, key=splits.get)
    assert (n, ones) == (weights.sum(), weights[labels == 1].sum())
    left = bins[feature] <= cut
    assert (left_n, left_ones) == (weights[left].sum(), weights[left & (labels == 1)].sum())


def test_draws_follow_poisson_and_differ_between_trees():
    keys = np.random.default_rng(5).integers(2**64, size=200_000, dtype=np.uint64)
    one, other = forest._draws(keys, 1, 0), forest._draws(keys, 1, 1)
    assert np.bincount(one)[:4] / len(keys) == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.005)
    assert abs(np.corrcoef(one, other)[0, 1]) < 0.01


def test_rows_without_any_difference(spark):
    frame = spark.createDataFrame([(i, "train", int(i % 4 == 0), [1.0]) for i in range(4000)], SCHEMA)
    got = forest.score(forest.fit(frame, trees=20, depth=3, seed=1), frame.limit(5)).collect()
    assert [r.cancel_prob for r in got] == pytest.approx([0.25] * 5, abs=0.02)


def test_trees_share_their_passes_and_the_model_is_stored(spark, rows, tmp_path):
    spark.sparkContext.setJobGroup("forest", "passes over all rows")
    try:
        model = models.fit(rows, "random_forest")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 100
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) < 60
    models.save(spark, model, FeatureSpec([], {}), str(tmp_path))
    assert models.load(spark, str(tmp_path))[0] == model
