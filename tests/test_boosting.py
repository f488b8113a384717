"""Boosted trees: one tree worked out by hand, the same fit from any partitioning, tasks bounded by the cluster."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cancelscope.operators import boosting

SCHEMA = "booking_id long, split string, label int, features array<double>"


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=3000), rng.integers(0, 2, 3000), rng.integers(0, 5, 3000), np.zeros(3000)])
    label = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(scale=0.3, size=3000) > 1.0).astype(int)
    return spark.createDataFrame([(i, "train", int(y), v.tolist()) for i, (y, v) in enumerate(zip(label, x))], SCHEMA)


def test_one_split_gives_each_side_its_mean(spark):
    data = [(i, "train", int(i >= 6 or i == 0), [float(i >= 6), 1.0]) for i in range(10)]
    frame = spark.createDataFrame(data, SCHEMA)
    model = boosting.fit(frame, rounds=1, depth=2, step=0.1)
    tree = model.trees[0]
    assert (tree.feature[0], tree.count[:3]) == (0, [10, 6, 4])
    assert tree.value[1:3] == pytest.approx([-4 / 6, 1.0])
    got = {r.booking_id: r.cancel_prob for r in boosting.score(model, frame).collect()}
    assert got[1] == pytest.approx(1 / (1 + math.exp(2 * 4 / 6))) and got[9] == pytest.approx(1 / (1 + math.exp(-2)))


def test_any_partitioning_gives_the_same_trees(rows):
    one, many = (boosting.fit(rows.repartition(n), rounds=12, depth=4, step=0.3).to_dict() for n in (1, 13))
    assert one == many


def test_fits_what_the_label_follows(rows):
    scored = boosting.score(boosting.fit(rows, rounds=20, depth=4, step=0.3), rows).join(rows.select("booking_id", "label"), "booking_id")
    right = scored.where("(cancel_prob > 0.5) = (label = 1)").count()
    assert right > 0.93 * rows.count()


def test_rows_without_any_difference(spark):
    frame = spark.createDataFrame([(i, "train", i % 4 == 0, [1.0]) for i in range(8)], SCHEMA.replace("int", "boolean")).selectExpr("booking_id", "split", "int(label) label", "features")
    model = boosting.fit(frame, rounds=100, depth=2, step=0.1)
    assert [r.cancel_prob for r in boosting.score(model, frame).collect()] == pytest.approx([0.25] * 8)


def test_tasks_of_a_pass_do_not_grow_with_the_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "LEAST_TASK_ROWS", 10)
    context = spark.sparkContext
    tracker = context.statusTracker()
    context.setJobGroup("boosting", "passes over all rows")
    try:
        boosting.fit(rows, rounds=2, depth=2, step=0.1)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("boosting")))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks <= context.defaultParallelism


def test_one_of_two_sibling_nodes_is_summed():
    bins = boosting.Bins([[0.5, 1.5], [0.5]])
    rng = np.random.default_rng(3)
    codes = bins.codes(np.column_stack([rng.integers(0, 3, 400), rng.integers(0, 2, 400)]).astype(float))
    blocks = [(codes, None, None, rng.integers(-900, 900, 400).astype(np.int32))]
    tree = boosting.Tree([0, -1, -1], [0, 0, 0], [0.0] * 3, [400, 0, 0], 1.0)
    levels = boosting._levels(tree, bins, 1)
    [root], [both] = boosting._sums(blocks, [], bins, [0]), boosting._sums(blocks, levels, bins, [0, 1])
    tree.count[1:] = both[1, :, 1].sum(axis=1).astype(int).tolist()
    smaller = boosting._smaller_children(tree, 1)
    assert tree.count[1] < tree.count[2] and smaller == [0]
    [found] = boosting._sums(blocks, levels, bins, smaller)
    assert np.array_equal(boosting._all_sums(found, smaller, root), both)


def test_models_fitted_together_are_those_fitted_alone(rows):
    frames = [rows, rows.where("booking_id % 3 > 0"), rows.selectExpr("booking_id", "split", "label", "slice(features, 2, 2) features")]
    together = boosting.fit_all(frames, rounds=12, depth=3, step=0.3)
    assert [m.to_dict() for m in together] == [boosting.fit(f, rounds=12, depth=3, step=0.3).to_dict() for f in frames]


def test_models_fitted_together_share_their_passes(spark, rows):
    tracker = spark.sparkContext.statusTracker()

    def jobs(group, frames):
        spark.sparkContext.setJobGroup(group, "passes over all rows")
        try:
            boosting.fit_all(frames, rounds=12, depth=3, step=0.3)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(tracker.getJobIdsForGroup(group))

    assert jobs("three models", [rows] * 3) < 2 * jobs("one model", [rows])
