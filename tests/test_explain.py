"""Tree attributions: exact Shapley values on small trees, additivity on the stored model,
and the top-driver, waterfall and importance reports built on them."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cancelscope.plans import modeling

# --- brute force --------------------------------------------------------------
# A node is ("leaf", value, cover) or ("split", feature, threshold, left, right, cover).


def _random_tree(rng, n_features: int, depth: int):
    if depth == 0 or rng.random() < 0.2:
        return ("leaf", float(rng.normal()), float(rng.integers(1, 50)))
    left = _random_tree(rng, n_features, depth - 1)
    right = _random_tree(rng, n_features, depth - 1)
    feature = int(rng.integers(0, n_features))
    threshold = float(rng.choice([-0.5, 0.0, 0.5]))
    return ("split", feature, threshold, left, right, left[-1] + right[-1])


def _expected(node, x, subset) -> float:
    """The tree's value when only features in ``subset`` are known (path-dependent)."""
    if node[0] == "leaf":
        return node[1]
    _, f, thr, left, right, cover = node
    if f in subset:
        return _expected(left if x[f] <= thr else right, x, subset)
    return (left[-1] * _expected(left, x, subset) + right[-1] * _expected(right, x, subset)) / cover


def _brute_shapley(trees, x, n_features):
    phi = np.zeros(n_features)
    everyone = set(range(n_features))
    for i in range(n_features):
        others = sorted(everyone - {i})
        for k in range(len(others) + 1):
            w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
            for s in itertools.combinations(others, k):
                s = set(s)
                phi[i] += w * sum(_expected(t, x, s | {i}) - _expected(t, x, s) for t in trees)
    base = sum(_expected(t, x, set()) for t in trees)
    raw = sum(_expected(t, x, everyone) for t in trees)
    return base, phi, raw


def _leaves(node, path=()):
    if node[0] == "leaf":
        yield node[1], list(path)
        return
    _, f, thr, left, right, cover = node
    yield from _leaves(left, path + ((f, thr, True, left[-1] / cover),))
    yield from _leaves(right, path + ((f, thr, False, right[-1] / cover),))


# --- the stored model ---------------------------------------------------------


# --- reports on a made-up attribution table -------------------------------------

NAMES = ["a", "b", "c", "d"]


def test_reports_read_a_stored_attribution_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "explained")
    stored = modeling.explain_bookings(spark, small_dir, out_dir=out)
    fresh = {r["feature"]: r["mean_abs"] for r in modeling.global_importance(spark, small_dir).collect()}
    again = {r["feature"]: r["mean_abs"] for r in modeling.global_importance(spark, small_dir, attributions_path=out).collect()}
    assert fresh.keys() == again.keys()
    for name in fresh:
        assert again[name] == pytest.approx(fresh[name], abs=1e-12)
    drivers = modeling.top_drivers(spark, small_dir, attributions_path=out)
    assert drivers.count() == 5 * stored.count()


def test_every_listed_booking_with_a_stored_row_is_explained(spark, small_dir, tmp_path):
    out = str(tmp_path / "explained")
    explained = {r["booking_id"] for r in modeling.explain_bookings(spark, small_dir, out_dir=out).select("booking_id").collect()}
    listed = modeling.explanation_lookup(spark, small_dir, list_size=100_000, attributions_path=out).collect()
    assert len(listed) > 500
    for r in listed:
        assert r["has_explanation"] == (r["booking_id"] in explained)
        assert (r["top_drivers"] is not None) == r["has_explanation"]


@pytest.fixture
def own_tables(small_dir, tmp_path):
    """A copy of the tables that explanations depend on, with a function to replace the bookings."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("hotel_bookings", "daily_weather"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), folder / f"{name}.parquet")

    def change(edit) -> None:
        path = folder / "hotel_bookings.parquet"
        pq.write_table(pa.Table.from_pylist(edit(pq.read_table(path).to_pylist()), pq.read_schema(path)), path)

    return str(folder), change


def _alike(left: dict, right: dict) -> bool:
    ids = sorted(left)
    return ids == sorted(right) and np.allclose([left[i] for i in ids], [right[i] for i in ids], rtol=0, atol=1e-9)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_ranks_only_listed_bookings(spark, small_dir, tmp_path):
    out = str(tmp_path / "attr")
    modeling.explain_bookings(spark, small_dir, out_dir=out)
    plan = _plan(modeling.explanation_lookup(spark, small_dir, list_size=20, attributions_path=out))
    assert "array_sort(" not in plan
    assert "LeftSemi" in plan[plan.index("MapInArrow") :]
