"""Gradient-boosted trees for a 0/1 label, fitted by Spark on counts per feature bin.

Every feature is cut into at most ``MAX_BINS`` bins once.  Several features
share one small code per row, so that a row takes a few dozen bytes and one
count per code serves all features in it.  The rows stay in the executors, in
blocks; for each level of a tree, tasks sum the residuals per node and bin, and
only these sums reach the driver, which picks the splits.  Of two nodes with one
parent only the smaller is summed; the other has the rest of the parent's sums.
Several models can be fitted together: every pass then serves them all.

The method is that of MLlib's ``GBTClassifier``: the first tree fits the labels
-1 and 1, each further tree the negative gradient of the log loss, and the
probability is ``sigmoid(2 * margin)``.  Residuals are rounded to multiples of
``2 ** -16``, which makes their sums exact: a fit does not depend on how its
rows are partitioned.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
# Bins are cut at quantiles of about this many rows, chosen by a hash of their key; all rows are fitted.
CUT_ROWS = 30_000
# Features share a code as long as it has no more values than this.
MAX_CODES = 1024
BLOCK_ROWS = 65_536
# Rows are dealt to the tasks in parts of this size, so that each task gets about as many, and joined to blocks there.
PART_ROWS = 10_000
# Few rows are fitted by few tasks; many rows by one task per core.
LEAST_TASK_ROWS = 20_000
UNIT = 2.0**16
# Added to each residual, so that one sum holds both the residuals and, above them, the number of rows.
# A block's residuals, at most 4 each, stay below half of it, and its sums are exact in double precision.
ONE = 2.0**36
# After so many trees, margins are worked out from the first blocks again, which keeps the lineage short.
TREES_PER_LINEAGE = 10
# How many models' rows are counted and cut into bins side by side.
BINNED_AT_ONCE = 5


@dataclasses.dataclass
class Bins:
    """Where each feature is cut, and its place in the codes: code number, step and number of bins."""

    cuts: list[list[float]]

    def __post_init__(self) -> None:
        self.places: dict[int, tuple[int, int, int]] = {}
        self.sizes: list[int] = []
        for feature in sorted(range(len(self.cuts)), key=lambda f: -len(self.cuts[f])):
            n = len(self.cuts[feature]) + 1
            if n == 1:
                continue
            if not self.sizes or self.sizes[-1] * n > MAX_CODES:
                self.sizes.append(1)
            self.places[feature] = (len(self.sizes) - 1, self.sizes[-1], n)
            self.sizes[-1] *= n

    def codes(self, x: np.ndarray) -> np.ndarray:
        """One row per code, one column per row of ``x``."""
        columns = np.ascontiguousarray(x.T)
        codes = np.zeros((max(len(self.sizes), 1), len(x)), dtype=np.uint16)
        for feature, (code, step, n) in self.places.items():
            cuts = self.cuts[feature]
            found = ~(columns[feature] <= cuts[0]) if n == 2 else np.searchsorted(cuts, columns[feature])
            codes[code] += found.astype(np.uint16) * np.uint16(step)
        return codes


@dataclasses.dataclass
class Tree:
    """Nodes numbered from the root, the children of ``i`` being ``2i + 1`` and ``2i + 2``; leaves have feature -1."""

    feature: list[int]
    cut: list[int]
    value: list[float]
    count: list[int]
    weight: float


@dataclasses.dataclass
class BoostedTrees:
    bins: Bins
    trees: list[Tree]

    def to_dict(self) -> dict:
        return {"cuts": self.bins.cuts, "trees": [dataclasses.asdict(t) for t in self.trees]}

    @classmethod
    def from_dict(cls, data: dict) -> BoostedTrees:
        return cls(Bins(data["cuts"]), [Tree(**t) for t in data["trees"]])


def _levels(tree: Tree, bins: Bins, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the code that every node reads and, a row per node, whether each of its values goes right."""
    levels = []
    for level in range(depth):
        code, right = np.zeros(2**level, dtype=np.int64), np.zeros((2**level, MAX_CODES), dtype=bool)
        for i in range(2**level):
            feature = tree.feature[2**level - 1 + i]
            if feature >= 0:
                code[i], step, n = bins.places[feature]
                right[i] = np.arange(MAX_CODES) // step % n > tree.cut[2**level - 1 + i]
        levels.append((code, right))
    return levels


def _rows_of_nodes(codes: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The rows that reach each node of the next level; rows of a leaf keep to its left."""
    nodes = [np.arange(codes.shape[1])]
    for code, right in levels:
        below = []
        for rows, own, goes in zip(nodes, code, right):
            there = goes.take(codes[own].take(rows))
            below += [rows.take(np.flatnonzero(~there)), rows.take(np.flatnonzero(there))]
        nodes = below
    return nodes


def _depth(tree: Tree) -> int:
    return (len(tree.feature) + 1).bit_length() - 2


def _adders(trees: list[Tree], bins: Bins) -> list[tuple[list, np.ndarray]]:
    """Each tree's levels and what it adds to the margin at each place below its last level."""
    adders = []
    for tree in trees:
        values = np.array(tree.value[:1])
        for level in range(_depth(tree)):
            nodes = np.arange(2**level) + 2**level - 1
            split = np.array(tree.feature)[nodes] >= 0
            below = np.array(tree.value)[2 * nodes[0] + 1 : 2 * nodes[-1] + 3].reshape(-1, 2)
            values = np.where(split[:, None], below, values[:, None]).ravel()
        adders.append((_levels(tree, bins, _depth(tree)), tree.weight * values))
    return adders


def _add(margin: np.ndarray, codes: np.ndarray, adders: list[tuple[list, np.ndarray]]) -> np.ndarray:
    """``margin`` with what the trees add to it, changed in place."""
    for levels, values in adders:
        for rows, value in zip(_rows_of_nodes(codes, levels), values):
            margin[rows] += value
    return margin


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)


def _find_bins(rows: DataFrame, n: int) -> Bins:
    chosen = rows.where(F.pmod(F.xxhash64("booking_id"), F.lit(max(n // CUT_ROWS, 1))) == 0).select("features").toArrow()
    cuts = []
    for column in _matrix(chosen["features"].combine_chunks()).T if len(chosen) else ():
        column = column[np.isfinite(column)]
        values = np.unique(column)
        last = np.arange(len(values) - 1)
        if len(values) > MAX_BINS:
            quantiles = np.quantile(column, np.arange(1, MAX_BINS) / MAX_BINS, method="lower")
            last = np.unique(np.minimum(np.searchsorted(values, quantiles), len(values) - 2))
        cuts.append(((values[last] + values[last + 1]) / 2).tolist() if len(values) else [])
    return Bins(cuts)


def _parts(rows: DataFrame, bins: Bins) -> DataFrame:
    """Rows of up to ``PART_ROWS`` bookings each: their codes and labels as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels = [], []

        def joined() -> pa.RecordBatch:
            packed = [np.concatenate(codes, axis=1).tobytes()], [np.concatenate(labels).tobytes()]
            codes.clear(), labels.clear()
            return pa.RecordBatch.from_arrays([pa.array(p, pa.binary()) for p in packed], ["codes", "labels"])

        for part in (b.slice(i, PART_ROWS) for b in batches for i in range(0, b.num_rows, PART_ROWS)):
            if labels and sum(map(len, labels)) + part.num_rows > PART_ROWS:
                yield joined()
            if part.column("label").null_count:
                raise ValueError("every row to fit needs a label")
            codes.append(bins.codes(_matrix(part.column("features"))))
            labels.append(part.column("label").to_numpy(zero_copy_only=False).astype(np.int8))
        if labels:
            yield joined()

    return rows.select("features", "label").mapInArrow(pack, "codes binary, labels binary")


def _start(parts: Iterable[tuple], n_codes: dict[int, int]) -> Iterator[tuple]:
    """Join parts of one model to blocks: the model's number with codes, labels, margins and first residuals."""
    waiting: dict[int, list[tuple]] = {}

    def block(fit: int) -> tuple:
        codes, labels = (np.concatenate(values, axis=-1) for values in zip(*waiting.pop(fit)))
        return fit, (codes, labels, np.zeros(len(labels)), np.rint((2.0 * labels - 1.0) * UNIT).astype(np.int32))

    for fit, codes, labels in parts:
        part = np.frombuffer(codes, dtype=np.uint16).reshape(n_codes[fit], -1), np.frombuffer(labels, dtype=np.int8)
        if fit in waiting and sum(len(own) for _, own in waiting[fit]) + len(part[1]) > BLOCK_ROWS:
            yield block(fit)
        waiting.setdefault(fit, []).append(part)
    for fit in list(waiting):
        yield block(fit)


def _residuals(labels: np.ndarray, margin: np.ndarray) -> np.ndarray:
    sign = 2.0 * labels - 1.0
    return np.rint(4.0 * sign / (1.0 + np.exp(2.0 * sign * margin)) * UNIT).astype(np.int32)


def _sums(blocks: Iterable[tuple], levels: list, bins: Bins, wanted: list[int]) -> Iterator[np.ndarray]:
    """Sum of residuals and number of rows per node, feature and bin, for the ``wanted`` nodes of a level."""
    found = np.zeros((2, len(bins.sizes), len(wanted), MAX_CODES))
    for codes, _, _, residuals in blocks:
        weights = residuals + ONE
        nodes = _rows_of_nodes(codes, levels)
        for k, node in enumerate(wanted):
            rows = nodes[node]
            own = weights.take(rows)
            both = np.stack([np.bincount(code.take(rows), own, MAX_CODES) for code in codes])
            n = np.rint(both / ONE)
            found[1, :, k] += n
            found[0, :, k] += both - n * ONE
    sums = np.zeros((2, len(wanted), len(bins.cuts), MAX_BINS))
    for feature, (code, step, n) in bins.places.items():
        size = bins.sizes[code]
        of_code = found[:, code, :, :size]
        sums[:, :, feature, :n] = of_code.reshape(2, len(wanted), size // (step * n), n, step).sum(axis=(2, 4))
    yield sums


def _smaller_children(tree: Tree, level: int) -> list[int]:
    """Of each two nodes of a level that share a parent, the place of the one with fewer rows."""
    if level == 0:
        return [0]
    first = 2**level - 1
    pairs = [(i, i + 1) for i in range(0, 2**level, 2) if tree.feature[(first + i - 1) // 2] >= 0]
    return [min(pair, key=lambda i: tree.count[first + i]) for pair in pairs]


def _all_sums(found: np.ndarray, wanted: list[int], parents: np.ndarray | None) -> np.ndarray:
    """The sums of all nodes of a level: what a parent has more than one child belongs to the other, exactly."""
    if parents is None:
        return found
    sums = np.zeros((2, 2 * parents.shape[1], *parents.shape[2:]))
    for k, i in enumerate(wanted):
        sums[:, i] = found[:, k]
        sums[:, i ^ 1] = parents[:, i // 2] - found[:, k]
    return sums


def _split(tree: Tree, level: int, sums: np.ndarray) -> None:
    """Give the level's nodes their best splits, and their children values and counts."""
    for i in range(2**level):
        node = 2**level - 1 + i
        n, total = tree.count[node], tree.value[node] * tree.count[node]
        if n < 2:
            continue
        left, n_left = np.cumsum(sums[:, i], axis=2)
        left, n_right = left / UNIT, n - n_left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left**2 / n_left + (total - left) ** 2 / n_right - total**2 / n
        gain = np.where((n_left > 0) & (n_right > 0), gain, -np.inf)
        feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[feature, cut] <= 1e-12 * n:
            continue
        tree.feature[node], tree.cut[node] = int(feature), int(cut)
        for child, s, count in ((2 * node + 1, left[feature, cut], n_left[feature, cut]), (2 * node + 2, total - left[feature, cut], n_right[feature, cut])):
            tree.value[child], tree.count[child] = float(s / count), int(count)


def _constants(share: float, n: int, rounds: int, step: float) -> list[Tree]:
    """The trees of rows that no feature tells apart, of which ``share`` have label 1."""
    trees, margin = [], 0.0
    for t in range(rounds):
        value = 4.0 * (share - 1.0 / (1.0 + math.exp(-2.0 * margin))) if t else 2.0 * share - 1.0
        trees.append(Tree([-1], [0], [value], [n], step if t else 1.0))
        margin += trees[-1].weight * value
    return trees


def _grow(tree: Tree, level: int, found: np.ndarray, wanted: list[int], parents: np.ndarray | None, bins: Bins) -> np.ndarray:
    """Split the nodes of a level by the sums of its ``wanted`` ones; returns the sums of all."""
    sums = _all_sums(found, wanted, parents)
    if level == 0:
        total, count = sums[:, 0, next(iter(bins.places))].sum(axis=1)
        tree.value[0], tree.count[0] = float(total / UNIT / count), int(count)
    _split(tree, level, sums)
    return sums


def fit(rows: DataFrame, rounds: int, depth: int, step: float) -> BoostedTrees:
    """Fit ``rounds`` trees on ``features`` and the 0/1 ``label`` of all rows; ``booking_id`` is their key."""
    return fit_all([rows], rounds, depth, step)[0]


def fit_all(frames: list[DataFrame], rounds: int, depth: int, step: float) -> list[BoostedTrees]:
    """Fit a model on each frame, as ``fit`` does, with one pass per level of their trees for all of them.

    A pass costs some time however few its rows are, so this is faster than one fit after the other.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    context = frames[0].sparkSession.sparkContext

    def learn(rows: DataFrame) -> tuple[int, Bins]:
        n = rows.count()
        return n, _find_bins(rows, n)

    with ThreadPool(BINNED_AT_ONCE) as pool:
        learned = pool.map(inheritable_thread_target(learn), frames)
    bins = {k: b for k, (_, b) in enumerate(learned) if b.places}
    models = [
        BoostedTrees(b, [] if b.places else _constants(rows.agg(F.avg("label")).first()[0] or 0.0, n, rounds, step))
        for rows, (n, b) in zip(frames, learned)
    ]
    if not bins:
        return models
    # Only bins that exist travel to the driver.
    used = {k: tuple(np.array([(f, i) for f, (_, _, n) in b.places.items() for i in range(n)]).T) for k, b in bins.items()}

    def further(blocks: Iterable[tuple], trees: dict[int, list[Tree]]) -> Iterator[tuple]:
        adders = {k: _adders(own, bins[k]) for k, own in trees.items()}
        for k, (codes, labels, margin, _) in blocks:
            margin = _add(margin.copy(), codes, adders[k])
            yield k, (codes, labels, margin, _residuals(labels, margin))

    def sums(blocks: Iterable[tuple], levels: dict[int, list], wanted: dict[int, list[int]]) -> Iterator[tuple]:
        found: dict[int, np.ndarray] = {}
        for k, own in itertools.groupby(blocks, key=lambda b: b[0]):
            if wanted.get(k):
                for part in _sums((block for _, block in own), levels[k], bins[k], wanted[k]):
                    part = part[:, :, *used[k]]
                    found[k] = found[k] + part if k in found else part
        yield from found.items()

    parts = functools.reduce(DataFrame.unionAll, [_parts(frames[k], b).select(F.lit(k).alias("fit"), "codes", "labels") for k, b in bins.items()])
    tasks = min(context.defaultParallelism, 1 + sum(learned[k][0] for k in bins) // LEAST_TASK_ROWS)
    n_codes = {k: len(b.sizes) for k, b in bins.items()}
    first = parts.repartition(tasks).rdd.mapPartitions(functools.partial(_start, n_codes=n_codes)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    state = first
    try:
        for t in range(rounds):
            before = state
            if t:
                anew = t % TREES_PER_LINEAGE == 0
                trees = {k: models[k].trees[:] if anew else models[k].trees[-1:] for k in bins}
                state = (first if anew else before).mapPartitions(functools.partial(further, trees=trees)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            size = 2 ** (depth + 1) - 1
            grown = {k: Tree([-1] * size, [0] * size, [0.0] * size, [0] * size, step if t else 1.0) for k in bins}
            parents: dict[int, np.ndarray] = {}
            for level in range(depth):
                wanted = {k: _smaller_children(tree, level) for k, tree in grown.items()}
                if not any(wanted.values()):
                    break
                levels = {k: _levels(tree, bins[k], level) for k, tree in grown.items()}
                found = {k: np.zeros((2, len(own), len(bins[k].cuts), MAX_BINS)) for k, own in wanted.items()}
                for k, part in state.mapPartitions(functools.partial(sums, levels=levels, wanted=wanted)).collect():
                    found[k][:, :, *used[k]] += part
                if level == 0 and before is not first and before is not state:
                    before.unpersist()
                for k, tree in grown.items():
                    if wanted[k]:
                        parents[k] = _grow(tree, level, found[k], wanted[k], parents.get(k), bins[k])
            for k, tree in grown.items():
                models[k].trees.append(tree)
    finally:
        state.unpersist()
        first.unpersist()
    return models


def score(model: BoostedTrees, encoded: DataFrame) -> DataFrame:
    """``booking_id``, ``split`` and the probability of label 1 for each row."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adders = _adders(model.trees, model.bins)
        for batch in batches:
            if batch.num_rows:
                margin = _add(np.zeros(batch.num_rows), model.bins.codes(_matrix(batch.column("features"))), adders)
                probability = pa.array(1.0 / (1.0 + np.exp(-2.0 * margin)))
                yield pa.RecordBatch.from_arrays([batch.column("booking_id"), batch.column("split"), probability], ["booking_id", "split", "cancel_prob"])

    rows = encoded.select("booking_id", "split", "features")
    return rows.mapInArrow(run, "booking_id long, split string, cancel_prob double")
