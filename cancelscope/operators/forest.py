"""Random forests for a 0/1 label, fitted by Spark on counts per feature bin.

The method is that of MLlib's ``RandomForestClassifier``: every tree sees the
rows as often as a Poisson draw says, every node looks for its best split by
Gini impurity among as many random features as the square root of their number,
and the probability is the mean share of label 1 in the leaves that a row
reaches.

Rows are cut into bins once and stay in the executors, in blocks.  Each level of
many trees takes one pass over them: tasks count rows and labels per node and
bin, the counts of a tree are added up and its splits picked in one place, and
only the splits reach the driver.  A row's draws follow from its key, so a fit
does not depend on how its rows are partitioned.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.operators import boosting
from cancelscope.operators.boosting import BLOCK_ROWS, LEAST_TASK_ROWS, MAX_BINS, PART_ROWS

# So many trees grow side by side; each takes up to 5 bytes per row in the executors meanwhile.
TREES_AT_ONCE = 25
# Added to a row's weight if its label is 1, so that one sum holds both counts.
# A block's weights stay far below it, and its sums are exact in double precision.
ONE = 2.0**26
# The chances of a Poisson draw with mean 1 to be at most 0, 1, ..., as parts of 2 ** 32.
DRAWS = [int(2**32 * sum(math.exp(-1) / math.factorial(i) for i in range(k + 1))) for k in range(10)]


@dataclasses.dataclass
class Tree:
    """Nodes from the root down; ``left`` is the place of a node's left child, just before the right one, or -1 in leaves."""

    feature: list[int]
    cut: list[int]
    left: list[int]
    share: list[float]


@dataclasses.dataclass
class Forest:
    cuts: list[list[float]]
    trees: list[Tree]

    def to_dict(self) -> dict:
        return dataclasses.asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> Forest:
        return cls(data["cuts"], [Tree(**t) for t in data["trees"]])


@dataclasses.dataclass
class Splits:
    """How the rows of a tree's open nodes go on: to the open nodes of the next level, or nowhere (-1)."""

    feature: np.ndarray  # (nodes,)
    cut: np.ndarray  # (nodes,)
    child: np.ndarray  # (2 * nodes,) left and right in turn


def _binned(cuts: list[list[float]], x: np.ndarray) -> np.ndarray:
    """The bin of every value, one row per feature."""
    return np.stack([np.searchsorted(own, column).astype(np.uint8) for own, column in zip(cuts, np.ascontiguousarray(x.T))])


def _parts(rows: DataFrame, cuts: list[list[float]]) -> DataFrame:
    """Rows of up to ``PART_ROWS`` bookings each: their bins, labels and hashed keys as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, PART_ROWS) for b in batches for i in range(0, b.num_rows, PART_ROWS)):
            if part.column("label").null_count:
                raise ValueError("every row to fit needs a label")
            columns = (
                _binned(cuts, boosting._matrix(part.column("features"))),
                part.column("label").to_numpy(zero_copy_only=False).astype(np.int8),
                part.column("key").to_numpy(zero_copy_only=False),
            )
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["bins", "labels", "keys"])

    keyed = rows.select(F.xxhash64("booking_id").alias("key"), "features", "label")
    return keyed.mapInArrow(pack, "bins binary, labels binary, keys binary")


def _blocks(parts: Iterable[tuple], n_features: int) -> Iterator[tuple]:
    """Join parts to blocks of up to ``BLOCK_ROWS`` rows."""
    waiting: list[tuple] = []

    def block() -> tuple:
        return tuple(np.concatenate(values, axis=-1) for values in zip(*waiting))

    for bins, labels, keys in parts:
        part = np.frombuffer(bins, np.uint8).reshape(n_features, -1), np.frombuffer(labels, np.int8), np.frombuffer(keys, np.uint64)
        if waiting and sum(len(own) for _, own, _ in waiting) + len(part[1]) > BLOCK_ROWS:
            yield block()
            waiting.clear()
        waiting.append(part)
    if waiting:
        yield block()


def _draws(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often a tree sees each row: Poisson draws with mean 1 that follow from the row's key."""
    mixed = keys ^ np.random.default_rng([seed, tree]).integers(2**64, dtype=np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    part = (mixed >> np.uint64(32)).astype(np.uint32)
    return sum((part >= np.uint32(chance)).view(np.uint8) for chance in DRAWS)


def _begin(blocks: Iterable[tuple], seed: int, trees: range) -> Iterator[tuple]:
    """Blocks with the rows that each tree sees, how often, and their open node: the root."""
    for bins, labels, keys in blocks:
        seen = []
        for tree in trees:
            weights = _draws(keys, seed, tree)
            rows = np.flatnonzero(weights)
            seen.append((rows.astype(np.uint16), weights[rows], np.zeros(len(rows), np.uint16)))
        yield bins, labels, seen


def _advance(blocks: Iterable[tuple], splits: list[Splits]) -> Iterator[tuple]:
    """Send each tree's rows to the open nodes of the next level, and sort them by node."""
    for bins, labels, seen in blocks:
        flat, below = bins.ravel(), []
        for (rows, weights, nodes), own in zip(seen, splits):
            node = nodes.astype(np.int64)
            right = flat.take(own.feature.take(node) * len(labels) + rows) > own.cut.take(node)
            child = own.child.take(2 * node + right).astype(np.int16)
            order = child.argsort(kind="stable")[np.count_nonzero(child < 0) :]
            below.append((rows.take(order), weights.take(order), child.take(order).astype(np.uint16)))
        yield bins, labels, below


def _exists(features: np.ndarray, n_bins: np.ndarray) -> np.ndarray:
    """For each chosen feature, which of ``MAX_BINS`` places per node hold a bin."""
    return (np.arange(MAX_BINS) < n_bins[features][..., None]).reshape(len(features), -1)


def _count(blocks: Iterable[tuple], chosen: list[np.ndarray], n_bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per tree: rows and labels of 1 for each chosen feature, open node and bin that exists."""
    found: dict[int, np.ndarray] = {}
    for bins, labels, seen in blocks:
        flat, value = bins.ravel(), 1.0 + ONE * labels
        for tree, ((rows, weights, nodes), features) in enumerate(zip(seen, chosen)):
            if not len(rows):
                continue
            n_nodes = features.shape[1]
            rows_of, row = np.bincount(nodes, minlength=n_nodes), rows.astype(np.int64)
            place, weight = np.repeat(np.arange(n_nodes) * MAX_BINS, rows_of), weights * value.take(row)
            both = np.stack(
                [np.bincount(flat.take(np.repeat(own * len(labels), rows_of) + row) + place, weight, n_nodes * MAX_BINS) for own in features]
            )
            both = both[_exists(features, n_bins)]
            ones = np.floor(both / ONE)
            counts = np.stack([both - ones * ONE, ones])
            found[tree] = found[tree] + counts if tree in found else counts
    yield from found.items()


def _best(found: np.ndarray, features: np.ndarray, n_bins: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node the best split's feature (-1 if none helps) and cut, then rows and labels of 1 in the node and to the left."""
    counts = np.zeros((2, len(features), features.shape[1] * MAX_BINS))
    counts[:, _exists(features, n_bins)] = found
    n, ones = counts.reshape(2, *features.shape, MAX_BINS).cumsum(axis=3).transpose(0, 2, 1, 3)
    all_n, all_ones = n[:, :1, -1:], ones[:, :1, -1:]

    def impurity(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return ones * (n - ones) / np.maximum(n, 1)

    gain = impurity(all_n, all_ones) - impurity(n, ones) - impurity(all_n - n, all_ones - ones)
    gain = np.where((n > 0) & (n < all_n), gain, -np.inf).reshape(len(n), -1)
    best = gain.argmax(axis=1)
    at = np.arange(len(n))
    helps = gain[at, best] > 1e-12 * all_n[:, 0, 0]
    left = [c.reshape(len(n), -1)[at, best] for c in (n, ones)]
    return np.where(helps, features[best // MAX_BINS, at], -1), best % MAX_BINS, all_n[:, 0, 0], all_ones[:, 0, 0], *left


def _split(tree: Tree, nodes: list[int], best: tuple[np.ndarray, ...], last: bool) -> tuple[Splits, list[int]]:
    """Add the children of a level's open nodes to the tree; returns where rows go and the children that stay open."""
    feature, cut, all_n, all_ones, left_n, left_ones = best
    child, below = np.full(2 * len(nodes), -1), []
    for i, node in enumerate(nodes):
        if node == 0:
            tree.share[0] = float(all_ones[0] / all_n[0])
        if feature[i] < 0:
            continue
        tree.feature[node], tree.cut[node], tree.left[node] = int(feature[i]), int(cut[i]), len(tree.feature)
        for side, n, ones in ((0, left_n[i], left_ones[i]), (1, all_n[i] - left_n[i], all_ones[i] - left_ones[i])):
            if not last and 0 < ones < n:
                child[2 * i + side] = len(below)
                below.append(len(tree.feature))
            for values, value in ((tree.feature, -1), (tree.cut, 0), (tree.left, -1), (tree.share, float(ones / n))):
                values.append(value)
    return Splits(np.maximum(feature, 0), cut, child), below


def fit(rows: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Fit ``trees`` trees on ``features`` and the 0/1 ``label`` of all rows; ``booking_id`` is their key."""
    for module in (boosting, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    context = rows.sparkSession.sparkContext
    n = rows.count()
    cuts = boosting._find_bins(rows, n).cuts
    forest = Forest(cuts, [Tree([-1], [0], [-1], [0.0]) for _ in range(trees)])
    if not cuts:
        return forest
    n_bins = np.array([len(own) + 1 for own in cuts])
    n_chosen = math.ceil(math.sqrt(len(cuts)))
    tasks = min(context.defaultParallelism, 1 + n // LEAST_TASK_ROWS)
    blocks = _parts(rows, cuts).repartition(tasks).rdd.mapPartitions(functools.partial(_blocks, n_features=len(cuts)))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    state = blocks
    try:
        for first in range(0, trees, TREES_AT_ONCE):
            group = range(first, min(first + TREES_AT_ONCE, trees))
            draw = [np.random.default_rng([seed, tree, 1]) for tree in group]
            nodes = [[0] for _ in group]
            before, state = state, blocks.mapPartitions(functools.partial(_begin, seed=seed, trees=group))
            for level in range(depth):
                state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                # One column per open node: the features among which it looks for its split.
                chosen = [
                    np.sort(rng.random((len(cuts), len(own))).argsort(axis=0)[:n_chosen], axis=0) for rng, own in zip(draw, nodes)
                ]
                counts = state.mapPartitions(functools.partial(_count, chosen=chosen, n_bins=n_bins)).reduceByKey(np.add, min(len(group), tasks))
                best = counts.map(lambda found, chosen=chosen: (found[0], _best(found[1], chosen[found[0]], n_bins))).collectAsMap()
                if before is not blocks:
                    before.unpersist()
                splits = [Splits(*np.zeros((2, 1), np.int64), np.full(2, -1))] * len(group)
                for k, found in best.items():
                    splits[k], nodes[k] = _split(forest.trees[group[k]], nodes[k], found, level == depth - 1)
                if not any(nodes[k] for k in best):
                    break
                before, state = state, state.mapPartitions(functools.partial(_advance, splits=splits))
    finally:
        state.unpersist()
        blocks.unpersist()
    return forest


def score(model: Forest, encoded: DataFrame) -> DataFrame:
    """``booking_id``, ``split`` and the probability of label 1 for each row."""
    for module in (boosting, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [tuple(map(np.array, (t.feature, t.cut, t.left, t.share))) for t in model.trees]
        for batch in batches:
            if not batch.num_rows:
                continue
            bins = _binned(model.cuts, boosting._matrix(batch.column("features")))
            flat, total = bins.ravel(), np.zeros(batch.num_rows)
            for feature, cut, left, share in trees:
                rows, node = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
                while len(rows):
                    rows = rows[left.take(node.take(rows)) >= 0]
                    at = node.take(rows)
                    node[rows] = left.take(at) + (flat.take(feature.take(at) * batch.num_rows + rows) > cut.take(at))
                total += share.take(node)
            probability = pa.array(total / len(trees))
            yield pa.RecordBatch.from_arrays([batch.column("booking_id"), batch.column("split"), probability], ["booking_id", "split", "cancel_prob"])

    return encoded.select("booking_id", "split", "features").mapInArrow(run, "booking_id long, split string, cancel_prob double")
