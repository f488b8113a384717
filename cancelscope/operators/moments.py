"""Means and co-moments of column pairs, each over the rows complete for that pair."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For a pair (x, y): complete rows, means, and summed products of the distances from the means.
MOMENTS = ["n", "mean_x", "mean_y", "sxx", "syy", "sxy"]
_SCHEMA = "pair int, " + ", ".join(f"{m} double" for m in MOMENTS)


def merged(parts: np.ndarray) -> np.ndarray:
    """Moments of several parts as one: parts along the first axis, ``MOMENTS`` along the last.

    Means are taken relative to one part's mean, so a constant column keeps a variance of exactly 0.
    """
    n, means = parts[..., :1], parts[..., 1:3]
    total = n.sum(axis=0)
    near = np.take_along_axis(means, n.argmax(axis=0)[None], axis=0)[0]
    mean = near + (n * (means - near)).sum(axis=0) / np.maximum(total, 1.0)
    off = means - mean
    products = np.concatenate([off * off, off[..., :1] * off[..., 1:]], axis=-1)
    return np.concatenate([total, mean, (parts[..., 3:] + n * products).sum(axis=0)], axis=-1)


def _batch_moments(batch: pa.RecordBatch, pairs: list[tuple[int, int]]) -> np.ndarray:
    values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    known = [column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns]
    out = np.zeros((len(pairs), len(MOMENTS)))
    for i, (a, b) in enumerate(pairs):
        complete = known[a] & known[b]
        if complete.any():
            x, y = values[a][complete], values[b][complete]
            mean_x, mean_y = (v[0] + (v - v[0]).mean() for v in (x, y))
            x, y = x - mean_x, y - mean_y
            out[i] = len(x), mean_x, mean_y, x @ x, y @ y, x @ y
    return out


def pair_moments(table: DataFrame, columns: list[str], pairs: list[tuple[int, int]]) -> DataFrame:
    """``MOMENTS`` of each pair of positions in ``columns``; ``pair`` is its place in ``pairs``.

    Every task sums up its own rows and passes on one row per pair.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pairs), len(MOMENTS)))
        for batch in batches:
            total = merged(np.stack([total, _batch_moments(batch, pairs)]))
        yield pa.record_batch([pa.array(np.arange(len(pairs), dtype=np.int32)), *map(pa.array, total.T)], ["pair", *MOMENTS])

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([merged(parts[MOMENTS].to_numpy())], columns=MOMENTS).assign(pair=parts["pair"].iloc[0])

    rows = table.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    return rows.mapInArrow(summed, _SCHEMA).groupBy("pair").applyInPandas(joined, _SCHEMA)
