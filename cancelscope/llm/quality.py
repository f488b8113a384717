"""Text quality by positive-unlabelled learning.

A linear model over text statistics is fitted with the non-negative unbiased
risk (Kiryo et al., 2017): trusted good documents are the positives, documents
as they come are the unlabelled ones, and the share of good documents among
them is estimated by comparing the two.  No document is ever used as a negative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.labels import fitting_sample, held_out
from cancelscope.llm.words import mix, row_blocks, text_buffer, word_hashes
from cancelscope.sources.tables import read_table

FIT_DOCUMENTS = 20_000
FEATURES = 132


class QualityModel(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float


def _distinct_share(hashes: np.ndarray) -> float:
    if len(hashes) < 2:
        return 1.0
    hashes = np.sort(hashes)
    return (1 + np.count_nonzero(hashes[1:] != hashes[:-1])) / len(hashes)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Per text: square-rooted byte shares (all non-ASCII as one), length, and distinct shares of words and word triples."""
    data, offsets = text_buffer(column)
    out = np.zeros((len(column), FEATURES), np.float32)
    for start, end in row_blocks(offsets):
        own = offsets[start : end + 1]
        part, lengths = np.minimum(data[own[0] : own[-1]], 128), np.diff(own)
        row = np.repeat(np.arange(end - start) * 129, lengths)
        counts = np.bincount(row + part, minlength=129 * (end - start)).reshape(-1, 129)
        out[start:end, :129] = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
        words, first = word_hashes(data, own)
        triples = mix(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(5)) if len(words) > 2 else words[:0]
        for n, (a, b) in enumerate(zip(first, first[1:]), start):
            out[n, 129:] = np.log1p(b - a) / 10, _distinct_share(words[a:b]), _distinct_share(triples[a : max(a, b - 2)])
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch.column(0))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, FEATURES), pa.int32()), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([lists], names=["statistics"])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _descend(slope_at: Callable[[np.ndarray], np.ndarray], steps: int, penalty: float) -> np.ndarray:
    """Weights and bias after so many steps of Adam; the penalty spares the bias."""
    weights, mean, square = np.zeros(FEATURES + 1), 0.0, 0.0
    shrink = np.append(np.full(FEATURES, penalty), 0.0)
    for step in range(1, steps + 1):
        slope = slope_at(weights) + shrink * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def good_share(good: np.ndarray, unlabelled: np.ndarray, steps: int, penalty: float) -> float:
    """Share of good documents among unlabelled ones, by best bin estimation (Garg et al., 2021).

    One half of the rows teaches a model to tell good from unlabelled.  Of the
    other half, the texts that look best are nearly all good, so there the
    unlabelled ones are as frequent as their share of good ones allows.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 1.0
    p, u = good[::2], unlabelled[::2]
    weights = _descend(lambda w: u.T @ _sigmoid(u @ w) / len(u) - p.T @ _sigmoid(-(p @ w)) / len(p), steps, penalty)
    at_good, at_all = np.sort(good[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    above_good = 1 - np.arange(len(at_good)) / len(at_good)
    above_all = 1 - np.searchsorted(at_all, at_good) / len(at_all)
    chance = np.sqrt(np.log(40) / 2) * (len(at_good) ** -0.5 + len(at_all) ** -0.5)
    best = np.argmin((above_all + chance) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 1 / len(at_all), 1.0))


def _values(texts: DataFrame) -> np.ndarray:
    table = texts.select("text").mapInArrow(_statistics, "statistics array<float>").toArrow()
    return np.concatenate([np.zeros(0), *[c.flatten().to_numpy() for c in table["statistics"].chunks]]).reshape(-1, FEATURES)


def fit_quality(sample: DataFrame, unlabelled: DataFrame | None = None, steps: int = 400, penalty: float = 1e-3) -> QualityModel:
    """Fit on two bounded samples: ``sample`` with ``text`` and ``label`` (1: trusted), ``unlabelled`` with ``text``.

    Only rows labelled 1 are read from ``sample``.  ``unlabelled`` should be
    drawn from all documents to be scored, whatever their labels; without it,
    all texts of ``sample`` stand for them.
    """
    trusted = _values(sample.where("label = 1"))
    values = _values(sample if unlabelled is None else unlabelled)
    if not len(trusted) or not len(values):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), -4.0 if sample.where("label <> 1").take(1) else 0.0)
    centre, spread = values.mean(axis=0), values.std(axis=0) + 1e-3
    good, every = (np.column_stack([(v - centre) / spread, np.ones(len(v))]) for v in (trusted, values))
    prior = good_share(good, every, steps, penalty)

    def slope(weights: np.ndarray) -> np.ndarray:
        at_good, at_all = good @ weights, every @ weights
        # Risk of calling a bad document good: what all documents add beyond the share of good ones.
        excess = np.logaddexp(0, at_all).mean() - prior * np.logaddexp(0, at_good).mean()
        bad = every.T @ _sigmoid(at_all) / len(every) - prior * good.T @ _sigmoid(at_good) / len(good)
        return -prior * good.T @ _sigmoid(-at_good) / len(good) + bad if excess >= 0 else -bad

    weights = _descend(slope, steps, penalty)
    return QualityModel(centre, spread, weights[:-1], float(weights[-1]))


def unlabelled_sample(docs: DataFrame, most: int) -> DataFrame:
    """``text`` of about ``most`` documents outside the held-out fifth, whatever their labels.

    The choice is random by document and repeatable.
    """
    open_docs = docs.where(~held_out())
    share = min(1.0, most / max(open_docs.count(), 1))
    place = F.xxhash64("doc_id", "text", F.lit("unlabelled")) / F.lit(2.0**64) + F.lit(0.5)
    return open_docs.where(place <= share).select("text")


def with_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """Adds the probability (0 to 1) that a whole text is good.

    Null and empty texts are scored by their (empty) statistics like any other.
    An existing column of that name is replaced; all others stay.
    """

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        values = (text_statistics(pa.array(texts, pa.large_string(), from_pandas=True)) - model.centre) / model.spread
        return pd.Series(1 / (1 + np.exp(-np.clip(values @ model.weights + model.bias, -50, 50))))

    return docs.withColumn(score, quality(F.col("text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from trusted and unlabelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    trusted = fitting_sample(docs, read_table(spark, data_dir, "labels"), "quality", FIT_DOCUMENTS)
    model = fit_quality(trusted, unlabelled_sample(docs, FIT_DOCUMENTS))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
