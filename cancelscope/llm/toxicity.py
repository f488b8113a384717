"""Toxicity by a linear classifier over character n-grams with naive Bayes scaling.

Each n-gram present in a text counts by its log-count ratio between toxic and
other documents; a logistic regression then weighs the scaled features (Wang
and Manning, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.characters import NGRAM_BITS, lowered, ngram_rows
from cancelscope.llm.labels import fitting_sample, held_out
from cancelscope.llm.words import row_blocks
from cancelscope.sources.tables import read_table

FIT_DOCUMENTS = 4000
# An n-gram whose counts in toxic and other documents differ by less than five standard deviations has no weight.
DEVIATIONS = 5.0


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # one per hashed n-gram, naive Bayes scale included
    bias: float


def _ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each text, beside its label."""
    for batch in batches:
        data, offsets = lowered(batch.column(0))
        rows = [np.unique(row) for a, b in row_blocks(offsets) for row in ngram_rows(data, offsets[a : b + 1])]
        for start in range(0, len(rows), 200):
            part = rows[start : start + 200]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(r) for r in part])]), pa.int32()), pa.array(np.concatenate(part), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(start, 200), lists], names=["label", "ngrams"])


def fit_toxicity(sample: DataFrame, steps: int = 80, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on a bounded sample with ``text`` and ``label``.  Without both labels, every text scores the same."""
    table = sample.select("text", F.col("label").cast("double").alias("label")).mapInArrow(_ngrams, "label double, ngrams array<int>").toArrow()
    size = 1 << NGRAM_BITS
    label = table["label"].to_numpy()
    toxic = label.sum()
    if not 0 < toxic < len(label):
        return ToxicityModel(np.zeros(size, np.float32), float(np.log((toxic + 0.5) / (len(label) - toxic + 0.5))))
    ngrams = np.concatenate([chunk.values.to_numpy() for chunk in table["ngrams"].chunks])
    row = np.repeat(np.arange(len(label), dtype=np.int32), pc.list_value_length(table["ngrams"]).to_numpy())
    del table

    seen = np.bincount(ngrams, minlength=size)
    parts = [slice(n, n + 1_000_000) for n in range(0, len(ngrams), 1_000_000)]
    in_toxic = sum(np.bincount(ngrams[p], label[row[p]], size) for p in parts)
    ratio = np.log((in_toxic + 1) / (toxic + 2)) - np.log((seen - in_toxic + 1) / (len(label) - toxic + 2))
    expected = seen * toxic / len(label)
    spread = np.sqrt(expected * (1 - toxic / len(label)))
    ratio[np.abs(in_toxic - expected) < DEVIATIONS * np.maximum(spread, 0.1)] = 0.0
    used = ratio[ngrams] != 0
    ngrams, row = ngrams[used], row[used]
    parts = [slice(n, n + 1_000_000) for n in range(0, len(ngrams), 1_000_000)]

    weights, bias = np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):  # Adam on the penalised logistic loss
        scaled = weights * ratio
        logit = sum(np.bincount(row[p], scaled[ngrams[p]], len(label)) for p in parts) + np.full(len(label), bias)
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - label) / len(label)
        toward = sum(np.bincount(ngrams[p], error[row[p]], size) for p in parts) * ratio
        slope = np.append(toward + penalty * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - 5 * move[-1]
    return ToxicityModel((weights * ratio).astype(np.float32), float(bias))


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Adds the probability (0 to 1) that a whole text is toxic.

    Null and empty texts have no n-grams and get the score of the bias alone.
    An existing column of that name is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value
        data, offsets = lowered(pa.array(texts, pa.large_string(), from_pandas=True))
        present, logits = np.zeros(len(weights), bool), []
        for start, end in row_blocks(offsets):
            for row in ngram_rows(data, offsets[start : end + 1]):
                present[row] = True
                logits.append(weights[present].sum(dtype=np.float64) + bias)
                present[row] = False
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -50, 50))))

    return docs.withColumn(score, toxicity(F.col("text")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(fitting_sample(docs, read_table(spark, data_dir, "labels"), "toxic", FIT_DOCUMENTS))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
