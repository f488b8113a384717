"""Labelled documents for fitting and measuring text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def fitting_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents outside the held-out fifth.

    The choice is random by doc_id and repeatable.  Its ids are few enough to
    be broadcast, so the texts of all other documents stay where they are.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy(F.col("doc_id").alias("_doc")).agg(F.min(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("_doc"), "_doc").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("text", "label")
