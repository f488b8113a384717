"""Text quality learned from trusted and unlabelled documents.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cancelscope.llm import quality
from cancelscope.llm.labels import held_out


def prose(draw: random.Random) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(draw.randint(30, 90)))


def test_unlabelled_junk_that_no_label_covers_shapes_the_scores(spark):
    draw = random.Random(21)
    trusted = spark.createDataFrame([(prose(draw), 1.0) for _ in range(400)], "text string, label double")
    rows = [(n, prose(draw) if n % 3 else prose(draw).replace(" ", " | "), n % 3 > 0) for n in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = quality.fit_quality(trusted, docs.where("doc_id < 900").select("text"))
    found = quality.with_quality(docs.where("doc_id >= 900"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.good for r in found]) > 0.95


def test_unlabelled_sample_is_bounded_and_spares_held_out_texts(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    chosen = quality.unlabelled_sample(docs, 1000)
    assert 850 < chosen.count() < 1150
    assert chosen.where(held_out("text")).count() == 0
    assert quality.unlabelled_sample(docs, 5000).count() == docs.where(~held_out()).count()
