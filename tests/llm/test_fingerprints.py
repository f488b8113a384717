"""Fingerprints against a plain count of terms and over edits of growing size.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cancelscope.llm import fingerprints


@pytest.fixture(scope="module")
def texts() -> list[str]:
    draw = random.Random(13)
    words = ["".join(draw.choices("abcdefghijklmnopé", k=draw.randint(3, 8))) for _ in range(3000)]
    return [" ".join(["the", *draw.choices(words, k=draw.choice([20, 80, 400]))]) for _ in range(400)]


def test_only_terms_within_the_band_count(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    known = fingerprints.lexicon(docs, (3.0, 4.5))
    seen = Counter(w for t in texts for w in set(re.findall(r"\w+", t)))
    inside = {w for w, n in seen.items() if 3.0 <= math.log(len(texts) / n) <= 4.5}
    assert inside and "the" not in inside
    own = texts[0].split()
    rest = " ".join(w for w in own if w in inside)
    changed = spark.createDataFrame([(texts[0], rest.upper() + ", the!")], "a string, b string")
    row = changed.select(fingerprints.fingerprint(F.col("a"), known).alias("a"), fingerprints.fingerprint(F.col("b"), known).alias("b")).first()
    assert row.a == row.b != fingerprints.DIGITS * "0" * (len(row.a) // fingerprints.DIGITS)


def test_likeness_falls_with_the_share_of_changed_words(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    known, rows = fingerprints.lexicon(docs), []
    for text, other in zip(texts, texts[1:]):
        own, new = text.split(), other.split()
        for percent in (0, 5, 50, 100):
            keep = len(own) - len(own) * percent // 100
            rows.append((percent, text, " ".join(own[:keep] + new[: len(own) - keep])))
    prints = [fingerprints.fingerprint(F.col(c), known).alias(c) for c in ("a", "b")]
    alike = spark.createDataFrame(rows, "percent int, a string, b string").select("percent", *prints).groupBy("percent").agg(F.avg(fingerprints.likeness(F.col("a"), F.col("b"))).alias("x"))
    by = {r.percent: r.x for r in alike.collect()}
    assert by[0] == 1.0 and by[5] > by[50] + 0.2 and by[50] > by[100] + 0.05 and by[100] < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "word " * 60_000), (3, "x" * 200_000), (4, " \n")], "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    rows = fingerprints.with_fingerprints(docs).collect()
    assert len(rows) == 6
    empty = {r.fingerprint for r in rows if not (r.text or "").strip()}
    assert len(empty) == 1 and set(*empty) == {"0"}
    alike = spark.createDataFrame([(*empty, *empty), (None, *empty)], "a string, b string").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in alike] == [1.0, None]
    assert fingerprints.with_fingerprints(docs.where("false")).count() == 0
