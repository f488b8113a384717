"""Every stage of the corpus pipeline on odd documents and on none.  All texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TEXTS = [None, "", " \n\t", "Plain words of a short text, written to ann@example.org twice.", "word " * 30_000, "x" * 50_000, "éß𝒳 ▁ end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "en" if n % 2 else None, None if n == 4 else "web") for n, t in enumerate(TEXTS)]
    rows += [(3, TEXTS[3], "en", "web"), (50, TEXTS[3], "en", "web")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {"n_chars": F.length("text").cast("long"), "copies": F.lit("mine"), "class_id": F.lit("mine"), "_toxic": F.lit("mine"), "size": F.lit("mine")}
    )


@pytest.fixture(scope="module")
def no_labels(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_takes_odd_documents_and_none(spark, docs, no_labels, name):
    out = STAGES[name](spark, docs, no_labels)
    rows = out.collect()
    assert STAGES[name](spark, docs.where("false"), no_labels).count() == 0
    if name != "pieces":
        assert out.columns == docs.columns and all(r["class_id"] == "mine" for r in rows)
    ids = sorted(r["doc_id"] for r in rows)
    every = sorted(r.doc_id for r in docs.collect())
    if name == "near_duplicates":
        assert ids == [n for n in every if n != 50]
    elif name == "mixing":
        assert set(ids) <= set(every)
    else:
        assert ids == every
    if name == "personal_data":
        assert not any("ann@example.org" in (r["text"] or "") for r in rows) and {r["text"] for r in rows if r["doc_id"] == 0} == {None}


def test_nothing_is_rejected_without_a_toxic_example(spark, docs, tmp_path):
    spark.createDataFrame([(n, 1, 0) for n in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
