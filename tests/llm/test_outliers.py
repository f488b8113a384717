"""Outliers among ordinary texts.  All texts are made up for the tests."""

from __future__ import annotations

import random

from cancelscope.llm import outliers


def test_one_symbol_per_word_is_rejected_and_clean_texts_stay(spark):
    draw = random.Random(31)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8)))
    rows = [(n, " ".join(word() for _ in range(draw.randint(40, 400))), "en", f"s{n % 2}") for n in range(600)]
    marked = [(1000 + n, " ".join(word()[1:] + draw.choice("#*$%&|<>") for _ in range(120)), "en", f"s{n % 2}") for n in range(10)]
    found = outliers.quality_rules(spark.createDataFrame(rows + marked, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.kept for r in found if r.doc_id >= 1000)
    assert sum(not r.kept for r in found if r.doc_id < 1000) <= 3


def test_a_small_source_is_judged_by_its_language(spark):
    draw = random.Random(32)
    text = lambda mark="": " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) + mark for _ in range(draw.randint(80, 200)))
    rows = [(n, text(), "en", "large") for n in range(400)] + [(1000, text("##"), "en", "one"), (1001, text(), "en", "other")]
    rows += [(2000 + n, text("##" if n < 10 else ""), "en", "some") for n in range(48)]
    found = {r.doc_id: r.kept for r in outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(found[n] for n in (1000, *range(2000, 2010)))
    assert found[1001] and sum(not found[n] for n in range(2010, 2048)) <= 1
