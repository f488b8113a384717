"""Personal data that a text repeats in other forms.  All numbers are made up for the tests."""

from __future__ import annotations

import pytest

from cancelscope.llm import personal_data


@pytest.fixture(scope="module")
def field(spark):
    texts = [f"Room {n} costs {n * 7 % 90} euros, call +49 30 5550{n:04d} or order 88{n:07d} today" for n in range(300)]
    return personal_data.fit_field(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


@pytest.mark.parametrize("repeats", [1, 12, 60])
@pytest.mark.parametrize("first", [True, False])
def test_a_number_found_once_is_found_in_every_repeat(field, repeats, first):
    local = [f"ring 030 5550{1234} at {n} o'clock" for n in range(repeats)]
    full = ["call +49 30 55501234 now"]
    text = ". ".join(full + local if first else local + full)
    base, spans = personal_data.find_spans(text, field)
    assert len(base) == 1
    assert len(spans) == repeats + 1 and {kind for _, kind, _ in spans} == {3}


def test_repeats_of_a_number_that_no_pattern_found_stay(field):
    text = ". ".join(["order 881234567 came"] * 40 + ["call +49 30 55501234 now"])
    base, spans = personal_data.find_spans(text, field)
    assert spans == base
