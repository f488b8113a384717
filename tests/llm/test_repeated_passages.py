"""Very common passages and runs of equal characters.  All texts are made up for the tests."""

from __future__ import annotations

import random
import string

import numpy as np

from cancelscope.llm import repeated_passages
from cancelscope.llm.repeated_passages import WINDOW_BYTES, cut_points


def _prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 8))) for _ in range(words))


def test_runs_of_equal_characters_are_cut_rarely():
    for text in (b"=" * 5000, b"ab " * 2000, b"a period " * 600):
        gaps = np.diff(cut_points(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
        assert gaps[1:-1].min() >= WINDOW_BYTES and len(set(gaps[1:-1].tolist())) == 1


def test_a_short_phrase_said_over_and_over_is_a_repeat(spark):
    docs = spark.createDataFrame([(1, "buy now " * 25), (2, "-" * 200), (3, "once only")], "doc_id long, text string")
    assert {r.doc_id for r in repeated_passages.repeated_passages(docs).collect()} == {1, 2}


def test_cuts_follow_an_insertion():
    draw = random.Random(40)
    text = (_prose(draw, 200) + "-" * 3000 + _prose(draw, 200)).encode()
    cuts = lambda data: set(cut_points(np.frombuffer(data, np.uint8), np.array([0, len(data)])).tolist())
    moved = {p - 7 for p in cuts(text[:100] + b"7 bytes" + text[100:])}
    assert {p for p in cuts(text) if p > 200} == {p for p in moved if p > 200}


def test_common_and_rare_digests_give_the_same_passages(spark, monkeypatch):
    draw = random.Random(41)
    notice, line = _prose(draw, 60), "=" * 2000
    pairs = [_prose(draw, 60) for _ in range(50)]
    rows = [(n, f"{_prose(draw, 30)} {notice if n % 2 else line} {pairs[n % 50]}") for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for common in (1, 20, 100_000):
        monkeypatch.setattr(repeated_passages, "COMMON_DIGESTS", common)
        found.append(sorted(repeated_passages.repeated_passages(docs).collect()))
    assert found[0] == found[1] == found[2]
    assert {r.doc_id for r in found[0]} >= set(range(2, 100))
