"""Spelling variants against brute force.  All words and texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cancelscope.llm import spelling_variants


def near(a: str, b: str) -> bool:
    """Edit distance of exactly one, from its definition."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words: Counter) -> set[tuple]:
    kept, forms, rows = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}, {}, {}
    for word, n in kept.items():
        others = [w for w in kept if near(word, w)]
        best = min(((-kept[w], w) for w in others if kept[w] >= 5 * n), default=None)
        rows[word] = (n, len(others), -best[0] if best else None)
        forms[word] = best[1] if best else None
    out = set()
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, *rows[word]))
    return out


def found(frame) -> set[tuple]:
    rows = [tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def vocabulary() -> Counter:
    draw, words = random.Random(11), Counter()
    for letters, least, most in (("abcq", 5, 8), ("éxyÿ×", 6, 7), ("abcdefghijklmnopqrstuvwxyz", 6, 12)):
        for _ in range(250):
            word = "".join(draw.choices(letters, k=draw.randint(least, most)))
            words[word] += int(3 + draw.random() ** 6 * 4000)
            if draw.random() < 0.5:
                at = draw.randrange(len(word))
                words[word[:at] + draw.choice(["", letters[0] + word[at:][:1]]) + word[at + 1 :]] += draw.randint(4, 60)
    for n in (5, 30, 160, 900, 5000):  # a chain of forms
        words["s" * (6 + len(str(n))) + "t" * n.bit_length()] += n
    words["x" * 300], words["x" * 299], words["x" * 299 + "y"] = 5, 30, 6
    return words


def test_forms_match_brute_force(spark, vocabulary):
    runs = spark.createDataFrame(list(vocabulary.items()), "word string, n int").selectExpr("explode(array_repeat(word, n)) word", "'other' form")
    assert found(spelling_variants.spelling_forms(runs)) == expected(vocabulary)


def test_a_trie_cut_into_many_small_ones_finds_the_same(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(spelling_variants, "TRIE_WORDS", 3)
    words = {w: n for w, n in vocabulary.items() if n >= 5}
    pairs = [tuple(r) for r in spelling_variants.near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    assert len(pairs) == len({frozenset((a, b)) for a, _, b, _ in pairs})
    assert {frozenset((a, b)) for a, _, b, _ in pairs} == {frozenset((a, b)) for a in words for b in words if near(a, b)}
    assert all(words[a] == n and words[b] == m for a, n, b, m in pairs)


def test_whole_texts_and_odd_rows(spark):
    texts = [(1, "Letter letter, LETTER\nletter-letter " + "lettre " * 40), (1, None), (None, "lettre Écoles"), (2, ""), (3, "écoles " * 30 + "Écoles " * 5), (4, "-" * 50_000 + "lettrs " * 8)]
    words = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'clash' word", "1 n")
    assert found(spelling_variants.spelling_variants(docs)) == expected(words)
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0
