"""Near-duplicates in a large group whose original is absent.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from cancelscope.llm import near_duplicates
from cancelscope.llm.words import text_buffer


def test_copies_alike_only_to_each_other_share_a_class(spark):
    draw = random.Random(41)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 8)))
    shared, texts = [word() for _ in range(1000)], []
    for _ in range(40):  # two texts of a pair are alike; texts of different pairs are just not alike enough
        own = [word() for _ in range(25)]
        texts += [" ".join(shared + own), " ".join(shared + own[:5] + [word() for _ in range(20)])]
    order = draw.sample(range(80), 80)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string")).collect()}
    assert all(found[order[n]] == found[order[n + 1]] for n in range(0, 80, 2))
    assert set(Counter(found.values()).values()) == {2}


def _edited(seed: int, copies: int) -> list[str]:
    """Copies of one text with a few to many words replaced, without the text itself."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 8)))
    base, texts = [word() for _ in range(150)], []
    for _ in range(copies):
        own = list(base)
        for _ in range(draw.randint(1, 8)):
            own[draw.randrange(150)] = word()
        texts.append(" ".join(own + ["again and again"] * draw.randint(0, 2)))
    return texts


def test_blocks_find_the_links_of_a_plain_comparison():
    texts = [*_edited(42, 60), "", "one", "one"]
    idf = np.random.default_rng(1).uniform(1, 5, near_duplicates.PLACES)
    column = pa.array(texts)
    read = [near_duplicates.weighted_shingles(*text_buffer(pa.array([t])), idf)[:2] for t in texts]
    plain = {(a, b) for a in range(len(texts)) for b in range(a) if texts[b] and near_duplicates.weighted_jaccard(read[a], read[b]) >= 0.8}
    for blocks in (np.zeros(len(texts), int), np.arange(len(texts)) % 2):
        expected = {(a, b) for a, b in plain if blocks[a] != blocks[b] or not blocks.any()}
        found = near_duplicates.alike_pairs(column, idf, np.arange(len(texts)), blocks, 0.8)
        assert {(max(p), min(p)) for p in found} <= expected
        assert _classes(found, len(texts)) == _classes(expected, len(texts))


def _classes(pairs, n: int) -> list[int]:
    own = list(range(n))
    for a, b in pairs:
        old, new = max(own[a], own[b]), min(own[a], own[b])
        own = [new if c == old else c for c in own]
    return own


def test_partitions_and_block_sizes_change_nothing(spark, monkeypatch):
    texts = [t for seed in range(4) for t in _edited(seed, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    read = lambda frame: sorted(map(tuple, near_duplicates.near_duplicate_classes(frame).collect()))
    once = read(docs.repartition(1))
    assert once == read(docs.repartition(60))
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 5_000.0)
    assert once == read(docs)
