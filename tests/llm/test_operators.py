"""Operators for training data against brute force, exact round trips and hand-made cases.

All texts, addresses, numbers and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cancelscope.llm import (
    embedding_duplicates,
    mixing,
    near_duplicates,
    outliers,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    toxicity,
)
from cancelscope.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, null keys and a column with a clashing name."""
    rows = [(1, None, "en", "a"), (2, "", "en", None), (3, " \n\t ", None, "a"), (4, prose(1, 60), "en", "a"), (4, prose(1, 60), "en", "a"),
            (None, prose(2, 60), None, None), (5, "word " * 30_000, "en", "b"), (6, "x" * 100_000, "en", "b"), (7, "é𝒳▁ ß\x0b", "de", "b")]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("other")).withColumn("_doc", F.lit(1))


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def test_components_match_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(200)] + [(n, n + 1) for n in range(400, 460)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "test").collect()
    assert {r.node: r.component for r in found} == {n: root(n) for a, b in links if a != b for n in (a, b)}


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rows = []
    for n in range(30):
        passage = prose(1000 + n, 55)
        rows += [(3 * n, f"{prose(n, 90)} {passage} {prose(n + 100, 40)}"), (3 * n + 1, f"{prose(n + 200, 33)} {passage}"), (3 * n + 2, prose(n + 300, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    passages = repeated_passages.repeated_passages(docs)
    found = passages.collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == {3 * n + 1 for n in range(30)}
    for r in found:
        assert r.first_doc_id == r.doc_id - 1
        assert texts[r.doc_id].encode()[r.start : r.end] in texts[r.first_doc_id].encode()
    left = {r.doc_id: r.text for r in repeated_passages.remove_passages(docs, passages).collect()}
    assert all(left[d] == t if d % 3 != 1 else len(left[d]) < len(t) - 120 for d, t in rows)


def test_repeated_passages_odd_rows(odd_docs, no_docs):
    assert {r.doc_id for r in repeated_passages.repeated_passages(odd_docs).collect()} <= {4, 5, 6}
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    rows = [(n, "w " * draw.randint(1, 60), "en", "abc"[n % 3] if n % 50 else None) for n in range(3000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, DOCS))
    table = plan.toPandas()
    sizes = table.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    weights = dict(zip(["a", "b", "c", None], [5.0, 2.0, 1.0, 5.0]))
    stop = {s if isinstance(s, str) else None: 3.0 * v for s, v in sizes["size"].items()}
    target, free = {}, set(weights)
    while True:  # plain water filling
        level = (sizes["size"].sum() - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > stop[s]}
        if not over:
            break
        target |= {s: stop[s] for s in over}
        free -= over
    target |= {s: level * weights[s] for s in free}
    for source, row in sizes.iterrows():
        assert row.target == pytest.approx(target[source if isinstance(source, str) else None])
        assert abs(row.taken - row.target) <= 60
    assert (table.taken <= 3 * table["size"]).all()
    assert table.sort_values("doc_id").taken.tolist() == plan.orderBy("doc_id").toPandas().taken.tolist()


def test_mix_odd_rows(odd_docs, no_docs):
    assert mixing.mix_plan(odd_docs).count() == odd_docs.count()
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_documents(no_docs).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    x[200:] = x[:200] + rng.normal(size=(200, 16)) * rng.choice([0.05, 0.25, 0.4], (200, 1))
    label = np.arange(400) % 2
    label[200:] = label[:200]
    rows = [(n, v.tolist(), int(k)) for n, (v, k) in enumerate(zip(x, label))]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] + [1.0] * 15, 1), (905, x[0].tolist(), None), (906, [1.0, 2.0], 1), (None, x[1].tolist(), 1)]
    found = embedding_duplicates.embedding_duplicate_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(400, dtype=bool)
    assert links.any()
    by_id = {r.vec_id: r for r in found}
    assert len(found) == 408
    for n in range(400):
        assert by_id[n].n_links == links[n].sum()
        assert by_id[n].kept == (by_id[n].component_id == n)
        assert all(by_id[int(m)].component_id == by_id[n].component_id for m in np.flatnonzero(links[n]))
    assert all(by_id[r[0]].n_links == 0 for r in odd)


def test_embeddings_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_duplicates.embedding_duplicate_groups(empty).count() == 0


def test_pieces_match_the_library_and_decode(spark, odd_docs, no_docs):
    import sentencepiece

    path = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(7)
    parts = ["a", "the", " ", "  ", "\n", "é", "𝒳", "!", "1", "in", "ing", "\t", "ß", "_", "(", "thing"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode_texts(docs, path)
    for row in pieces.decode_pieces(encoded, path).collect():
        assert row.piece_ids == library.encode(row.text)
        assert row.decodes and row.decoded == row.text
    odd = {r.doc_id: r for r in pieces.encode_texts(odd_docs, path).collect()}
    assert odd[1].piece_ids is None and odd[2].piece_ids == [] and odd[5].decodes and odd[6].decodes
    assert pieces.encode_texts(no_docs, path).count() == 0


def test_unigram_model_takes_the_likeliest_path():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    proto = messages.ModelProto()
    proto.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -2, 1), ("b", -2.5, 1), ("ab", -3, 1), ("ba", -3.2, 1), ("aba", -5.5, 1), ("▁a", -2.2, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choices("ab ", k=draw.randint(1, 12)))
        cost = lambda ids: sum(own.scores[library.id_to_piece(i)] for i in ids)
        assert cost(np.frombuffer(own.encode(text), np.int32).tolist()) == pytest.approx(cost(library.encode(text)))


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts with and without rude words, and texts with and without junk."""
    draw = random.Random(11)
    rows = []
    for n in range(600):
        words = prose(n, draw.randint(30, 90)).split()
        toxic, good = n % 4 == 0, n % 3 != 0
        if toxic:
            words.insert(draw.randint(0, 20), draw.choice(["stupid", "idiot", "moron"]))
        rows.append((n, " ".join(words if good else [w + "%%%" for w in words]), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_on_held_out_texts(labelled, odd_docs, no_docs, label):
    train, test = labelled.where("doc_id % 5 > 0"), labelled.where("doc_id % 5 = 0")
    sample = train.select("text", F.col(label).alias("label"))
    if label == "toxic":
        model, score, fit = toxicity.fit_toxicity(sample), toxicity.with_toxicity, toxicity.fit_toxicity
    else:
        model, score, fit = quality.fit_quality(sample), quality.with_quality, quality.fit_quality
    rows = score(test, model).select(label, "score").collect()
    assert np.mean([(r.score >= 0.5) == r[label] for r in rows]) > 0.9
    odd = score(odd_docs, model)
    assert odd.where("score between 0 and 1").count() == odd_docs.count()
    assert score(odd_docs, fit(sample.limit(0))).where("score is null").count() == 0
    assert score(no_docs, model).count() == 0


def test_personal_data_patterns_and_repeats(spark, odd_docs, no_docs):
    field = personal_data.fit_field(odd_docs)
    text = "call +1 (605) 555-9305 4078918989542222 or a.b@mail.example.com from 10.0.0.255, not 10.0.0.256"
    base, spans = personal_data.find_spans(text, field)
    assert [text[a:b] for a, _, b in base] == ["a.b@mail.example.com", "10.0.0.255"]
    assert [text[a:b] for a, _, b in spans][:2] == ["+1 (605) 555-9305", "4078918989542222"]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choices(["a", "b.c", "@", "1", ".", "-", " ", "é", "%", "x@y.z"], k=draw.randint(0, 20)))
        assert [(a, b) for a, k, b in personal_data.pattern_spans(text) if k == 0] == [m.span() for m in plain.finditer(text)]
    assert personal_data.with_personal_data(odd_docs, field).where("found.n_email = 0").count() == odd_docs.count()
    assert personal_data.mask_personal_data(odd_docs, field).columns == odd_docs.columns
    assert personal_data.mask_personal_data(no_docs, field).count() == 0


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    draw, texts = random.Random(9), []
    for n in range(40):
        words = prose(n, 200).split()
        texts.append(" ".join(words))
        for changes in (0, 2, 12):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = prose(draw.random(), 1)
            texts.append(" ".join(copy))
    shingles = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for start in range(0, len(texts), 4):
        for n in range(start + 1, start + 4):
            shared = sum((shingles[start] & shingles[n]).values())
            similarity = shared / (2 * 196 - shared)
            assert abs(similarity - 0.8) < 0.02 or (found[n].class_id == start) == (similarity > 0.8)
    odd = near_duplicates.near_duplicate_classes(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.kept for r in odd)
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_edited_copies_meet_through_their_original(spark):
    """Copies edited in different places are alike only to the original, which is neither the first nor the last id."""
    words, texts = prose(500, 200).split(), []
    for n in range(45):
        copy = list(words)
        copy[5 + 2 * n], copy[105 + 2 * n] = prose(600 + n, 2).split()
        texts.append(" ".join(copy))
    texts.insert(22, " ".join(words))
    others = [prose(700 + n, 200) for n in range(45)]
    docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[n] for n in range(46)] == [0] * 46
    assert all(found[n] == n for n in range(46, 91))


def test_embeddings_count_copies_as_links(spark):
    rows = [(n, [1.0, 0.0], 1) for n in range(5)] + [(5, [1.0, 0.1], 1), (6, [0.0, 1.0], 1), (7, [1.0, 0.0], 2)]
    found = embedding_duplicates.embedding_duplicate_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [*[(n, 5, 0) for n in range(6)], (6, 0, 6), (7, 0, 7)]


def test_quality_rules_match_plain_counts(spark, odd_docs, no_docs):
    draw = random.Random(8)
    rows = [(n, "\n".join(draw.choices([prose(k, 9) for k in range(n % 7 + 2)] + ["", "a # b|c"], k=8)), "en", "s") for n in range(80)]
    texts = {r[0]: r[1] for r in rows}
    for r in outliers.quality_rules(spark.createDataFrame(rows, DOCS)).collect():
        words = texts[r.doc_id].split()
        places: dict[tuple, list[int]] = {}
        for n in range(len(words) - 7):
            places.setdefault(tuple(words[n : n + 8]), []).append(n)
        repeated = {m for at in places.values() if len(at) > 1 for n in at for m in range(n, n + 8)}
        lines = [line for line in texts[r.doc_id].split("\n") if line]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert outliers.quality_rules(odd_docs).count() == odd_docs.count()
    assert outliers.quality_rules(no_docs).count() == 0


def test_outliers_are_rejected(spark):
    rows = [(n, prose(n, 40 + n % 30), "en", "s") for n in range(200)] + [(900, " ".join(w + "###" for w in prose(900, 50).split()), "en", "s")]
    found = {r.doc_id: r.kept for r in outliers.quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert not found.pop(900) and all(found.values())
