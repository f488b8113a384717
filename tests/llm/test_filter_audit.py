"""Filter orders against filters that really run one after another.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from cancelscope.llm import filter_audit

ROW = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def failures(text: str, copied: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copied}
    return {name for name, fails in tests.items() if fails}


def expected(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    firsts, parts = {}, {}
    for doc_id, text, _ in docs:
        firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    for doc_id, text, source in docs:
        parts.setdefault(source or "", []).append((failures(text or "", firsts[text or ""] < doc_id), labels.get(doc_id, (0, 0))))
    out = set()
    for part, rows in parts.items():
        shares, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, before = [r for r in left if name in r[0]], len(left)
                left = [r for r in left if name not in r[0]]
                assert before == len(left) + len(gone)
                shares[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows),
                              sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)))
        out |= {(*s, shares[s[1][s[2] - 1]]) for s in steps}
    return out


def test_every_order_matches_filters_run_in_turn(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choices("abcdefghijklm", k=5))
    docs = []
    for n in range(300):
        words = [word() for _ in range(draw.choice([0, 3, 49, 50, 51, 80]))]
        words = words * draw.choice([1, 1, 2]) + draw.choice([[], [], ["A" * 40], ["#"], ["\x0b\x85"]])
        docs.append((n * 7 % 300, draw.choice([" ", "\n", " \t"]).join(words), draw.choice(["a", "a", "b", "", None])))
    docs += [(300 + n, docs[n % 9][1], draw.choice("ab")) for n in range(60)] + [(900, None, "c"), (901, "", "c"), (902, "Long text " * 30_000, None)]
    labels = {n: (draw.randint(0, 1), draw.randint(0, 1)) for n in range(0, 400, 2)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "'clash' part", "0 mask", "1 quality")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2 + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(filter_audit.failure_masks(frame, known))
    rows = [tuple(r) for r in got.collect()]
    assert got.columns == ROW
    assert len(rows) == 600 * 4 and set(rows) == expected(docs, labels)


def test_documents_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same", "a"), (5, "same", "b"), (5, "same", "b")], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = {(r.part, r.removed) for r in filter_audit.filter_interactions(filter_audit.failure_masks(docs, none)).where("filter_order = 'EABCD' and step = 1").collect()}
    assert first == {("a", 1), ("b", 1)}
    assert filter_audit.filter_interactions(filter_audit.failure_masks(docs.where("false"), none)).count() == 0


def test_level_swaps_visit_every_order_once():
    order, seen = list("ABCDE"), {"ABCDE"}
    for at in filter_audit.level_swaps(5):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.add("".join(order))
    assert len(seen) == 120 == len(filter_audit.level_swaps(5)) + 1
