"""The report on a chain of stages.  All texts are made up for the test."""

from __future__ import annotations

from cancelscope.llm.stage_report import stage_report

SCHEMA = "doc_id long, text string, lang string, source string"


def test_counts_chain_from_stage_to_stage(spark):
    start = [(1, "a b\tc\n", "en", "web"), (2, "d e", "en", "web"), (3, None, None, "web"), (4, "f", None, ""), (5, "g h", "de", None)]
    cut = [(1, "a b", "en", "web"), (3, None, None, "web"), (5, "g h", "de", None)]
    repeated = [cut[0]] * 3 + [cut[2]]
    fewer = [cut[0]] * 2
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (start, cut, repeated, fewer)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in stage_report(tables, ["cut", "mix", "thin"]).collect()}
    none = (0,) * 8
    assert got == {
        (1, "cut", "en", "web"): (2, 1, 1, 0, 5, 2, 3, 0),
        (1, "cut", None, "web"): (1, 1, 0, 0, 0, 0, 0, 0),
        (1, "cut", None, ""): (1, 0, 1, 0, 1, 0, 1, 0),
        (1, "cut", "de", None): (1, 1, 0, 0, 2, 2, 0, 0),
        (2, "mix", "en", "web"): (1, 1, 0, 2, 2, 2, 0, 4),
        (2, "mix", None, "web"): (1, 0, 1, 0, 0, 0, 0, 0),
        (2, "mix", None, ""): none,
        (2, "mix", "de", None): (1, 1, 0, 0, 2, 2, 0, 0),
        (3, "thin", "en", "web"): (3, 2, 1, 0, 6, 4, 2, 0),
        (3, "thin", None, "web"): none,
        (3, "thin", None, ""): none,
        (3, "thin", "de", None): (1, 0, 1, 0, 2, 0, 2, 0),
    }


def test_rows_with_an_equal_id_and_no_documents(spark):
    rows = [(1, "a", "en", "web"), (1, "b c", "en", "web")]
    before, after = (spark.createDataFrame(r, SCHEMA) for r in (rows, rows * 2))
    assert [tuple(r)[4:] for r in stage_report([before, after], ["mix"]).collect()] == [(2, 2, 0, 2, 3, 3, 0, 3)]
    assert stage_report([before.where("false")] * 2, ["mix"]).count() == 0
