"""URL rules against plain Python, and trees on hosts that they have not seen.  All addresses are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cancelscope.llm import url_filter
from cancelscope.sources.tables import read_table


def expected_rule(url: str | None) -> tuple:
    """Host, path and the longest rule that covers them, from the rules' definition."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in url_filter.PAGE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max((r.host + r.path for r in fits), key=len, default=None)


URLS = ["http://a.ORG/x?q#f", "http://example.org/es/1", "http://www.example.org/en/12", "https://x.com/fr/", "https://x.com/de/7", "http://notorg/", "ftp://a.net", None, "no scheme", "http://a.org", "",
        "http://ÄB.com/de/?a", "x://com/de/", "http://a.com?x://b.org/", "http://a.org#/", "http://a\n.org/\n", "https://a.com/" + "x/" * 40_000, "http://xexample.org/es/"]


def test_rules_and_odd_urls(spark):
    verdicts = {r.host + r.path: r.verdict for r in url_filter.PAGE_RULES}
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id long, url string").withColumns({"host": F.lit(1), "features": F.lit("x"), "verdict": F.lit("mine")})
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert len(found) == 2 * len(URLS)
    for row, url in zip(found, URLS * 2):
        assert (row.host, row.path, row.rule) == expected_rule(url), url
        assert (row.judgement, row.verdict) == (verdicts.get(row.rule, "allow"), "mine")


def _judged(n: int = 1500) -> list[tuple]:
    draw = random.Random(6)
    hosts = [("".join(draw.choices("abcdefgh", k=8)), draw.random() < 0.3) for _ in range(150)]
    rows = []
    for _ in range(n):
        host, bad = draw.choice(hosts)
        word = draw.choice(["prize", "casino", "winner"] if bad else ["notes", "article", "guide"])
        rows.append((f"https://{host}{draw.randint(10, 99) if bad else ''}.net/{word}/{draw.randint(1, 999)}", "block" if bad else "allow"))
    return rows


def test_trees_judge_unseen_hosts(spark):
    labelled = spark.createDataFrame([*_judged(), (None, "block"), ("http://a.net/", None), ("http://a.net/", "other")], "url string, verdict string")
    trees = url_filter.fit_url_trees(labelled)
    new = spark.createDataFrame([("https://hgfedcba77.net/casino/5",), ("https://hgfedcba.net/guide/5",), (None,), (URLS[-2].replace(".com", ".net"),)], "url string")
    found = url_filter.judge_urls(new, trees).collect()
    assert [r.judgement for r in found[:2]] == ["block", "allow"] and len(found) == 4
    again = url_filter.judge_urls(new, url_filter.fit_url_trees(labelled.repartition(7, "url"))).collect()
    assert [r.blocked for r in found] == [r.blocked for r in again]
    assert url_filter.judge_urls(new.where("false"), trees).count() == 0


def test_nothing_to_learn_from_one_verdict(spark):
    assert url_filter.fit_url_trees(spark.createDataFrame([("http://a.net/", "allow")], "url string, verdict string")) is None
    none = spark.createDataFrame([], "url string, verdict string")
    assert tuple(url_filter.measure_url_filter(none).first()) == (0, 0, 0, 0, None, None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_measured_on_judged_urls(spark, request, which):
    row = url_filter.measure_url_filter(read_table(spark, request.getfixturevalue(which), "labelled_urls")).first()
    assert row.precision >= row.n_block / row.n_labelled + 0.2 and row.recall >= 0.3
