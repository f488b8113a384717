"""How quality filters interact: what each removes in every order they can run in.

Spark counts, per part of the corpus, how many documents fail which set of
filters.  These few counts per part make a decision diagram with one level per
filter: each node holds the documents that reach it and leads to those that
fail and those that pass its filter.  Swapping two neighbouring levels turns
the diagram for one order into that for another, so all orders follow from one
diagram; the path on which every filter is passed tells what each step keeps
and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.columns import let
from cancelscope.sources.tables import read_table

FILTERS = "ABCDE"
SPACES = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")
LAST_ID = 2**63 - 1

REPORT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


class Node(NamedTuple):
    """Documents, good and toxic ones that reach a level, and where those that fail and pass its filter go."""

    docs: int = 0
    good: int = 0
    toxic: int = 0
    failed: Node | None = None
    passed: Node | None = None


NOTHING = Node()


def _over(failed: Node, passed: Node) -> Node:
    docs = failed.docs + passed.docs
    return Node(docs, failed.good + passed.good, failed.toxic + passed.toxic, failed, passed) if docs else NOTHING


def diagram(counts: dict[int, tuple[int, int, int]], level: int = 0, mask: int = 0) -> Node:
    """The diagram of (documents, good, toxic) per failure mask; bit 0 of a mask is the first level."""
    if level == len(FILTERS):
        return Node(*counts.get(mask, (0, 0, 0)))
    return _over(diagram(counts, level + 1, mask | 1 << level), diagram(counts, level + 1, mask))


@cache
def level_swaps(levels: int) -> tuple[int, ...]:
    """Levels to swap with the next one, in turn, to see every order once."""
    if levels < 2:
        return ()
    swaps, down = [], True
    for inner in chain(level_swaps(levels - 1), [None]):
        swaps += range(levels - 2, -1, -1) if down else range(levels - 1)
        swaps += [] if inner is None else [inner + down]
        down = not down
    return tuple(swaps)


def swap_levels(node: Node, level: int) -> Node:
    """The diagram with ``level`` and the next one exchanged; everything below them is shared."""
    if not node.docs:
        return NOTHING
    failed, passed = node.failed, node.passed
    if level:
        return node._replace(failed=swap_levels(failed, level - 1), passed=swap_levels(passed, level - 1))
    both = (failed.failed or NOTHING, passed.failed or NOTHING), (failed.passed or NOTHING, passed.passed or NOTHING)
    return node._replace(failed=_over(*both[0]), passed=_over(*both[1]))


def order_steps(counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """What each step of each order does to the documents of one part; the columns of ``REPORT`` but the first."""
    fails = {f: sum(n for mask, (n, _, _) in counts.items() if mask >> bit & 1) for bit, f in enumerate(FILTERS)}
    alone = {f: counts.get(1 << bit, (0,))[0] for bit, f in enumerate(FILTERS)}
    order, root, steps, shapley = list(FILTERS), diagram(counts), [], dict.fromkeys(FILTERS, 0)
    for swap in chain([None], level_swaps(len(FILTERS))):
        if swap is not None:
            root = swap_levels(root, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        node = root
        for step, name in enumerate(order, 1):
            removed, node = node.failed or NOTHING, node.passed or NOTHING
            shapley[name] += removed.docs
            steps.append(("".join(order), step, node.docs, removed.docs, fails[name] - removed.docs, alone[name], removed.good, removed.toxic))
    return [(*row, shapley[row[0][row[1] - 1]]) for row in steps]


def filter_interactions(masks: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included; see ``REPORT`` for the columns.

    ``masks`` has ``part``, ``mask`` (bit 0 set for documents that fail the
    first filter, and so on) and the counts ``docs``, ``good`` and ``toxic``;
    rows with equal ``part`` and ``mask`` add up.  ``redundant`` counts failing
    documents that were removed before, ``unique_fails`` those that fail
    nothing else, ``shapley`` the removed ones of the step's filter over all
    orders.  No rows give no rows.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                steps = order_steps({m["mask"]: (m["docs"], m["good"], m["toxic"]) for m in found})
                columns = [[part] * len(steps), *map(list, zip(*steps))]
                types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in REPORT.split(", ")])

    summed = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]).where("docs > 0")
    parts = summed.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("found"))  # 32 masks at most
    return parts.mapInArrow(report, REPORT)


def failed_filters(text: Column) -> Column:
    """The bits of all filters that a text fails by itself: A few words, B repeated words, C capitals, D markup."""
    words = let(F.array_remove(F.split(text, SPACES), ""), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds")))
    conditions = [
        let(words, lambda w: F.when(w["n"] < LEAST_WORDS, 1).otherwise(0) + F.when(100 * w["kinds"] < LEAST_DISTINCT_PERCENT * w["n"], 2).otherwise(0)),
        F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text), 4).otherwise(0),
        F.when(text.rlike(MARKUP), 8).otherwise(0),
    ]
    return conditions[0] + conditions[1] + conditions[2]


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per source and failure mask, as ``filter_interactions`` takes them.

    A null text counts as empty, a null source as the source ''.  Filter E
    fails documents whose text a document with a smaller doc_id has too; one
    of each text passes it, and a null doc_id counts as the greatest.  Of
    labels with the same doc_id, the highest count.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), failed_filters(text).alias("mask"))
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(f"_{c}") for c in ("quality", "toxic")])
    flag = lambda c: F.coalesce(f"_{c}", F.lit(0))
    rows = read.join(known, "doc_id", "left").select("doc_id", "part", "digest", "mask", flag("quality").alias("good"), flag("toxic").alias("toxic"))
    # Copies within a source become one row before they move.
    copies = rows.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("docs"), F.min(F.coalesce("doc_id", F.lit(LAST_ID))).alias("first"))
    firsts = copies.groupBy("digest").agg(F.min(F.struct("first", "part", "mask", "good", "toxic")).alias("f")).select("f.*")
    # All copies are counted as failing E; then the first of each text moves to where it passes.
    counted = copies.select("part", F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), "docs", "good", "toxic")
    moved = firsts.select("part", F.explode(F.array(F.struct(F.col("mask"), F.lit(1).alias("docs")), F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), F.lit(-1).alias("docs")))).alias("m"), "good", "toxic")
    every = counted.unionByName(moved.select("part", "m.mask", F.col("m.docs").cast("long").alias("docs"), "good", "toxic"))
    return every.select("part", "mask", "docs", *[(F.col(c) * F.col("docs")).alias(c) for c in ("good", "toxic")])


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' steps in every order, per source of all documents."""
    return filter_interactions(failure_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
