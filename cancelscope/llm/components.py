"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.sources.storage import stored


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Returns ``node`` and ``component``, one row per
    node that has a link to another node.

    In each round every node moves onto the neighbour (or itself) that ranks
    first in a fresh random order, and links follow their ends.  That keeps
    components connected and shrinks them by a constant factor, so the number
    of rounds grows with the logarithm of the longest chain, whatever the
    order of ids.  Hubs are pre-aggregated before each shuffle.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), job)
    moved = None
    salt = 0
    while edges.take(1):
        both = edges.select("a", "b").union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(salt)).alias("r"), F.col(c).alias("n"))
        steps = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best")).select("node", F.least("best", rank("node")).getField("n").alias("next")),
            job,
        )
        onto = lambda c: steps.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next"))
        ends = edges.join(onto("a"), "a").join(onto("b"), "b").where("a_next <> b_next")
        edges = stored(ends.select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b")).distinct(), job)
        if moved is None:
            moved = steps.select("node", F.col("next").alias("at"))
        else:
            moved = moved.join(steps.select(F.col("node").alias("at"), "next"), "at", "left").select("node", F.coalesce("next", "at").alias("at"))
        moved = stored(moved, job)
        salt += 1
    if moved is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = moved.groupBy("at").agg(F.min("node").alias("component"))
    return moved.join(smallest, "at").select("node", "component")
