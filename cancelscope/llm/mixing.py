"""Mixing sources to target weights by pivotal sampling.

Every document of a source starts with the same expected number of copies, the
source's target divided by its size.  Whole copies are taken as they are.  The
fractions left are rounded by the pivotal method: two documents meet, words
move at random from one to the other until one of them is settled at taken or
not taken, and the other goes on to the next meeting.  Blocks of documents do
this side by side and pass on one open document each, level by level, until a
source has none left.  Expected copies stay exact, and a source's total misses
its target by less than one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancelscope.llm.columns import let
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
BLOCK_DOCUMENTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words for each source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight.  A target stops at ``max_repeats`` times its
    source's size and the excess is shared by the others.  With sources in the
    order in which they reach that stop, running sums tell which ones do.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("stop", F.lit(float(max_repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        totals.withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("weight_left"))
        .withColumn("stops", F.col("stop") <= F.col("level") * F.col("weight"))
    )
    # The first source that does not stop fixes the share per weight of all later ones.
    first_open = F.min(F.when(~F.col("stops"), F.struct(F.col("stop") / F.col("weight"), "level"))).over(everything).getField("level")
    return totals.select("source", "source_size", F.when(F.col("stops"), F.col("stop")).otherwise(first_open * F.col("weight")).alias("target"))


def _uniform(*keys: Column | str) -> Column:
    """A repeatable random number from 0 to 1 for the given keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(2**52)) / F.lit(float(2**52))


def _meet(state: Column, new: Column) -> Column:
    """One pivotal step between the open document of a block and the next one."""
    old = state["open"]
    # Words that can move towards the old document, and away from it.
    up = F.least(old["size"] * (1 - old["p"]), new["size"] * new["p"])
    down = F.least(old["size"] * old["p"], new["size"] * (1 - new["p"]))

    def move(m: Column) -> Column:
        old_settled = F.when(m["rise"], old["size"] * (1 - old["p"]) <= new["size"] * new["p"]).otherwise(old["size"] * old["p"] <= new["size"] * (1 - new["p"]))
        words = F.when(m["rise"], m["up"]).otherwise(-m["down"])
        left = lambda unit, p: F.struct(unit["doc_id"].alias("doc_id"), unit["size"].alias("size"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"), unit["u"].alias("u"))
        done = lambda unit, taken: F.array(F.struct(unit["doc_id"].alias("doc_id"), taken.alias("taken")))
        return F.when(
            old_settled,
            F.struct(left(new, new["p"] - words / new["size"]).alias("open"), F.concat(state["done"], done(old, m["rise"])).alias("done")),
        ).otherwise(F.struct(left(old, old["p"] + words / old["size"]).alias("open"), F.concat(state["done"], done(new, ~m["rise"])).alias("done")))

    return let(F.struct(up.alias("up"), down.alias("down"), (new["u"] * (up + down) < down).alias("rise")), move)


def pivotal_rounding(units: DataFrame, largest_group: int, seed: int = 0) -> DataFrame:
    """``source``, ``doc_id`` and ``taken``: which units are taken.

    ``units`` has ``source``, ``doc_id``, ``size`` (above 0) and ``p``, the
    probability of being taken; ``largest_group`` is the most units of one source.
    """
    level, open_units, settled = 0, units.select("source", "doc_id", "size", "p"), []
    while True:
        blocks = max(1, -(-largest_group // BLOCK_DOCUMENTS))
        salt = F.lit(f"{seed}/{level}")
        block = F.pmod(F.xxhash64("source", "doc_id", salt), F.lit(blocks)) if blocks > 1 else F.lit(0).cast("long")
        # Long documents meet first, so that a short one is left open and the total ends close to its target.
        unit = F.struct((-F.col("size")).alias("order"), _uniform("doc_id", "source", salt, F.lit("u")).alias("u"), "doc_id", "size", "p")
        grouped = open_units.groupBy("source", block.alias("block")).agg(F.array_sort(F.collect_list(unit)).alias("units"))
        as_open = lambda x: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["p"].alias("p"), x["u"].alias("u"))
        start = F.struct(as_open(F.element_at("units", 1)).alias("open"), F.expr("cast(array() as array<struct<doc_id:bigint,taken:boolean>>)").alias("done"))
        rest = F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0)))
        met = stored(grouped.select("source", F.aggregate(rest, start, _meet).alias("state")), "mixing")
        settled.append(met.select("source", F.inline("state.done")))
        open_units = met.select("source", "state.open.doc_id", "state.open.size", "state.open.p")
        if blocks == 1:
            last = _uniform("source", F.lit(f"{seed}/last")) < F.col("p")
            settled.append(open_units.select("source", "doc_id", last.alias("taken")))
            return reduce(DataFrame.unionAll, settled)
        largest_group, level = blocks, level + 1


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (its source's), ``copies`` and ``taken``
    (copies times size).  Equal inputs and seeds give equal results.

    A null text has no words.  Documents without words are taken once when
    their source's expected copies round to one or more.  Rows with an equal
    doc_id and source are taken equally often.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words.alias("size")), "mixing")
    targets = stored(source_targets(sized), "mixing")
    counts = sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    expected = targets.select(F.col("source").alias("s"), (F.col("target") / F.col("source_size")).alias("expected"))
    units = counts.where("size > 0").join(expected, F.col("source").eqNullSafe(F.col("s"))).select("source", "doc_id", F.col("size").cast("double").alias("size"), (F.col("expected") - F.floor("expected")).alias("p"))
    units = stored(units, "mixing")
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0]
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    out = sized.join(targets.withColumnRenamed("source", "s"), same("source", "s")).drop("s")
    if largest:
        rounded = pivotal_rounding(units, largest, seed).select(F.col("source").alias("s"), F.col("doc_id").alias("d"), "taken")
        out = out.join(rounded, same("doc_id", "d") & same("source", "s"), "left").drop("s", "d")
    else:
        out = out.withColumn("taken", F.lit(None).cast("boolean"))
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(1.0))
    copies = F.when(F.col("size") > 0, F.floor(ratio) + F.coalesce("taken", F.lit(False)).cast("long")).otherwise((F.round(ratio) >= 1).cast("long"))
    return out.withColumn("copies", copies.cast("long")).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan takes it; all columns stay."""
    plan = mix_plan(docs, seed).where("copies > 0").groupBy("doc_id", "source").agg(F.first("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixing plan of all documents."""
    return mix_plan(read_table(spark, data_dir, "documents")).drop("source")
