"""What each stage of a chain keeps, drops and repeats, in documents and words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.llm.mixing import WORD


def stage_report(tables: list[DataFrame], names: list[str]) -> DataFrame:
    """One row per stage and pair of ``lang`` and ``source``, stages without documents of the pair included.

    ``tables`` are the documents before the first stage and after each one,
    ``names`` the stages.  Every table needs ``doc_id``, ``lang``, ``source``
    and ``text``; other columns are ignored.

    Of a document that enters a stage ``n`` times, up to ``n`` leaving copies
    count as kept and any further ones as repeated.  Words cut from a kept
    document count as dropped.  Null texts have no words, null is a language
    and source of its own, and without documents there are no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = [t.select("doc_id", "lang", "source", F.lit(n).alias("level"), words.alias("words")) for n, t in enumerate(tables)]
    at = lambda n, value: F.coalesce(F.sum(F.when(F.col("level") == n, value)), F.lit(0))
    levels = [F.struct(at(n, F.lit(1)).alias("docs"), at(n, F.col("words")).alias("words")).alias(f"level_{n}") for n in range(len(tables))]
    # All levels of a document meet in one shuffle of counts.
    counts = reduce(DataFrame.unionAll, rows).groupBy("doc_id", "lang", "source").agg(*levels)
    steps = [
        F.struct(F.lit(n).alias("stage"), F.lit(name).alias("stage_name"), F.col(f"level_{n - 1}").alias("before"), F.col(f"level_{n}").alias("after"))
        for n, name in enumerate(names, 1)
    ]
    moved = counts.select("lang", "source", F.inline(F.array(*steps)))
    further = F.greatest(F.col("after.docs") - F.col("before.docs"), F.lit(0))
    moved = moved.withColumn("further", further).withColumn("further_words", F.when(further > 0, F.expr("after.words * further div after.docs")).otherwise(0))
    totals = moved.groupBy("stage", "stage_name", "lang", "source").agg(
        F.sum("before.docs").alias("docs_in"),
        F.sum(F.col("after.docs") - F.col("further")).alias("docs_kept"),
        F.sum("further").alias("docs_repeated"),
        F.sum("before.words").alias("words_in"),
        F.sum(F.col("after.words") - F.col("further_words")).alias("words_kept"),
        F.sum("further_words").alias("words_repeated"),
    )
    dropped = lambda unit: (F.col(f"{unit}_in") - F.col(f"{unit}_kept")).alias(f"{unit}_dropped")
    columns = [c for unit in ("docs", "words") for c in (f"{unit}_in", f"{unit}_kept", dropped(unit), f"{unit}_repeated")]
    return totals.select("stage", "stage_name", "lang", "source", *columns)
