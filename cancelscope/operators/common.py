"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.sources.storage import stored


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each partition
    keeps its best ``k``, then the few survivors are merged), so the rank
    window afterwards only sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, ranked.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so even a group holding most rows sends at most
    ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """A 1-based row number over the whole table without a single-partition window.

    Rows are range-partitioned by the ordering, numbered within each range,
    and shifted by the row count of all earlier ranges (a table with one row
    per partition, broadcast back).  The ranged rows are stored once, so
    numbering and counting see the same ranges.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()), "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def unpivot_columns(df: DataFrame, columns: list[str], name_col: str, value_col: str, id_cols: list[str] | None = None) -> DataFrame:
    """Long form of ``columns``: one row per (row, column) with the value as text."""
    ids = id_cols or []
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
            for c in columns
        ]
    )
    return df.select(*ids, F.inline(pairs))


def mean_if(cond: Column, value: Column) -> Column:
    """Mean of ``value`` over rows where ``cond`` holds; null when none do."""
    return F.avg(F.when(cond, value))
