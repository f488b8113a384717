"""Profiling of the bookings table: overview, per-column profile, nulls and value counts.

Per-column statistics are computed in one pass: either one wide aggregate
over all columns, or one long (column, value) table grouped once.  No job
loops over columns with a separate action each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cancelscope.functions.dates import is_train
from cancelscope.functions.numeric import safe_ratio
from cancelscope.operators.common import global_rank, top_k, top_k_per_group, unpivot_columns
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE
from cancelscope.sources.storage import stored
from cancelscope.schemas import BOOKING_FIELDS

_TYPE_NAMES = {
    T.LongType: "long",
    T.IntegerType: "int",
    T.StringType: "string",
    T.DoubleType: "double",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.BooleanType: "boolean",
}


def _type_name(dtype: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def dataset_overview(bookings: DataFrame) -> DataFrame:
    """Rows, columns, cancellation rate and missing cells (NaN counts as missing)."""
    null_cells = sum((F.count_if(_is_missing(bookings, c)) for c in bookings.columns), F.lit(0))
    return bookings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(bookings.columns)).cast("int").alias("n_columns"),
        F.avg("is_canceled").alias("cancel_rate"),
        null_cells.cast("long").alias("null_cells"),
    )


def column_profile(bookings: DataFrame, top_n: int = 3) -> DataFrame:
    """Type, null share, exact distinct count and commonest values per column.

    The table is unpivoted to (column, value-as-text) and grouped once; the
    commonest values come from a per-column top-n whose partial limit runs
    before the shuffle, so a key column with one value per row does not
    gather its values on one task.
    """
    columns = bookings.columns
    meta = bookings.sparkSession.createDataFrame(
        [(i + 1, c, _type_name(bookings.schema[c].dataType)) for i, c in enumerate(columns)],
        "position int, column_name string, data_type string",
    )
    # Both aggregates below read the stored counts, so the table is unpivoted once.
    counts = stored(
        unpivot_columns(bookings, columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n")),
        "column_profile",
    )
    stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    top = (
        top_k_per_group(
            counts.filter(F.col("value").isNotNull()),
            ["column_name"],
            [F.col("n").desc(), F.col("value").asc()],
            top_n,
        )
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("_top"))
        .select("column_name", F.transform("_top", lambda s: s["value"]).alias("top_values"))
    )
    return (
        F.broadcast(meta)
        .join(stats, "column_name", "left")
        .join(top, "column_name", "left")
        .select(
            "position",
            "column_name",
            "data_type",
            (F.lit(100.0) * safe_ratio(F.col("n_null"), F.col("n_rows"))).alias("null_pct"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
            F.coalesce(F.col("top_values"), F.array().cast("array<string>")).alias("top_values"),
        )
    )


def _sketch_input(bookings: DataFrame, column: str) -> Column:
    """The column in a type the HLL sketch accepts: integers and text as they are, others as text."""
    kind = bookings.schema[column].dataType
    if isinstance(kind, (T.IntegerType, T.LongType, T.StringType)):
        return F.col(column)
    return F.col(column).cast("string")


def approx_distinct_profile(bookings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct counts per column with exact null counts, in one aggregate.

    Each column is summarised by an HLL sketch of ``2 ** lg_config_k``
    buckets (about 0.8% relative error at the default 14).  The sketch is a
    single binary value per column, so partial aggregates stay small and
    merge cheaply whatever the table size; that is why this replaces the
    exact profile on very large tables.
    """
    columns = bookings.columns
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(bookings, c), lg_config_k)).alias(f"d{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
    wide = bookings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"d{i}").cast("long").alias("approx_distinct"),
                F.col(f"n{i}").cast("long").alias("n_null"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def null_report(bookings: DataFrame) -> DataFrame:
    """Columns with missing values (NaN included), most missing first."""
    columns = bookings.columns
    wide = bookings.agg(*[F.count_if(_is_missing(bookings, c)).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
            for i, c in enumerate(columns)
        ]
    )
    long = wide.select(F.inline(rows)).filter(F.col("n_null") > 0)
    return top_k(long, [F.col("n_null").desc(), F.col("position").asc()], len(columns)).select(
        F.col("rank").cast("int"), "column_name", F.col("n_null").cast("long")
    )


def value_counts(bookings: DataFrame, column: str = "country", k: int | None = None) -> DataFrame:
    """Count and share of each non-null value of ``column`` (as text), commonest first."""
    value = F.col(column).cast("string")
    counts = (
        bookings.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n").alias("_total"))
    order = [F.col("n").desc(), F.col("value").asc()]
    ranked = top_k(counts, order, k) if k is not None else global_rank(counts, order)
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "value", "n", (F.col("n") / F.col("_total")).alias("share")
    )


GROUP_DIMENSIONS = ["hotel", "deposit_type", "market_segment", "is_repeated_guest"]


def cancel_rate_by_group(bookings: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Bookings and cancellation rate per value of each dimension, in one grouped pass."""
    dims = dimensions or GROUP_DIMENSIONS
    long = unpivot_columns(bookings, dims, "dimension", "value", id_cols=["is_canceled"])
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("is_canceled").alias("cancel_rate"))
    )


def class_shares(bookings: DataFrame, group: str = "hotel") -> DataFrame:
    """Percent of each label value overall ('All') and within each group value."""
    by_group = bookings.groupBy(F.col(group).alias("grp"), "is_canceled").agg(F.count(F.lit(1)).alias("n"))
    overall = by_group.groupBy("is_canceled").agg(F.sum("n").alias("n")).select(
        F.lit("All").alias("grp"), "is_canceled", "n"
    )
    both = by_group.filter(F.col("grp").isNotNull()).unionByName(overall)
    totals = both.groupBy("grp").agg(F.sum("n").alias("_group_n"))
    return both.join(totals, "grp").select(
        "grp", "is_canceled", F.col("n").cast("long"), (F.lit(100.0) * F.col("n") / F.col("_group_n")).alias("pct")
    )


def split_summary(ingested: DataFrame) -> DataFrame:
    """Rows, share, first and last arrival and cancellation rate per split."""
    per_split = ingested.groupBy(
        F.when(is_train(), F.lit("train")).otherwise(F.lit("test")).alias("split")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival"),
        F.avg("is_canceled").alias("cancel_rate"),
    )
    total = per_split.agg(F.sum("n").alias("_all"))
    return per_split.crossJoin(F.broadcast(total)).select(
        "split", "n", (F.col("n") / F.col("_all")).alias("share"), "first_arrival", "last_arrival", "cancel_rate"
    )


def repeat_history_crosstab(train: DataFrame) -> DataFrame:
    """Repeat-guest flag against having past cancellations, with margins; zero-filled."""
    rep = F.col("is_repeated_guest")
    prev = F.col("previous_cancellations")
    cells = train.agg(
        F.count_if((rep == 0) & (prev == 0)).alias("a"),
        F.count_if((rep == 0) & (prev >= 1)).alias("b"),
        F.count_if((rep == 1) & (prev == 0)).alias("c"),
        F.count_if((rep == 1) & (prev >= 1)).alias("d"),
    )
    rows = F.array(
        F.struct(F.lit("0").alias("is_repeated_guest"), F.col("a").alias("n_no_history"), F.col("b").alias("n_history")),
        F.struct(F.lit("1").alias("is_repeated_guest"), F.col("c").alias("n_no_history"), F.col("d").alias("n_history")),
        F.struct(
            F.lit("All").alias("is_repeated_guest"),
            (F.col("a") + F.col("c")).alias("n_no_history"),
            (F.col("b") + F.col("d")).alias("n_history"),
        ),
    )
    return cells.select(F.inline(rows)).select(
        "is_repeated_guest",
        F.col("n_no_history").cast("long"),
        F.col("n_history").cast("long"),
        (F.col("n_no_history") + F.col("n_history")).cast("long").alias("n_all"),
    )


# Reference SQL (DuckDB), generated from the fixed column list.
_COLS = [n for n, _ in BOOKING_FIELDS]
_DOUBLE_COLS = {n for n, t in BOOKING_FIELDS if isinstance(t, T.DoubleType)}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLS else f"{c} IS NULL"


DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, CAST({len(_COLS)} AS INTEGER) AS n_columns,
       avg(is_canceled) AS cancel_rate,
       CAST({' + '.join(f'count(*) FILTER (WHERE {_missing_sql(c)})' for c in _COLS)} AS BIGINT) AS null_cells
FROM hotel_bookings
"""

_TYPE_SQL = {"LongType": "long", "IntegerType": "int", "StringType": "string", "DoubleType": "double", "DateType": "date"}

_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM hotel_bookings" for c in _COLS
)
_META_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_TYPE_SQL[type(t).__name__]}' AS data_type"
    for i, (c, t) in enumerate(BOOKING_FIELDS)
)

COLUMN_PROFILE_SQL = f"""
WITH long AS ({_LONG_SQL}),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL),
stats AS (
  SELECT column_name, sum(n) AS n_rows, coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_null,
         count(value) AS n_distinct
  FROM counts GROUP BY column_name
),
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk
  FROM counts WHERE value IS NOT NULL
),
top AS (SELECT column_name, list(value ORDER BY rk) AS top_values FROM ranked WHERE rk <= 3 GROUP BY column_name),
meta AS ({_META_SQL})
SELECT CAST(m.position AS INTEGER) AS position, m.column_name, m.data_type,
       100.0 * s.n_null / s.n_rows AS null_pct, CAST(s.n_distinct AS BIGINT) AS n_distinct,
       coalesce(t.top_values, []::VARCHAR[]) AS top_values
FROM meta m LEFT JOIN stats s USING (column_name) LEFT JOIN top t USING (column_name)
"""

APPROX_DISTINCT_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS approx_distinct, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM hotel_bookings"
    for c in _COLS
)

NULL_REPORT_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS n_null "
        "FROM hotel_bookings"
        for i, c in enumerate(_COLS)
    )
    + ") SELECT CAST(row_number() OVER (ORDER BY n_null DESC, position) AS INTEGER) AS rank, column_name, n_null "
    "FROM counts WHERE n_null > 0"
)

VALUE_COUNTS_SQL = """
WITH counts AS (
  SELECT CAST(country AS VARCHAR) AS value, count(*) AS n FROM hotel_bookings
  WHERE country IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n,
       n / sum(n) OVER () AS share
FROM counts
"""

CANCEL_RATE_BY_GROUP_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS n, avg(is_canceled) AS cancel_rate "
    f"FROM hotel_bookings WHERE {d} IS NOT NULL GROUP BY 2"
    for d in GROUP_DIMENSIONS
)

CLASS_SHARES_SQL = """
WITH both_levels AS (
  SELECT hotel AS grp, is_canceled, count(*) AS n FROM hotel_bookings WHERE hotel IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'All' AS grp, is_canceled, count(*) AS n FROM hotel_bookings GROUP BY ALL
)
SELECT grp, is_canceled, n, 100.0 * n / sum(n) OVER (PARTITION BY grp) AS pct FROM both_levels
"""

SPLIT_SUMMARY_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
per_split AS (
  SELECT CASE WHEN arrival_date < DATE '2017-01-01' THEN 'train' ELSE 'test' END AS split,
         count(*) AS n, min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival,
         avg(is_canceled) AS cancel_rate
  FROM ingested GROUP BY 1
)
SELECT split, n, n / sum(n) OVER () AS share, first_arrival, last_arrival, cancel_rate FROM per_split
"""

REPEAT_HISTORY_CROSSTAB_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
train AS (SELECT * FROM ingested WHERE arrival_date < DATE '2017-01-01'),
levels AS (SELECT * FROM (VALUES ('0', 0), ('1', 1)) t(label, lvl)),
cells AS (
  SELECT l.label AS is_repeated_guest,
         count(t.booking_id) FILTER (WHERE t.previous_cancellations = 0) AS n_no_history,
         count(t.booking_id) FILTER (WHERE t.previous_cancellations >= 1) AS n_history
  FROM levels l LEFT JOIN train t ON t.is_repeated_guest = l.lvl GROUP BY l.label
)
SELECT is_repeated_guest, n_no_history, n_history, n_no_history + n_history AS n_all FROM cells
UNION ALL
SELECT 'All', sum(n_no_history)::BIGINT, sum(n_history)::BIGINT, (sum(n_no_history) + sum(n_history))::BIGINT FROM cells
"""
