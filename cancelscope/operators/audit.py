"""Label-leakage audit and the history-signal study of the bookings table.

These reports decide which columns may become model features: a column that
restates the outcome (status, status date, assigned room) must be dropped.
Each report is a single grouped pass with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.numeric import safe_ratio
from cancelscope.operators.common import top_k_per_group, unpivot_columns
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE

# Expected label for each reservation status: a stay is 0, a cancellation or no-show is 1.
STATUS_LABELS = {"Check-Out": 0, "Canceled": 1, "No-Show": 1}


def _status_label(col: Column) -> Column:
    pairs = []
    for k, v in STATUS_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def status_label_audit(bookings: DataFrame) -> DataFrame:
    """Rows per status that break the expected status-to-label mapping."""
    expected = _status_label(F.col("reservation_status"))
    violation = F.coalesce(F.col("is_canceled") != expected, F.lit(True))
    return (
        bookings.filter(F.col("reservation_status").isNotNull())
        .groupBy("reservation_status")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(violation).alias("n_violations"))
        .withColumn("violation_pct", F.lit(100.0) * F.col("n_violations") / F.col("n"))
    )


def status_lag_audit(ingested: DataFrame) -> DataFrame:
    """Days from arrival to the status date per label: stays end after arrival, cancellations before."""
    lag = F.datediff("reservation_status_date", "arrival_date")
    return (
        ingested.select("is_canceled", lag.alias("lag"))
        .groupBy("is_canceled")
        .agg(
            F.count("lag").alias("n"),
            F.min("lag").alias("min_lag"),
            F.median("lag").cast("double").alias("median_lag"),
            F.max("lag").alias("max_lag"),
            F.count_if(F.col("lag") >= 0).alias("_nonneg"),
            F.count_if(F.col("lag") < 0).alias("_neg"),
        )
        .select(
            "is_canceled",
            "n",
            F.col("min_lag").cast("int"),
            "median_lag",
            F.col("max_lag").cast("int"),
            safe_ratio(F.col("_nonneg"), F.col("n")).alias("share_nonneg"),
            safe_ratio(F.col("_neg"), F.col("n")).alias("share_neg"),
        )
    )


def room_mismatch_audit(bookings: DataFrame) -> DataFrame:
    """Share of bookings given another room than reserved, overall and per label."""
    mismatch = F.coalesce(F.col("reserved_room_type") != F.col("assigned_room_type"), F.lit(True))
    per_label = bookings.groupBy(F.col("is_canceled").cast("string").alias("grp")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(mismatch).alias("n_mismatch"),
        F.sum(F.when(mismatch, F.col("is_canceled"))).alias("_k"),
    )
    overall = per_label.agg(
        F.lit("All").alias("grp"),
        F.sum("n").alias("n"),
        F.sum("n_mismatch").alias("n_mismatch"),
        F.sum("_k").alias("_k"),
    )
    return per_label.filter(F.col("grp").isNotNull()).unionByName(overall).select(
        "grp",
        F.col("n").cast("long"),
        F.col("n_mismatch").cast("long"),
        (F.lit(100.0) * F.col("n_mismatch") / F.col("n")).alias("mismatch_pct"),
        safe_ratio(F.col("_k"), F.col("n_mismatch")).alias("cancel_rate_mismatch"),
    )


SUMMARY_COLUMNS = [
    "lead_time",
    "adr",
    "booking_changes",
    "days_in_waiting_list",
    "previous_bookings_not_canceled",
]


def numeric_summary_by_label(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean, exact median, max and share of zeros per column, for all, each label and repeat guests.

    Each booking is tagged with the groups it belongs to and the columns are
    unpivoted, so all (group, column) cells are computed by one aggregation.
    """
    cols = columns or SUMMARY_COLUMNS
    groups = F.filter(
        F.array(
            F.lit("All"),
            F.concat(F.lit("label_"), F.col("is_canceled").cast("string")),
            F.when(F.col("is_repeated_guest") == 1, F.lit("repeat")),
        ),
        lambda g: g.isNotNull(),
    )
    values = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]
    )
    long = bookings.select(F.explode(groups).alias("grp"), F.inline(values))
    return long.groupBy("grp", "column_name").agg(
        F.avg("v").alias("mean"),
        F.median("v").cast("double").alias("median"),
        F.max("v").alias("max"),
        (F.lit(100.0) * F.avg(F.when(F.col("v").isNotNull(), (F.col("v") == 0).cast("double")))).alias("zero_pct"),
    )


def rate_by_booking_changes(bookings: DataFrame, cap: int = 5) -> DataFrame:
    """Count and rate for 0..cap changes and a pooled row above the cap that always appears."""
    bc = F.col("booking_changes")
    pooled = f"{cap + 1}+"
    bucket = F.when(bc.between(0, cap), bc.cast("string")).when(bc > cap, F.lit(pooled))
    head = (
        bookings.select(bucket.alias("bucket"), "is_canceled")
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_canceled").alias("_k"))
    )
    empty_tail = bookings.sparkSession.createDataFrame([(pooled, 0, None)], "bucket string, n long, _k long")
    return (
        head.unionByName(empty_tail)
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("_k").alias("_k"))
        .select("bucket", F.col("n").cast("long"), safe_ratio(F.col("_k"), F.col("n")).alias("cancel_rate"))
    )


ZERO_POSITIVE_COLUMNS = [
    "booking_changes",
    "days_in_waiting_list",
    "previous_bookings_not_canceled",
    "total_of_special_requests",
    "required_car_parking_spaces",
]


def zero_vs_positive_gap(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cancellation rate at 0 against >= 1 for count columns; gap is zero minus positive, in points."""
    cols = columns or ZERO_POSITIVE_COLUMNS
    label = F.col("is_canceled")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c) == 0).alias(f"nz{i}"),
            F.sum(F.when(F.col(c) == 0, label)).alias(f"kz{i}"),
            F.count_if(F.col(c) >= 1).alias(f"np{i}"),
            F.sum(F.when(F.col(c) >= 1, label)).alias(f"kp{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"nz{i}").alias("n_zero"),
                safe_ratio(F.col(f"kz{i}"), F.col(f"nz{i}")).alias("rate_zero"),
                F.col(f"np{i}").alias("n_positive"),
                safe_ratio(F.col(f"kp{i}"), F.col(f"np{i}")).alias("rate_positive"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return bookings.agg(*aggs).select(F.inline(rows)).withColumn(
        "gap_pts", F.lit(100.0) * (F.col("rate_zero") - F.col("rate_positive"))
    )


NULLABLE_COLUMNS = ["agent", "company", "children", "country"]


def missingness_signal(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null share and cancellation rate for missing against present values; gap is missing minus present."""
    cols = columns or NULLABLE_COLUMNS
    label = F.col("is_canceled")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"nn{i}"),
            F.sum(F.when(F.col(c).isNull(), label)).alias(f"kn{i}"),
            F.count(c).alias(f"np{i}"),
            F.sum(F.when(F.col(c).isNotNull(), label)).alias(f"kp{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.lit(100.0) * safe_ratio(F.col(f"nn{i}"), F.col("rows"))).alias("null_pct"),
                safe_ratio(F.col(f"kn{i}"), F.col(f"nn{i}")).alias("rate_null"),
                safe_ratio(F.col(f"kp{i}"), F.col(f"np{i}")).alias("rate_present"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return bookings.agg(*aggs).select(F.inline(rows)).withColumn(
        "gap_pts", F.lit(100.0) * (F.col("rate_null") - F.col("rate_present"))
    )


def prev_cancel_by_year(bookings: DataFrame, smallest: int = 5) -> DataFrame:
    """Per arrival year: count and share of the smallest past-cancellation values, and the share >= 1."""
    counts = bookings.groupBy("arrival_date_year", F.col("previous_cancellations").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("arrival_date_year").agg(
        F.sum("n").alias("_year_n"), F.sum(F.when(F.col("value") >= 1, F.col("n"))).alias("_ge1")
    )
    kept = top_k_per_group(
        counts.filter(F.col("value").isNotNull()), ["arrival_date_year"], [F.col("value").asc()], smallest
    )
    return kept.join(totals, "arrival_date_year").select(
        "arrival_date_year",
        F.col("value").cast("int"),
        "n",
        (F.col("n") / F.col("_year_n")).alias("share"),
        (F.coalesce(F.col("_ge1"), F.lit(0)) / F.col("_year_n")).alias("share_ge1"),
    )


def prev_cancel_stability(train: DataFrame, floor: float = 0.90) -> DataFrame:
    """Does the past-cancellation cohort cancel at ``floor`` or more in every year and overall?"""
    cohort = F.col("previous_cancellations") >= 1
    per_year = train.groupBy("arrival_date_year").agg(
        F.count_if(cohort).alias("n_cohort"), F.sum(F.when(cohort, F.col("is_canceled"))).alias("_k")
    )
    overall = per_year.agg(
        F.lit(None).cast("int").alias("arrival_date_year"),
        F.sum("n_cohort").alias("n_cohort"),
        F.sum("_k").alias("_k"),
    )
    rate = safe_ratio(F.col("_k"), F.col("n_cohort"))
    return per_year.unionByName(overall).select(
        "arrival_date_year",
        F.col("n_cohort").cast("long"),
        rate.alias("cohort_rate"),
        F.coalesce(rate >= F.lit(floor), F.lit(False)).alias("ok"),
    )


COHORT_DIMENSIONS = [
    "hotel",
    "arrival_date_year",
    "market_segment",
    "distribution_channel",
    "customer_type",
    "deposit_type",
    "previous_cancellations",
]


def contradictory_cohort_profile(bookings: DataFrame, top_values: int = 5) -> DataFrame:
    """First-time guests with past cancellations against repeat guests with past cancellations.

    Long form: for each cohort the whole-cohort row (dimension 'all'), then
    the values of each dimension (of market segment and past cancellations
    only the ``top_values`` commonest), each with its count, share of the
    cohort, cancellation rate and lead-time mean and median.
    """
    history = F.col("previous_cancellations") >= 1
    cohort = (
        F.when(history & (F.col("is_repeated_guest") == 0), F.lit("first_time_with_history"))
        .when(history & (F.col("is_repeated_guest") == 1), F.lit("repeat_with_history"))
    )
    tagged = bookings.select(cohort.alias("cohort"), "is_canceled", "lead_time", *COHORT_DIMENSIONS).filter(
        F.col("cohort").isNotNull()
    )
    long = unpivot_columns(tagged, COHORT_DIMENSIONS, "dimension", "value", id_cols=["cohort", "is_canceled", "lead_time"])
    whole = tagged.select("cohort", "is_canceled", "lead_time", F.lit("all").alias("dimension"), F.lit("all").alias("value"))
    cells = (
        long.filter(F.col("value").isNotNull())
        .unionByName(whole)
        .groupBy("cohort", "dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("is_canceled").alias("cancel_rate"),
            F.avg("lead_time").alias("mean_lead_time"),
            F.median("lead_time").cast("double").alias("median_lead_time"),
        )
    )
    sizes = cells.filter(F.col("dimension") == "all").select("cohort", F.col("n").alias("_cohort_n"))
    order = Window.partitionBy("cohort", "dimension").orderBy(F.col("n").desc(), F.col("value").asc())
    listed = ~F.col("dimension").isin("market_segment", "previous_cancellations") | (F.col("rank") <= top_values)
    top = cells.withColumn("rank", F.row_number().over(order)).filter(listed)
    return top.join(F.broadcast(sizes), "cohort").select(
        "cohort",
        "dimension",
        "value",
        F.col("rank").cast("int"),
        "n",
        (F.col("n") / F.col("_cohort_n")).alias("share"),
        "cancel_rate",
        "mean_lead_time",
        "median_lead_time",
    )


# Reference SQL (DuckDB).
STATUS_LABEL_AUDIT_SQL = """
SELECT reservation_status, count(*) AS n,
       count(*) FILTER (WHERE coalesce(is_canceled <> CASE reservation_status WHEN 'Check-Out' THEN 0
                 WHEN 'Canceled' THEN 1 WHEN 'No-Show' THEN 1 END, true)) AS n_violations,
       100.0 * count(*) FILTER (WHERE coalesce(is_canceled <> CASE reservation_status WHEN 'Check-Out' THEN 0
                 WHEN 'Canceled' THEN 1 WHEN 'No-Show' THEN 1 END, true)) / count(*) AS violation_pct
FROM hotel_bookings WHERE reservation_status IS NOT NULL GROUP BY reservation_status
"""

STATUS_LAG_AUDIT_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
lags AS (SELECT is_canceled, reservation_status_date - arrival_date AS lag FROM ingested)
SELECT is_canceled, count(lag) AS n, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(quantile_cont(lag, 0.5) AS DOUBLE) AS median_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag >= 0) / nullif(count(lag), 0) AS share_nonneg,
       count(*) FILTER (WHERE lag < 0) / nullif(count(lag), 0) AS share_neg
FROM lags GROUP BY is_canceled
"""

ROOM_MISMATCH_AUDIT_SQL = """
WITH t AS (
  SELECT is_canceled, coalesce(reserved_room_type <> assigned_room_type, true) AS mm FROM hotel_bookings
),
per_label AS (
  SELECT CAST(is_canceled AS VARCHAR) AS grp, count(*) AS n, count(*) FILTER (WHERE mm) AS n_mismatch,
         sum(is_canceled) FILTER (WHERE mm) AS k
  FROM t GROUP BY 1
),
both_levels AS (
  SELECT * FROM per_label WHERE grp IS NOT NULL
  UNION ALL SELECT 'All', sum(n), sum(n_mismatch), sum(k) FROM per_label
)
SELECT grp, CAST(n AS BIGINT) AS n, CAST(n_mismatch AS BIGINT) AS n_mismatch,
       100.0 * n_mismatch / n AS mismatch_pct, k / nullif(n_mismatch, 0) AS cancel_rate_mismatch
FROM both_levels
"""

_SUMMARY_LONG = " UNION ALL ".join(
    f"SELECT grp, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM tagged" for c in SUMMARY_COLUMNS
)

NUMERIC_SUMMARY_BY_LABEL_SQL = f"""
WITH tagged AS (
  SELECT 'All' AS grp, * FROM hotel_bookings
  UNION ALL SELECT 'label_' || CAST(is_canceled AS VARCHAR), * FROM hotel_bookings WHERE is_canceled IS NOT NULL
  UNION ALL SELECT 'repeat', * FROM hotel_bookings WHERE is_repeated_guest = 1
),
long AS ({_SUMMARY_LONG})
SELECT grp, column_name, avg(v) AS mean, CAST(quantile_cont(v, 0.5) AS DOUBLE) AS median, max(v) AS max,
       100.0 * avg(CASE WHEN v IS NULL THEN NULL WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS zero_pct
FROM long GROUP BY grp, column_name
"""

RATE_BY_BOOKING_CHANGES_SQL = """
WITH b AS (
  SELECT CASE WHEN booking_changes BETWEEN 0 AND 5 THEN CAST(booking_changes AS VARCHAR)
              WHEN booking_changes > 5 THEN '6+' END AS bucket, is_canceled
  FROM hotel_bookings
),
g AS (SELECT bucket, count(*) AS n, sum(is_canceled) AS k FROM b WHERE bucket IS NOT NULL GROUP BY bucket
      UNION ALL SELECT '6+', 0, NULL)
SELECT bucket, CAST(sum(n) AS BIGINT) AS n, sum(k) / nullif(sum(n), 0) AS cancel_rate FROM g GROUP BY bucket
"""

ZERO_VS_POSITIVE_GAP_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS n_zero,
       avg(is_canceled) FILTER (WHERE {c} = 0) AS rate_zero,
       count(*) FILTER (WHERE {c} >= 1) AS n_positive,
       avg(is_canceled) FILTER (WHERE {c} >= 1) AS rate_positive,
       100.0 * (avg(is_canceled) FILTER (WHERE {c} = 0) - avg(is_canceled) FILTER (WHERE {c} >= 1)) AS gap_pts
FROM hotel_bookings"""
    for c in ZERO_POSITIVE_COLUMNS
)

MISSINGNESS_SIGNAL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct,
       avg(is_canceled) FILTER (WHERE {c} IS NULL) AS rate_null,
       avg(is_canceled) FILTER (WHERE {c} IS NOT NULL) AS rate_present,
       100.0 * (avg(is_canceled) FILTER (WHERE {c} IS NULL) - avg(is_canceled) FILTER (WHERE {c} IS NOT NULL)) AS gap_pts
FROM hotel_bookings"""
    for c in NULLABLE_COLUMNS
)

PREV_CANCEL_BY_YEAR_SQL = """
WITH counts AS (
  SELECT arrival_date_year, previous_cancellations AS value, count(*) AS n FROM hotel_bookings GROUP BY ALL
),
totals AS (
  SELECT arrival_date_year, sum(n) AS year_n, coalesce(sum(n) FILTER (WHERE value >= 1), 0) AS ge1
  FROM counts GROUP BY arrival_date_year
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY arrival_date_year ORDER BY value) AS rk
  FROM counts WHERE value IS NOT NULL
)
SELECT r.arrival_date_year, CAST(r.value AS INTEGER) AS value, r.n, r.n / t.year_n AS share, t.ge1 / t.year_n AS share_ge1
FROM ranked r JOIN totals t USING (arrival_date_year) WHERE rk <= 5
"""

PREV_CANCEL_STABILITY_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
train AS (SELECT * FROM ingested WHERE arrival_date < DATE '2017-01-01'),
per_year AS (
  SELECT arrival_date_year, count(*) FILTER (WHERE previous_cancellations >= 1) AS n_cohort,
         sum(is_canceled) FILTER (WHERE previous_cancellations >= 1) AS k
  FROM train GROUP BY arrival_date_year
),
both_levels AS (
  SELECT * FROM per_year
  UNION ALL SELECT NULL, sum(n_cohort), sum(k) FROM per_year
)
SELECT CAST(arrival_date_year AS INTEGER) AS arrival_date_year, CAST(n_cohort AS BIGINT) AS n_cohort,
       k / nullif(n_cohort, 0) AS cohort_rate, coalesce(k / nullif(n_cohort, 0) >= 0.9, false) AS ok
FROM both_levels
"""
