"""Exploratory statistics: histograms, binned rates, quantile bins and correlations.

Bins are computed with Column arithmetic against a few per-group constants
(a min and max, or quantile edges) that are joined back as a tiny
broadcast table, so the fact rows are scanned once and only small
aggregates cross the network.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancelscope.operators.common import top_k
from cancelscope.operators.moments import pair_moments
from cancelscope.operators.weather import ENRICH_BOOKINGS_WEATHER_CTE
from cancelscope.schemas import WEATHER_MEASURES


def _edge(lo: Column, step: Column, hi: Column, k: Column, bins: int) -> Column:
    """Edge ``k`` of ``bins`` equal-width bins: ``k * step + lo``, the last one exactly ``hi``."""
    return F.when(k >= F.lit(bins), hi).otherwise(k.cast("double") * step + lo)


def lead_time_density(bookings: DataFrame, bins: int = 50, value: str = "lead_time") -> DataFrame:
    """Per-label density histogram with ``bins`` equal-width bins over each label's own range.

    Bin ``k`` covers ``[edge_k, edge_k+1)``; the last bin is closed.  All bins
    appear, empty ones with ``n = 0``.  Densities times widths sum to 1.
    """
    x = F.col(value).cast("double")
    stats = (
        bookings.filter(F.col(value).isNotNull())
        .groupBy("is_canceled")
        .agg(F.min(x).alias("_min"), F.max(x).alias("_max"), F.count(F.lit(1)).alias("_total"))
        .select(
            "is_canceled",
            "_total",
            F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
            F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        )
        .withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    )
    lo, hi, step = F.col("_lo"), F.col("_hi"), F.col("_step")
    raw = F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    first = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lowered = F.when(x < _edge(lo, step, hi, first, bins), first - 1).otherwise(first)
    index = F.when(
        (lowered != bins - 1) & (x >= _edge(lo, step, hi, lowered + 1, bins)), lowered + 1
    ).otherwise(lowered)
    counts = (
        bookings.filter(F.col(value).isNotNull())
        .join(F.broadcast(stats), "is_canceled")
        .groupBy("is_canceled", index.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.crossJoin(bookings.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")))
    k = F.col("bin")
    return (
        grid.join(counts, ["is_canceled", "bin"], "left")
        .withColumns(
            {
                "lo": _edge(lo, step, hi, k, bins),
                "hi": _edge(lo, step, hi, k + 1, bins),
                "n": F.coalesce(F.col("n"), F.lit(0)).cast("long"),
            }
        )
        .select(
            "is_canceled",
            "bin",
            "lo",
            "hi",
            "n",
            (F.col("n") / (F.col("_total") * (F.col("hi") - F.col("lo")))).alias("density"),
        )
    )


# Right-closed lead-time bands in days, as (lo, hi].
LEAD_EDGES = [0, 7, 30, 90, 180, 365, 999]
YIELD_EDGES = [0, 14, 30, 90, 180, 999]


def band(value: Column, edges: list[int]) -> tuple[Column, Column]:
    """(lo, hi) of the right-closed band holding ``value``; null outside all bands."""
    lo_expr = F.lit(None).cast("int")
    hi_expr = F.lit(None).cast("int")
    for lo, hi in reversed(list(itertools.pairwise(edges))):
        inside = (value > F.lit(lo)) & (value <= F.lit(hi))
        lo_expr = F.when(inside, F.lit(lo)).otherwise(lo_expr)
        hi_expr = F.when(inside, F.lit(hi)).otherwise(hi_expr)
    return lo_expr, hi_expr


def rate_by_lead_bins(bookings: DataFrame, edges: list[int] | None = None) -> DataFrame:
    """Cancellation percent per right-closed lead-time band; lead 0 falls in no band."""
    lo, hi = band(F.col("lead_time"), edges or LEAD_EDGES)
    return (
        bookings.select(lo.alias("lo"), hi.alias("hi"), "is_canceled")
        .filter(F.col("lo").isNotNull())
        .groupBy("lo", "hi")
        .agg(F.count(F.lit(1)).alias("n"), (F.lit(100.0) * F.avg("is_canceled")).alias("cancel_pct"))
    )


def channel_yield(bookings: DataFrame, edges: list[int] | None = None) -> DataFrame:
    """Bookings, mean rate, cancellation rate and effective rate by channel and lead band."""
    lo, hi = band(F.col("lead_time"), edges or YIELD_EDGES)
    return (
        bookings.select("distribution_channel", lo.alias("lo"), hi.alias("hi"), "adr", "is_canceled")
        .filter(F.col("lo").isNotNull() & F.col("distribution_channel").isNotNull())
        .groupBy("distribution_channel", "lo", "hi")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("adr").alias("mean_adr"),
            F.avg("is_canceled").alias("cancel_rate"),
        )
        .withColumn("effective_adr", F.col("mean_adr") * (F.lit(1.0) - F.col("cancel_rate")))
    )


QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def rate_by_rain_quintile(enriched: DataFrame, short_max: int = 30, long_min: int = 90) -> DataFrame:
    """Cancellation rate by arrival-day rainfall quintile, for short and long lead times.

    Edges are exact interpolated percentiles per cohort; equal edges merge.
    Bins are ``(lo, hi]`` and the first also holds the minimum.  A value's
    bin is the number of lower edges strictly below it.
    """
    cohort = F.when(F.col("lead_time") <= short_max, "short").when(F.col("lead_time") > long_min, "long")
    rows = enriched.select(cohort.alias("cohort"), F.col("precipitation_sum").alias("rain"), "is_canceled").filter(
        F.col("cohort").isNotNull() & F.col("rain").isNotNull()
    )
    probs = F.array(*[F.lit(q) for q in QUINTILES])
    edges = rows.groupBy("cohort").agg(F.array_distinct(F.percentile("rain", probs)).alias("_edges"))
    e = F.col("_edges")
    m = F.size(e) - 1
    lower = F.slice(e, 1, F.greatest(m, F.lit(1)))
    bin_no = F.greatest(F.size(F.filter(lower, lambda edge: edge < F.col("rain"))), F.lit(1))
    binned = rows.join(F.broadcast(edges), "cohort").select(
        "cohort",
        bin_no.alias("bin"),
        F.element_at(e, bin_no).alias("lo"),
        F.coalesce(F.try_element_at(e, bin_no + 1), F.element_at(e, bin_no)).alias("hi"),
        "is_canceled",
    )
    return binned.groupBy("cohort", "bin", "lo", "hi").agg(
        F.count(F.lit(1)).alias("n"), F.avg("is_canceled").alias("cancel_rate")
    ).select("cohort", F.col("bin").cast("int"), "lo", "hi", "n", "cancel_rate")


CORRELATION_COLUMNS = [
    "is_canceled",
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "previous_cancellations",
    "booking_changes",
    "adr",
    "total_of_special_requests",
    "precipitation_sum",
    "temperature_2m_mean",
    "wind_speed_10m_mean",
]


def correlation_matrix(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows complete for that pair.

    ``r`` is null when fewer than two rows are complete or a side is
    constant there.
    """
    cols = columns or CORRELATION_COLUMNS
    places = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    moments = pair_moments(table, cols, places)
    names = F.broadcast(
        table.sparkSession.createDataFrame(
            [(n, cols[i], cols[j]) for n, (i, j) in enumerate(places)], "pair int, col_a string, col_b string"
        )
    )
    every = names.join(moments, "pair", "left")
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    forward = F.struct(F.col("col_a"), F.col("col_b"), n.alias("n"), r.alias("r"))
    backward = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), n.alias("n"), r.alias("r"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(forward)).otherwise(F.array(forward, backward))
    return every.select(F.inline(both))


def top_label_correlations(matrix: DataFrame, label: str = "is_canceled", k: int = 5) -> DataFrame:
    """The ``k`` columns most correlated with the label, by absolute correlation."""
    rows = matrix.filter(
        (F.col("col_a") == label) & (F.col("col_b") != label) & F.col("r").isNotNull()
    ).select(F.col("col_b").alias("feature"), "r", F.abs("r").alias("abs_r"))
    return top_k(rows, [F.col("abs_r").desc(), F.col("feature").asc()], k).select(
        F.col("rank").cast("int"), "feature", "r", "abs_r"
    )


def collinear_pairs(table: DataFrame, columns: list[str] | None = None, min_abs_r: float = 0.9) -> DataFrame:
    """Unordered pairs (by name) correlated at ``min_abs_r`` or more in absolute value."""
    cols = sorted(columns or WEATHER_MEASURES)
    matrix = correlation_matrix(table, cols)
    return matrix.filter(
        (F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull() & (F.abs("r") >= F.lit(min_abs_r))
    )


# Reference SQL (DuckDB).
LEAD_TIME_DENSITY_SQL = """
WITH stats AS (
  SELECT is_canceled, count(*) AS total,
         CASE WHEN min(lead_time) = max(lead_time) THEN min(lead_time) - 0.5 ELSE CAST(min(lead_time) AS DOUBLE) END AS lo,
         CASE WHEN min(lead_time) = max(lead_time) THEN max(lead_time) + 0.5 ELSE CAST(max(lead_time) AS DOUBLE) END AS hi
  FROM hotel_bookings WHERE lead_time IS NOT NULL GROUP BY is_canceled
),
s AS (SELECT *, (hi - lo) / 50.0 AS step FROM stats),
x AS (
  SELECT s.*, CAST(b.lead_time AS DOUBLE) AS v,
         least(greatest(CAST(floor((b.lead_time - s.lo) * (50.0 / (s.hi - s.lo))) AS INTEGER), 0), 49) AS i0
  FROM hotel_bookings b JOIN s USING (is_canceled) WHERE b.lead_time IS NOT NULL
),
x1 AS (
  SELECT *, CASE WHEN v < (CASE WHEN i0 >= 50 THEN hi ELSE i0 * step + lo END) THEN i0 - 1 ELSE i0 END AS i1 FROM x
),
x2 AS (
  SELECT *, CASE WHEN i1 <> 49 AND v >= (CASE WHEN i1 + 1 >= 50 THEN hi ELSE (i1 + 1) * step + lo END)
                 THEN i1 + 1 ELSE i1 END AS bin FROM x1
),
counts AS (SELECT is_canceled, bin, count(*) AS n FROM x2 GROUP BY ALL),
grid AS (SELECT s.*, CAST(g.k AS INTEGER) AS bin FROM s, range(50) g(k))
SELECT g.is_canceled, g.bin,
       g.bin * g.step + g.lo AS lo,
       CASE WHEN g.bin + 1 >= 50 THEN g.hi ELSE (g.bin + 1) * g.step + g.lo END AS hi,
       coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (g.total * ((CASE WHEN g.bin + 1 >= 50 THEN g.hi ELSE (g.bin + 1) * g.step + g.lo END)
                                      - (g.bin * g.step + g.lo))) AS density
FROM grid g LEFT JOIN counts c USING (is_canceled, bin)
"""


def _band_sql(col: str, edges: list[int]) -> tuple[str, str]:
    lo = "CASE " + " ".join(f"WHEN {col} > {a} AND {col} <= {b} THEN {a}" for a, b in itertools.pairwise(edges)) + " END"
    hi = "CASE " + " ".join(f"WHEN {col} > {a} AND {col} <= {b} THEN {b}" for a, b in itertools.pairwise(edges)) + " END"
    return lo, hi


_LEAD_LO, _LEAD_HI = _band_sql("lead_time", LEAD_EDGES)
RATE_BY_LEAD_BINS_SQL = f"""
SELECT * FROM (
  SELECT CAST({_LEAD_LO} AS INTEGER) AS lo, CAST({_LEAD_HI} AS INTEGER) AS hi, count(*) AS n,
         100.0 * avg(is_canceled) AS cancel_pct
  FROM hotel_bookings GROUP BY ALL
) WHERE lo IS NOT NULL
"""

_YIELD_LO, _YIELD_HI = _band_sql("lead_time", YIELD_EDGES)
CHANNEL_YIELD_SQL = f"""
SELECT *, mean_adr * (1 - cancel_rate) AS effective_adr FROM (
  SELECT distribution_channel, CAST({_YIELD_LO} AS INTEGER) AS lo, CAST({_YIELD_HI} AS INTEGER) AS hi,
         count(*) AS n, avg(adr) AS mean_adr, avg(is_canceled) AS cancel_rate
  FROM hotel_bookings WHERE distribution_channel IS NOT NULL GROUP BY ALL
) WHERE lo IS NOT NULL
"""

RATE_BY_RAIN_QUINTILE_SQL = f"""
WITH {ENRICH_BOOKINGS_WEATHER_CTE},
rows AS (
  SELECT CASE WHEN lead_time <= 30 THEN 'short' WHEN lead_time > 90 THEN 'long' END AS cohort,
         precipitation_sum AS rain, is_canceled
  FROM enriched
),
r AS (SELECT * FROM rows WHERE cohort IS NOT NULL AND rain IS NOT NULL),
edges AS (
  SELECT cohort, list_sort(list_distinct(quantile_cont(rain, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
  FROM r GROUP BY cohort
),
binned AS (
  SELECT r.cohort, r.is_canceled, e,
         greatest(len(list_filter(e[1:greatest(len(e) - 1, 1)], lambda x: x < r.rain)), 1) AS bin
  FROM r JOIN edges USING (cohort)
)
SELECT cohort, CAST(bin AS INTEGER) AS bin, e[bin] AS lo, coalesce(e[bin + 1], e[bin]) AS hi,
       count(*) AS n, avg(is_canceled) AS cancel_rate
FROM binned GROUP BY cohort, bin, e
"""


def _corr_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            r = (
                f"regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / "
                f"nullif(sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * "
                f"regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))), 0)"
            )
            if a == b:
                r = f"CASE WHEN {r} IS NOT NULL THEN 1.0 END"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n, "
                f"{r} AS r FROM enriched"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"WITH {ENRICH_BOOKINGS_WEATHER_CTE} {_corr_sql(CORRELATION_COLUMNS)}"

TOP_LABEL_CORRELATIONS_SQL = f"""
WITH {ENRICH_BOOKINGS_WEATHER_CTE}, m AS ({_corr_sql(CORRELATION_COLUMNS)})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_b) AS INTEGER) AS rank, col_b AS feature, r, abs(r) AS abs_r
FROM m WHERE col_a = 'is_canceled' AND col_b <> 'is_canceled' AND r IS NOT NULL
ORDER BY abs(r) DESC, col_b LIMIT 5
"""

COLLINEAR_WEATHER_PAIRS_SQL = f"""
WITH {ENRICH_BOOKINGS_WEATHER_CTE}, m AS ({_corr_sql(sorted(WEATHER_MEASURES))})
SELECT * FROM m WHERE col_a < col_b AND r IS NOT NULL AND abs(r) >= 0.9
"""
