"""Offer-policy evaluation over the response log.

For a threshold ``t`` a booking is offered the flexible rate when its
probability ``p >= t``.  Revenue per booking is ``adr * (1 - p)`` when not
offered or declined, ``adr * (1 - discount/100) * (1 - 0.5 p)`` when
accepted, and 0 otherwise.  The overbooking walk risk is the normal-tail
chance that accepters' arrivals exceed their expectation by more than 5%.

A sweep is one scan: responses are summed per decision and probability band,
and every row of the grid is worked out from those few sums.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.numeric import round_exact, safe_ratio, walk_rate_pct
from cancelscope.functions.replies import ACCEPT, CANCEL, DECLINE
from cancelscope.operators.common import top_k
from cancelscope.operators.explore import YIELD_EDGES, band
from cancelscope.operators.replies import RESPONSES_CTE

DEFAULT_THRESHOLDS = [0.50, 0.55, 0.60, 0.65, 0.70]
BUFFERS = [0.03, 0.05, 0.08]
REDUCTIONS = [0.3, 0.5, 0.7]
# Left-closed probability bins [lo, hi) for the decision mix by risk.
RISK_EDGES = [0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 1.01]

SWEEP_COLUMNS = [
    "threshold",
    "n_total",
    "n_standard",
    "n_offered",
    "n_accepted",
    "n_declined",
    "n_cancelled",
    "accept_rate",
    "cancel_rate_flexi",
    "revpar_uplift_pct",
    "walk_rate_pct",
    "baseline_rev",
    "flexi_rev",
    "rev_gain",
]


def _policy_totals(responses: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """Totals of every grid row, which holds at least a ``threshold`` and a ``reduction``.

    Responses are summed once per decision and probability band, the number of
    thresholds that a probability reaches.  Revenue is linear in the reduction,
    and the walk terms need only the sums of ``p`` and ``p * p``, so each grid
    row follows from these few sums.  Grid rows without responses have zeros.
    """
    grid = responses.sparkSession.createDataFrame(rows, schema)
    thresholds = sorted({row[grid.columns.index("threshold")] for row in rows})
    p, adr = F.col("cancel_prob"), F.col("adr")
    reached = sum((F.when(p >= F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))
    offer = adr * (F.lit(1.0) - F.col("discount") / F.lit(100.0))
    sums = responses.groupBy(reached.alias("reached"), "decision").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(adr * (F.lit(1.0) - p)).alias("keep"),
        F.sum(F.when(p.isNotNull(), offer)).alias("offer"),
        F.sum(offer * p).alias("offer_p"),
        F.sum(p).alias("p"),
        F.sum(p * p).alias("pp"),
    )
    needed = sum((F.when(F.col("threshold") >= F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))
    offered = F.col("reached") >= needed
    accepted, declined, cancelled = (offered & (F.col("decision") == F.lit(d)) for d in (ACCEPT, DECLINE, CANCEL))
    r = F.col("reduction")
    total = lambda value, where=None: F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
    revenue = F.when(~offered | declined, F.col("keep")).when(accepted, F.col("offer") - r * F.col("offer_p"))
    return grid.join(F.broadcast(sums), F.lit(True), "left").groupBy(*grid.columns).agg(
        total(F.col("n")).alias("n_total"),
        total(F.col("n"), offered).alias("n_offered"),
        total(F.col("n"), accepted).alias("n_accepted"),
        total(F.col("n"), declined).alias("n_declined"),
        total(F.col("n"), cancelled).alias("n_cancelled"),
        total(F.col("keep")).alias("_baseline"),
        total(revenue).alias("_flexi"),
        total(F.col("n") - r * F.col("p"), accepted).alias("_e"),
        total(r * F.col("p") - r * r * F.col("pp"), accepted).alias("_v"),
    )


def _uplift(baseline: Column, flexi: Column) -> Column:
    return F.when(baseline > 0, F.lit(100.0) * (flexi - baseline) / baseline).otherwise(F.lit(0.0))


def _walk(buffer: Column) -> Column:
    return F.when(F.col("n_accepted") > 0, walk_rate_pct(F.col("_e"), F.col("_v"), buffer)).otherwise(F.lit(0.0))


def _rate(num: str) -> Column:
    return F.when(F.col("n_offered") > 0, F.col(num) / F.col("n_offered")).otherwise(F.lit(0.0))


def threshold_sweep(responses: DataFrame, thresholds: list[float] | None = None, with_position: bool = False) -> DataFrame:
    """Revenue uplift and walk risk per threshold, rounded as reported."""
    ts = thresholds or DEFAULT_THRESHOLDS
    rows = [(i, float(t), 0.5) for i, t in enumerate(ts)]
    agg = _policy_totals(responses, rows, "position int, threshold double, reduction double")
    out = agg.select(
        "position",
        "threshold",
        "n_total",
        (F.col("n_total") - F.col("n_offered")).alias("n_standard"),
        "n_offered",
        "n_accepted",
        "n_declined",
        "n_cancelled",
        round_exact(_rate("n_accepted"), 4).alias("accept_rate"),
        round_exact(_rate("n_cancelled"), 4).alias("cancel_rate_flexi"),
        round_exact(_uplift(F.col("_baseline"), F.col("_flexi")), 3).alias("revpar_uplift_pct"),
        round_exact(_walk(F.lit(0.05)), 4).alias("walk_rate_pct"),
        round_exact(F.col("_baseline"), 1).alias("baseline_rev"),
        round_exact(F.col("_flexi"), 1).alias("flexi_rev"),
        round_exact(F.col("_flexi") - F.col("_baseline"), 1).alias("rev_gain"),
    )
    return out if with_position else out.select(*SWEEP_COLUMNS)


def optimal_threshold(sweep_with_position: DataFrame, max_walk: float = 2.0) -> DataFrame:
    """The sweep row with the highest uplift whose walk risk is at most ``max_walk``.

    Rounded values are compared; a tie goes to the threshold supplied first.
    No row when none qualifies.
    """
    ok = sweep_with_position.filter(F.col("walk_rate_pct") <= F.lit(max_walk))
    return ok.orderBy(F.col("revpar_uplift_pct").desc(), F.col("position").asc()).limit(1).select(*SWEEP_COLUMNS)


def walk_risk_by_hotel_day(responses: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Walk risk among accepters per hotel and arrival date, unrounded."""
    return _walk_risk(responses, ["hotel", "arrival_date"], threshold)


def _walk_risk(responses: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    accepted = (F.col("cancel_prob") >= F.lit(threshold)) & (F.col("decision") == F.lit(ACCEPT))
    s = F.lit(1.0) - F.lit(0.5) * F.col("cancel_prob")
    return (
        responses.groupBy(*keys)
        .agg(
            F.count_if(accepted).alias("n_accepted"),
            F.sum(F.when(accepted, s)).alias("_e"),
            F.sum(F.when(accepted, s * (F.lit(1.0) - s))).alias("_v"),
        )
        .select(
            *keys,
            "n_accepted",
            F.coalesce(F.col("_e"), F.lit(0.0)).alias("expected_arrivals"),
            _walk(F.lit(0.05)).alias("walk_rate_pct"),
        )
    )


def walk_risk_by_hotel_week(responses: DataFrame, ingested: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Walk risk among the pooled accepters of each hotel and arrival week, unrounded."""
    weeks = ingested.select("booking_id", "arrival_date_year", "arrival_date_week_number")
    return _walk_risk(responses.join(weeks, "booking_id"), ["hotel", "arrival_date_year", "arrival_date_week_number"], threshold)


def with_recommended(sweep: DataFrame, max_walk: float = 2.0) -> DataFrame:
    """The sweep with ``recommended``, true for the row that ``optimal_threshold`` picks, ties to the lowest threshold."""
    best = F.min(F.when(F.col("walk_rate_pct") <= F.lit(max_walk), F.struct((-F.col("revpar_uplift_pct")).alias("loss"), F.col("threshold").alias("t")))).over(Window.partitionBy())
    return sweep.withColumn("recommended", F.coalesce(best["t"] == F.col("threshold"), F.lit(False)))


def _mix(rows: DataFrame, keys: list[Column]) -> DataFrame:
    d = F.col("decision")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((d == F.lit(ACCEPT)).cast("double")).alias("accept_share"),
        F.avg((d == F.lit(DECLINE)).cast("double")).alias("decline_share"),
        F.avg((d == F.lit(CANCEL)).cast("double")).alias("cancel_share"),
    )


def decision_mix_by_segment(responses: DataFrame) -> DataFrame:
    """Decision shares per market segment, ranked by ascending acceptance."""
    mix = _mix(responses.filter(F.col("market_segment").isNotNull()), [F.col("market_segment")])
    w = Window.orderBy(F.col("accept_share").asc(), F.col("market_segment").asc())
    return mix.select(
        "market_segment", F.row_number().over(w).alias("rank"), "n", "accept_share", "decline_share", "cancel_share"
    )


def decision_mix_by_country(responses: DataFrame, k: int = 10) -> DataFrame:
    """Decision shares for the ``k`` countries with the most responses, ranked by acceptance."""
    mix = _mix(responses.filter(F.col("country").isNotNull()), [F.col("country")])
    largest = mix.orderBy(F.col("n").desc(), F.col("country").asc()).limit(k)
    w = Window.orderBy(F.col("accept_share").asc(), F.col("country").asc())
    return largest.select(
        "country", F.row_number().over(w).alias("rank"), "n", "accept_share", "decline_share", "cancel_share"
    )


def decision_mix_by_risk(responses: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Decision shares per left-closed probability bin."""
    e = edges or RISK_EDGES
    p = F.col("cancel_prob")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for a, b in reversed(list(itertools.pairwise(e))):
        inside = (p >= F.lit(a)) & (p < F.lit(b))
        lo = F.when(inside, F.lit(a)).otherwise(lo)
        hi = F.when(inside, F.lit(b)).otherwise(hi)
    binned = responses.select(lo.alias("lo"), hi.alias("hi"), "decision").filter(F.col("lo").isNotNull())
    return _mix(binned, [F.col("lo"), F.col("hi")])


def response_summary(responses: DataFrame) -> DataFrame:
    """One row: size, probability range and mean, discount range, decision counts and shares."""
    d = F.col("decision")
    agg = responses.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("cancel_prob").alias("p_min"),
        F.max("cancel_prob").alias("p_max"),
        F.avg("cancel_prob").alias("p_mean"),
        F.min("discount").alias("discount_min"),
        F.max("discount").alias("discount_max"),
        F.count_if(d == F.lit(ACCEPT)).alias("n_accept"),
        F.count_if(d == F.lit(DECLINE)).alias("n_decline"),
        F.count_if(d == F.lit(CANCEL)).alias("n_cancel"),
    )
    return agg.select(
        "*",
        safe_ratio(F.col("n_accept"), F.col("n")).alias("accept_share"),
        safe_ratio(F.col("n_decline"), F.col("n")).alias("decline_share"),
        safe_ratio(F.col("n_cancel"), F.col("n")).alias("cancel_share"),
    )


def realized_revenue(responses: DataFrame, resale: float = 0.45) -> DataFrame:
    """Whole-stay revenue by decision, counting resale of cancelled stays."""
    d, p, adr, nights = F.col("decision"), F.col("cancel_prob"), F.col("adr"), F.col("total_nights")
    stay = adr * nights
    revenue = (
        F.when(d == F.lit(ACCEPT), adr * (F.lit(1.0) - F.col("discount") / 100.0) * (F.lit(1.0) - 0.5 * p) * nights)
        .when((d == F.lit(CANCEL)) | ((d == F.lit(DECLINE)) & (F.col("is_canceled") == 1)), F.lit(resale) * stay)
        .when((d == F.lit(DECLINE)) & (F.col("is_canceled") == 0), stay)
    )
    return responses.groupBy("decision").agg(F.count(F.lit(1)).alias("n"), F.sum(revenue).alias("revenue"))


def segment_acceptance(responses: DataFrame, min_n: int = 30, edges: list[int] | None = None) -> DataFrame:
    """Accept rate by country, channel and lead band, for cells with at least ``min_n`` responses."""
    lo, hi = band(F.col("lead_time"), edges or YIELD_EDGES)
    rows = responses.select("country", "distribution_channel", lo.alias("lo"), hi.alias("hi"), "decision").filter(
        F.col("lo").isNotNull() & F.col("country").isNotNull() & F.col("distribution_channel").isNotNull()
    )
    return (
        rows.groupBy("country", "distribution_channel", "lo", "hi")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("decision") == F.lit(ACCEPT)).cast("double")).alias("accept_rate"),
        )
        .filter(F.col("n") >= F.lit(min_n))
    )


def policy_sensitivity(
    responses: DataFrame,
    thresholds: list[float] | None = None,
    buffers: list[float] | None = None,
    reductions: list[float] | None = None,
) -> DataFrame:
    """The sweep repeated over overbooking buffers and assumed cancellation reductions."""
    rows = [
        (float(t), float(b), float(r))
        for t in (thresholds or DEFAULT_THRESHOLDS)
        for b in (buffers or BUFFERS)
        for r in (reductions or REDUCTIONS)
    ]
    agg = _policy_totals(responses, rows, "threshold double, buffer double, reduction double")
    return agg.select(
        "threshold",
        "buffer",
        "reduction",
        "n_offered",
        "n_accepted",
        round_exact(F.col("_flexi"), 1).alias("flexi_rev"),
        round_exact(_uplift(F.col("_baseline"), F.col("_flexi")), 3).alias("revpar_uplift_pct"),
        round_exact(_walk(F.col("buffer")), 4).alias("walk_rate_pct"),
    )


# Reference SQL (DuckDB).
def _phi_sql(z: str) -> str:
    """Hart's normal distribution approximation as a SQL expression of ``z``."""
    a = f"abs({z})"
    num = "0.0352624965998911"
    for k in ["0.700383064443688", "6.37396220353165", "33.912866078383", "112.079291497871",
              "221.213596169931", "220.206867912376"]:
        num = f"(({num}) * {a} + {k})"
    den = "0.0883883476483184"
    for k in ["1.75566716318264", "16.064177579207", "86.7807322029461", "296.564248779674",
              "637.333633378831", "793.826512519948", "440.413735824752"]:
        den = f"(({den}) * {a} + {k})"
    e = f"exp(-{a} * {a} / 2.0)"
    cf = f"({a} + 0.65)"
    for k in ["4.0", "3.0", "2.0", "1.0"]:
        cf = f"({a} + {k} / {cf})"
    lower = (
        f"(CASE WHEN {a} > 37.0 THEN 0.0 WHEN {a} < 7.07106781186547 THEN {e} * {num} / {den} "
        f"ELSE {e} / {cf} / 2.506628274631 END)"
    )
    return f"(CASE WHEN {z} > 0 THEN 1.0 - {lower} ELSE {lower} END)"


def _round_sql(x: str, digits: int) -> str:
    return f"CAST(printf('%.{digits}f', {x}) AS DOUBLE)"


_WALK_SQL = "CASE WHEN n_accepted > 0 THEN 100.0 * (1.0 - {phi}) ELSE 0.0 END".format(
    phi=_phi_sql("(buffer * e / sqrt(greatest(v, 1e-9)))")
)

_SWEEP_AGG_CTE = f"""
{RESPONSES_CTE},
agg AS (
  SELECT g.position, g.threshold, g.buffer, g.reduction,
         count(*) AS n_total,
         count(*) FILTER (WHERE r.cancel_prob >= g.threshold) AS n_offered,
         count(*) FILTER (WHERE r.cancel_prob >= g.threshold AND r.decision = 'ACCEPT_FLEXI') AS n_accepted,
         count(*) FILTER (WHERE r.cancel_prob >= g.threshold AND r.decision = 'DECLINE_FLEXI') AS n_declined,
         count(*) FILTER (WHERE r.cancel_prob >= g.threshold AND r.decision = 'CANCEL') AS n_cancelled,
         sum(r.adr * (1 - r.cancel_prob)) AS baseline,
         sum(CASE WHEN r.cancel_prob < g.threshold OR r.decision = 'DECLINE_FLEXI' THEN r.adr * (1 - r.cancel_prob)
                  WHEN r.decision = 'ACCEPT_FLEXI'
                    THEN r.adr * (1 - r.discount / 100) * (1 - g.reduction * r.cancel_prob)
                  ELSE 0.0 END) AS flexi,
         sum(1 - g.reduction * r.cancel_prob) FILTER (WHERE r.cancel_prob >= g.threshold AND r.decision = 'ACCEPT_FLEXI') AS e,
         sum((1 - g.reduction * r.cancel_prob) * (g.reduction * r.cancel_prob))
           FILTER (WHERE r.cancel_prob >= g.threshold AND r.decision = 'ACCEPT_FLEXI') AS v
  FROM responses r CROSS JOIN grid g
  GROUP BY ALL
)
"""

_SWEEP_GRID = "grid AS (SELECT * FROM (VALUES (0, 0.50, 0.05, 0.5), (1, 0.55, 0.05, 0.5), (2, 0.60, 0.05, 0.5), (3, 0.65, 0.05, 0.5), (4, 0.70, 0.05, 0.5)) t(position, threshold, buffer, reduction))"

_SWEEP_SELECT = f"""
SELECT CAST(threshold AS DOUBLE) AS threshold, n_total, n_total - n_offered AS n_standard, n_offered, n_accepted,
       n_declined, n_cancelled,
       {_round_sql('CASE WHEN n_offered > 0 THEN n_accepted / n_offered ELSE 0.0 END', 4)} AS accept_rate,
       {_round_sql('CASE WHEN n_offered > 0 THEN n_cancelled / n_offered ELSE 0.0 END', 4)} AS cancel_rate_flexi,
       {_round_sql('CASE WHEN baseline > 0 THEN 100.0 * (flexi - baseline) / baseline ELSE 0.0 END', 3)} AS revpar_uplift_pct,
       {_round_sql(_WALK_SQL, 4)} AS walk_rate_pct,
       {_round_sql('baseline', 1)} AS baseline_rev, {_round_sql('flexi', 1)} AS flexi_rev,
       {_round_sql('flexi - baseline', 1)} AS rev_gain
"""

THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP_GRID}, {_SWEEP_AGG_CTE.strip()} {_SWEEP_SELECT} FROM agg"

OPTIMAL_THRESHOLD_SQL = f"""
WITH {_SWEEP_GRID}, {_SWEEP_AGG_CTE.strip()},
sweep AS ({_SWEEP_SELECT}, position FROM agg)
SELECT * EXCLUDE (position) FROM sweep WHERE walk_rate_pct <= 2.0
ORDER BY revpar_uplift_pct DESC, position LIMIT 1
"""

POLICY_SENSITIVITY_SQL = f"""
WITH grid AS (
  SELECT 0 AS position, CAST(t AS DOUBLE) AS threshold, CAST(b AS DOUBLE) AS buffer, CAST(r AS DOUBLE) AS reduction
  FROM (VALUES (0.50), (0.55), (0.60), (0.65), (0.70)) x(t), (VALUES (0.03), (0.05), (0.08)) y(b),
       (VALUES (0.3), (0.5), (0.7)) z(r)
), {_SWEEP_AGG_CTE.strip()}
SELECT threshold, buffer, reduction, n_offered, n_accepted, {_round_sql('flexi', 1)} AS flexi_rev,
       {_round_sql('CASE WHEN baseline > 0 THEN 100.0 * (flexi - baseline) / baseline ELSE 0.0 END', 3)} AS revpar_uplift_pct,
       {_round_sql(_WALK_SQL, 4)} AS walk_rate_pct
FROM agg
"""

WALK_RISK_BY_HOTEL_DAY_SQL = f"""
WITH {RESPONSES_CTE},
agg AS (
  SELECT hotel, arrival_date, 0.05 AS buffer,
         count(*) FILTER (WHERE cancel_prob >= 0.6 AND decision = 'ACCEPT_FLEXI') AS n_accepted,
         sum(1 - 0.5 * cancel_prob) FILTER (WHERE cancel_prob >= 0.6 AND decision = 'ACCEPT_FLEXI') AS e,
         sum((1 - 0.5 * cancel_prob) * (0.5 * cancel_prob)) FILTER (WHERE cancel_prob >= 0.6 AND decision = 'ACCEPT_FLEXI') AS v
  FROM responses GROUP BY hotel, arrival_date
)
SELECT hotel, arrival_date, n_accepted, coalesce(e, 0.0) AS expected_arrivals, {_WALK_SQL} AS walk_rate_pct FROM agg
"""

WALK_RISK_BY_HOTEL_WEEK_SQL = f"""
WITH {RESPONSES_CTE},
accepted AS (
  SELECT r.*, b.arrival_date_year, b.arrival_date_week_number, r.cancel_prob >= 0.6 AND r.decision = 'ACCEPT_FLEXI' AS yes
  FROM responses r JOIN ingested b ON r.booking_id = b.booking_id
),
agg AS (
  SELECT hotel, arrival_date_year, arrival_date_week_number, 0.05 AS buffer, count(*) FILTER (WHERE yes) AS n_accepted,
         sum(1 - 0.5 * cancel_prob) FILTER (WHERE yes) AS e, sum((1 - 0.5 * cancel_prob) * (0.5 * cancel_prob)) FILTER (WHERE yes) AS v
  FROM accepted GROUP BY ALL
)
SELECT hotel, arrival_date_year, arrival_date_week_number, n_accepted, coalesce(e, 0.0) AS expected_arrivals, {_WALK_SQL} AS walk_rate_pct FROM agg
"""

_MIX_SQL = """count(*) AS n,
       avg(CASE WHEN decision = 'ACCEPT_FLEXI' THEN 1.0 ELSE 0.0 END) AS accept_share,
       avg(CASE WHEN decision = 'DECLINE_FLEXI' THEN 1.0 ELSE 0.0 END) AS decline_share,
       avg(CASE WHEN decision = 'CANCEL' THEN 1.0 ELSE 0.0 END) AS cancel_share"""

DECISION_MIX_BY_SEGMENT_SQL = f"""
WITH {RESPONSES_CTE},
mix AS (SELECT market_segment, {_MIX_SQL} FROM responses WHERE market_segment IS NOT NULL GROUP BY market_segment)
SELECT market_segment, CAST(row_number() OVER (ORDER BY accept_share, market_segment) AS INTEGER) AS rank,
       n, accept_share, decline_share, cancel_share
FROM mix
"""

DECISION_MIX_BY_COUNTRY_SQL = f"""
WITH {RESPONSES_CTE},
mix AS (SELECT country, {_MIX_SQL} FROM responses WHERE country IS NOT NULL GROUP BY country),
top AS (SELECT * FROM mix ORDER BY n DESC, country LIMIT 10)
SELECT country, CAST(row_number() OVER (ORDER BY accept_share, country) AS INTEGER) AS rank,
       n, accept_share, decline_share, cancel_share
FROM top
"""

_RISK_LO = "CASE " + " ".join(
    f"WHEN cancel_prob >= {a} AND cancel_prob < {b} THEN {a}" for a, b in itertools.pairwise(RISK_EDGES)
) + " END"
_RISK_HI = "CASE " + " ".join(
    f"WHEN cancel_prob >= {a} AND cancel_prob < {b} THEN {b}" for a, b in itertools.pairwise(RISK_EDGES)
) + " END"

DECISION_MIX_BY_RISK_SQL = f"""
WITH {RESPONSES_CTE},
binned AS (SELECT CAST({_RISK_LO} AS DOUBLE) AS lo, CAST({_RISK_HI} AS DOUBLE) AS hi, decision FROM responses)
SELECT lo, hi, {_MIX_SQL} FROM binned WHERE lo IS NOT NULL GROUP BY lo, hi
"""

RESPONSE_SUMMARY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT count(*) AS n, min(cancel_prob) AS p_min, max(cancel_prob) AS p_max, avg(cancel_prob) AS p_mean,
       min(discount) AS discount_min, max(discount) AS discount_max,
       count(*) FILTER (WHERE decision = 'ACCEPT_FLEXI') AS n_accept,
       count(*) FILTER (WHERE decision = 'DECLINE_FLEXI') AS n_decline,
       count(*) FILTER (WHERE decision = 'CANCEL') AS n_cancel,
       count(*) FILTER (WHERE decision = 'ACCEPT_FLEXI') / nullif(count(*), 0) AS accept_share,
       count(*) FILTER (WHERE decision = 'DECLINE_FLEXI') / nullif(count(*), 0) AS decline_share,
       count(*) FILTER (WHERE decision = 'CANCEL') / nullif(count(*), 0) AS cancel_share
FROM responses
"""

REALIZED_REVENUE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT decision, count(*) AS n,
       sum(CASE WHEN decision = 'ACCEPT_FLEXI' THEN adr * (1 - discount / 100.0) * (1 - 0.5 * cancel_prob) * total_nights
                WHEN decision = 'CANCEL' OR (decision = 'DECLINE_FLEXI' AND is_canceled = 1) THEN 0.45 * adr * total_nights
                WHEN decision = 'DECLINE_FLEXI' AND is_canceled = 0 THEN adr * total_nights END) AS revenue
FROM responses GROUP BY decision
"""

_SEG_LO = "CASE " + " ".join(f"WHEN lead_time > {a} AND lead_time <= {b} THEN {a}" for a, b in itertools.pairwise(YIELD_EDGES)) + " END"
_SEG_HI = "CASE " + " ".join(f"WHEN lead_time > {a} AND lead_time <= {b} THEN {b}" for a, b in itertools.pairwise(YIELD_EDGES)) + " END"

SEGMENT_ACCEPTANCE_SQL = f"""
WITH {RESPONSES_CTE},
cells AS (
  SELECT country, distribution_channel, CAST({_SEG_LO} AS INTEGER) AS lo, CAST({_SEG_HI} AS INTEGER) AS hi,
         count(*) AS n, avg(CASE WHEN decision = 'ACCEPT_FLEXI' THEN 1.0 ELSE 0.0 END) AS accept_rate
  FROM responses WHERE country IS NOT NULL AND distribution_channel IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM cells WHERE lo IS NOT NULL AND n >= 30
"""
