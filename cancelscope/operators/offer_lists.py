"""Daily offer lists from the scores known at the time, and bookings that a new scoring reroutes.

Scores accumulate: a booking is scored again and again until it arrives.  A
list for a past day must show what was known then, so each booking takes its
latest score up to its own cutoff, and later ones never change the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.functions import pricing
from cancelscope.functions.numeric import round_exact
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE
from cancelscope.operators.scores import MAIN_MODEL

# Offers for the next day's arrivals are made at 17:00 UTC.
OFFER_HOUR = 17


def scores_as_of(risk_scores: DataFrame, bookings: DataFrame, cutoff: str, model_name: str = MAIN_MODEL) -> DataFrame:
    """``bookings`` with the ``cancel_prob`` of their latest scoring up to their own ``cutoff`` (a timestamp column).

    Bookings without such a scoring have no row.  A null score is kept, not
    replaced by an older one.  ``booking_id`` must be unique in ``bookings``.
    """
    known = risk_scores.where(F.col("model_name") == F.lit(model_name)).select("booking_id", "scored_at", F.col("cancel_prob").alias("_prob"))
    # Join and aggregate share the booking's partitioning, so scores move once.
    met = known.join(bookings, "booking_id").where(F.col("scored_at") <= F.col(cutoff))
    return met.groupBy(*bookings.columns).agg(F.max_by("_prob", "scored_at").alias("cancel_prob"))


def daily_offer_lists(ingested: DataFrame, risk_scores: DataFrame, threshold: float = pricing.DEFAULT_THRESHOLD) -> DataFrame:
    """For each day, the next day's arrivals at risk of cancelling, with the offer each gets.

    A booking canceled by that day is left out.
    """
    offer_date = F.date_sub("arrival_date", 1)
    gone = (F.col("reservation_status") == "Canceled") & (F.col("reservation_status_date") <= offer_date)
    standing = ingested.where(~F.coalesce(gone, F.lit(False))).select(
        "booking_id", offer_date.alias("offer_date"), "hotel", "arrival_date", "adr", pricing.total_nights().alias("nights"),
        F.timestamp_seconds(F.unix_date(offer_date).cast("long") * 86_400 + OFFER_HOUR * 3_600).alias("cutoff"),
    )
    p = F.col("cancel_prob")
    rate, nights = pricing.quote_rate("adr", pricing.discount_pct(p)), pricing.quote_nights("nights")
    return scores_as_of(risk_scores, standing, "cutoff").where(p >= F.lit(threshold)).select(
        "booking_id", "offer_date", "hotel", "arrival_date", "cancel_prob", "adr", pricing.discount_pct(p).alias("discount"),
        rate.alias("quote_rate"), round_exact((F.col("adr") - rate) * nights, 0).alias("quote_savings"),
    )


def routing_changes(risk_scores: DataFrame, threshold: float = pricing.DEFAULT_THRESHOLD, model_name: str = MAIN_MODEL) -> DataFrame:
    """Bookings whose latest scoring lies on the other side of ``threshold`` than the one before.

    The latest scoring is a plain maximum, and the previous one the maximum of
    what is older; both combine partial results, however often a booking was
    scored, and share one exchange.  Repeated rows are one scoring.
    """
    scored = risk_scores.where(F.col("model_name") == F.lit(model_name)).select("booking_id", "scored_at", "cancel_prob").repartition("booking_id")
    last = scored.groupBy("booking_id").agg(F.max("scored_at").alias("last_at"), F.max_by("cancel_prob", "scored_at").alias("last_prob"))
    older = scored.join(last, "booking_id").where(F.col("scored_at") < F.col("last_at")).groupBy("booking_id", "last_at", "last_prob")
    both = older.agg(F.max("scored_at").alias("prev_scored_at"), F.max_by("cancel_prob", "scored_at").alias("prev_prob"))
    above = lambda c: F.col(c) >= F.lit(threshold)
    return both.where(above("prev_prob") != above("last_prob")).select(
        "booking_id", "prev_scored_at", "prev_prob", F.col("last_at").alias("scored_at"), F.col("last_prob").alias("cancel_prob"),
        pricing.route("last_prob", threshold).alias("route"),
    )


# Reference SQL (DuckDB).
DAILY_OFFER_LISTS_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
ranked AS (
  SELECT b.*, s.cancel_prob AS p, row_number() OVER (PARTITION BY b.booking_id ORDER BY s.scored_at DESC) AS rn
  FROM ingested b JOIN risk_scores s ON b.booking_id = s.booking_id AND s.model_name = 'gbt_main'
  WHERE s.scored_at <= CAST(CAST(b.arrival_date - 1 AS VARCHAR) || ' 17:00:00+00' AS TIMESTAMPTZ)
),
priced AS (
  SELECT *, CAST(printf('%.1f', least(greatest(5.0::DOUBLE + (p - 0.5::DOUBLE) * 26.0::DOUBLE, 5.0::DOUBLE), 18.0::DOUBLE)) AS DOUBLE) AS discount
  FROM ranked
  WHERE rn = 1 AND p >= 0.6::DOUBLE
    AND NOT (reservation_status = 'Canceled' AND reservation_status_date <= arrival_date - 1)
),
quoted AS (SELECT *, CAST(printf('%.0f', adr * (1 - discount / 100)) AS DOUBLE) AS quote_rate FROM priced)
SELECT booking_id, CAST(arrival_date - 1 AS DATE) AS offer_date, hotel, arrival_date, p AS cancel_prob, adr, discount, quote_rate,
       CAST(printf('%.0f', (adr - quote_rate) * greatest(stays_in_weekend_nights + stays_in_week_nights, 1)) AS DOUBLE) AS quote_savings
FROM quoted
"""

ROUTING_CHANGES_SQL = """
WITH scorings AS (
  SELECT DISTINCT booking_id, scored_at, cancel_prob FROM risk_scores WHERE model_name = 'gbt_main'
),
steps AS (
  SELECT *, lag(scored_at) OVER w AS prev_scored_at, lag(cancel_prob) OVER w AS prev_prob,
         row_number() OVER (PARTITION BY booking_id ORDER BY scored_at DESC) AS rn
  FROM scorings WINDOW w AS (PARTITION BY booking_id ORDER BY scored_at)
)
SELECT booking_id, prev_scored_at, prev_prob, scored_at, cancel_prob,
       CASE WHEN cancel_prob >= 0.6::DOUBLE THEN 'Flexi' ELSE 'Standard' END AS route
FROM steps
WHERE rn = 1 AND prev_scored_at IS NOT NULL AND (cancel_prob >= 0.6::DOUBLE) <> (prev_prob >= 0.6::DOUBLE)
"""
