"""Stored model scores: the current score per booking and the scored test table.

Nightly scoring runs append rows to ``risk_scores``; a booking can be scored
many times.  The current score is the row with the latest ``scored_at``,
found with ``max_by`` in one hash aggregation (partial aggregation on the
map side, one shuffle on the key) instead of a sort-based window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.functions import pricing
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE, split_bookings

MAIN_MODEL = "gbt_main"

SCORED_COLUMNS = [
    "booking_id",
    "hotel",
    "arrival_date",
    "market_segment",
    "meal",
    "adr",
    "cancel_prob",
    "is_canceled_actual",
    "risk_label",
    "total_nights",
    "expected_loss",
    "quality_score",
]


def current_scores(risk_scores: DataFrame) -> DataFrame:
    """One row per (booking, model): the latest run's score, null kept as null."""
    return risk_scores.groupBy("booking_id", "model_name").agg(
        F.max("scored_at").alias("scored_at"),
        F.max_by("cancel_prob", "scored_at").alias("cancel_prob"),
    )


def scored_table(
    raw_bookings: DataFrame,
    risk_scores: DataFrame,
    model_name: str = MAIN_MODEL,
    threshold: float = pricing.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Test bookings with their current score and derived risk columns.

    Every booking column is kept so that downstream reports (segments,
    weekly meal risk, offer pools) read one table.
    """
    scores = current_scores(risk_scores.filter(F.col("model_name") == F.lit(model_name))).select(
        "booking_id", "cancel_prob"
    )
    test = split_bookings(raw_bookings, "test")
    p = F.col("cancel_prob")
    nights = pricing.total_nights()
    return (
        test.join(scores, "booking_id", "inner")
        .withColumn("total_nights", nights)
        .withColumns(
            {
                "is_canceled_actual": F.col("is_canceled"),
                "risk_label": pricing.risk_tier(p, threshold),
                "expected_loss": pricing.expected_loss("adr", p, "total_nights"),
                "quality_score": pricing.quality_score(
                    "adr", "total_nights", "total_of_special_requests", p
                ),
            }
        )
    )


def scored_bookings(raw_bookings: DataFrame, risk_scores: DataFrame) -> DataFrame:
    return scored_table(raw_bookings, risk_scores).select(*SCORED_COLUMNS)


def evaluation_rows(raw_bookings: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """(model_name, booking_id, score, label, arrival year and month) on the test split.

    Only bookings whose current score from the model is non-null count.
    """
    scores = current_scores(risk_scores).filter(F.col("cancel_prob").isNotNull())
    test = split_bookings(raw_bookings, "test").select(
        "booking_id",
        F.col("is_canceled").alias("label"),
        F.year("arrival_date").alias("arrival_year"),
        F.month("arrival_date").alias("arrival_month"),
    )
    return scores.join(test, "booking_id", "inner").select(
        "model_name", "booking_id", F.col("cancel_prob").alias("score"), "label", "arrival_year", "arrival_month"
    )


# Reference SQL (DuckDB) pieces for the scored table.
CURRENT_SCORES_CTE = """
current_scores AS (
  SELECT booking_id, model_name, scored_at, cancel_prob FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id, model_name ORDER BY scored_at DESC) AS rn
    FROM risk_scores) WHERE rn = 1
)
"""

SCORED_CTE = f"""
{INGESTED_BOOKINGS_CTE},
{CURRENT_SCORES_CTE},
scored AS (
  SELECT b.*, s.cancel_prob,
         b.is_canceled AS is_canceled_actual,
         CASE WHEN s.cancel_prob IS NULL THEN NULL
              WHEN s.cancel_prob >= 0.7 THEN 'HIGH'
              WHEN s.cancel_prob >= 0.6 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label,
         b.stays_in_weekend_nights + b.stays_in_week_nights AS total_nights,
         b.adr * s.cancel_prob * (b.stays_in_weekend_nights + b.stays_in_week_nights) AS expected_loss,
         round_even((0.01 * b.adr + 0.5 * (b.stays_in_weekend_nights + b.stays_in_week_nights)
                     + 1.0 * coalesce(b.total_of_special_requests, 0) - 5.0 * s.cancel_prob) * 10, 0) / 10
           AS quality_score
  FROM ingested b JOIN current_scores s
    ON b.booking_id = s.booking_id AND s.model_name = 'gbt_main'
  WHERE b.arrival_date >= DATE '2017-01-01'
)
"""

CURRENT_SCORES_SQL = f"WITH {CURRENT_SCORES_CTE} SELECT * FROM current_scores"

SCORED_BOOKINGS_SQL = f"""
WITH {SCORED_CTE}
SELECT booking_id, hotel, arrival_date, market_segment, meal, adr, cancel_prob,
       is_canceled_actual, risk_label, total_nights, expected_loss, quality_score
FROM scored
"""

EVALUATION_CTE = f"""
{INGESTED_BOOKINGS_CTE},
{CURRENT_SCORES_CTE},
eval_rows AS (
  SELECT s.model_name, b.booking_id, s.cancel_prob AS score, b.is_canceled AS label,
         year(b.arrival_date) AS arrival_year, month(b.arrival_date) AS arrival_month
  FROM ingested b JOIN current_scores s ON b.booking_id = s.booking_id
  WHERE b.arrival_date >= DATE '2017-01-01' AND s.cancel_prob IS NOT NULL
)
"""
