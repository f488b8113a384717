"""Rooms per hotel and night: booked, expected and used, overbooking and booking pace.

A stay is two events, an arrival and a departure.  Summing the events per day
and running the sums over the days gives every night's totals from two rows
per booking, however long the stays are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.dates import is_train
from cancelscope.functions.numeric import MEAN_DECIMAL, normal_cdf
from cancelscope.functions.pricing import total_nights
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE
from cancelscope.operators.scores import CURRENT_SCORES_CTE, MAIN_MODEL, current_scores

DAYS_BEFORE = (365, 180, 90, 30, 7, 0)
# Guests may be turned away in 2 of 100 nights.
MAX_WALK_CHANCE = 0.02
# Standard normal quantile of 98%.
WALK_QUANTILE = 2.0537489106318225


def night_totals(ingested: DataFrame, risk_scores: DataFrame, model_name: str = MAIN_MODEL) -> DataFrame:
    """``hotel``, ``night`` and the totals of the scored bookings that cover it.

    ``n_booked`` and ``n_used`` count bookings and those not canceled;
    ``expected`` and ``variance`` add up ``1 - p`` and ``(1 - p) * p``, exactly,
    as decimals.  Nights without a booking have no row.
    """
    scores = current_scores(risk_scores.where(F.col("model_name") == F.lit(model_name))).where("cancel_prob is not null").select("booking_id", "cancel_prob")
    p = F.col("cancel_prob")
    facts = {"n_booked": F.lit(1).cast("long"), "expected": (1 - p).cast(MEAN_DECIMAL), "variance": ((1 - p) * p).cast(MEAN_DECIMAL), "n_used": (F.col("is_canceled") == 0).cast("long")}
    stays = ingested.where(total_nights() > 0).join(scores, "booking_id").select("hotel", "arrival_date", F.date_add("arrival_date", total_nights()).alias("leaves"), *[v.alias(n) for n, v in facts.items()])
    arrival = F.struct(F.col("arrival_date").alias("day"), *[F.col(n) for n in facts])
    departure = F.struct(F.col("leaves").alias("day"), *[(-F.col(n)).cast("long" if n.startswith("n_") else MEAN_DECIMAL).alias(n) for n in facts])
    daily = stays.select("hotel", F.inline(F.array(arrival, departure))).groupBy("hotel", "day").agg(*[F.sum(n).alias(n) for n in facts])
    # From here on there is at most one row per hotel and day.
    line = Window.partitionBy("hotel").orderBy("day")
    running = daily.select("hotel", "day", F.lead("day").over(line).alias("next"), *[F.sum(n).over(line).alias(n) for n in facts]).where("n_booked > 0")
    return running.select("hotel", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("night"), *facts)


def occupancy_forecast(ingested: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Rooms booked, rooms expected to be used and rooms really used, per hotel and night."""
    return night_totals(ingested, risk_scores).select("hotel", "night", "n_booked", F.col("expected").cast("double").alias("expected_used"), "n_used")


def extra_rooms(booked: Column, expected: Column, variance: Column, chance: float = MAX_WALK_CHANCE) -> Column:
    """The most rooms to sell beyond ``booked`` so that more guests than rooms come with at most ``chance``; 0 or more."""
    spread = F.sqrt(F.greatest(variance, F.lit(1e-9)))
    about = F.floor(booked - expected - F.lit(WALK_QUANTILE) * spread)
    fits = lambda x: 1 - normal_cdf((booked - x - expected) / spread) <= F.lit(chance)
    # The quantile gives the answer but for rounding, which the exact rule settles.
    return F.greatest(F.when(fits(about + 1), about + 1).when(fits(about), about).otherwise(about - 1), F.lit(0)).cast("long")


def overbooking_backtest(ingested: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Extra rooms sold and guests turned away per hotel, guided by scores or by the hotel's past cancellation rate."""
    nights = night_totals(ingested, risk_scores).select("hotel", "n_booked", "n_used", F.col("expected").cast("double").alias("e"), F.col("variance").cast("double").alias("v"))
    kept = ingested.where(is_train()).groupBy("hotel").agg((1 - F.avg("is_canceled")).alias("s"))
    flat = nights.join(kept, "hotel").select("hotel", F.lit("flat").alias("policy"), "n_booked", "n_used", (F.col("n_booked") * F.col("s")).alias("e"), (F.col("n_booked") * F.col("s") * (1 - F.col("s"))).alias("v"))
    sold = nights.withColumn("policy", F.lit("scores")).unionByName(flat).withColumn("extra", extra_rooms(F.col("n_booked"), F.col("e"), F.col("v")))
    walked = F.greatest(F.lit(0), F.col("n_used") + F.col("extra") - F.col("n_booked"))
    return sold.withColumn("walked", walked).groupBy("hotel", "policy").agg(
        F.count("*").alias("nights"), F.sum("extra").alias("extra_rooms"), F.sum("walked").alias("walked_guests"), F.count_if(F.col("walked") > 0).alias("walk_nights")
    )


def booking_pace(ingested: DataFrame, days_before: tuple[int, ...] = DAYS_BEFORE) -> DataFrame:
    """Per hotel and arrival month: bookings that stood at set days before arrival, and how many of them were lost."""
    canceled = F.col("is_canceled") == 1
    fell = F.when(canceled & (F.col("reservation_status") == "Canceled"), F.datediff("arrival_date", "reservation_status_date"))
    rows = ingested.select("hotel", F.year("arrival_date").alias("arrival_year"), F.month("arrival_date").alias("arrival_month"), "lead_time", canceled.alias("lost"), fell.alias("fell"))
    standing = {d: (F.col("lead_time") >= d) & ~F.coalesce(F.col("fell") >= d, F.lit(False)) for d in days_before}
    counts = [
        c for d in days_before for c in (
            F.count_if(standing[d]).alias(f"on_{d}"), F.count_if(standing[d] & F.col("lost")).alias(f"lost_{d}"), F.count_if((F.col("lead_time") < d) & ~F.col("lost")).alias(f"late_{d}"))
    ]
    each = [F.struct(F.lit(d).alias("days_before"), F.col(f"on_{d}").alias("on_books"), F.col(f"lost_{d}").alias("lost_later"),
                     F.try_divide(F.col(f"lost_{d}").cast("double"), F.col(f"on_{d}")).alias("loss_rate"), F.col(f"late_{d}").alias("late_kept")) for d in days_before]
    keys = ["hotel", "arrival_year", "arrival_month"]
    return rows.groupBy(*keys).agg(*counts).select(*keys, F.inline(F.array(*each)))


# Reference SQL (DuckDB).
NIGHTS_CTE = f"""
{INGESTED_BOOKINGS_CTE},
{CURRENT_SCORES_CTE},
covered AS (
  SELECT b.hotel, unnest(range(b.arrival_date, b.arrival_date + CAST(b.stays_in_weekend_nights + b.stays_in_week_nights AS INTEGER), INTERVAL 1 DAY)) AS night,
         s.cancel_prob AS p, b.is_canceled
  FROM ingested b JOIN current_scores s ON b.booking_id = s.booking_id AND s.model_name = 'gbt_main'
  WHERE s.cancel_prob IS NOT NULL
),
nights AS (
  SELECT hotel, CAST(night AS DATE) AS night, count(*) AS n_booked, sum(1 - p) AS expected_used, sum((1 - p) * p) AS variance,
         count(*) FILTER (WHERE is_canceled = 0) AS n_used
  FROM covered GROUP BY ALL
)
"""
OCCUPANCY_FORECAST_SQL = f"WITH {NIGHTS_CTE} SELECT hotel, night, n_booked, expected_used, n_used FROM nights"

BOOKING_PACE_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
rows AS (
  SELECT hotel, CAST(year(arrival_date) AS INTEGER) AS arrival_year, CAST(month(arrival_date) AS INTEGER) AS arrival_month, d AS days_before, is_canceled, lead_time,
         lead_time >= d AND NOT (is_canceled = 1 AND reservation_status = 'Canceled' AND reservation_status_date <= arrival_date - d) AS stood
  FROM ingested, (SELECT unnest([365, 180, 90, 30, 7, 0]) AS d)
)
SELECT hotel, arrival_year, arrival_month, days_before, count(*) FILTER (WHERE stood) AS on_books,
       count(*) FILTER (WHERE stood AND is_canceled = 1) AS lost_later,
       count(*) FILTER (WHERE stood AND is_canceled = 1) / nullif(count(*) FILTER (WHERE stood), 0) AS loss_rate,
       count(*) FILTER (WHERE lead_time < days_before AND is_canceled = 0) AS late_kept
FROM rows GROUP BY ALL
"""
