"""Weather enrichment: arrival-day weather, hourly roll-up, seasonal lookup, stay windows.

Weather tables hold one row per hotel and day over a fixed date span, so
they stay small however many bookings there are.  They are broadcast to the
bookings after a size check; the bookings are never shuffled for weather.

Windows of days (the whole stay, or N days before arrival) are answered from
per-hotel running totals over a gap-free calendar: the sum over
``[start, end]`` is ``total(end) - total(start - 1)``, so each booking needs
two equi-joins whatever its length of stay.  Running totals use exact
decimals so that a dry window sums to exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.numeric import exact_mean, round_half_even_scaled
from cancelscope.operators.ingest import INGESTED_BOOKINGS_CTE, INGESTED_COLUMNS
from cancelscope.schemas import KEPT_WEATHER, WEATHER_MEASURES

_EXACT = "decimal(38,10)"


def unique_daily_weather(weather: DataFrame) -> DataFrame:
    """One row per (hotel, day); repeated rows are identical copies."""
    return weather.dropDuplicates(["hotel", "weather_date"])


def enrich_bookings_weather(ingested: DataFrame, weather: DataFrame) -> DataFrame:
    """Every booking with the ten arrival-day measures of its hotel; no match keeps nulls."""
    daily = (
        unique_daily_weather(weather).withColumnRenamed("weather_date", "arrival_date")
    )
    return ingested.join(daily, ["hotel", "arrival_date"], "left").select(*INGESTED_COLUMNS, *WEATHER_MEASURES)


def weather_match_rate(ingested: DataFrame, weather: DataFrame) -> DataFrame:
    """How many bookings find a weather row for their hotel and arrival date."""
    keys = (
        weather.select("hotel", F.col("weather_date").alias("arrival_date")).distinct().withColumn("_hit", F.lit(1))
    )
    return (
        ingested.select("hotel", "arrival_date")
        .join(keys, ["hotel", "arrival_date"], "left")
        .agg(F.count(F.lit(1)).alias("n_bookings"), F.count("_hit").alias("n_matched"))
        .select(
            "n_bookings",
            "n_matched",
            (F.col("n_bookings") - F.col("n_matched")).alias("n_missing"),
            F.try_divide(F.col("n_matched").cast("double"), F.col("n_bookings").cast("double")).alias("match_rate"),
        )
    )


def roll_up_hourly_weather(hourly: DataFrame) -> DataFrame:
    """Daily means of hourly humidity and cloud cover per hotel and local calendar day.

    Rows are hash-partitioned once by (hotel, day); removing exact repeats
    and the daily aggregate then both run inside those partitions.  The
    second reading of the repeated autumn hour is a different row and counts.
    """
    day = F.to_date("observed_at")
    return (
        hourly.repartition("hotel", day)
        .dropDuplicates()
        .groupBy("hotel", day.alias("weather_date"))
        .agg(
            F.avg("relative_humidity_2m").alias("relative_humidity_2m_mean"),
            F.avg("cloud_cover").alias("cloud_cover_mean"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


SEASONAL_COLUMNS = ["hotel", "arrival_date_month"] + KEPT_WEATHER


def build_seasonal_weather(enriched_train: DataFrame) -> DataFrame:
    """Mean of the seven kept measures per hotel and arrival month, over bookings.

    The mean is over bookings, not days: a day with many arrivals weighs
    more.  Values are rounded to 2 decimals.
    """
    return enriched_train.groupBy("hotel", F.month("arrival_date").alias("arrival_date_month")).agg(
        *[round_half_even_scaled(exact_mean(m), 2).alias(m) for m in KEPT_WEATHER]
    )


def _running_totals(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-hotel running totals over a gap-free calendar, and each hotel's date span."""
    daily = unique_daily_weather(weather).select(
        "hotel", F.col("weather_date").alias("day"), "precipitation_sum", "temperature_2m_max"
    )
    span = daily.groupBy("hotel").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("hotel", F.explode(F.sequence("_first", "_last")).alias("day"))
    rain = F.col("precipitation_sum")
    tmax = F.col("temperature_2m_max")
    w = Window.partitionBy("hotel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        calendar.join(daily.withColumn("_obs", F.lit(1)), ["hotel", "day"], "left")
        .select(
            "hotel",
            "day",
            F.sum(F.coalesce(F.col("_obs"), F.lit(0))).over(w).alias("c_obs"),
            F.sum(F.coalesce(rain.cast(_EXACT), F.lit(0).cast(_EXACT))).over(w).alias("c_rain"),
            F.sum(F.when(rain > 0, 1).otherwise(0)).over(w).alias("c_rainy"),
            F.sum(F.coalesce(tmax.cast(_EXACT), F.lit(0).cast(_EXACT))).over(w).alias("c_tmax"),
            F.sum(F.when(tmax.isNotNull(), 1).otherwise(0)).over(w).alias("c_tmax_n"),
        )
    )
    return totals, span


_TOTALS = ["c_obs", "c_rain", "c_rainy", "c_tmax", "c_tmax_n"]


def _window_sums(bookings: DataFrame, weather: DataFrame, start: Column, end: Column) -> DataFrame:
    """Sums of the running-total columns over [start, end] per booking (inclusive)."""
    totals, span = _running_totals(weather)
    b = bookings.select("booking_id", "hotel", start.alias("_start"), end.alias("_end")).join(span, "hotel", "left")

    def key(d: Column) -> Column:
        # Before the first day nothing has accumulated; after the last day the total is final.
        return F.when(d < F.col("_first"), F.lit(None)).when(d > F.col("_last"), F.col("_last")).otherwise(d)

    b = b.withColumns({"_hi": key(F.col("_end")), "_lo": key(F.date_sub(F.col("_start"), 1))})
    hi = totals.select(F.col("hotel"), F.col("day").alias("_hi"), *[F.col(c).alias(f"hi_{c}") for c in _TOTALS])
    lo = totals.select(F.col("hotel"), F.col("day").alias("_lo"), *[F.col(c).alias(f"lo_{c}") for c in _TOTALS])
    joined = b.join(hi, ["hotel", "_hi"], "left").join(lo, ["hotel", "_lo"], "left")
    zero = F.lit(0)
    return joined.select(
        "booking_id",
        *[
            (F.coalesce(F.col(f"hi_{c}"), zero) - F.coalesce(F.col(f"lo_{c}"), zero)).alias(c)
            for c in _TOTALS
        ],
    )


def stay_weather(ingested: DataFrame, weather: DataFrame) -> DataFrame:
    """Rain total, rainy days and mean maximum temperature over each booking's stay."""
    nights = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    last_night = F.date_add(F.col("arrival_date"), F.greatest(nights, F.lit(1)) - 1)
    sums = _window_sums(ingested, weather, F.col("arrival_date"), last_night)
    return sums.select(
        "booking_id",
        F.col("c_obs").cast("int").alias("n_days"),
        F.col("c_rain").cast("double").alias("rain_total"),
        F.col("c_rainy").cast("int").alias("rainy_days"),
        F.try_divide(F.col("c_tmax").cast("double"), F.col("c_tmax_n").cast("double")).alias("tmax_mean"),
    )


def pre_arrival_weather(ingested: DataFrame, weather: DataFrame, n_days: int = 7) -> DataFrame:
    """Rain total and rainy days over the ``n_days`` calendar days before arrival."""
    start = F.date_sub(F.col("arrival_date"), n_days)
    end = F.date_sub(F.col("arrival_date"), 1)
    sums = _window_sums(ingested, weather, start, end)
    return sums.select(
        "booking_id",
        F.col("c_obs").cast("int").alias("n_obs"),
        F.col("c_rain").cast("double").alias("rain_total"),
        F.col("c_rainy").cast("int").alias("rainy_days"),
    )


# Reference SQL (DuckDB).
_WEATHER_UNIQUE_CTE = "weather AS (SELECT DISTINCT ON (hotel, weather_date) * FROM daily_weather)"

ENRICH_BOOKINGS_WEATHER_CTE = f"""
{INGESTED_BOOKINGS_CTE},
{_WEATHER_UNIQUE_CTE},
enriched AS (
  SELECT b.*, {', '.join('w.' + m for m in WEATHER_MEASURES)}
  FROM ingested b LEFT JOIN weather w ON b.hotel = w.hotel AND b.arrival_date = w.weather_date
)
"""

ENRICH_BOOKINGS_WEATHER_SQL = f"WITH {ENRICH_BOOKINGS_WEATHER_CTE} SELECT * FROM enriched"

WEATHER_MATCH_RATE_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
keys AS (SELECT DISTINCT hotel, weather_date FROM daily_weather),
m AS (SELECT b.booking_id, k.hotel IS NOT NULL AS hit FROM ingested b
      LEFT JOIN keys k ON b.hotel = k.hotel AND b.arrival_date = k.weather_date)
SELECT count(*) AS n_bookings, count(*) FILTER (WHERE hit) AS n_matched,
       count(*) - count(*) FILTER (WHERE hit) AS n_missing,
       count(*) FILTER (WHERE hit) / nullif(count(*), 0) AS match_rate
FROM m
"""

ROLL_UP_HOURLY_WEATHER_SQL = """
WITH d AS (SELECT DISTINCT * FROM hourly_weather)
SELECT hotel, CAST(observed_at AS DATE) AS weather_date,
       avg(relative_humidity_2m) AS relative_humidity_2m_mean, avg(cloud_cover) AS cloud_cover_mean,
       count(*) AS n_readings
FROM d GROUP BY ALL
"""

BUILD_SEASONAL_WEATHER_SQL = f"""
WITH {ENRICH_BOOKINGS_WEATHER_CTE}
SELECT hotel, CAST(month(arrival_date) AS INTEGER) AS arrival_date_month,
       {', '.join(f'round_even(CAST(sum(CAST({m} AS DECIMAL(38,10))) AS DOUBLE) / count({m}) * 100, 0) / 100 AS {m}' for m in KEPT_WEATHER)}
FROM enriched WHERE arrival_date < DATE '2017-01-01'
GROUP BY ALL
"""

STAY_WEATHER_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
{_WEATHER_UNIQUE_CTE},
stays AS (
  SELECT booking_id, hotel, arrival_date AS first_day,
         CAST(arrival_date + greatest(stays_in_weekend_nights + stays_in_week_nights, 1) - 1 AS DATE) AS last_day
  FROM ingested
)
SELECT s.booking_id, CAST(count(w.weather_date) AS INTEGER) AS n_days,
       coalesce(sum(w.precipitation_sum), 0.0) AS rain_total,
       CAST(count(*) FILTER (WHERE w.precipitation_sum > 0) AS INTEGER) AS rainy_days,
       avg(w.temperature_2m_max) AS tmax_mean
FROM stays s LEFT JOIN weather w
  ON w.hotel = s.hotel AND w.weather_date BETWEEN s.first_day AND s.last_day
GROUP BY s.booking_id
"""

PRE_ARRIVAL_WEATHER_SQL = f"""
WITH {INGESTED_BOOKINGS_CTE},
{_WEATHER_UNIQUE_CTE}
SELECT b.booking_id, CAST(count(w.weather_date) AS INTEGER) AS n_obs,
       coalesce(sum(w.precipitation_sum), 0.0) AS rain_total,
       CAST(count(*) FILTER (WHERE w.precipitation_sum > 0) AS INTEGER) AS rainy_days
FROM ingested b LEFT JOIN weather w
  ON w.hotel = b.hotel AND w.weather_date BETWEEN b.arrival_date - 7 AND b.arrival_date - 1
GROUP BY b.booking_id
"""
