"""Booking ingest: fixed schema, a real arrival date, quarantine of unusable rows.

Bookings whose arrival date cannot be built (unknown month name, impossible
day, missing part) are set aside rather than guessed.  Bookings that are
identical apart from their key are distinct real bookings and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.dates import MONTH_NAMES, arrival_date, is_test, is_train, year_prefilter
from cancelscope.schemas import BOOKING_COLUMNS

INGESTED_COLUMNS = BOOKING_COLUMNS + ["arrival_date"]


def with_arrival_date(raw: DataFrame) -> DataFrame:
    """All booking columns plus ``arrival_date``; NaN rates become null."""
    return raw.select(
        *[
            F.when(F.isnan("adr"), F.lit(None)).otherwise(F.col("adr")).alias("adr")
            if c == "adr"
            else F.col(c)
            for c in BOOKING_COLUMNS
        ],
        arrival_date().alias("arrival_date"),
    )


def ingest_bookings(raw: DataFrame) -> DataFrame:
    """Bookings with a valid arrival date."""
    return with_arrival_date(raw).filter(F.col("arrival_date").isNotNull())


def quarantined_bookings(raw: DataFrame) -> DataFrame:
    """Bookings set aside because no arrival date can be built from their parts."""
    return with_arrival_date(raw).filter(F.col("arrival_date").isNull())


def split_bookings(raw: DataFrame, split: str) -> DataFrame:
    """Ingested bookings of one split ('train' or 'test').

    The stored-year predicate is implied by the split; it is added so the
    Parquet scan can skip row groups of the other split.
    """
    cond = is_train() if split == "train" else is_test()
    return ingest_bookings(raw.filter(year_prefilter(split))).filter(cond)


def month_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN '{name}' THEN {i + 1}" for i, name in enumerate(MONTH_NAMES))
    return f"CASE {col} {whens} END"


# Reference SQL (DuckDB): ingested bookings with their arrival date.
INGESTED_BOOKINGS_CTE = f"""
bookings_dated AS (
  SELECT * REPLACE (CASE WHEN isnan(adr) THEN NULL ELSE adr END AS adr),
         CAST(try_strptime(printf('%04d-%02d-%02d', arrival_date_year,
              {month_case_sql('arrival_date_month')}, arrival_date_day_of_month), '%Y-%m-%d') AS DATE)
           AS arrival_date
  FROM hotel_bookings
),
ingested AS (SELECT * FROM bookings_dated WHERE arrival_date IS NOT NULL)
"""

INGEST_BOOKINGS_SQL = f"WITH {INGESTED_BOOKINGS_CTE} SELECT * FROM ingested"
