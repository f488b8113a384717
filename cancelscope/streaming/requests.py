"""Incoming booking requests: complete them as a stream, optionally score and explain them.

Requests arrive as partial forms, some late and some resubmitted.  The
stream is read with a fixed schema and each micro-batch is written by
``foreachBatch`` into its own folder ``batch_id=N`` of the target table:

* the streaming checkpoint records which input files form batch ``N``, so a
  restart replays exactly the unfinished batch;
* a replayed batch overwrites its own folder, so nothing is written twice;
* a request already stored by an earlier batch is skipped with an anti-join
  limited, through partition pruning on the receive date, to the dates in
  the batch.  Resubmissions are identical rows, so they share that date.

No watermark is needed: late requests are completed like any other, and
the only state is the stored table itself.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators.weather import SEASONAL_COLUMNS
from cancelscope.schemas import BOOKING_REQUESTS, KEPT_WEATHER
from cancelscope.sources.sinks import read_optional
from cancelscope.sources.tables import read_stream

TEXT_FIELDS = ["hotel", "meal", "market_segment", "country", "reserved_room_type", "customer_type"]
COUNT_FIELDS = [
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "required_car_parking_spaces",
    "total_of_special_requests",
]
# Date parts used when a request gives no arrival date: 1 July 2017, ISO week 27.
DEFAULT_ARRIVAL = (2017, 7, 27, 1)

COMPLETED_COLUMNS = [
    "request_id",
    "received_at",
    "hotel",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "lead_time",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "meal",
    "market_segment",
    "distribution_channel",
    "country",
    "adr",
    "reserved_room_type",
    "customer_type",
    "required_car_parking_spaces",
    "total_of_special_requests",
] + KEPT_WEATHER


def _date_part(fn, default: int) -> Column:
    return F.when(F.col("arrival_date").isNotNull(), fn(F.col("arrival_date"))).otherwise(F.lit(default)).cast("int")


def complete_requests(requests: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Fill defaults, derive date parts and channel, and attach seasonal weather.

    Text stays exactly as submitted (no trimming or case change), so a
    request for ' City Hotel' finds no seasonal row and gets zeros.
    """
    filled = requests.select(
        "request_id",
        "received_at",
        "arrival_date",
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in TEXT_FIELDS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in COUNT_FIELDS],
        F.coalesce(F.col("adr"), F.lit(0.0)).alias("adr"),
    ).withColumns(
        {
            "distribution_channel": F.when(F.col("market_segment").contains("TA"), "TA/TO").otherwise("Direct"),
            "arrival_date_year": _date_part(F.year, DEFAULT_ARRIVAL[0]),
            "arrival_date_month": _date_part(F.month, DEFAULT_ARRIVAL[1]),
            "arrival_date_week_number": _date_part(F.weekofyear, DEFAULT_ARRIVAL[2]),
            "arrival_date_day_of_month": _date_part(F.dayofmonth, DEFAULT_ARRIVAL[3]),
        }
    )
    lookup = (
        seasonal.select(*SEASONAL_COLUMNS).dropDuplicates(["hotel", "arrival_date_month"])
    ).select("hotel", "arrival_date_month", *[F.col(m).alias(f"_s_{m}") for m in KEPT_WEATHER])
    joined = filled.join(lookup, ["hotel", "arrival_date_month"], "left")
    return joined.select(
        *[c for c in COMPLETED_COLUMNS if c not in KEPT_WEATHER],
        *[F.coalesce(F.col(f"_s_{m}"), F.lit(0.0)).alias(m) for m in KEPT_WEATHER],
    ).select(*COMPLETED_COLUMNS)


def stored_keys(spark: SparkSession, target: str, batch_id: int, days: list[datetime.date | None]) -> DataFrame:
    """Keys that other batches stored for requests received on ``days``; only those folders are read."""
    schema = "request_id long, batch_id long, received_date date"
    received = F.col("received_date")
    wanted = received.isin([d for d in days if d is not None]) | (received.isNull() if None in days else F.lit(False))
    stored = read_optional(spark, target, spark.createDataFrame([], schema).schema)
    return stored.where(wanted & (F.col("batch_id") != F.lit(batch_id))).select("request_id", "received_date")


def _write_batch(batch: DataFrame, batch_id: int, target: str, transform) -> None:
    fresh = batch.dropDuplicates(["request_id"]).withColumn("received_date", F.to_date("received_at"))
    days = [row[0] for row in batch.select(F.to_date("received_at")).distinct().collect()]
    seen = stored_keys(batch.sparkSession, target, batch_id, days).alias("seen")
    same = F.expr("fresh.request_id = seen.request_id AND fresh.received_date <=> seen.received_date")
    out = transform(fresh.alias("fresh").join(seen, same, "left_anti").drop("received_date"))
    out.withColumn("received_date", F.to_date("received_at")).write.mode("overwrite").partitionBy(
        "received_date"
    ).parquet(f"{target}/batch_id={batch_id}")


def run_request_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    transform,
    files_per_batch: int | None = None,
) -> None:
    """Process every available request file once, then stop (``availableNow``)."""
    stream = read_stream(spark, source, BOOKING_REQUESTS, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _write_batch(df, bid, target, transform))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_completed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*COMPLETED_COLUMNS)


def complete_booking_requests(
    spark: SparkSession, source: str, seasonal: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Run the completion stream into ``target`` and return the stored table."""
    run_request_stream(spark, source, target, checkpoint, lambda df: complete_requests(df, seasonal))
    return read_completed(spark, target)


# Reference SQL (DuckDB) for the completed requests.
def _seasonal_sql() -> str:
    from cancelscope.operators.weather import BUILD_SEASONAL_WEATHER_SQL

    return BUILD_SEASONAL_WEATHER_SQL.strip()


COMPLETE_BOOKING_REQUESTS_SQL = f"""
WITH seasonal AS ({_seasonal_sql()}),
r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests)
SELECT r.request_id, r.received_at, coalesce(r.hotel, 'Unknown') AS hotel,
       CAST(coalesce(year(r.arrival_date), 2017) AS INTEGER) AS arrival_date_year,
       CAST(coalesce(month(r.arrival_date), 7) AS INTEGER) AS arrival_date_month,
       CAST(coalesce(weekofyear(r.arrival_date), 27) AS INTEGER) AS arrival_date_week_number,
       CAST(coalesce(day(r.arrival_date), 1) AS INTEGER) AS arrival_date_day_of_month,
       coalesce(r.lead_time, 0) AS lead_time, coalesce(r.stays_in_weekend_nights, 0) AS stays_in_weekend_nights,
       coalesce(r.stays_in_week_nights, 0) AS stays_in_week_nights, coalesce(r.adults, 0) AS adults,
       coalesce(r.children, 0) AS children, coalesce(r.meal, 'Unknown') AS meal,
       coalesce(r.market_segment, 'Unknown') AS market_segment,
       CASE WHEN contains(coalesce(r.market_segment, 'Unknown'), 'TA') THEN 'TA/TO' ELSE 'Direct' END AS distribution_channel,
       coalesce(r.country, 'Unknown') AS country, coalesce(r.adr, 0.0) AS adr,
       coalesce(r.reserved_room_type, 'Unknown') AS reserved_room_type,
       coalesce(r.customer_type, 'Unknown') AS customer_type,
       coalesce(r.required_car_parking_spaces, 0) AS required_car_parking_spaces,
       coalesce(r.total_of_special_requests, 0) AS total_of_special_requests,
       {', '.join(f'coalesce(s.{m}, 0.0) AS {m}' for m in KEPT_WEATHER)}
FROM r LEFT JOIN seasonal s
  ON s.hotel = coalesce(r.hotel, 'Unknown')
 AND s.arrival_date_month = coalesce(month(r.arrival_date), 7)
"""
