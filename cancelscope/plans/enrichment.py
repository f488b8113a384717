"""Jobs that attach weather to bookings and build the weather lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cancelscope.functions.dates import is_train
from cancelscope.operators import ingest, weather
from cancelscope.sources.sinks import write_parquet, write_report
from cancelscope.sources.storage import job_dir
from cancelscope.sources.tables import read_table


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_bookings(read_table(spark, data_dir, "hotel_bookings"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with arrival-day weather, not stored."""
    return weather.enrich_bookings_weather(_ingested(spark, data_dir), _daily(spark, data_dir))


def enrich_bookings_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the enriched bookings and a report of the weather match rate."""
    out = out_dir or job_dir(spark, "enrich_bookings_weather")
    stored = write_parquet(enriched(spark, data_dir), f"{out}/enriched", ["arrival_date_year"])
    rate = weather.weather_match_rate(_ingested(spark, data_dir), _daily(spark, data_dir)).first()
    write_report(spark, rate.asDict(), f"{out}/match_rate")
    return stored


def weather_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_match_rate(_ingested(spark, data_dir), _daily(spark, data_dir))


def roll_up_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.roll_up_hourly_weather(read_table(spark, data_dir, "hourly_weather"))


def seasonal_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal lookup computed from training bookings, not stored."""
    return weather.build_seasonal_weather(enriched(spark, data_dir).filter(is_train()))


def build_seasonal_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "build_seasonal_weather")
    return write_parquet(seasonal_weather(spark, data_dir), f"{out}/seasonal_weather")


def stay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.stay_weather(_ingested(spark, data_dir), _daily(spark, data_dir))


def pre_arrival_weather(spark: SparkSession, data_dir: str, n_days: int = 7) -> DataFrame:
    return weather.pre_arrival_weather(_ingested(spark, data_dir), _daily(spark, data_dir), n_days)
