"""Jobs that profile the bookings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cancelscope.operators import browse, ingest, profile
from cancelscope.sources.tables import read_table


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_bookings")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_overview(_bookings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(_bookings(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(_bookings(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_report(_bookings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, column: str = "country", k: int | None = None) -> DataFrame:
    return profile.value_counts(_bookings(spark, data_dir), column, k)


def cancel_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cancel_rate_by_group(_bookings(spark, data_dir))


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_shares(_bookings(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.split_summary(ingest.ingest_bookings(_bookings(spark, data_dir)))


def repeat_history_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.repeat_history_crosstab(ingest.split_bookings(_bookings(spark, data_dir), "train"))


def filter_bookings(
    spark: SparkSession,
    data_dir: str,
    hotel: str = "City Hotel",
    arrival_date_year: int = 2016,
    is_canceled: int = 1,
    n: int = 20,
) -> DataFrame:
    """Preview the first ``n`` bookings by key that match hotel, arrival year and outcome."""
    equals = {"hotel": hotel, "arrival_date_year": arrival_date_year, "is_canceled": is_canceled}
    return browse.filter_bookings(_bookings(spark, data_dir), equals, n=n)


def decode_display_labels(
    spark: SparkSession,
    data_dir: str,
    meal_labels: dict[str, str] | None = None,
    segment_labels: dict[str, str] | None = None,
    country_labels: dict[str, str] | None = None,
) -> DataFrame:
    """Meal, segment and country display labels per booking; unknown codes pass through."""
    return browse.decode_display_labels(_bookings(spark, data_dir), meal_labels, segment_labels, country_labels)
