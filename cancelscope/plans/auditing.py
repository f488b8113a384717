"""Jobs that audit the bookings for label leakage and study the history signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cancelscope.operators import audit, ingest
from cancelscope.sources.tables import read_table


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_bookings")


def status_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.status_label_audit(_bookings(spark, data_dir))


def status_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.status_lag_audit(ingest.ingest_bookings(_bookings(spark, data_dir)))


def room_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.room_mismatch_audit(_bookings(spark, data_dir))


def numeric_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.numeric_summary_by_label(_bookings(spark, data_dir))


def rate_by_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rate_by_booking_changes(_bookings(spark, data_dir))


def zero_vs_positive_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.zero_vs_positive_gap(_bookings(spark, data_dir))


def missingness_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.missingness_signal(_bookings(spark, data_dir))


def prev_cancel_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.prev_cancel_by_year(_bookings(spark, data_dir))


def prev_cancel_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.prev_cancel_stability(ingest.split_bookings(_bookings(spark, data_dir), "train"))


def contradictory_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.contradictory_cohort_profile(_bookings(spark, data_dir))
