"""Jobs for exploratory statistics of bookings and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cancelscope.operators import explore
from cancelscope.plans.enrichment import enriched
from cancelscope.sources.tables import read_table


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_bookings")


def lead_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.lead_time_density(_bookings(spark, data_dir))


def rate_by_lead_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rate_by_lead_bins(_bookings(spark, data_dir))


def channel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.channel_yield(_bookings(spark, data_dir))


def rate_by_rain_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rate_by_rain_quintile(enriched(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(enriched(spark, data_dir))


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_label_correlations(correlation_matrix(spark, data_dir))


def collinear_weather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.collinear_pairs(enriched(spark, data_dir))
