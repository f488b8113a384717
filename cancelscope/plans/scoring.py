"""Jobs over stored scores: ingest, current scores, the scored table and risk reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import ingest, occupancy, risk, scores
from cancelscope.sources import score_table
from cancelscope.sources.sinks import write_jsonl, write_parquet, write_report
from cancelscope.sources.storage import job_dir
from cancelscope.sources.tables import read_table


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_bookings")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide scored table (all booking columns), not stored."""
    return scores.scored_table(bookings(spark, data_dir), read_table(spark, data_dir, "risk_scores"))


def ingest_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store bookings with a valid arrival date; set the rest aside with their count.

    The stored table is partitioned by arrival year so that split filters
    prune whole folders.
    """
    out = out_dir or job_dir(spark, "ingest_bookings")
    raw = bookings(spark, data_dir)
    stored = write_parquet(ingest.ingest_bookings(raw), f"{out}/bookings", ["arrival_date_year"])
    quarantine = write_parquet(ingest.quarantined_bookings(raw), f"{out}/quarantine")
    write_report(
        spark,
        {"stored": stored.count(), "quarantined": quarantine.count()},
        f"{out}/report",
    )
    return stored.select(*ingest.INGESTED_COLUMNS)


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.current_scores(read_table(spark, data_dir, "risk_scores"))


def scored_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "scored_bookings")
    table = scored(spark, data_dir).select(*scores.SCORED_COLUMNS)
    return write_parquet(table, f"{out}/scored")


def risk_priority_list(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    out = out_dir or job_dir(spark, "risk_priority_list")
    return write_parquet(risk.risk_priority_list(scored(spark, data_dir), **params), f"{out}/list")


def risk_kpis(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    return risk.risk_kpis(scored(spark, data_dir), threshold)


def riskiest_bookings(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    return risk.riskiest_bookings(scored(spark, data_dir), k)


def offer_prices(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    return risk.offer_prices(scored(spark, data_dir), threshold)


def guest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.guest_profiles(scored(spark, data_dir))


def build_offer_pool(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Draw the offer list and write it as JSON Lines for the offer channel."""
    out = out_dir or job_dir(spark, "build_offer_pool")
    return write_jsonl(risk.build_offer_pool(scored(spark, data_dir), **params), f"{out}/offers")


def retention_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.retention_routing(scored(spark, data_dir))


def weekly_meal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.weekly_meal_risk(scored(spark, data_dir))


def arrival_outlook(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return risk.arrival_outlook(scored(spark, data_dir), **params)


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_forecast(ingest.ingest_bookings(bookings(spark, data_dir)), read_table(spark, data_dir, "risk_scores"))


def overbooking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.overbooking_backtest(ingest.ingest_bookings(bookings(spark, data_dir)), read_table(spark, data_dir, "risk_scores"))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.booking_pace(ingest.ingest_bookings(bookings(spark, data_dir)))


def compact_score_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Compact a score table and return it as read afterwards.

    Without ``table``, the stored scores of ``data_dir`` make one first, with a run per night.
    """
    if table is None:
        table = f"{job_dir(spark, 'compact_score_history')}/scores"
        nights = read_table(spark, data_dir, "risk_scores").withColumn("run_id", F.date_format("scored_at", "yyyyMMdd"))
        score_table.append_runs(nights.repartition("run_id"), table)
    score_table.compact(spark, table)
    return score_table.read_scores(spark, table)
