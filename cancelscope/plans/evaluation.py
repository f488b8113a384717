"""Jobs that measure stored model scores on the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import ingest, metrics, scores
from cancelscope.sources.tables import read_table


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.evaluation_rows(read_table(spark, data_dir, "hotel_bookings"), read_table(spark, data_dir, "risk_scores"))


def _model_rows(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return evaluation_rows(spark, data_dir).filter(F.col("model_name") == F.lit(model))


def pr_curve(spark: SparkSession, data_dir: str, model: str = scores.MAIN_MODEL) -> DataFrame:
    return metrics.pr_curve(_model_rows(spark, data_dir, model))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(evaluation_rows(spark, data_dir), ["model_name"])


def f1_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.f1_at_threshold(evaluation_rows(spark, data_dir), ["model_name"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.model_leaderboard(evaluation_rows(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_calibration(evaluation_rows(spark, data_dir))


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_by_month(evaluation_rows(spark, data_dir))


def cost_threshold(
    spark: SparkSession, data_dir: str, model: str = scores.MAIN_MODEL, c_fp: float = 2.0, c_fn: float = 1.0
) -> DataFrame:
    return metrics.cost_threshold(_model_rows(spark, data_dir, model), c_fp, c_fn)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.majority_baseline(ingest.ingest_bookings(read_table(spark, data_dir, "hotel_bookings")))
