"""The score table: scoring runs in folders of their own, and a compact history of older runs.

Every run adds a folder, so a table grows slow to read as runs add up.
Compacting rewrites what the table holds as one history and notes the runs it
covers; readers then take the history and only the runs added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.schemas import RISK_SCORES
from cancelscope.sources.sinks import read_report, write_report
from cancelscope.sources.versions import current_version, folders, new_version, publish

KEYS = ["booking_id", "model_name", "scored_at"]
ROWS_PER_FILE = 20_000_000


def append_runs(scores: DataFrame, table: str) -> None:
    """Add the scoring runs named by ``run_id`` to the table, a folder for each."""
    scores.select(*RISK_SCORES.names, "run_id").write.mode("append").partitionBy("run_id").parquet(table)


def _read(spark: SparkSession, table: str) -> tuple[DataFrame, list[str]]:
    """All scores of a table and the names of the runs that they come from."""
    # Spark's readers skip folders whose names start with an underscore, so the history does not disturb them.
    version = current_version(spark, f"{table}/_history")
    covered = read_report(spark, f"{version}/runs")["runs"] if version else []
    runs = [f for f in folders(spark, table) if f.startswith("run_id=")]
    later = [f"{table}/{run}" for run in runs if run not in set(covered)]
    parts = ([f"{version}/scores"] if version else []) + later
    rows = spark.read.schema(RISK_SCORES).parquet(*parts) if parts else spark.createDataFrame([], RISK_SCORES)
    return rows, runs


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """Every score of the table, from its history and the runs added since."""
    return _read(spark, table)[0]


def compact(spark: SparkSession, table: str) -> None:
    """Rewrite the table as one history without repeated rows.

    The number of files follows from the number of scores, not of runs.  The
    run folders stay, and reading them no longer takes part.
    """
    rows, runs = _read(spark, table)
    version = new_version(f"{table}/_history")
    unique = rows.groupBy(*KEYS).agg(F.max("cancel_prob").alias("cancel_prob"))
    files = 1 + rows.count() // ROWS_PER_FILE
    unique.repartition(files, "booking_id").sortWithinPartitions("booking_id", "scored_at").write.parquet(f"{version}/scores")
    write_report(spark, {"runs": runs}, f"{version}/runs")
    publish(spark, version)
