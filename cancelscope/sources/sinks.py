"""Writers for stored tables, headed CSV and JSON Lines, and their read-back.

A job that must store its result writes it once and returns the stored copy,
so the result is computed a single time and every later action reads files
instead of re-running the plan.
"""

from __future__ import annotations

import contextlib
import json
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text formats keep full microsecond precision so a stored table reads back unchanged.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Written in UTC, an instant needs no odd offset of a time zone's early years.
_TEXT_OPTIONS = {"timestampFormat": _TS_FORMAT, "timestampNTZFormat": _TS_NTZ_FORMAT, "timeZone": "UTC"}


# A task that writes to no more folders than this keeps a file open in each.
OPEN_FILES = 16


@contextlib.contextmanager
def _files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let tasks write a partitioned table without sorting their rows by folder first.

    The sort holds all of a task's rows in memory, and well-compressed files
    give a task many.  A limit that the session has set itself is kept.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(name, "0")) > 0:
        yield
        return
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(name)


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    writer = df.write.mode(mode)
    if partition_by:
        with _files_kept_open(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a headed CSV folder and return the table read back with its schema.

    Nulls are written as empty fields, the usual headed-CSV convention, so
    an empty string reads back as null; every other value round-trips.
    """
    df.write.mode("overwrite").options(**_TEXT_OPTIONS).option("header", True).csv(path)
    # Text with line breaks is written quoted; multiLine reads such a field back whole.
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_TEXT_OPTIONS)
        .option("header", True)
        .option("multiLine", True)
        .csv(path)
    )


def write_jsonl(df: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 JSON object per row, nulls included, and read it back."""
    df.write.mode("overwrite").options(**_TEXT_OPTIONS).option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(df.schema).options(**_TEXT_OPTIONS).json(path).select(*df.columns)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a fixed schema; blank lines are skipped, bad lines fail."""
    return spark.read.schema(schema).options(**_TEXT_OPTIONS).option("mode", "FAILFAST").json(path)


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet lookup table; a missing table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Store a small run report (counts, rates) as one JSON line."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string").coalesce(
        1
    ).write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])
