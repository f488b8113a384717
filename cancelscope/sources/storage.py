"""Where jobs keep what they write.

Jobs write stored tables, models and streaming checkpoints below the shared
folder that the cluster names in ``spark.checkpoint.dir``.  That folder is
visible to every executor, survives the loss of any one machine and is the
same place ``DataFrame.checkpoint()`` uses to cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for this session.

    ``spark.checkpoint.dir`` names it; the SparkContext adds a fresh
    subfolder per application for its own checkpoints, so the configured
    value is read first to keep stored state (models) across applications.
    A session without it keeps its files in Spark's warehouse folder.
    """
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/cancelscope/{job}/{run_id or uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for state that outlives one run, such as a fitted model."""
    return f"{shared_dir(spark)}/cancelscope/store/{name}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on the executors that did it.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
