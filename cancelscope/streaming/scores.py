"""Merge nightly scoring runs into the current score per booking and model.

Each micro-batch of new score rows is reduced to its latest row per
(booking, model) and written to its own folder ``batch_id=N``; replaying a
batch after a restart overwrites that folder.  The current table is the
latest row per key over all batch folders (merge on read): taking the
latest is order-free and idempotent, so late runs and replays cannot
change the answer.  Compaction is simply rewriting ``current_scores`` of
the stored folders into a fresh table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cancelscope.operators.scores import current_scores
from cancelscope.schemas import RISK_SCORES
from cancelscope.sources.tables import read_stream


def _write_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    current_scores(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def upsert_scores(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """Fold every available scoring run in ``source`` into ``target``, then stop."""
    stream = read_stream(spark, source, RISK_SCORES)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _write_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    merged = spark.read.parquet(target).select("booking_id", "model_name", "scored_at", "cancel_prob")
    return current_scores(merged).select("booking_id", "model_name", "scored_at", "cancel_prob")
