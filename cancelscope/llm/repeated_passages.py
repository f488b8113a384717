"""Passages repeated within or across documents, found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides where texts are cut: where
it is lowest within 16 bytes on either side.  Where equally low places follow
each other, as in a line of equal characters, only some are cut, at least 16
bytes apart.  The same passage is so cut at the same places wherever it stands,
and an insertion moves no cut beyond its surroundings.  Digests of three chunks in a row (about 100 bytes) are compared,
long enough not to repeat by chance; runs of repeats make up the passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancelscope.llm.words import row_blocks, text_buffer
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table

WINDOW_BYTES = 16
CHUNKS_PER_DIGEST = 3
MIN_REPEATED_BYTES = 128
# So many digests, the commonest of about so many documents, are looked up in a broadcast table instead of a shuffle.
COMMON_DIGESTS = 1000
COMMON_FROM_DOCUMENTS = 10_000

_GEAR = np.random.default_rng(10).integers(0, 1 << 16, 256, dtype=np.uint16)


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Chunk borders of all rows in a block of text bytes, row borders included.

    The hash after byte i is the sum of gear values of the 16 bytes up to i,
    each doubled once per byte that follows it.
    """
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(1, np.int64)
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes
        rolling[step:] += rolling[:-step].copy() << np.uint16(step)
    # The first bytes of a row have no full window of their own; no cut there, and no influence on others.
    early = offsets[:-1, None] + np.arange(WINDOW_BYTES)
    rolling[early[early < offsets[1:, None]]] = 0xFFFF
    ahead, behind = rolling.copy(), rolling.copy()
    for step in (1, 2, 4, 8, 1):  # lowest of the position and the 16 after or before it
        ahead[:-step] = np.minimum(ahead[:-step], ahead[step:])
        behind[step:] = np.minimum(behind[step:], behind[:-step])
    cut = np.flatnonzero((rolling == np.minimum(ahead, behind)) & (rolling < 0xFFFF)) + 1
    # Text that repeats every few bytes has a lowest place per period.  Every k-th of them is cut, so that chunks stay alike.
    gap = np.diff(cut, prepend=-WINDOW_BYTES)
    nth = np.arange(len(cut))
    nth -= np.maximum.accumulate(np.where(gap >= WINDOW_BYTES, nth, 0))
    cut = cut[nth % -(-WINDOW_BYTES // gap) == 0]
    return np.unique(np.concatenate([cut, offsets]))


def text_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (place in its text), ``start``, ``length`` (bytes) and ``digest`` of every three chunks in a row."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last in row_blocks(offsets):
                own = offsets[first : last + 1]
                points = cut_points(data, own) + own[0]
                if len(points) < 2:
                    continue
                begins = np.searchsorted(points, own)
                row = np.searchsorted(own, points, "right") - 1
                whole = np.flatnonzero(np.arange(len(points)) + CHUNKS_PER_DIGEST <= np.append(begins[1:], 0)[np.minimum(row, last - first - 1)])
                whole = whole[row[whole] < last - first]
                row, starts, ends = row[whole], points[whole], points[whole + CHUNKS_PER_DIGEST]
                view = memoryview(data)
                digests = b"".join([digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first:last][row], pa.int64()),
                        pa.array((whole - begins[row]).astype(np.int32)),
                        pa.array((starts - own[row]).astype(np.int32)),
                        pa.array((ends - starts).astype(np.int32)),
                        pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(starts), [None, pa.py_buffer(digests)]).cast(pa.binary()),
                    ],
                    names=["doc_id", "n", "start", "length", "digest"],
                )

    source = docs.where("doc_id is not null and text <> ''").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(chunk, "doc_id long, n int, start int, length int, digest binary")


def _common_digests(docs: DataFrame) -> DataFrame:
    """Digests that are common in a sample; they decide where rows are joined, not what is found."""
    share = COMMON_FROM_DOCUMENTS / max(docs.count(), COMMON_FROM_DOCUMENTS)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000))
    counts = text_chunks(docs.where(chosen)).groupBy("digest").count().where("count > 1")
    return stored(counts.orderBy(F.desc("count"), "digest").limit(COMMON_DIGESTS).select("digest"), "repeated-passages")


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_REPEATED_BYTES) -> DataFrame:
    """Passages that repeat an earlier one; removing them leaves each passage once.

    Returns ``doc_id``, ``start`` and ``end`` (byte offsets in the UTF-8 text),
    ``first_doc_id`` (the lowest doc_id that holds a part of the passage; it may
    be the same document) and ``n_digests``.  The first place of a chunk is the
    one with the lowest doc_id, then the lowest offset.  Passages shorter than
    ``min_bytes`` are left alone.

    Null and empty texts have no passages, and rows with a null doc_id are
    left out.  Rows with an equal doc_id count as one document; where they
    differ, its passages are those of all its texts.
    """
    chunks = text_chunks(docs)
    place = F.struct("doc_id", "n")
    common = chunks.join(F.broadcast(_common_digests(docs)), "digest").groupBy("digest").agg(F.min(place).alias("common_first"))
    common = stored(common, "repeated-passages")
    seen = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    # Rows with a common digest know its first place already.  A key of their own spreads them over all tasks of the join.
    alone = F.unhex(F.hex(F.xxhash64("doc_id", "n")))
    spread = chunks.join(F.broadcast(common), "digest", "left").withColumn("digest", F.when(F.col("common_first").isNull(), F.col("digest")).otherwise(alone))
    again = spread.join(seen, "digest", "left").withColumn("first", F.coalesce("common_first", "first")).where(place > F.col("first"))
    order = Window.partitionBy("doc_id").orderBy("n")
    run = F.col("n") - F.dense_rank().over(order)
    runs = again.select("doc_id", "n", "start", (F.col("start") + F.col("length")).alias("end"), F.col("first.doc_id").alias("first_doc_id"), run.alias("run"))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"), F.count("*").alias("n_digests"))
        .where(F.col("end") - F.col("start") >= min_bytes)
        .drop("run")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of their texts; all columns stay."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, found):
            if text is None or found is None:
                return text
            data, kept, at = text.encode(), [], 0
            for span in found:
                kept.append(data[at : max(at, span["start"])])
                at = max(at, span["end"])
            return b"".join([*kept, data[at:]]).decode("utf-8", "ignore")

        return texts.combine(spans, one)

    return docs.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans"))).select(*docs.columns)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
