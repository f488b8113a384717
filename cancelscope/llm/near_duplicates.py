"""Near-duplicate documents by weighted MinHash over TF-IDF word shingles.

Documents are compared by the weighted Jaccard similarity of their five-word
shingles, each weighing its count in the document times its inverse document
frequency.  Improved consistent weighted sampling (Ioffe, 2010) draws samples
that agree between two documents with exactly that probability.  Samples are
banded, and documents that share a band are compared in full: first with a few
of the band, which joins most groups, then in blocks wherever a band still holds
several classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.components import connected_components
from cancelscope.llm.words import mix, row_blocks, shingle_hashes, text_buffer
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table

SIMILARITY = 0.8
BANDS = 12
SAMPLES_PER_BAND = 3
HELD_SHINGLES = 2_000_000
# Summed weight of the texts that are compared as one block, about 400,000 shingles.
BLOCK_WEIGHT = 2_000_000.0
# A shingle in fewer than one of a hundred documents counts as rare and has the full weight.
COMMON_SHARE = 0.01
RARE_WEIGHT = 1.0 - np.log(COMMON_SHARE)
# Documents are counted per hashed place of a shingle, in a table of fixed size that is added up in parts.
PLACES = 1 << 18
PARTS = 16

_rng = np.random.default_rng(40)
_DRAWS = 1 << 16
_R, _C = _rng.gamma(2.0, 1.0, (2, _DRAWS))
_BETA = _rng.random(_DRAWS)
_SALTS = _rng.integers(1, 2**63, BANDS * SAMPLES_PER_BAND, dtype=np.uint64) | np.uint64(1)


def _ranks(weight, draw: np.ndarray) -> np.ndarray:
    """The sampling rank of shingles of a given weight for their random draws; the lowest is sampled."""
    r, step = _R[draw], np.floor(np.log(weight) / _R[draw] + _BETA[draw])
    rank = _C[draw] * np.exp(-r * (step - _BETA[draw] + 1.0))
    return rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


_RARE_RANKS = _ranks(RARE_WEIGHT, np.arange(_DRAWS))


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where each distinct (row, shingle) pair starts; both arrays are sorted by it."""
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return np.flatnonzero(fresh)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - PLACES.bit_length())).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each place, from counts over all documents.

    Shingles that share a place share its count, which adds an average
    document's shingles over 262,144 to each frequency, whatever the number of
    documents.  The counts are exact sums, so they don't depend on how rows are
    dealt.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(PLACES, np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for start, end in row_blocks(offsets):
                hashes, first = shingle_hashes(data, offsets[start : end + 1])
                rows = np.repeat(np.arange(end - start), np.diff(first))
                order = np.lexsort((hashes, rows))
                hashes = hashes[order]
                table += np.bincount(_places(hashes[_distinct(hashes, rows)]), minlength=PLACES)
        parts = [part.tobytes() for part in table.astype(np.uint32).reshape(PARTS, -1)]
        yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        for part, counts in sums.items():
            often = np.flatnonzero(counts >= COMMON_SHARE * total)
            yield pa.record_batch([pa.array(often + part * (PLACES // PARTS)), pa.array(counts[often])], ["place", "docs"])

    total = docs.count()
    rows = docs.select("text").mapInArrow(count, "part int, counts binary").repartition(PARTS, "part").mapInArrow(add, "place long, docs long").toPandas()
    weights = np.full(PLACES, RARE_WEIGHT)
    weights[rows["place"].to_numpy(np.int64)] = 1.0 - np.log(np.minimum(rows["docs"].to_numpy(np.float64) / max(total, 1), 1.0))
    return weights


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray):
    """Distinct shingles of each row with their TF-IDF weights, and each row's first index."""
    hashes, first = shingle_hashes(data, offsets)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, rows))
    hashes = hashes[order]
    starts = _distinct(hashes, rows)
    counts = np.diff(np.append(starts, len(hashes)))
    hashes, rows = hashes[starts], rows[starts]
    return hashes, idf[_places(hashes)] * counts, np.searchsorted(rows, np.arange(len(first)))


def band_keys(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band keys of each row with shingles: one column per band."""
    filled = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(filled), BANDS), np.uint64)
    if not len(filled):
        return keys
    odd = np.flatnonzero(weights != RARE_WEIGHT)
    low = hashes & np.uint64(0xFFFFFFFF)
    for n, salt in enumerate(_SALTS):
        draw = ((hashes * salt) >> np.uint64(48)).astype(np.int64)
        rank = _RARE_RANKS[draw]
        rank[odd] = _ranks(weights[odd], draw[odd])
        # The lowest (rank, shingle) pair names the sampled shingle and its level.
        sample = np.minimum.reduceat(rank | low, filled)
        band = n // SAMPLES_PER_BAND
        keys[:, band] = mix(keys[:, band] * np.uint64(31) + sample + np.uint64(band + 1))
    return keys


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            lengths, keys, sizes = np.zeros(batch.num_rows + 1, np.int64), [], np.zeros(batch.num_rows)
            for start, end in row_blocks(offsets):
                hashes, weights, first = weighted_shingles(data, offsets[start : end + 1], idf)
                keys.append(band_keys(hashes, weights, first).ravel().view(np.int64))
                lengths[start + 1 : end + 1] = BANDS * (np.diff(first) > 0)
                sizes[start:end] = np.diff(np.append(0.0, np.cumsum(weights))[first])
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))
            yield pa.record_batch([batch.column(0), batch.column(1), bands, pa.array(sizes)], ["doc_id", "copy_key", "bands", "size"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5("text")).alias("copy_key"), "text")
    return source.mapInArrow(sign, "doc_id long, copy_key binary, bands array<long>, size double")


def weighted_jaccard(left, right) -> float:
    """Weighted Jaccard similarity of two (sorted shingles, weights) pairs."""
    _, at_left, at_right = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][at_left], right[1][at_right]).sum()
    total = left[1].sum() + right[1].sum() - shared
    return float(shared / total) if total else 0.0


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_buffer(batch.column(c)) for c in (2, 3)]
            ids, keep = [batch.column(c).to_numpy() for c in (0, 1)], np.zeros(batch.num_rows, bool)
            read, held = {}, 0  # texts that many pairs of a batch share are cut into shingles once
            for row in range(batch.num_rows):
                pair = []
                for own, (data, offsets) in zip(ids, sides):
                    if (known := read.get(own[row])) is None:
                        known = weighted_shingles(data, offsets[row : row + 2], idf)[:2]
                        if held > HELD_SHINGLES:
                            read, held = {}, 0
                        read[own[row]], held = known, held + len(known[0])
                    pair.append(known)
                keep[row] = weighted_jaccard(*pair) >= similarity
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text")
    return both.mapInArrow(compare, "a long, b long")


def alike_pairs(texts: pa.Array, idf: np.ndarray, classes: np.ndarray, blocks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of rows that are similar enough and join different classes, as few as the joins need.

    Rows of different blocks are compared, or all rows if there is one block.
    Each row meets the others through the shingles that they share.
    """
    data, offsets = text_buffer(texts)
    hashes, weights, first = weighted_shingles(data, offsets, idf)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    totals = np.bincount(rows, weights, len(texts))
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(hashes) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(hashes)))
    shingle = np.empty(len(hashes), np.int64)
    shingle[order] = np.repeat(np.arange(len(starts)), sizes)
    rows_by, weights_by = rows[order], weights[order]
    classes, apart, found = np.unique(classes, return_inverse=True)[1], len(np.unique(blocks)) > 1, []
    for row in range(len(texts)):
        own = slice(first[row], first[row + 1])
        lengths = sizes[shingle[own]]
        ends = np.cumsum(lengths)
        if not len(ends):
            continue
        at = np.arange(ends[-1]) + np.repeat(starts[shingle[own]] - ends + lengths, lengths)
        shared = np.bincount(rows_by[at], np.minimum(weights_by[at], np.repeat(weights[own], lengths)), len(texts))
        alike = shared >= similarity * (totals[row] + totals - shared) - 1e-9
        alike[: row + 1] = False
        if apart:
            alike &= blocks != blocks[row]
        for other in np.flatnonzero(alike & (classes != classes[row])):
            if classes[other] != classes[row]:
                found.append((row, int(other)))
                classes[classes == classes[other]] = classes[row]
    return found


def _joining_links(met: DataFrame, groups: DataFrame, whole: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Links between texts of a band that are still in different classes, from comparing all of them in blocks.

    A band with more texts than a block holds is cut into blocks, and each pair
    of blocks is a task of its own.  Only links that join classes are written.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        nodes = column("node").to_numpy(zero_copy_only=False)
        pairs = alike_pairs(column("text"), idf, column("class").to_numpy(zero_copy_only=False), column("block").to_numpy(zero_copy_only=False), similarity)
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(nodes[a], pa.int64()), "b": pa.array(nodes[b], pa.int64())})

    placed = met.join(groups, "node", "left").select("band", "key", "node", "size", F.coalesce("component", "node").alias("class"))
    # Two texts of a band were compared already.
    mixed = placed.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("size").alias("weight"), F.min("class").alias("low"), F.max("class").alias("high")).where("n > 2 and low < high")
    blocks = F.ceil(F.col("weight") / BLOCK_WEIGHT).cast("int")
    members = placed.join(mixed.select("band", "key", blocks.alias("blocks")), ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = members.join(whole.select(F.col("doc_id").alias("node"), "text"), "node")
    tasks = texts.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keys = ["band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]
    return tasks.select(*keys, "node", "class", "block", "text").groupBy("band", "key", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with the class of near-duplicates that it belongs to.

    Returns ``doc_id``, ``class_id`` (the smallest doc_id of the class) and
    ``kept`` (whether the document is that smallest one).  Equal texts always
    share a class.  Other texts are linked when their weighted Jaccard
    similarity is at least ``similarity``; linked texts share a class.  Two
    texts at 0.8 share a band with a probability of 0.9997.

    Null texts and texts without a word are like no other, so each is a class
    of its own.  Rows with an equal doc_id count as one document, in the class
    of its smallest text.  Other columns are ignored.
    """
    idf = shingle_weights(docs)
    signed = stored(_signatures(docs, idf), "near-duplicates")
    worded = signed.where((F.size("bands") > 0) & F.col("doc_id").isNotNull())
    texts = worded.groupBy("copy_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("size").alias("size"))
    # Within a band, each text is first held against three others, which join most of a group: the first, the
    # last and the most central one, which meets the most texts over all bands, as the original of edited copies does.
    banded = stored(texts.select("node", "size", F.posexplode("bands").alias("band", "key")), "near-duplicates")
    hubs = banded.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n")).where("low < high")
    met = stored(banded.join(hubs, ["band", "key"]), "near-duplicates")
    degrees = met.groupBy("node").agg(F.sum("n").alias("degree"))
    centres = met.join(degrees, "node").groupBy("band", "key").agg(F.max(F.struct("degree", "node"))["node"].alias("centre"))
    met = met.join(centres, ["band", "key"])
    pairs = met.select(F.col("node").alias("b"), F.explode(F.array("low", "high", "centre")).alias("a")).where("a <> b")
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-duplicates")
    used = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Texts move once, to their doc_id, where both ends of a pair then find them.
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(used.hint("merge"), "doc_id", "left_semi")
    whole = stored(whole, "near-duplicates")
    links = stored(_verified(pairs, whole, idf, similarity), "near-duplicates")
    copies = worded.join(texts.select("copy_key", "node"), "copy_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = links.union(copies)
    groups = connected_components(links, "near-duplicates")
    found = stored(_joining_links(met.select("band", "key", "node", "size"), groups, whole, idf, similarity), "near-duplicates")
    if found.take(1):
        groups = connected_components(links.union(found), "near-duplicates")
    out = signed.select("doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    class_id = F.coalesce("component", "doc_id")
    return out.select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class; all columns stay.

    Rows with an equal doc_id count as one document and stay or go together.
    """
    dropped = near_duplicate_classes(docs, similarity).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
