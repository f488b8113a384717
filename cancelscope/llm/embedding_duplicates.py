"""Near-duplicate embeddings: spherical k-means cells, then blocked cosine products.

Vectors with an equal label are linked when their cosine is at least a
threshold.  Cells from spherical k-means tell which vectors can be linked at
all; the cosines themselves are computed between blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.components import connected_components
from cancelscope.sources.storage import stored
from cancelscope.sources.tables import read_table

COSINE = 0.93
# k-means is fitted on about this many vectors at most; every vector is assigned and compared.
FIT_VECTORS = 20_000
BLOCK_VECTORS = 2048


def fit_cells(vectors: DataFrame, fit_vectors: int = FIT_VECTORS) -> np.ndarray:
    """Unit centres of spherical k-means cells, fitted on a bounded sample of ``embedding``."""
    sizes = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    if not sizes:
        return np.zeros((0, 0))
    dimension, total = sizes[0]
    share = min(1.0, fit_vectors / total)
    chosen = F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000))
    sample = vectors.where((F.size("embedding") == dimension) & chosen).select(array_to_vector("embedding").alias("features"))
    cells = max(2, math.ceil(math.sqrt(total) / 32))
    if sample.limit(2).count() < 2:
        return np.zeros((0, dimension))
    model = KMeans(k=min(cells, 1024), distanceMeasure="cosine", initMode="random", maxIter=10, seed=7).fit(sample)
    centres = np.array(model.clusterCenters())
    lengths = np.linalg.norm(centres, axis=1)
    return centres[lengths > 0] / lengths[lengths > 0, None]


def _assigned(vectors: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """Adds ``cell`` and ``near``: all cells that can hold a partner of the vector, its own included.

    Two unit vectors in different cells lie at least as far apart as either
    lies from the plane between the cells, so a vector further from that
    plane than the longest allowed chord has no partner beyond it.
    """
    chord = math.sqrt(2 - 2 * cosine) + 1e-9
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else np.zeros((0, 0))

    def assign(batches):
        for batch in batches:
            cells, near = [], []
            for vector in batch["embedding"]:
                x = np.asarray(vector, np.float64)
                if not len(centres) or len(x) != centres.shape[1]:
                    cells.append(-len(x))  # other dimensions can only match each other
                    near.append([-len(x)])
                    continue
                x = x / np.abs(x).max()
                along = centres @ (x / np.linalg.norm(x))
                best = int(along.argmax())
                cells.append(best)
                near.append(np.flatnonzero(along[best] - along <= chord * gaps[best]).tolist())
            yield batch.assign(cell=cells, near=near)

    return vectors.mapInPandas(assign, "vec_id long, label int, embedding array<double>, copies long, cell int, near array<int>")


def _block_links(cosine: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a pair, or inside a block paired with itself.

        A link counts as often as the vector at its other end has copies.
        """
        x = np.array(rows["embedding"].tolist(), np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, own, copies = (rows[c].to_numpy() for c in ("vec_id", "own", "copies"))
        left, right = (np.flatnonzero(own == side) for side in (rows["low"].iloc[0], rows["high"].iloc[0]))
        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        degree, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        ends = []
        for start in range(0, len(left), 256):
            part = left[start : start + 256]
            a, b = np.nonzero(x[part] @ x[right].T >= cosine)
            a, b = part[a], right[b]
            ends.append(np.stack([a, b])[:, a < b if same else slice(None)])
        a, b = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), np.int64)
        np.add.at(degree, a, copies[b])
        np.add.at(degree, b, copies[a])
        while len(a) and (group[a] != group[b]).any():
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, a, low)
            np.minimum.at(group, b, low)
        linked = degree > 0
        return pd.DataFrame({"vec_id": ids[linked], "links": degree[linked], "other": ids[group[linked]]})

    return links


def embedding_duplicate_groups(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector with its links and its group of linked vectors.

    Returns ``vec_id``, ``n_links`` (other vectors of the same label at a
    cosine of at least ``cosine``), ``component_id`` (the smallest vec_id
    reachable by links) and ``kept`` (whether the vector is that one).

    Vectors that are null, empty or all zero, that hold null or non-finite
    components, or whose label is null, have no links.  Rows with an equal
    vec_id count as one vector (the smallest by label and components); a null
    vec_id has no links.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    # Equal vectors are compared as one, so a vector with many copies costs no more than any other.
    digest = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y")))
    rows = stored(rows.withColumn("same", digest), "embedding-duplicates")
    vectors = rows.where("same is not null").groupBy("same").agg(F.min(F.struct("vec_id", "label", "embedding")).alias("first"), F.count("*").alias("copies"))
    vectors = stored(vectors.select("same", "first.*", "copies"), "embedding-duplicates")
    known = vectors.select("same", "vec_id", "copies")
    vectors = vectors.drop("same")
    assigned = stored(_assigned(vectors, fit_cells(vectors), cosine), "embedding-duplicates")

    # Cells of one label are cut into blocks of about BLOCK_VECTORS vectors.
    blocks = assigned.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    blocks = stored(blocks, "embedding-duplicates")
    name = lambda cell, part: F.concat_ws("/", cell, part)
    placed = assigned.join(blocks, ["label", "cell"]).withColumn("own", name("cell", F.pmod(F.xxhash64("vec_id"), "parts"))).drop("parts", "cell")
    met = placed.withColumn("cell", F.explode("near")).drop("near").join(blocks, ["label", "cell"])
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("with", name("cell", "with"))
    met = met.select("vec_id", "label", "embedding", "copies", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    found = stored(met.groupBy("label", "low", "high").applyInPandas(_block_links(cosine), "vec_id long, links long, other long"), "embedding-duplicates")

    degrees = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), "embedding-duplicates")
    known = known.join(degrees, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    known = known.select("same", links.alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    out = rows.select("vec_id", "same").join(known, "same", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors among all stored embeddings."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))
