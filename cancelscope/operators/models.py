"""Cancellation classifiers: fit on the training split, store, reload, score.

Boosted trees come from ``boosting``, the random forest from ``forest``, the
logistic regression from MLlib.  A stored model is a folder with the fitted model (``trees`` or
``classifier``) and the fitted encoding (``spec``: learned countries, category
levels and the feature order), so the same encoding is applied whenever it is
scored.

MLlib's training input is laid out deterministically (hash-partitioned on the
key and sorted within partitions) so that a fixed seed gives the same model
whatever the partitioning of the source files.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import boosting, forest
from cancelscope.operators.boosting import BoostedTrees
from cancelscope.operators.forest import Forest
from cancelscope.operators.prepare import FeatureSpec
from cancelscope.sources.sinks import read_report, write_report

SEED = 42
MODEL_KINDS = ("boosted_trees", "gbt_deep", "random_forest", "logistic")

BOOSTED = {
    # The chosen model: 100 rounds of shallow boosted trees.
    "boosted_trees": {"rounds": 100, "depth": 5, "step": 0.1},
    # A second boosted-trees configuration: deeper trees and a smaller step, which keeps them from overfitting.
    "gbt_deep": {"rounds": 100, "depth": 6, "step": 0.05},
}

FOREST = {"trees": 100, "depth": 10, "seed": SEED}

LEAST_PARTITIONS = 8
ROWS_PER_PARTITION = 25_000


def _estimator(kind: str, n_train: int) -> Pipeline:
    if kind == "logistic":
        # L2 penalty with inverse strength C = 1 on the summed loss, i.e. regParam = 1 / n on the mean loss.
        stages = [
            StandardScaler(inputCol="fv", outputCol="fv_scaled", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="fv_scaled",
                labelCol="y",
                regParam=1.0 / max(n_train, 1),
                elasticNetParam=0.0,
                standardization=False,
                maxIter=200,
            ),
        ]
    else:
        raise ValueError(f"unknown model kind {kind!r}; use one of {MODEL_KINDS}")
    return Pipeline(stages=stages)


def describe(kind: str) -> str:
    """The estimator settings of one model kind, as stable text."""
    if kind in BOOSTED:
        return f"{kind}:BoostedTrees{sorted(BOOSTED[kind].items())}"
    if kind == "random_forest":
        return f"{kind}:Forest{sorted(FOREST.items())}"
    stages = _estimator(kind, 1).getStages()
    parts = []
    for stage in stages:
        params = sorted((p.name, repr(v)) for p, v in stage.extractParamMap().items() if p.name not in ("regParam",))
        parts.append(f"{type(stage).__name__}{params}")
    return f"{kind}:" + ";".join(parts)


def model_input(encoded: DataFrame) -> DataFrame:
    """Vector features and a double label, as MLlib expects."""
    return encoded.select(
        "booking_id", "split", F.col("label").cast("double").alias("y"), array_to_vector("features").alias("fv")
    )


def fit(encoded_train: DataFrame, kind: str = "boosted_trees") -> PipelineModel | BoostedTrees | Forest:
    """Fit one model kind on training rows (the ``split`` column must be 'train')."""
    rows = encoded_train.filter(F.col("split") == "train")
    if kind in BOOSTED:
        return boosting.fit(rows, **BOOSTED[kind])
    if kind == "random_forest":
        return forest.fit(rows, **FOREST)
    # The layout follows from the data alone, so a fixed seed gives the same model in any session.
    parts = max(LEAST_PARTITIONS, -(-rows.count() // ROWS_PER_PARTITION))
    train = (
        model_input(rows)
        .repartition(parts, "booking_id")
        .sortWithinPartitions("booking_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n = train.count()
        return _estimator(kind, n).fit(train)
    finally:
        train.unpersist()


def fit_all(frames: list[DataFrame], kind: str = "boosted_trees") -> list[PipelineModel | BoostedTrees | Forest]:
    """Fit one model kind on the training rows of each frame; boosted trees are fitted together."""
    if kind in BOOSTED:
        return boosting.fit_all([frame.filter(F.col("split") == "train") for frame in frames], **BOOSTED[kind])
    return [fit(frame, kind) for frame in frames]


def score(model: PipelineModel | BoostedTrees | Forest, encoded: DataFrame) -> DataFrame:
    """``booking_id``, ``split`` and the positive-class probability of each row."""
    if isinstance(model, BoostedTrees):
        return boosting.score(model, encoded)
    if isinstance(model, Forest):
        return forest.score(model, encoded)
    scored = model.transform(model_input(encoded))
    return scored.select("booking_id", "split", vector_to_array("probability")[1].alias("cancel_prob"))


def save(spark: SparkSession, model: PipelineModel | BoostedTrees | Forest, spec: FeatureSpec, path: str) -> None:
    boosted, is_forest = isinstance(model, BoostedTrees), isinstance(model, Forest)
    if boosted or is_forest:
        write_report(spark, model.to_dict(), f"{path}/trees")
    else:
        model.write().overwrite().save(f"{path}/classifier")
    spark.createDataFrame([(spec.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/spec")
    # Every fit has its own id, by which stored results can tell whether they belong to it.
    write_report(spark, {"id": uuid.uuid4().hex, "boosted": boosted, "forest": is_forest}, f"{path}/fit")


def load(spark: SparkSession, path: str) -> tuple[PipelineModel | BoostedTrees | Forest, FeatureSpec]:
    spec = FeatureSpec.from_json(spark.read.text(f"{path}/spec").first()["value"])
    fitted = read_report(spark, f"{path}/fit")
    if fitted["boosted"] or fitted.get("forest"):
        kind = BoostedTrees if fitted["boosted"] else Forest
        return kind.from_dict(read_report(spark, f"{path}/trees")), spec
    return PipelineModel.load(f"{path}/classifier"), spec
