"""Encoding of bookings: exact indicators, and generated code that the JVM compiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from cancelscope.operators import prepare

# The JVM interprets methods of more bytes than this instead of compiling them.
LONGEST_COMPILED_METHOD = 8000

SPEC = prepare.FeatureSpec([], {c: [f"level {i:02d}" for i in range(12)] for c in prepare.CATEGORICAL_FEATURES if c != "meal"})


def _rows(spark):
    levels = F.when(F.col("id") % 14 < 13, F.format_string("level %02d", F.col("id") % 14))
    columns = {c: F.col("id").cast("int") for c in prepare.NUMERIC_FEATURES} | {c: levels for c in prepare.CATEGORICAL_FEATURES}
    table = spark.range(28).select("id", *[v.alias(c) for c, v in columns.items()])
    return spark.createDataFrame(table.collect(), table.schema)


def test_indicators_of_known_unknown_and_missing_levels(spark):
    n = len(prepare.NUMERIC_FEATURES)
    for row in _rows(spark).select("id", prepare.feature_vector(SPEC).alias("features")).collect():
        expected = [float(row.id % 14 == i) for i in range(12)]
        assert row.features == [float(row.id)] * n + expected * (len(prepare.CATEGORICAL_FEATURES) - 1)


def test_generated_code_is_compiled(spark):
    plan = _rows(spark).select(prepare.feature_vector(SPEC))._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    parts = debug.codegenStringSeq(plan)
    sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    assert sizes and max(sizes) <= LONGEST_COMPILED_METHOD
