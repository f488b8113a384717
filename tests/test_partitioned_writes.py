"""Tables partitioned by a column are written without sorting all of a task's rows first."""

from __future__ import annotations

from cancelscope.plans import enrichment, modeling, scoring
from cancelscope.sources import sinks


def _write_plans(spark, job) -> list[str]:
    """The plans of the writes that ``job`` runs."""
    store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    before = {store.executionsList().apply(i).executionId() for i in range(store.executionsList().size())}
    job()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = store.executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size()) if runs.apply(i).executionId() not in before]
    return [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]


def test_ingested_bookings(spark, small_dir):
    plans = _write_plans(spark, lambda: scoring.ingest_bookings(spark, small_dir))
    assert plans and not any("Sort" in p for p in plans)


def test_model_inputs(spark, small_dir):
    plans = _write_plans(spark, lambda: modeling.prepare_model_inputs(spark, small_dir))
    assert plans and not any("Sort" in p for p in plans)


def test_bookings_with_weather(spark, small_dir):
    plans = _write_plans(spark, lambda: enrichment.enrich_bookings_weather(spark, small_dir))
    assert plans and not any("Sort" in p for p in plans)


def test_settings_are_as_before(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    rows = spark.range(100).selectExpr("id", "id % 3 as part")
    default = spark.conf.get(name, None)
    assert sinks.write_parquet(rows, f"{tmp_path}/a", ["part"]).count() == 100
    assert spark.conf.get(name, None) == default
    spark.conf.set(name, "5")
    try:
        sinks.write_parquet(rows, f"{tmp_path}/b", ["part"])
        assert spark.conf.get(name) == "5"
    finally:
        spark.conf.unset(name)
