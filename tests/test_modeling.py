"""Model inputs, encoding, training, storing and scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import models, prepare
from cancelscope.plans import modeling
from oracle import assert_matches_sql

CASES = [
    ("top_countries", modeling.top_countries, prepare.TOP_COUNTRIES_SQL, ["rank"]),
    ("prepare_model_inputs", modeling.prepare_model_inputs, prepare.PREPARE_MODEL_INPUTS_SQL, ["booking_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_encoding_layout_and_unseen_levels(spark, small_dir):
    prep, spec = modeling.feature_spec(spark, small_dir)
    names = spec.feature_names
    assert names[: len(prepare.NUMERIC_FEATURES)] == list(prepare.NUMERIC_FEATURES)
    for column in prepare.CATEGORICAL_FEATURES:
        levels = spec.levels[column]
        assert levels == sorted(levels), f"{column} levels are not in code-point order"
    # Levels come from training rows only.
    train_hotels = {r[0] for r in prep.filter(F.col("split") == "train").select("hotel").distinct().collect()}
    assert set(spec.levels["hotel"]) == train_hotels
    # A level never seen in training, and a null, give all zeros for that column.
    row = prep.limit(1).withColumn("meal", F.lit("NOT-A-MEAL")).withColumn("hotel", F.lit(None).cast("string"))
    features = prepare.encode_features(row, spec).first()["features"]
    assert len(features) == len(names)
    for i, name in enumerate(names):
        if name.startswith("meal=") or name.startswith("hotel="):
            assert features[i] == 0.0


def test_encoding_rows_one_per_booking(spark, small_dir):
    prep, spec = modeling.feature_spec(spark, small_dir)
    encoded = prepare.encode_features(prep, spec)
    assert encoded.count() == prep.count() == encoded.select("booking_id").distinct().count()
    # Every categorical column sets at most one indicator.
    widths = [len(spec.levels[c]) for c in prepare.CATEGORICAL_FEATURES]
    for r in encoded.limit(200).collect():
        pos = len(prepare.NUMERIC_FEATURES)
        for w in widths:
            assert sum(r["features"][pos : pos + w]) <= 1.0
            pos += w


def test_stored_model_reloads_to_identical_scores(spark, small_dir):
    model, spec, path = modeling.stored_model(spark, small_dir)
    encoded = prepare.encode_features(modeling.prepared(spark, small_dir, spec.countries), spec)
    first = {r[0]: r[1] for r in models.score(model, encoded).select("booking_id", "cancel_prob").collect()}
    again, spec_again = models.load(spark, path)
    assert spec_again == spec
    second = {r[0]: r[1] for r in models.score(again, encoded.repartition(5)).select("booking_id", "cancel_prob").collect()}
    assert first == second


def test_score_bookings_appends_runs(spark, small_dir, tmp_path):
    table = str(tmp_path / "scores")
    one = {r[0]: r[1] for r in modeling.score_bookings(spark, small_dir, score_table=table).collect()}
    two = {r[0]: r[1] for r in modeling.score_bookings(spark, small_dir, score_table=table).collect()}
    assert one == two
    stored = spark.read.parquet(table)
    assert stored.count() == 2 * len(one)
    assert stored.select("scored_at").distinct().count() == 2
    assert stored.select("run_id").distinct().count() == 2


def test_test_rows_do_not_change_fitted_state(spark, small_dir):
    prep, spec = modeling.feature_spec(spark, small_dir)
    changed = prep.withColumn(
        "meal", F.when(F.col("split") == "test", F.lit("ONLY-IN-TEST")).otherwise(F.col("meal"))
    )
    refit = prepare.fit_feature_spec(changed.filter(F.col("split") == "train"), spec.countries)
    assert refit == spec


def test_ablation_compares_each_group_with_the_full_model(spark, small_dir):
    rows = {r["left_out"]: r for r in modeling.feature_ablation(spark, small_dir).collect()}
    assert rows.keys() == {"none", *modeling.ABLATION_GROUPS}
    assert rows["none"]["delta"] == 0.0 and rows["none"]["n_features"] == 0
    for r in rows.values():
        assert r["delta"] == pytest.approx(r["average_precision"] - rows["none"]["average_precision"])
    assert rows["weather"]["n_features"] == len(prepare.KEPT_WEATHER)


def test_weather_windows_share_all_but_their_weather(spark, small_dir):
    rows = {r["weather_window"]: r for r in modeling.weather_window_experiment(spark, small_dir).collect()}
    assert rows.keys() == {"arrival_day", "stay", "pre_arrival"}
    assert len({(r["n_test"], r["positives"]) for r in rows.values()}) == 1
    for r in rows.values():
        assert r["average_precision"] >= r["positives"] / r["n_test"] + 0.10
        assert r["delta"] == r["average_precision"] - rows["arrival_day"]["average_precision"]


def test_backtest_starts_equal_and_covers_every_test_month(spark, small_dir):
    rows = sorted(modeling.retraining_backtest(spark, small_dir).collect())
    test = modeling.prepared(spark, small_dir).where("split = 'test'")
    months = test.groupBy("arrival_date_year", "arrival_date_month").agg(F.count("*"), F.sum("is_canceled")).collect()
    assert [tuple(r)[:4] for r in rows] == sorted(map(tuple, months))
    assert rows[0]["gain"] == 0.0
    assert all(r["gain"] == r["retrained_ap"] - r["static_ap"] for r in rows)
    n = sum(r["n"] for r in rows)
    assert sum(r["static_ap"] * r["n"] for r in rows) / n >= sum(r["positives"] for r in rows) / n + 0.10


@pytest.mark.parametrize("kind", ["boosted_trees", "random_forest"])
def test_partitioning_does_not_change_a_fit(spark, small_dir, kind):
    prep, spec = modeling.feature_spec(spark, small_dir)
    encoded = prepare.encode_features(prep, spec)
    scores = []
    for parts in (3, 11):
        model = models.fit(encoded.repartition(parts, "label", "booking_id"), kind)
        scores.append(sorted(map(tuple, models.score(model, encoded).select("booking_id", "cancel_prob").collect())))
    assert scores[0] == scores[1]
