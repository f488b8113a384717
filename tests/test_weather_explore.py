"""Weather enrichment and exploratory statistics checked against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import explore, weather
from cancelscope.plans import enrichment, exploration
from oracle import assert_matches_sql

CASES = [
    ("enrich_bookings_weather", enrichment.enrich_bookings_weather, weather.ENRICH_BOOKINGS_WEATHER_SQL, ["booking_id"]),
    ("weather_match_rate", enrichment.weather_match_rate, weather.WEATHER_MATCH_RATE_SQL, None),
    ("roll_up_hourly_weather", enrichment.roll_up_hourly_weather, weather.ROLL_UP_HOURLY_WEATHER_SQL, ["hotel", "weather_date"]),
    ("build_seasonal_weather", enrichment.build_seasonal_weather, weather.BUILD_SEASONAL_WEATHER_SQL, ["hotel", "arrival_date_month"]),
    ("stay_weather", enrichment.stay_weather, weather.STAY_WEATHER_SQL, ["booking_id"]),
    ("pre_arrival_weather", enrichment.pre_arrival_weather, weather.PRE_ARRIVAL_WEATHER_SQL, ["booking_id"]),
    ("lead_time_density", exploration.lead_time_density, explore.LEAD_TIME_DENSITY_SQL, ["is_canceled", "bin"]),
    ("rate_by_lead_bins", exploration.rate_by_lead_bins, explore.RATE_BY_LEAD_BINS_SQL, ["lo"]),
    ("channel_yield", exploration.channel_yield, explore.CHANNEL_YIELD_SQL, ["distribution_channel", "lo"]),
    ("rate_by_rain_quintile", exploration.rate_by_rain_quintile, explore.RATE_BY_RAIN_QUINTILE_SQL, ["cohort", "bin"]),
    ("correlation_matrix", exploration.correlation_matrix, explore.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    ("top_label_correlations", exploration.top_label_correlations, explore.TOP_LABEL_CORRELATIONS_SQL, ["rank"]),
    ("collinear_weather_pairs", exploration.collinear_weather_pairs, explore.COLLINEAR_WEATHER_PAIRS_SQL, ["col_a", "col_b"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_density_integrates_to_one(spark, odd_dir):
    out = exploration.lead_time_density(spark, odd_dir)
    sums = out.groupBy("is_canceled").agg(
        F.sum(F.col("density") * (F.col("hi") - F.col("lo"))).alias("area"), F.count("*").alias("bins")
    ).collect()
    assert all(abs(r["area"] - 1.0) < 1e-9 and r["bins"] == 50 for r in sums)


def test_quintile_bins_small_case(spark):
    rain = [0, 0, 0, 0, 0, 0, 1, 2, 5, 10]
    rows = [(5, float(v), i % 2) for i, v in enumerate(rain)]
    df = spark.createDataFrame(rows, "lead_time int, precipitation_sum double, is_canceled int")
    got = sorted((r["bin"], r["lo"], r["hi"], r["n"]) for r in explore.rate_by_rain_quintile(df).collect())
    assert [(b, n) for b, _, _, n in got] == [(1, 6), (2, 2), (3, 2)]
    assert [round(lo, 6) for _, lo, _, _ in got] == [0.0, 0.4, 2.6]
    assert round(got[-1][2], 6) == 10.0


def test_lead_band_edges(spark):
    df = spark.createDataFrame([(v, 1) for v in [0, 7, 8, 999, 1000]], "lead_time int, is_canceled int")
    got = sorted((r["lo"], r["hi"], r["n"]) for r in explore.rate_by_lead_bins(df).collect())
    assert got == [(0, 7, 1), (7, 30, 1), (365, 999, 1)]


def test_correlations_over_complete_rows_in_any_partitioning(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 4.5, 0.1), (3.0, None, 7.0), (None, 1.0, 0.1), (4.0, 7.0, 0.1)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for parts in (1, 3, 8):
        got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in explore.correlation_matrix(df.repartition(parts), ["a", "b", "c"]).collect()}
        assert len(got) == 9
        assert got["a", "b"] == got["b", "a"] == (3, pytest.approx(0.98198051, abs=1e-6))
        # Where b is known, c is constant.
        assert got["b", "c"] == (4, None)
    empty = explore.correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert [(r["n"], r["r"]) for r in empty] == [(0, None)] * 4
