"""Row preview by key and display labels for codes."""

from __future__ import annotations

import pytest

from cancelscope.operators import browse
from cancelscope.plans import profiling
from oracle import assert_matches_sql

# Labels made up for the test; one value carries a quote to exercise escaping.
MEALS = {"BB": "Bed & Breakfast", "HB": "Half board", "SC": "Self catering", "Undefined": "Not stated"}
SEGMENTS = {"Online TA": "Online travel agent", "Groups": "Group's block"}
COUNTRIES = {"PRT": "Portugal", "GBR": "United Kingdom", "XX": "never present"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_filter_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(profiling.filter_bookings(spark, data_dir), browse.FILTER_BOOKINGS_SQL, data_dir, ["booking_id"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_filter_other_parameters(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = profiling.filter_bookings(spark, data_dir, hotel="Resort Hotel", arrival_date_year=2017, is_canceled=0, n=7)
    equals = {"hotel": "Resort Hotel", "arrival_date_year": 2017, "is_canceled": 0}
    assert_matches_sql(got, browse.filter_bookings_sql(equals, 7), data_dir, ["booking_id"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_labels_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = profiling.decode_display_labels(spark, data_dir, MEALS, SEGMENTS, COUNTRIES)
    sql = browse.decode_display_labels_sql(MEALS, SEGMENTS, COUNTRIES)
    assert_matches_sql(got, sql, data_dir, ["booking_id"])


def test_default_labels_are_the_codes(spark, odd_dir):
    assert_matches_sql(
        profiling.decode_display_labels(spark, odd_dir), browse.DECODE_DISPLAY_LABELS_SQL, odd_dir, ["booking_id"]
    )


def test_null_code_stays_null(spark):
    df = spark.createDataFrame([(1, None, "Groups", None), (2, "BB", None, "PRT")], "booking_id long, meal string, market_segment string, country string")
    got = {r[0]: tuple(r[1:]) for r in browse.decode_display_labels(df, MEALS, SEGMENTS, COUNTRIES).collect()}
    assert got == {1: (None, "Group's block", None), 2: ("Bed & Breakfast", None, "Portugal")}
