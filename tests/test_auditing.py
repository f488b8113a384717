"""Leakage audit and history-signal jobs checked against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import audit
from cancelscope.plans import auditing
from oracle import assert_matches_sql

CASES = [
    ("status_label_audit", auditing.status_label_audit, audit.STATUS_LABEL_AUDIT_SQL, ["reservation_status"]),
    ("status_lag_audit", auditing.status_lag_audit, audit.STATUS_LAG_AUDIT_SQL, ["is_canceled"]),
    ("room_mismatch_audit", auditing.room_mismatch_audit, audit.ROOM_MISMATCH_AUDIT_SQL, ["grp"]),
    ("numeric_summary_by_label", auditing.numeric_summary_by_label, audit.NUMERIC_SUMMARY_BY_LABEL_SQL, ["grp", "column_name"]),
    ("rate_by_booking_changes", auditing.rate_by_booking_changes, audit.RATE_BY_BOOKING_CHANGES_SQL, ["bucket"]),
    ("zero_vs_positive_gap", auditing.zero_vs_positive_gap, audit.ZERO_VS_POSITIVE_GAP_SQL, ["column_name"]),
    ("missingness_signal", auditing.missingness_signal, audit.MISSINGNESS_SIGNAL_SQL, ["column_name"]),
    ("prev_cancel_by_year", auditing.prev_cancel_by_year, audit.PREV_CANCEL_BY_YEAR_SQL, ["arrival_date_year", "value"]),
    ("prev_cancel_stability", auditing.prev_cancel_stability, audit.PREV_CANCEL_STABILITY_SQL, ["arrival_date_year"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_pooled_changes_row_appears_when_empty(spark, small_dir):
    from cancelscope.sources.tables import read_table

    few = read_table(spark, small_dir, "hotel_bookings").filter(F.col("booking_changes") <= 2)
    rows = {r["bucket"]: r for r in audit.rate_by_booking_changes(few).collect()}
    assert rows["6+"]["n"] == 0 and rows["6+"]["cancel_rate"] is None


def test_cohort_profile_shares(spark, odd_dir):
    out = auditing.contradictory_cohort_profile(spark, odd_dir)
    whole = {r["cohort"]: r for r in out.filter("dimension = 'all'").collect()}
    assert set(whole) <= {"first_time_with_history", "repeat_with_history"}
    assert all(r["share"] == 1.0 for r in whole.values())
    hotel = out.filter("dimension = 'hotel'").groupBy("cohort").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in hotel)
