"""Profiling jobs checked against reference SQL, plus the approximate distinct bound."""

from __future__ import annotations

import pytest

from cancelscope.operators import profile
from cancelscope.plans import profiling
from oracle import assert_matches_sql, duckdb_rows

CASES = [
    ("dataset_overview", profiling.dataset_overview, profile.DATASET_OVERVIEW_SQL, None),
    ("column_profile", profiling.column_profile, profile.COLUMN_PROFILE_SQL, ["column_name"]),
    ("null_report", profiling.null_report, profile.NULL_REPORT_SQL, ["column_name"]),
    ("value_counts", profiling.value_counts, profile.VALUE_COUNTS_SQL, ["value"]),
    ("cancel_rate_by_group", profiling.cancel_rate_by_group, profile.CANCEL_RATE_BY_GROUP_SQL, None),
    ("class_shares", profiling.class_shares, profile.CLASS_SHARES_SQL, None),
    ("split_summary", profiling.split_summary, profile.SPLIT_SUMMARY_SQL, ["split"]),
    ("repeat_history_crosstab", profiling.repeat_history_crosstab, profile.REPEAT_HISTORY_CROSSTAB_SQL, ["is_repeated_guest"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, exact = duckdb_rows(profile.APPROX_DISTINCT_EXACT_SQL, data_dir)
    exact = {name: (d, n) for name, d, n in exact}
    got = {r["column_name"]: (r["approx_distinct"], r["n_null"]) for r in profiling.approx_distinct_profile(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for name, (d, n) in exact.items():
        approx, nulls = got[name]
        assert nulls == n
        bound = 2 if d < 40 else 0.05 * d
        assert abs(approx - d) <= bound, (name, approx, d)


def test_value_counts_top_k_and_global_rank_agree(spark, small_dir):
    full = profiling.value_counts(spark, small_dir, "booking_id").orderBy("rank").collect()
    assert [r["rank"] for r in full] == list(range(1, len(full) + 1))
    head = profiling.value_counts(spark, small_dir, "booking_id", k=7).orderBy("rank").collect()
    assert [tuple(r) for r in head] == [tuple(r) for r in full[:7]]
