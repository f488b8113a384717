"""Reply decoding and offer-policy reports: reference SQL and hand-worked cases."""

from __future__ import annotations

import math

import pytest

from cancelscope.operators import policy, replies
from cancelscope.plans import offers
from oracle import assert_matches_sql

CASES = [
    ("parse_reply_text", offers.parse_reply_text, replies.PARSE_REPLY_TEXT_SQL, ["reply_id"]),
    ("ingest_guest_replies", offers.ingest_guest_replies, replies.INGEST_GUEST_REPLIES_SQL, ["reply_id"]),
    ("threshold_sweep", offers.threshold_sweep, policy.THRESHOLD_SWEEP_SQL, ["threshold"]),
    ("optimal_threshold", offers.optimal_threshold, policy.OPTIMAL_THRESHOLD_SQL, None),
    ("walk_risk_by_hotel_day", offers.walk_risk_by_hotel_day, policy.WALK_RISK_BY_HOTEL_DAY_SQL, ["hotel", "arrival_date"]),
    ("decision_mix_by_segment", offers.decision_mix_by_segment, policy.DECISION_MIX_BY_SEGMENT_SQL, ["market_segment"]),
    ("decision_mix_by_country", offers.decision_mix_by_country, policy.DECISION_MIX_BY_COUNTRY_SQL, ["country"]),
    ("decision_mix_by_risk", offers.decision_mix_by_risk, policy.DECISION_MIX_BY_RISK_SQL, ["lo"]),
    ("response_summary", offers.response_summary, policy.RESPONSE_SUMMARY_SQL, None),
    ("realized_revenue", offers.realized_revenue, policy.REALIZED_REVENUE_SQL, ["decision"]),
    ("segment_acceptance", offers.segment_acceptance, policy.SEGMENT_ACCEPTANCE_SQL, ["country", "distribution_channel", "lo"]),
    ("policy_sensitivity", offers.policy_sensitivity, policy.POLICY_SENSITIVITY_SQL, ["threshold", "buffer", "reduction"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def _five_responses(spark):
    rows = [
        (0.4, 100.0, 5.0, "ACCEPT_FLEXI"),
        (0.6, 100.0, 7.6, "ACCEPT_FLEXI"),
        (0.7, 200.0, 10.2, "DECLINE_FLEXI"),
        (0.8, 150.0, 12.8, "ACCEPT_FLEXI"),
        (0.9, 80.0, 15.4, "CANCEL"),
    ]
    return spark.createDataFrame(rows, "cancel_prob double, adr double, discount double, decision string")


def test_sweep_hand_worked(spark):
    sweep = policy.threshold_sweep(_five_responses(spark), [0.60, 0.70, 0.85, 0.95], with_position=True)
    got = {r["threshold"]: r for r in sweep.collect()}
    expected = {
        0.60: (4, 2, 198.0, 263.2, 32.909, 46.1404),
        0.70: (3, 1, 198.0, 238.5, 20.444, 47.5585),
        0.85: (1, 0, 198.0, 190.0, -4.040, 0.0),
        0.95: (0, 0, 198.0, 198.0, 0.0, 0.0),
    }
    for t, (offered, accepted, base, rev, uplift, walk) in expected.items():
        r = got[t]
        assert (r["n_offered"], r["n_accepted"]) == (offered, accepted)
        assert (r["baseline_rev"], r["flexi_rev"], r["revpar_uplift_pct"]) == (base, rev, uplift)
        assert math.isclose(r["walk_rate_pct"], walk, abs_tol=1e-4)
    best = policy.optimal_threshold(sweep).collect()
    assert [r["threshold"] for r in best] == [0.95]
    two = policy.threshold_sweep(_five_responses(spark), [0.60, 0.70], with_position=True)
    assert policy.optimal_threshold(two).count() == 0


def test_walk_matches_erfc(spark):
    from pyspark.sql import functions as F

    from cancelscope.functions.numeric import normal_cdf

    zs = [-8.0, -3.3, -1.0, -0.1, 0.0, 0.3, 1.7, 5.0, 9.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert math.isclose(g, 0.5 * math.erfc(-z / math.sqrt(2)), rel_tol=1e-12, abs_tol=1e-15)


# Replies below are made up for the test.
REPLY_CASES = [
    ('ok {"decision": " accept_flexi ", "reasoning": "cheap"}', "ACCEPT_FLEXI", "cheap"),
    ('{"decision": "maybe", "reason": "may CANCEL"}', "DECLINE_FLEXI", "may CANCEL"),
    ('{"decision": "CANCEL", "x": {"y": 1}}', "DECLINE_FLEXI", ""),
    ("{'decision': 'CANCEL'}", "CANCEL", "keyword-parsed"),
    ("I want free cancellation", "CANCEL", "keyword-parsed"),
    ("I decline and may cancel", "DECLINE_FLEXI", "fallback"),
    ("", "DECLINE_FLEXI", "fallback"),
    (None, "DECLINE_FLEXI", "fallback"),
]


def test_reply_cases(spark):
    rows = [(i, 1, "r", None, "0.5", "90", "5", t) for i, (t, _, _) in enumerate(REPLY_CASES)]
    df = spark.createDataFrame(
        rows,
        "reply_id long, booking_id long, run_id string, logged_at timestamp, cancel_prob string, adr string, discount string, raw_text string",
    )
    got = {r["reply_id"]: (r["decision"], r["reason"]) for r in replies.parse_reply_text(df).collect()}
    for i, (_, decision, reason) in enumerate(REPLY_CASES):
        assert got[i] == (decision, reason)
