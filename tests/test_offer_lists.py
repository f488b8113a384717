"""Offer lists, routing changes, the response log and policy evaluation: reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import offer_lists, policy, replies
from cancelscope.plans import offers
from cancelscope.sources.tables import read_table
from oracle import assert_matches_sql

CASES = [
    ("daily_offer_lists", offers.daily_offer_lists, offer_lists.DAILY_OFFER_LISTS_SQL, ["booking_id"]),
    ("routing_changes", offers.routing_changes, offer_lists.ROUTING_CHANGES_SQL, ["booking_id"]),
    ("export_response_log", offers.export_response_log, replies.INGEST_GUEST_REPLIES_SQL, ["reply_id"]),
    ("walk_risk_by_hotel_week", offers.walk_risk_by_hotel_week, policy.WALK_RISK_BY_HOTEL_WEEK_SQL, None),
]
UTC = dt.timezone.utc


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_later_scores_and_cancellations_never_change_a_list(spark, small_dir):
    ingested = offers._ingested(spark, small_dir)
    scores = read_table(spark, small_dir, "risk_scores")
    before = offer_lists.daily_offer_lists(ingested, scores).collect()
    assert before
    noon_after = F.timestamp_seconds(F.unix_date("arrival_date").cast("long") * 86_400 - 7 * 3_600 + F.lit(1e-6))
    later = ingested.select("booking_id", F.lit("gbt_main").alias("model_name"), noon_after.alias("scored_at"), F.lit(0.0).alias("cancel_prob"))
    gone = ingested.withColumns({"reservation_status": F.lit("Canceled"), "reservation_status_date": F.greatest("arrival_date", "reservation_status_date")})
    changed = gone.join(ingested.where("reservation_status = 'Canceled' and reservation_status_date < arrival_date").select("booking_id"), "booking_id", "left_anti")
    kept = ingested.join(changed.select("booking_id"), "booking_id", "left_anti").unionByName(changed)
    after = offer_lists.daily_offer_lists(kept, scores.unionByName(later).union(scores)).collect()
    assert sorted(before) == sorted(after)


def test_scores_up_to_the_cutoff_count(spark):
    at = lambda h, m=0: dt.datetime(2017, 5, 1, h, m, tzinfo=UTC)
    scores = spark.createDataFrame(
        [(1, "gbt_main", at(17), 0.9), (1, "gbt_main", at(17, 1), 0.1), (2, "gbt_main", at(16), None), (2, "gbt_main", at(15), 0.9), (3, "logit_ref", at(9), 0.9)],
        "booking_id long, model_name string, scored_at timestamp, cancel_prob double")
    stays = spark.createDataFrame([(n, at(17)) for n in (1, 2, 3)], "booking_id long, cutoff timestamp")
    assert {(r.booking_id, r.cancel_prob) for r in offer_lists.scores_as_of(scores, stays, "cutoff").collect()} == {(1, 0.9), (2, None)}


def test_repeats_and_old_nulls_play_no_part_in_routing(spark):
    days = lambda values: [(day, p) for day, p in enumerate(values, 1)]
    booked = {1: [0.2, 0.7, 0.5], 2: [0.7, None, 0.5], 3: [None, 0.7, 0.6], 4: [0.9, 0.1, 0.6], 5: [0.9], 6: [0.7, 0.5, None]}
    rows = [(b, "gbt_main", dt.datetime(2017, 1, day, tzinfo=UTC), p) for b, values in booked.items() for day, p in days(values)]
    scores = spark.createDataFrame(rows * 3, "booking_id long, model_name string, scored_at timestamp, cancel_prob double")
    changes = {r.booking_id: (r.prev_prob, r.cancel_prob, r.route) for r in offer_lists.routing_changes(scores).collect()}
    assert changes == {1: (0.7, 0.5, "Standard"), 4: (0.1, 0.6, "Flexi")}


def test_response_log_keeps_every_value(spark, tmp_path):
    reasons = ["", " outer \t", 'say "no"\nor\r\n yes\\', "Größe 𝒳 \x00\x1f", None, "null"]
    stamps = [dt.datetime(1890, 1, 2, 3, 4, 5, 678901, UTC), dt.datetime(2017, 10, 29, 0, 30, 0, 1, UTC), dt.datetime(2017, 10, 29, 1, 30, 0, 999999, UTC), None, dt.datetime(9999, 1, 1, tzinfo=UTC), dt.datetime(1970, 1, 1, tzinfo=UTC)]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None, 123456789.123456789]
    rows = list(zip(range(6), stamps, numbers, reasons, [dt.date(2017, 3, 26), None] * 3))
    made = spark.createDataFrame(rows, "reply_id long, logged_at timestamp, adr double, reason string, arrival_date date")
    zone = spark.conf.get("spark.sql.session.timeZone")
    instants = lambda frame: sorted((r.reply_id, r.t, repr(r.adr), r.reason, r.arrival_date) for r in frame.withColumn("t", F.unix_micros("logged_at")).drop("logged_at").collect())
    try:
        expected = instants(made)
        for session_zone in ("Europe/Lisbon", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            path = offers.write_response_log(made, str(tmp_path / "log"))
            assert instants(offers.read_jsonl(spark, path, made.schema)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert offers.current_version(spark, str(tmp_path / "log")) == path
    lines = [line for f in sorted((tmp_path / "log").glob("*/*.json")) for line in f.read_text("utf-8").split("\n") if line]
    assert len(lines) == 12 and all('"reason":' in line for line in lines)


def _log(tmp_path, *lines: str) -> str:
    path = tmp_path / "log.json"
    path.write_text("\n".join(lines), "utf-8")
    return str(path)


def test_policy_evaluation_matches_the_sweep(spark, small_dir, tmp_path):
    rows = {r.threshold: r for r in offers.evaluate_offer_policy(spark, small_dir, out_dir=str(tmp_path / "out")).collect()}
    sweep = {r.threshold: r for r in offers.threshold_sweep(spark, small_dir).collect()}
    assert {t: tuple(r)[:-1] for t, r in rows.items()} == {t: tuple(r) for t, r in sweep.items()}
    best = [r.threshold for r in offers.optimal_threshold(spark, small_dir).collect()]
    assert [t for t, r in rows.items() if r.recommended] == best
    segments = spark.read.option("header", True).csv(str(tmp_path / "out/by_segment"))
    assert segments.count() == offers.decision_mix_by_segment(spark, small_dir).count()


def test_logged_numbers_blank_and_empty_logs(spark, small_dir, tmp_path):
    """The log lines are made up for the test."""
    line = '{"cancel_prob": %s, "adr": %s, "discount": 5, "decision": "ACCEPT_FLEXI", "market_segment": null}'
    path = _log(tmp_path, line % (0.6, '"100.0"'), "", "  ", line % ('"0.65"', 80), line % ("null", 80), line % ('"n/a"', 80), line % ('"NaN"', 80), "{}")
    rows = {r.threshold: r for r in offers.evaluate_offer_policy(spark, small_dir, log_path=path).collect()}
    assert {t: (r.n_total, r.n_accepted) for t, r in rows.items()} == {0.5: (2, 2), 0.55: (2, 2), 0.6: (2, 2), 0.65: (2, 1), 0.7: (2, 0)}
    empty = offers.evaluate_offer_policy(spark, small_dir, log_path=_log(tmp_path, "")).collect()
    assert len(empty) == 5 and all(not any(tuple(r)[1:-1]) for r in empty)
    assert [r.threshold for r in empty if r.recommended] == [0.5]


def test_a_broken_line_fails_the_evaluation(spark, small_dir, tmp_path):
    with pytest.raises(Exception, match="(?i)malformed"):
        offers.evaluate_offer_policy(spark, small_dir, log_path=_log(tmp_path, '{"cancel_prob": 0.6, "adr": 1, "discount": 5}', '{"cancel_prob": 0.6, "adr"'))
