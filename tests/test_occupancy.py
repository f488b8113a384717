"""Occupancy, overbooking, booking pace, calibration and the score table."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import offer_lists, scores
from cancelscope.plans import scoring
from cancelscope.sources import score_table
from cancelscope.sources.tables import read_table


def test_nights_add_up_to_the_stays(spark, small_dir):
    booked = scoring.occupancy_forecast(spark, small_dir).agg(F.sum("n_booked")).first()[0]
    known = read_table(spark, small_dir, "risk_scores").where("model_name = 'gbt_main'")
    current = scores.current_scores(known).where("cancel_prob is not null")
    stays = scoring.ingest_bookings(spark, small_dir).join(current, "booking_id")
    assert booked == stays.agg(F.sum(F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights"))).first()[0]


def test_overbooking_against_a_plain_search(spark, small_dir):
    bookings = {r.booking_id: r for r in scoring.ingest_bookings(spark, small_dir).collect()}
    latest = {}
    for r in read_table(spark, small_dir, "risk_scores").where("model_name = 'gbt_main'").collect():
        latest[r.booking_id] = max(latest.get(r.booking_id, (r.scored_at, r.cancel_prob)), (r.scored_at, r.cancel_prob), key=lambda x: x[0])
    nights, train = defaultdict(list), defaultdict(list)
    for b in bookings.values():
        if b.arrival_date.year < 2017:
            train[b.hotel].append(b.is_canceled)
        if (p := latest.get(b.booking_id, (0, None))[1]) is not None:
            for n in range(b.stays_in_weekend_nights + b.stays_in_week_nights):
                nights[b.hotel, b.arrival_date.toordinal() + n].append((1 - p, b.is_canceled == 0))
    expected = defaultdict(Counter)
    for (hotel, _), rooms in nights.items():
        for policy in ("scores", "flat"):
            s = [used for used, _ in rooms] if policy == "scores" else [1 - sum(train[hotel]) / len(train[hotel])] * len(rooms)
            spread = math.sqrt(max(sum(x * (1 - x) for x in s), 1e-9))
            chance = lambda x: 0.5 * math.erfc((len(rooms) - x - sum(s)) / spread / math.sqrt(2))
            extra = max((x for x in range(len(rooms) + 1) if chance(x) <= 0.02), default=0)
            walked = max(0, sum(used for _, used in rooms) + extra - len(rooms))
            expected[hotel, policy].update(nights=1, extra_rooms=extra, walked_guests=walked, walk_nights=int(walked > 0))
    rows = {(r.hotel, r.policy): r for r in scoring.overbooking_backtest(spark, small_dir).collect()}
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert {c: row[c] for c in ("nights", "extra_rooms", "walked_guests", "walk_nights")} == {c: expected[key][c] for c in ("nights", "extra_rooms", "walked_guests", "walk_nights")}


def test_compacting_changes_no_answer(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "risk_scores")
    ingested = scoring.ingest_bookings(spark, odd_dir)
    answers = lambda table: [sorted(map(str, f.collect())) for f in (scores.current_scores(table), offer_lists.daily_offer_lists(ingested, table), offer_lists.routing_changes(table))]
    table = str(tmp_path / "scores")
    runs = raw.withColumn("run_id", F.date_format("scored_at", "yyyyMM"))
    later = runs.agg(F.max("run_id")).first()[0]
    score_table.append_runs(runs.where(F.col("run_id") < later), table)
    score_table.compact(spark, table)
    score_table.append_runs(runs.where(F.col("run_id") == later), table)
    assert answers(score_table.read_scores(spark, table)) == answers(raw)
    once = sorted(map(str, scoring.compact_score_history(spark, odd_dir, table).collect()))
    assert once == sorted(map(str, raw.distinct().collect()))
    assert once == sorted(map(str, scoring.compact_score_history(spark, odd_dir, table).collect()))
    assert len(score_table.read_scores(spark, table).inputFiles()) == 1


def test_a_broken_off_rewrite_is_not_read(spark, odd_dir, tmp_path):
    table = str(tmp_path / "scores")
    score_table.append_runs(read_table(spark, odd_dir, "risk_scores").withColumn("run_id", F.lit("first")), table)
    score_table.compact(spark, table)
    before = score_table.read_scores(spark, table).count()
    spark.range(5).write.parquet(f"{score_table.new_version(table + '/_history')}/scores")
    assert score_table.read_scores(spark, table).count() == before
