"""Scored bookings and the risk reports built on them, checked against reference SQL."""

from __future__ import annotations

import pytest

from cancelscope.operators import scores
from cancelscope.plans import scoring


def test_offer_pool_is_a_repeatable_draw(spark, small_dir):
    ids = lambda **params: sorted(r.booking_id for r in scoring.build_offer_pool(spark, small_dir, **params).collect())
    pool = sorted(r.booking_id for r in scoring.scored_bookings(spark, small_dir).where("cancel_prob >= 0.4").collect())
    drawn = ids(n=40)
    assert len(drawn) == 40 and set(drawn) <= set(pool)
    assert ids(n=40) == drawn and ids(n=40, seed=7) != drawn
    assert ids(use_all=True) == pool == ids(n=len(pool) + 1)
