"""Risk tiers, value at stake and flexible-rate offer prices as Column expressions.

``p`` is a booking's cancellation probability.  A null ``p`` gives null
results throughout: Spark's ``least``/``greatest`` skip nulls, so every rule
is guarded explicitly rather than letting a missing score earn the maximum
discount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cancelscope.functions.numeric import round_exact, round_half_even_scaled

# Tier cut-offs: HIGH from 0.70, MEDIUM from the routing threshold.
HIGH_RISK = 0.70
DEFAULT_THRESHOLD = 0.60
# Discount rule: 5% at p = 0.5, rising 26 points per unit of p, kept within 5%..18%.
DISCOUNT_BASE = 5.0
DISCOUNT_SLOPE = 26.0
DISCOUNT_MIN = 5.0
DISCOUNT_MAX = 18.0
# Provisional weights of the booking quality score: ADR, nights, requests, risk.
QUALITY_WEIGHTS = (0.01, 0.5, 1.0, -5.0)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_tier(p: Column | str, threshold: float = DEFAULT_THRESHOLD, high: float = HIGH_RISK) -> Column:
    pc = _c(p)
    return (
        F.when(pc.isNull(), F.lit(None).cast("string"))
        .when(pc >= F.lit(high), F.lit("HIGH"))
        .when(pc >= F.lit(threshold), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def total_nights(weekend: str = "stays_in_weekend_nights", week: str = "stays_in_week_nights") -> Column:
    return F.col(weekend) + F.col(week)


def expected_loss(adr: Column | str, p: Column | str, nights: Column | str) -> Column:
    return _c(adr) * _c(p) * _c(nights)


def quality_score(
    adr: Column | str,
    nights: Column | str,
    requests: Column | str,
    p: Column | str,
    weights: tuple[float, float, float, float] = QUALITY_WEIGHTS,
) -> Column:
    """Booking quality score, rounded to one decimal half-to-even after scaling."""
    w_adr, w_nights, w_req, w_p = weights
    raw = (
        F.lit(w_adr) * _c(adr)
        + F.lit(w_nights) * _c(nights)
        + F.lit(w_req) * F.coalesce(_c(requests), F.lit(0))
        + F.lit(w_p) * _c(p)
    )
    return F.when(_c(p).isNotNull(), round_half_even_scaled(raw, 1))


def discount_pct(p: Column | str) -> Column:
    """Flexible-rate discount in percent, one decimal, rounded on the exact value."""
    pc = _c(p)
    raw = F.lit(DISCOUNT_BASE) + (pc - F.lit(0.5)) * F.lit(DISCOUNT_SLOPE)
    clamped = F.least(F.greatest(raw, F.lit(DISCOUNT_MIN)), F.lit(DISCOUNT_MAX))
    return F.when(pc.isNotNull(), round_exact(clamped, 1))


def route(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    pc = _c(p)
    return F.when(pc.isNull(), F.lit(None).cast("string")).when(
        pc >= F.lit(threshold), F.lit("Flexi")
    ).otherwise(F.lit("Standard"))


def offer_rate(adr: Column | str, discount: Column | str) -> Column:
    return _c(adr) * (F.lit(1.0) - _c(discount) / F.lit(100.0))


def quote_nights(nights: Column | str) -> Column:
    return F.greatest(_c(nights), F.lit(1))


def quote_rate(adr: Column | str, discount: Column | str) -> Column:
    """Whole-euro nightly rate quoted to the guest; the rate is rounded first."""
    return round_exact(offer_rate(adr, discount), 0)
