"""Numeric Column expressions: exact rounding, normal distribution, null guards.

All are built from Spark SQL functions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_exact(c: Column | str, digits: int) -> Column:
    """Round half-to-even on the double's exact binary value.

    This is how Python's ``round(x, n)`` behaves: 0.625 (exactly
    representable) rounds to 0.62, while 5.65 (stored slightly below)
    rounds to 5.6.  ``format_number`` with a plain pattern uses the same
    rule, and the text converts back to the nearest double.
    """
    pattern = "0" if digits <= 0 else "0." + "0" * digits
    text = F.call_function("format_number", _col(c), F.lit(pattern))
    return text.cast("double")


def round_half_even_scaled(c: Column | str, digits: int) -> Column:
    """Round half-to-even after scaling by 10**digits, as pandas ``Series.round`` does."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, independent of the order rows are added in.

    The values are summed exactly as decimals (10 decimal places, which holds
    every measured value as stored), then divided once in double precision.
    A plain double ``avg`` depends on the summation order, which can move a
    mean lying on a rounding boundary to either side.
    """
    total = F.sum(_col(c).cast(MEAN_DECIMAL)).cast("double")
    return F.try_divide(total, F.count(_col(c)).cast("double"))


# Decimal type used by exact_mean: 28 integer digits and 10 decimal places.
MEAN_DECIMAL = "decimal(38,10)"


def normal_cdf(c: Column | str) -> Column:
    """Standard normal distribution function Phi(x).

    Hart's double-precision rational approximation (Hart 1968, in the form
    published by G. West, "Better approximations to cumulative normal
    functions", 2005).  Absolute error is about 1e-16 over the whole line.
    """
    x = _col(c)
    a = F.abs(x)
    e = F.exp(-a * a / F.lit(2.0))
    # Numerator and denominator coefficients of the central rational approximation.
    num_coef = [
        3.52624965998911e-02,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ]
    den_coef = [
        8.83883476483184e-02,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ]
    num = F.lit(num_coef[0])
    for k in num_coef[1:]:
        num = num * a + F.lit(k)
    den = F.lit(den_coef[0])
    for k in den_coef[1:]:
        den = den * a + F.lit(k)
    central = e * num / den
    # Continued fraction for the far tail.
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    tail = e / cf / F.lit(2.506628274631)
    lower = (
        F.when(a > F.lit(37.0), F.lit(0.0))
        .when(a < F.lit(7.07106781186547), central)
        .otherwise(tail)
    )
    return F.when(x.isNull(), F.lit(None)).when(x > F.lit(0.0), F.lit(1.0) - lower).otherwise(lower)


def walk_rate_pct(expected: Column, variance: Column, buffer: float | Column = 0.05) -> Column:
    """Chance, in percent, that arrivals exceed the expected count by more than ``buffer``.

    Normal approximation: ``100 * (1 - Phi(buffer * E / sqrt(max(V, 1e-9))))``.
    """
    buf = buffer if isinstance(buffer, Column) else F.lit(float(buffer))
    z = buf * expected / F.sqrt(F.greatest(variance, F.lit(1e-9)))
    return F.lit(100.0) * (F.lit(1.0) - normal_cdf(z))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))
