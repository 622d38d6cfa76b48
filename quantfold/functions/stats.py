"""Statistical column expressions that stay inside whole-stage codegen.

Spark 4 runs with ANSI arithmetic, where ``corr`` raises on a constant input. The
helpers below build correlations and moment corrections from guarded ratios instead,
returning NULL wherever a denominator is zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNUAL_DAYS = 252
SQRT_ANNUAL = math.sqrt(ANNUAL_DAYS)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _over(expr: Column, window) -> Column:
    return expr if window is None else expr.over(window)


def pair_masked(x, y) -> tuple[Column, Column]:
    """Both sides, each nulled where the other is null (pairwise-complete data)."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def safe_corr(x, y, over=None) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    NULL under two pairs or when either side is constant. An aggregate, or a window
    expression over the frame ``over``.
    """
    xm, ym = pair_masked(x, y)
    sx, sy = _over(F.stddev_samp(xm), over), _over(F.stddev_samp(ym), over)
    return F.when((sx > 0) & (sy > 0), F.try_divide(_over(F.covar_samp(xm, ym), over), sx * sy))


def pair_count(x, y, over=None) -> Column:
    xm, _ = pair_masked(x, y)
    return _over(F.count(xm), over)


def population_skew(x, over=None) -> Column:
    """Population skewness g1; NULL when the values are constant."""
    x = col(x)
    return F.when(_over(F.stddev_pop(x), over) > 0, _over(F.skewness(x), over))


def population_kurt(x, over=None) -> Column:
    """Population excess kurtosis g2; NULL when the values are constant."""
    x = col(x)
    return F.when(_over(F.stddev_pop(x), over) > 0, _over(F.kurtosis(x), over))


def corrected_skew(x, over=None) -> Column:
    """Sample-adjusted skewness G1 = g1 sqrt(n(n-1))/(n-2); NULL for n < 3 or constants."""
    x = col(x)
    n = _over(F.count(x), over).cast("double")
    return F.when(n >= 3, population_skew(x, over) * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurt(x, over=None) -> Column:
    """Excess kurtosis G2 = ((n+1) g2 + 6)(n-1)/((n-2)(n-3)); NULL for n < 4 or constants."""
    x = col(x)
    n = _over(F.count(x), over).cast("double")
    return F.when(n >= 4, ((n + 1) * population_kurt(x, over) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def _horner(x: Column, coefs: list[float]) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


# Rational approximation of the standard normal tail (Hart 1968, in the double-precision
# form published by G. West, "Better approximations to cumulative normal functions",
# 2005). Numerator and denominator coefficients, highest power first.
_HART_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
             112.079291497871, 221.213596169931, 220.206867912376]
_HART_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
             296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]


def normal_tail(z) -> Column:
    """P(Z > |z|) for a standard normal Z, accurate to about 1e-14."""
    a = F.abs(col(z))
    e = F.exp(-a * a / 2)
    near = e * _horner(a, _HART_NUM) / _horner(a, _HART_DEN)
    cf = a + F.lit(0.65)
    for k in (4, 3, 2, 1):
        cf = a + F.lit(float(k)) / cf
    far = e / cf / F.lit(2.506628274631)
    return F.when(a > 37, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)


def normal_cdf(z) -> Column:
    z = col(z)
    t = normal_tail(z)
    return F.when(z > 0, 1 - t).otherwise(t)


def two_sided_p(z) -> Column:
    return 2 * normal_tail(z)


def round_or_zero(value: Column, places: int = 4) -> Column:
    """Round to ``places``; a NULL (from a zero denominator) becomes 0."""
    return F.coalesce(F.round(value, places), F.lit(0.0))
