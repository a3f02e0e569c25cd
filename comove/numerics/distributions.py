"""Engle-Granger and F-distribution tail probabilities for the pairwise statistical tests."""

from __future__ import annotations

import math
from itertools import count

# MacKinnon (1994): response surface of the Engle-Granger statistic for two series and a constant.
# Polynomial coefficients in ascending order, the cutoff between the two polynomials, and the fitted range.
_SMALL_P_POLYNOMIAL = (2.92, 1.5012, 0.039796)
_LARGE_P_POLYNOMIAL = (2.1945, 0.64695, -0.29198, -0.042377)
_BRANCH_POINT = -2.62
_LOWEST_STATISTIC = -18.86
_HIGHEST_STATISTIC = 0.92


def engle_granger_p_value(stat: float) -> float:
    """Return the lower-tail p-value of ``stat`` under the null hypothesis of no cointegration."""
    if stat < _LOWEST_STATISTIC:
        return 0.0
    if stat > _HIGHEST_STATISTIC:
        return 1.0
    polynomial = _SMALL_P_POLYNOMIAL if stat <= _BRANCH_POINT else _LARGE_P_POLYNOMIAL
    z = sum(coefficient * stat**power for power, coefficient in enumerate(polynomial))
    return math.erfc(-z / math.sqrt(2)) / 2


def f_upper_tail(f_stat: float, numerator_df: int, denominator_df: int) -> float:
    """Return the probability that an F-distributed variable exceeds ``f_stat``."""
    odds = numerator_df * f_stat / denominator_df
    if odds < 1e-300:
        return 1.0
    a, b = denominator_df / 2, numerator_df / 2
    if odds > (b + 1) / (a + 1):
        return _incomplete_beta(a, b, odds)
    return 1 - _incomplete_beta(b, a, 1 / odds)


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularized incomplete beta function at ``1 / (1 + odds)`` by continued fraction (DLMF 8.17.22)."""
    x = 1 / (1 + odds)
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        term = (
            x
            * (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            / ((a + step - 1) * (a + step))
        )
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        fraction *= lentz_c * lentz_d
        if not abs(lentz_c * lentz_d - 1) > 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(odds) - b * math.log1p(1 / odds) - log_beta) / (
        a * fraction
    )
