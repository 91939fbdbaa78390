"""P-values of the two-sample Kolmogorov-Smirnov statistic.

Spark computes the statistic; these finish one result row each. The exact p-value is
the share of monotone lattice paths from (0, 0) to (n1, n2) that touch a point with
``|i * n2 - j * n1| >= D`` (Hodges 1958), where ``D = d * n1 * n2`` is the integer gap
of the two empirical CDFs. The probability of having left the band is carried along
anti-diagonals ``i + j = s``: a cell is reached from its left neighbour with probability
``i / s`` and from below with ``j / s``. Each diagonal is one vectorised step, and the
recurrence only averages probabilities, so tiny p-values keep their relative precision.

The large-sample p-value is the limiting Kolmogorov series
``2 * sum((-1)^(k-1) * exp(-2 k^2 n d^2))`` at ``n = round(n1 * n2 / (n1 + n2))``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

# Both samples at most this size: exact p-value; otherwise the limiting series.
EXACT_MAX_N = 10_000


def exact_p(n1: int, n2: int, gap: int) -> float:
    """P(D >= gap / (n1 * n2)) for two samples of sizes n1, n2 from one continuous law."""
    if n1 <= 0 or n2 <= 0:
        return float("nan")
    if gap <= 0:
        return 1.0
    total = n1 + n2
    # q[i + 1] holds the exit probability of cell (i, s - i) on the latest diagonal s where
    # that cell was inside the band; cells outside the band have probability 1. The band
    # moves by less than one cell per diagonal, so after each step only its two
    # neighbours need resetting to 1.
    q = np.ones(n1 + 3)
    q[1] = 0.0
    for s in range(1, total + 1):
        lo, hi = max(0, s - n2), min(n1, s)
        # Inside means |i * total - s * n1| < gap.
        a = max(lo, (s * n1 - gap) // total + 1)
        b = min(hi, -((-(s * n1 + gap)) // total) - 1)
        if a > b:
            return 1.0
        i = np.arange(a, b + 1)
        q[a + 1 : b + 2] = (i * q[a : b + 1] + (s - i) * q[a + 1 : b + 2]) / s
        q[a] = 1.0
        q[b + 2] = 1.0
    return float(min(1.0, max(0.0, q[n1 + 1])))


def asymptotic_p(n1: int, n2: int, d: float) -> float:
    """Limiting two-sided p-value at the effective size round(n1 * n2 / (n1 + n2))."""
    if n1 <= 0 or n2 <= 0 or d is None or math.isnan(d):
        return float("nan")
    if d <= 0:
        return 1.0
    n = float(np.round(n1 * n2 / (n1 + n2)))
    x = 2.0 * n * d * d
    if x < 1.0:
        # The same law in its other form, which needs few terms where the first needs many.
        odd = np.arange(1, 20, 2, dtype=float)
        return min(1.0, max(0.0, 1.0 - 2.0 * math.sqrt(math.pi / x) * float(np.sum(np.exp(-(odd * math.pi) ** 2 / (4.0 * x)))))) if x > 0 else 1.0
    # Terms fall below 1e-300 once k^2 * x exceeds ~690.
    k = np.arange(1, math.ceil(math.sqrt(700.0 / x)) + 2, dtype=float)
    terms = np.exp(-(k * k) * x)
    signs = np.where(k % 2 == 1, 1.0, -1.0)
    p = 2.0 * float(np.sum(signs * terms))
    return min(1.0, max(0.0, p))


def method_for(n1: int, n2: int) -> str:
    return "exact" if n1 <= EXACT_MAX_N and n2 <= EXACT_MAX_N else "asymptotic"


def p_value(n1: int, n2: int, gap: int | None, d: float | None) -> float | None:
    """Exact p for small samples, the limiting series otherwise; None for empty sides.

    Only the exact form reads ``gap``, and only the series reads ``d``.
    """
    if not n1 or not n2:
        return None
    if method_for(n1, n2) == "exact":
        return None if gap is None else exact_p(int(n1), int(n2), int(gap))
    return None if d is None else asymptotic_p(int(n1), int(n2), float(d))


def p_value_series(n1: pd.Series, n2: pd.Series, gap: pd.Series, d: pd.Series) -> pd.Series:
    """Vector form for a pandas UDF: one p-value per row."""
    out = [
        p_value(a, b, None if pd.isna(g) else int(g), None if pd.isna(x) else float(x))
        if not (pd.isna(a) or pd.isna(b))
        else None
        for a, b, g, x in zip(n1, n2, gap, d)
    ]
    return pd.Series(out, dtype="float64")
