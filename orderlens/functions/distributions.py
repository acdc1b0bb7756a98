"""Student t and F tail probabilities and t quantiles as vectorised columns.

Spark SQL has no t or F distribution, and the regression reports need them
only on a handful of result rows, so these are Arrow-batched pandas UDFs over
a small NumPy implementation of the regularised incomplete beta function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of DLMF 8.17.22.

    It is evaluated from its tail, with twice as many terms each time until the
    value settles.
    """
    def term(k: int) -> float:
        half = k // 2
        top = -(a + half) * (a + b + half) if k % 2 else half * (b - half)
        return top * x / ((a + k - 1) * (a + k))

    terms, previous = 32, math.inf
    while True:
        value = 1.0
        for k in range(terms, 0, -1):
            value = 1.0 + term(k) / value
        if abs(value - previous) <= 1e-15 * abs(value) or terms > 100_000:
            return 1.0 / value
        terms, previous = 2 * terms, value


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not np.isfinite(t) or dof <= 0:
        return float("nan") if t is None or dof is None or dof <= 0 or np.isnan(t) else 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def t_cdf(t: float, dof: float) -> float:
    p = 0.5 * t_two_sided_p(t, dof)
    return 1.0 - p if t > 0 else p


def t_quantile(q: float, dof: float) -> float:
    """Inverse CDF of Student t by bisection (monotone, to ~1e-12)."""
    if dof is None or dof <= 0 or not 0.0 < q < 1.0:
        return float("nan")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, dof) > q:
        lo *= 2.0
    while t_cdf(hi, dof) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, dof) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or np.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    if not np.isfinite(f):
        return 0.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def _vectorised(fn, *series: pd.Series) -> pd.Series:
    out = [fn(*[None if pd.isna(v) else float(v) for v in vals]) for vals in zip(*series)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(t_two_sided_p, t, dof)


@F.pandas_udf(T.DoubleType())
def _t_q_udf(q: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(t_quantile, q, dof)


@F.pandas_udf(T.DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorised(f_upper_p, f, d1, d2)


def t_two_sided_p_col(t: Column, dof: Column) -> Column:
    return _t_p_udf(t.cast("double"), dof.cast("double"))


def t_quantile_col(q: Column, dof: Column) -> Column:
    return _t_q_udf(q.cast("double"), dof.cast("double"))


def f_upper_p_col(f: Column, d1: Column, d2: Column) -> Column:
    return _f_p_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))
