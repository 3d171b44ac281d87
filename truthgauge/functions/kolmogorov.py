"""Two-sided one-sample Kolmogorov-Smirnov p-values.

Per-group helper: it sees one (n, d) pair per group, never the data. The exact
distribution uses Marsaglia, Tsang and Wang (2003), "Evaluating Kolmogorov's
distribution", with the closed forms of Ruben and Gambino at the two ends and
Smirnov's one-sided sum where the p-value is tiny; above ``EXACT_MAX_N`` values
the asymptotic Kolmogorov series is used.
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_MAX_N = 10_000


def _matrix_power_scaled(h: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """h**n as (matrix, base-10 exponent), rescaling to avoid overflow."""
    result = np.eye(h.shape[0])
    r_exp = 0
    base = h.copy()
    b_exp = 0
    while n > 0:
        if n & 1:
            result = result @ base
            r_exp += b_exp
            big = abs(result).max()
            if big > 1e140:
                result /= 1e140
                r_exp += 140
        n >>= 1
        if n:
            base = base @ base
            b_exp *= 2
            big = abs(base).max()
            if big > 1e140:
                base /= 1e140
                b_exp += 140
    return result, r_exp


def _mtw_cdf(n: int, d: float) -> float:
    k = int(n * d) + 1
    m = 2 * k - 1
    h = k - n * d
    i = np.arange(m)[:, None]
    j = np.arange(m)[None, :]
    diff = i - j + 1
    mat = np.where(diff >= 0, 1.0, 0.0)
    powers = h ** np.arange(1, m + 1)
    mat[:, 0] -= powers
    mat[m - 1, :] -= powers[::-1]
    if 2 * h - 1 > 0:
        mat[m - 1, 0] += (2 * h - 1) ** m
    inv_fact = np.array([math.exp(-math.lgamma(v + 1)) for v in range(m + 1)])
    mat = np.where(diff > 0, mat * inv_fact[np.clip(diff, 0, m)], mat)
    q, e = _matrix_power_scaled(mat, n)
    s = q[k - 1, k - 1]
    for step in range(1, n + 1):
        s = s * step / n
        if s < 1e-140:
            s *= 1e140
            e -= 140
    return float(s * 10.0 ** e)


def _smirnov_upper(n: int, d: float) -> float:
    """Exact P(D+ >= d), Birnbaum and Tingey's sum, in log space."""
    total = 0.0
    last = int(math.floor(n * (1.0 - d)))
    for j in range(last + 1):
        a = 1.0 - d - j / n
        b = d + j / n
        if a <= 0 or b <= 0:
            continue
        log_term = (math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                    + (n - j) * math.log(a) + (j - 1) * math.log(b))
        total += math.exp(log_term)
    return min(1.0, d * total)


def kolmogorov_asymptotic_sf(x: float) -> float:
    """P(sqrt(n) D > x) in the limit: 2 * sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    if x <= 0:
        return 1.0
    if x < 0.2:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = math.exp(-2.0 * k * k * x * x)
        total += term if k % 2 else -term
        if term < 1e-17:
            break
    return min(1.0, max(0.0, 2.0 * total))


def ks_pvalue(n: int, d: float) -> float | None:
    """Two-sided p-value of the statistic ``d`` for ``n`` values."""
    if n is None or d is None or n < 1 or math.isnan(d):
        return None
    n = int(n)
    if d >= 1.0:
        return 0.0
    if d <= 0.5 / n:
        return 1.0
    if n > EXACT_MAX_N:
        return kolmogorov_asymptotic_sf(math.sqrt(n) * d)
    if d <= 1.0 / n:
        cdf = math.exp(math.lgamma(n + 1) + n * math.log(2.0 * d - 1.0 / n))
        return min(1.0, max(0.0, 1.0 - cdf))
    if d >= 1.0 - 1.0 / n:
        return 2.0 * (1.0 - d) ** n
    if n * d * d >= 18.0:
        return min(1.0, 2.0 * _smirnov_upper(n, d))
    return min(1.0, max(0.0, 1.0 - _mtw_cdf(n, d)))


@F.pandas_udf(T.DoubleType())
def ks_pvalue_udf(n: pd.Series, d: pd.Series) -> pd.Series:
    """``ks_pvalue`` over one row per group (Arrow batches)."""
    out = [None if (pd.isna(a) or pd.isna(b)) else ks_pvalue(int(a), float(b))
           for a, b in zip(n, d)]
    return pd.Series(out, dtype="float64")
