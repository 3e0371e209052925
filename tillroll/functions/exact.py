"""Exact null distributions of the small-sample rank tests.

Both are generating-function coefficients computed with NumPy; they are
evaluated as Arrow-batched pandas UDFs on tables of already aggregated test
statistics, one row per test.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mann_whitney_counts(m: int, n: int) -> np.ndarray:
    """Number of arrangements giving each U = 0..m*n for samples of sizes m and n.

    These are the coefficients of the Gaussian binomial [m+n choose m]_q,
    built as prod_{i=1..m} (1 - q^(n+i)) / (1 - q^i).
    """
    m, n = min(m, n), max(m, n)
    size = m * n + 1
    poly = np.zeros(size, dtype=float)
    poly[0] = 1.0
    for i in range(1, m + 1):
        shift = n + i
        if shift < size:
            poly[shift:] -= poly[:size - shift].copy()
        for start in range(min(i, size)):
            poly[start::i] = np.cumsum(poly[start::i])
    return poly


def mann_whitney_exact_p(n1: int, n2: int, u1: float) -> float:
    """Two-sided exact p: 2 P(U >= max(U1, U2)), capped at 1."""
    counts = mann_whitney_counts(int(n1), int(n2))
    total = counts.sum()
    big = max(u1, n1 * n2 - u1)
    upper = counts[int(round(big)):].sum() / total
    return float(min(1.0, 2.0 * upper))


def signed_rank_counts(n: int) -> np.ndarray:
    """Number of sign patterns giving each signed-rank sum 0..n(n+1)/2."""
    size = n * (n + 1) // 2 + 1
    poly = np.zeros(size, dtype=float)
    poly[0] = 1.0
    for k in range(1, n + 1):
        poly[k:] = poly[k:] + poly[:size - k].copy()
    return poly


def wilcoxon_exact_p(n: int, statistic: float) -> float:
    """Two-sided exact p of the smaller signed-rank sum: 2 P(T <= statistic), capped at 1."""
    counts = signed_rank_counts(int(n))
    lower = counts[: int(round(statistic)) + 1].sum() / counts.sum()
    return float(min(1.0, 2.0 * lower))


@F.pandas_udf(T.DoubleType())
def exact_mann_whitney_p(n1: pd.Series, n2: pd.Series, u1: pd.Series, use: pd.Series) -> pd.Series:
    out = []
    for a, b, u, flag in zip(n1, n2, u1, use):
        ok = bool(flag) and pd.notna(a) and pd.notna(b) and pd.notna(u) and min(a, b) >= 1
        out.append(mann_whitney_exact_p(int(a), int(b), float(u)) if ok else None)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def exact_wilcoxon_p(n: pd.Series, stat: pd.Series, use: pd.Series) -> pd.Series:
    out = []
    for k, s, flag in zip(n, stat, use):
        ok = bool(flag) and pd.notna(k) and pd.notna(s) and k >= 1
        out.append(wilcoxon_exact_p(int(k), float(s)) if ok else None)
    return pd.Series(out, dtype="float64")
