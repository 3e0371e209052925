"""Closed forms of the BG/NBD purchase model and the Gamma-Gamma spend model.

These are column expressions evaluated per customer inside Spark; parameters
are plain floats or columns (when many parameter points are evaluated in one
job during fitting).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.special import log_gamma


def _c(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


def bgnbd_log_likelihood(x, t_x, big_t, r, alpha, a, b) -> Column:
    """Per-customer BG/NBD log-likelihood, with a log-sum-exp for the bracket."""
    x, t_x, big_t = _c(x).cast("double"), _c(t_x).cast("double"), _c(big_t).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    gamma_part = (log_gamma(r + x) - log_gamma(r) + r * F.log(alpha) + log_gamma(a + b)
                  + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x))
    first = -(r + x) * F.log(alpha + big_t)
    second = F.log(a) - F.log(F.greatest(b + x - 1.0, F.lit(1e-300))) - (r + x) * F.log(alpha + t_x)
    hi = F.greatest(first, second)
    lo = F.least(first, second)
    bracket = F.when(x > 0, hi + F.log1p(F.exp(lo - hi))).otherwise(first)
    return gamma_part + bracket


def gamma_gamma_log_likelihood(x, m, p, q, v) -> Column:
    """Per-customer Gamma-Gamma log-likelihood of mean spend ``m`` over ``x`` purchases."""
    x, m = _c(x).cast("double"), _c(m).cast("double")
    p, q, v = _c(p), _c(q), _c(v)
    px = p * x
    return (log_gamma(px + q) - log_gamma(px) - log_gamma(q) + q * F.log(v)
            + (px - 1.0) * F.log(m) + px * F.log(x) - (px + q) * F.log(x * m + v))


def probability_alive(x, t_x, big_t, r, alpha, a, b) -> Column:
    """P(still active) = 1 / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+t_x))^(r+x))."""
    x, t_x, big_t = _c(x).cast("double"), _c(t_x).cast("double"), _c(big_t).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    log_term = (F.log(a) - F.log(F.greatest(b + x - 1.0, F.lit(1e-300)))
                + (r + x) * (F.log(alpha + big_t) - F.log(alpha + t_x)))
    return F.when(x > 0, 1.0 / (1.0 + F.exp(log_term))).otherwise(F.lit(1.0))


# Terms below this share of the sum can't change a double any more.
_NEGLIGIBLE = 1e-17


def hyp2f1(a_: Column, b_: Column, c_: Column, z: Column) -> Column:
    """Gauss hypergeometric series sum_k (a)_k (b)_k / ((c)_k k!) z^k for 0 <= z < 1.

    Each row sums as many terms as its own z needs: they fall at least as fast
    as z^k once k exceeds a few dozen, as a_ + b_ < c_ + 1 here.
    """
    init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    needed = F.when(z > 0, F.ceil(F.lit(math.log(_NEGLIGIBLE)) / F.log(z)) + 50).otherwise(0)

    def step(acc, k):
        kd = k.cast("double")
        term = acc["term"] * (a_ + kd) * (b_ + kd) / ((c_ + kd) * (kd + 1.0)) * z
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), needed.cast("long")), init, step,
                       lambda acc: acc["total"])


def expected_purchases(x, t_x, big_t, horizon: float, r: float, alpha: float, a: float,
                       b: float) -> Column:
    """Expected purchases in the next ``horizon`` days, conditional on the history.

    Uses the Euler transform (1-z)^(r+x) 2F1(r+x, b+x; a+b+x-1; z) =
    (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z), whose series converges fast for
    any number of purchases.
    """
    xc, tx, tt = _c(x).cast("double"), _c(t_x).cast("double"), _c(big_t).cast("double")
    z = F.lit(float(horizon)) / (F.lit(alpha) + tt + F.lit(float(horizon)))
    c_ = F.lit(a + b - 1.0) + xc
    f = hyp2f1(F.lit(a + b - 1.0 - r), F.lit(a - 1.0), c_, z)
    bracket = 1.0 - F.pow(1.0 - z, F.lit(a - 1.0)) * f
    lead = (F.lit(a + b - 1.0) + xc) / F.lit(a - 1.0)
    return probability_alive(xc, tx, tt, r, alpha, a, b) * lead * bracket


def expected_order_value(x, m, p: float, q: float, v: float) -> Column:
    """Gamma-Gamma conditional mean spend p (v + x m) / (p x + q - 1); null when x = 0."""
    x, m = _c(x).cast("double"), _c(m).cast("double")
    return F.when(x > 0, F.lit(p) * (F.lit(v) + x * m) / (F.lit(p) * x + F.lit(q - 1.0)))
