"""Special functions and distribution tails as column expressions.

``log_gamma`` is a shifted Stirling series built from built-in arithmetic, so it
stays in generated code. Tail probabilities call the Commons Math library that
ships with Spark through ``reflect``; they run only on small, already
aggregated tables of test statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_TWO_PI = 0.5 * math.log(2 * math.pi)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def log_gamma(z) -> Column:
    """ln Gamma(z) for z > 0, accurate to about 1e-12.

    Gamma(z) = Gamma(z + 7) / (z (z+1) ... (z+6)), and the Stirling series with
    four correction terms is that accurate for arguments of 7 and more.
    """
    z = _col(z).cast("double")
    w = z + 7.0
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 / 1680)))
    stirling = (w - 0.5) * F.log(w) - w + _HALF_LOG_TWO_PI + series
    shift = F.log(z * (z + 1.0) * (z + 2.0) * (z + 3.0) * (z + 4.0) * (z + 5.0) * (z + 6.0))
    return stirling - shift


def _reflect(cls: str, method: str, *args) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method),
                           *[_col(a).cast("double") for a in args]).cast("double")


def normal_two_sided_p(z) -> Column:
    """Two-sided standard-normal tail probability of ``|z|``."""
    z = _col(z)
    return F.when(z.isNotNull(), _reflect("org.apache.commons.math3.special.Erf", "erfc",
                                          F.abs(z) / math.sqrt(2.0)))


def normal_upper_p(z) -> Column:
    """Upper standard-normal tail P(Z >= z)."""
    z = _col(z)
    return F.when(z.isNotNull(), 0.5 * _reflect("org.apache.commons.math3.special.Erf", "erfc",
                                                z / math.sqrt(2.0)))


def chi2_upper_p(x, dof) -> Column:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    x, dof = _col(x), _col(dof)
    return (F.when(x.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(1.0))
            .otherwise(_reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ",
                                dof / 2.0, x / 2.0)))


def student_t_two_sided_p(t, dof) -> Column:
    """Two-sided Student t tail probability with ``dof`` degrees of freedom."""
    t, dof = _col(t), _col(dof)
    x = dof / (dof + t * t)
    return (F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double"))
            .otherwise(_reflect("org.apache.commons.math3.special.Beta", "regularizedBeta",
                                x, dof / 2.0, F.lit(0.5))))


def f_upper_p(f, dof1, dof2) -> Column:
    """Upper tail of the F distribution with (dof1, dof2) degrees of freedom."""
    f, d1, d2 = _col(f), _col(dof1), _col(dof2)
    x = d2 / (d2 + d1 * f)
    return (F.when(f.isNull() | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double"))
            .when(f <= 0, F.lit(1.0))
            .otherwise(_reflect("org.apache.commons.math3.special.Beta", "regularizedBeta",
                                x, d2 / 2.0, d1 / 2.0)))


def spearman_p(rho, n) -> Column:
    """Two-sided p of a rank correlation from t = rho * sqrt((n-2)/(1-rho^2))."""
    rho, n = _col(rho), _col(n)
    dof = n - 2
    one_minus = F.lit(1.0) - rho * rho
    t = F.when(one_minus > 0, rho * F.sqrt(dof / one_minus))
    return (F.when(rho.isNull() | (dof <= 0), F.lit(None).cast("double"))
            .when(one_minus <= 0, F.lit(0.0))
            .otherwise(student_t_two_sided_p(t, dof)))
