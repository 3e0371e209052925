"""Rank tests against published figures and brute-force recomputation."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions import special
from tillroll.functions.exact import mann_whitney_exact_p, wilcoxon_exact_p
from tillroll.operators import stats

# Month-one retention (%) of 24 monthly cohorts from 2009-12 to 2011-11, as published.
M1 = [35.1, 21.4, 23.3, 18.9, 19.0, 15.7, 17.4, 15.6, 20.2, 22.2, 25.7, 17.5, 9.2, 16.9, 16.0,
      18.4, 25.5, 23.4, 23.1, 20.6, 26.2, 27.0, 31.7, 14.1]
MONTHS = [dt.date(2009 + (11 + i) // 12, (11 + i) % 12 + 1, 1) for i in range(24)]


def _m1_frame(spark):
    rows = [(m, v) for m, v in zip(MONTHS, M1)][1:]  # the first cohort is left out
    return spark.createDataFrame(rows, "cohort_month date, pct double")


def test_published_month_one_mean():
    assert round(sum(M1) / len(M1), 1) == 21.0


def test_spearman_trend_matches_published(spark):
    df = _m1_frame(spark).withColumn("t", F.unix_date("cohort_month"))
    r = stats.spearman(df, "t", "pct").collect()[0]
    assert r["n"] == 23
    assert round(r["rho"], 3) == 0.283
    assert round(r["p_value"], 3) == 0.191


def test_mann_whitney_season_matches_published_exact(spark):
    df = _m1_frame(spark).withColumn("holiday", F.month("cohort_month").isin(10, 11, 12))
    r = stats.mann_whitney(df, "pct", "holiday", True).collect()[0]
    assert (r["n1"], r["n2"]) == (5, 18)
    assert round(r["p_value"], 3) == 0.691


def test_wilcoxon_exact_published():
    assert round(wilcoxon_exact_p(12, 18), 3) == 0.110


def test_chi_square_tail_published(spark):
    p = spark.range(1).select(special.chi2_upper_p(F.lit(28.74), F.lit(3)).alias("p")).first()["p"]
    assert p == pytest.approx(2.54e-06, rel=5e-3)


def _midranks(values):
    order = sorted(values)
    pos = {}
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j] == order[i]:
            j += 1
        pos[order[i]] = (i + 1 + j) / 2
        i = j
    return [pos[v] for v in values]


def _ties(values):
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    return sum(t ** 3 - t for t in counts.values())


def _sample(seed, n, groups, levels):
    rnd = random.Random(seed)
    return [(rnd.choice(groups), float(rnd.randint(0, levels))) for _ in range(n)]


def test_kruskal_wallis_matches_brute_force(spark):
    rows = _sample(1, 300, ["a", "b", "c", "d"], 25)
    r = stats.kruskal_wallis(spark.createDataFrame(rows, "g string, x double"), "x", "g").first()
    xs = [x for _, x in rows]
    ranks = _midranks(xs)
    n = len(xs)
    sums = {}
    for (g, _), rk in zip(rows, ranks):
        s, c = sums.get(g, (0.0, 0))
        sums[g] = (s + rk, c + 1)
    h = 12 / (n * (n + 1)) * sum(s * s / c for s, c in sums.values()) - 3 * (n + 1)
    h /= 1 - _ties(xs) / (n ** 3 - n)
    assert r["statistic"] == pytest.approx(h, rel=1e-10)


def test_spearman_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 9)), float(rnd.randint(0, 5))) for _ in range(200)]
    r = stats.spearman(spark.createDataFrame(rows, "x double, y double"), "x", "y").first()
    rx, ry = _midranks([a for a, _ in rows]), _midranks([b for _, b in rows])
    mx, my = sum(rx) / len(rx), sum(ry) / len(ry)
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    rho = cov / math.sqrt(sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry))
    assert r["rho"] == pytest.approx(rho, rel=1e-10)


def test_spearman_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (4.0, 2.0)], "x double, y double")
    r = stats.spearman(df, "x", "y").first()
    assert r["rho"] is None and r["p_value"] is None


def test_mann_whitney_exact_matches_enumeration():
    a, b = [1.0, 4.0, 6.0], [2.0, 3.0, 5.0, 7.0, 8.0]
    pooled = a + b
    u1 = sum(_midranks(pooled)[:3]) - 3 * 4 / 2
    big = max(u1, 15 - u1)
    count = total = 0
    for combo in itertools.combinations(range(8), 3):
        u = sum(r + 1 for r in combo) - 6
        total += 1
        count += u >= big
    assert mann_whitney_exact_p(3, 5, u1) == pytest.approx(min(1.0, 2 * count / total))


def test_levene_matches_brute_force(spark):
    rows = _sample(3, 120, ["a", "b", "c"], 40)
    r = stats.levene(spark.createDataFrame(rows, "g string, x double"), "x", "g").first()
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)

    def median(v):
        s = sorted(v)
        m = len(s) // 2
        return s[m] if len(s) % 2 else (s[m - 1] + s[m]) / 2

    z = {g: [abs(x - median(v)) for x in v] for g, v in groups.items()}
    n = len(rows)
    k = len(z)
    zbar = sum(sum(v) for v in z.values()) / n
    ssb = sum(len(v) * (sum(v) / len(v) - zbar) ** 2 for v in z.values())
    ssw = sum(sum((x - sum(v) / len(v)) ** 2 for x in v) for v in z.values())
    assert r["statistic"] == pytest.approx((n - k) / (k - 1) * ssb / ssw, rel=1e-10)


def test_dunn_pairs_brute_force(spark):
    rows = _sample(5, 150, ["a", "b", "c"], 12)
    out = {(r["group_a"], r["group_b"]): r for r in
           stats.dunn_pairs(spark.createDataFrame(rows, "g string, x double"), "x", "g").collect()}
    xs = [x for _, x in rows]
    ranks = _midranks(xs)
    n = len(xs)
    tau = _ties(xs)
    mean = {}
    for (g, _), rk in zip(rows, ranks):
        s, c = mean.get(g, (0.0, 0))
        mean[g] = (s + rk, c + 1)
    a, b = mean["a"], mean["b"]
    z = abs(a[0] / a[1] - b[0] / b[1]) / math.sqrt(
        (n * (n + 1) / 12 - tau / (12 * (n - 1))) * (1 / a[1] + 1 / b[1]))
    assert out[("a", "b")]["z"] == pytest.approx(z, rel=1e-10)
    assert out[("a", "b")]["p_adjusted"] == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2)) * 3),
                                                          rel=1e-8)


def test_wilcoxon_drops_zeros_and_ranks_absolute_differences(spark):
    pairs = [(5.0, 3.0), (2.0, 2.0), (1.0, 4.0), (7.0, 1.0), (3.0, 3.5)]
    r = stats.wilcoxon(spark.createDataFrame(pairs, "x double, y double"), "x", "y").first()
    # |d| = 2, 3, 6, 0.5 (the zero is dropped) -> ranks 2, 3, 4, 1; positive d: 2 and 6.
    assert r["n_nonzero"] == 4
    assert r["statistic"] == 4.0
    assert r["p_value"] == pytest.approx(wilcoxon_exact_p(4, 4))
