"""Lifetime-value scoring and fitting."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tests.lines import frame, line
from tillroll.config import PUBLISHED_CLV, Calendar
from tillroll.operators import clv
from tillroll.operators.transactions import classify_transactions
from tillroll.plans import clv as clv_jobs
from tillroll.session import stage_path


def test_golden_vectors(spark):
    cal = spark.createDataFrame(
        [(1, 1, 97, 170, 21535.90), (2, 0, 0, 100, 0.0), (3, 5, 300, 400, 250.0),
         (4, 200, 540, 545, 500.0)],
        "customer_id long, frequency_cal long, recency_cal long, T_cal long, monetary_value_cal double")
    got = {r["customer_id"]: r for r in clv.score_clv(cal).collect()}
    assert got[1]["prob_alive"] == pytest.approx(0.890184, abs=1e-6)
    assert got[1]["predicted_purchases_bgnbd"] == pytest.approx(0.914816, abs=1e-6)
    assert got[1]["predicted_avg_value_ggf"] == pytest.approx(10761.9567, abs=1e-4)
    assert got[1]["predicted_clv_bgnbd_ggf"] == pytest.approx(9845.21, abs=5e-3)
    assert got[2]["prob_alive"] == 1.0 and got[2]["predicted_clv_bgnbd_ggf"] is None
    assert got[2]["predicted_purchases_bgnbd"] == pytest.approx(0.592110, abs=1e-6)
    assert got[3]["predicted_clv_bgnbd_ggf"] == pytest.approx(439.53, abs=5e-3)
    assert got[4]["predicted_purchases_bgnbd"] == pytest.approx(48.873349, abs=1e-5)
    assert got[4]["predicted_clv_bgnbd_ggf"] == pytest.approx(24407.78, abs=5e-3)


def test_calibration_counts_days_and_respects_the_cutoff_time(spark):
    cal_end = Calendar().calibration_end
    rows = [
        line("1", "10001", 1, "2011-01-10 09:00", 10, 1),
        line("2", "10001", 1, "2011-01-10 15:00", 30, 1),   # same day: one purchase day
        line("3", "10001", 2, "2011-03-01 09:00", 5, 1),
        line("4", "10001", 1, "2011-06-30 13:03", 7, 2),    # first sale after the cutoff time
        line("5", "10001", 1, "2011-08-01 10:00", 4, 1),    # holdout
    ]
    sales = classify_transactions(frame(spark, rows))
    got = {r["customer_id"]: r for r in clv.calibration_holdout(sales).collect()}
    assert set(got) == {1}
    r = got[1]
    assert (r["frequency_cal"], r["recency_cal"]) == (1, 50)
    assert r["T_cal"] == (cal_end.date() - dt.date(2011, 1, 10)).days
    assert r["monetary_value_cal"] == 10.0
    assert r["frequency_holdout"] == 1 and r["monetary_value_holdout"] == 4.0


def _nelder_mead(f, x0, iters=40000):
    n = len(x0)
    pts = [np.array(x0, float)] + [np.array(x0, float) + 0.5 * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts, vals = [pts[i] for i in order], [vals[i] for i in order]
        c = np.mean(pts[:-1], axis=0)
        xr = c + (c - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = c + 2 * (c - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = c + 0.5 * (pts[-1] - c)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [f(p) for p in pts]
        if max(vals) - min(vals) < 1e-12:
            break
    return np.exp(pts[int(np.argmin(vals))])


def _synthetic(seed=3, n=1500, r=0.8, alpha=40.0, a=0.6, b=3.0, p=3.0, q=4.0, gamma=300.0):
    """Customers drawn from the two models themselves, so an interior maximum exists."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        big_t = float(rng.integers(60, 540))
        lam = rng.gamma(r, 1.0 / alpha)
        drop = rng.beta(a, b)
        t, x, t_x = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam)
            if t > big_t:
                break
            x, t_x = x + 1, t
            if rng.random() < drop:
                break
        x_rep = max(x - 1, 0)
        nu = rng.gamma(q, 1.0 / gamma)
        m = float(np.mean(rng.gamma(p, 1.0 / nu, size=x_rep))) if x_rep > 0 else 0.0
        rows.append((i, x_rep, int(round(t_x)) if x_rep > 0 else 0, int(big_t), m))
    return rows


def test_series_converges_for_a_small_alpha(spark):
    # With alpha near 0 and a new customer the series needs far more terms than usual.
    from pyspark.sql import functions as F

    from tillroll.functions.clv import hyp2f1
    a, b, c = 0.3, -0.7, 3.8
    z = 162 / (162 + 0.05)
    term = total = 1.0
    for k in range(400_000):
        term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total += term
    got = spark.range(1).select(hyp2f1(*(F.lit(v) for v in (a, b, c, z)))).first()[0]
    assert got == pytest.approx(total, rel=1e-12)


def test_dates_follow_the_lines(spark):
    from tillroll.config import DEFAULT_CALENDAR, calendar_of
    derived = calendar_of(dt.datetime(2009, 12, 1, 9), dt.datetime(2011, 12, 9, 12, 50))
    assert (derived.first_cohort, derived.observation_end, derived.calibration_end) == (
        DEFAULT_CALENDAR.first_cohort, DEFAULT_CALENDAR.observation_end,
        DEFAULT_CALENDAR.calibration_end)
    assert derived.quarter_cutoffs[1:] == DEFAULT_CALENDAR.quarter_cutoffs


def test_forecast_values_one_time_buyers_by_their_only_purchase_day(spark):
    rows = [line("1", "10001", 1, "2010-01-31 10:00", 5, 1),   # first month: real start unknown
            line("2", "10001", 2, "2010-03-01 09:00", 10, 2),  # one day, two invoices
            line("3", "10001", 1, "2010-03-01 18:00", 7, 2),
            line("4", "10001", 1, "2010-03-01 09:00", 50, 3),
            line("5", "10001", 3, "2010-04-10 09:00", 20, 3),
            line("C6", "10001", -3, "2010-04-20 23:30", 20, 4)]
    sales = clv.identified_sales(classify_transactions(frame(spark, rows)))
    found = {r["customer_id"]: r for r in clv.forecast_value(
        sales, PUBLISHED_CLV, dt.datetime(2010, 1, 31, 10), dt.datetime(2010, 4, 20, 23, 30)).collect()}
    assert set(found) == {2, 3}
    once, twice = found[2], found[3]
    assert (once["frequency"], once["recency"], once["age"], once["repeat_value"]) == (0, 0, 50, 0.0)
    assert (once["prob_alive"], once["expected_value"]) == (1.0, 27.0)
    assert once["predicted_clv"] == pytest.approx(27 * once["predicted_purchases"])
    assert once["clv_coverage"] == "approximated_single_purchase"
    assert (twice["frequency"], twice["recency"], twice["age"], twice["repeat_value"]) == (1, 40, 50, 60.0)
    p = PUBLISHED_CLV
    assert twice["expected_value"] == pytest.approx(p.p * (p.v + 60) / (p.p + p.q - 1))
    assert twice["clv_coverage"] == "full_bgnbd_gammagamma"


def test_forecast_uses_stored_parameters_and_keeps_its_result(spark, sf0001, scratch_dir):
    spark.conf.set("tillroll.stage.dir", scratch_dir)
    try:
        found = clv_jobs.forecast_customer_value(spark, sf0001).toPandas().set_index("customer_id")
        assert found["predicted_clv"].notna().all() and found.index.is_unique
        assert spark.read.parquet(stage_path(spark, sf0001, "customer_forecast")).count() == len(found)
        parameters = stage_path(spark, sf0001, "clv_parameters")
        rows = spark.read.parquet(parameters)
        failed = spark.createDataFrame(
            [{**r.asDict(), "converged": False} for r in rows.collect()], rows.schema)
        failed.write.mode("overwrite").parquet(parameters)
        with pytest.raises(RuntimeError, match="did not converge"):
            clv_jobs.forecast_customer_value(spark, sf0001)
    finally:
        spark.conf.unset("tillroll.stage.dir")
