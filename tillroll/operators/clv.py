"""Calibration and holdout summaries, lifetime-value scoring and validation tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.config import Calendar, ClvParams
from tillroll.functions.clv import expected_order_value, expected_purchases, probability_alive
from tillroll.functions.rules import is_type, timestamp_literal


def identified_sales(txn: DataFrame) -> DataFrame:
    """Sale lines that carry a customer."""
    return txn.where(is_type(config.SALE) & F.col("customer_id").isNotNull())


def purchase_summary(sales: DataFrame, calendar: Calendar = config.DEFAULT_CALENDAR) -> DataFrame:
    """Per-customer purchase-day summaries before the cutoff and in the holdout window.

    ``sales`` are the identified sale lines. Customers of the left-censored
    first cohort (first sale in ``calendar.first_cohort``) are left out; the
    cohort comes from the same per-day aggregate, so no line is joined to a
    customer table. Lines compare by timestamp, so later hours of the cutoff
    day fall in the holdout. Purchases are counted in days: ``frequency_cal``
    is purchase days minus one and ``monetary_value_cal`` the mean day value
    after the first day, whose own value is ``first_day_value``.
    """
    c = timestamp_literal(calendar.calibration_end)
    o = timestamp_literal(calendar.observation_end)
    period = F.when(F.col("invoice_ts") <= c, F.lit("cal")) \
              .when(F.col("invoice_ts") <= o, F.lit("hold")).otherwise(F.lit("later"))
    daily = (sales.withColumn("_period", period)
             .groupBy("customer_id", F.to_date("invoice_ts").alias("_day"), "_period")
             .agg(F.sum("line_value").alias("_v"), F.count(F.lit(1)).alias("_lines")))
    cal = F.col("_period") == "cal"
    hold = F.col("_period") == "hold"
    per = daily.groupBy("customer_id").agg(
        F.min("_day").alias("_first_any"),
        F.count_if(cal).alias("_days"),
        F.min(F.when(cal, F.col("_day"))).alias("_first"),
        F.max(F.when(cal, F.col("_day"))).alias("_last"),
        F.sum(F.when(cal, F.col("_v"))).alias("_cal_sum"),
        F.min_by(F.when(cal, F.col("_v")), F.when(cal, F.col("_day"))).alias("_first_v"),
        F.count_if(hold).alias("_hold_days"),
        F.sum(F.when(hold, F.col("_v"))).alias("_hold_sum"),
        F.sum(F.when(hold, F.col("_lines"))).alias("_hold_lines"))
    cal_date = F.lit(calendar.calibration_end.date())
    x = (F.col("_days") - 1).cast("long")
    m_cal = F.when(x > 0, (F.col("_cal_sum") - F.col("_first_v")).cast("double") / x) \
             .otherwise(F.lit(0.0))
    m_hold = F.when(F.col("_hold_lines") > 0,
                    F.col("_hold_sum").cast("double") / F.col("_hold_lines")).otherwise(F.lit(0.0))
    duration = (calendar.observation_end - calendar.calibration_end).days
    first_cohort = F.lit(calendar.first_cohort).cast("date")
    return (per.where((F.col("_days") > 0)
                      & (F.trunc("_first_any", "month") != first_cohort))
            .select("customer_id", x.alias("frequency_cal"),
                    F.datediff("_last", "_first").cast("long").alias("recency_cal"),
                    F.datediff(cal_date, "_first").cast("long").alias("T_cal"),
                    m_cal.alias("monetary_value_cal"),
                    F.col("_hold_days").cast("long").alias("frequency_holdout"),
                    m_hold.alias("monetary_value_holdout"),
                    F.lit(duration).cast("long").alias("duration_holdout"),
                    F.col("_first_v").cast("double").alias("first_day_value")))


def calibration_holdout(sales: DataFrame, calendar: Calendar = config.DEFAULT_CALENDAR) -> DataFrame:
    """The purchase summaries that the lifetime-value models are fitted and checked on."""
    return purchase_summary(sales, calendar).drop("first_day_value")


def forecast_value(sales: DataFrame, params: ClvParams, earliest: dt.datetime, latest: dt.datetime,
                   horizon: int = 162) -> DataFrame:
    """Purchases and spend expected within ``horizon`` days after ``latest``, per customer.

    ``earliest`` and ``latest`` are the first and last timestamp of any line. Repeat
    buyers are valued by the spend model. It says nothing about customers with a
    single purchase day, who are expected to spend as much as on that day.
    """
    end = dt.datetime.combine(latest.date(), dt.time.max)
    calendar = replace(config.DEFAULT_CALENDAR, calibration_end=end, observation_end=end,
                       first_cohort=earliest.date().replace(day=1))
    scored = score_clv(purchase_summary(sales, calendar), params, horizon)
    repeat = F.col("frequency_cal") > 0
    value = F.when(repeat, F.col("predicted_avg_value_ggf")).otherwise(F.col("first_day_value"))
    return scored.select(
        "customer_id", F.col("frequency_cal").alias("frequency"),
        F.col("recency_cal").alias("recency"), F.col("T_cal").alias("age"),
        F.col("monetary_value_cal").alias("repeat_value"), "prob_alive",
        F.col("predicted_purchases_bgnbd").alias("predicted_purchases"),
        value.alias("expected_value"),
        (F.col("predicted_purchases_bgnbd") * value).alias("predicted_clv"),
        F.when(repeat, "full_bgnbd_gammagamma").otherwise("approximated_single_purchase")
        .alias("clv_coverage"))


def score_clv(cal: DataFrame, params: ClvParams = config.PUBLISHED_CLV,
              horizon: int = 162) -> DataFrame:
    """Probability alive, expected purchases and spend, and predicted value per customer."""
    x, tx, tt, m = "frequency_cal", "recency_cal", "T_cal", "monetary_value_cal"
    purchases = expected_purchases(x, tx, tt, horizon, params.r, params.alpha, params.a, params.b)
    value = expected_order_value(x, m, params.p, params.q, params.v)
    return cal.withColumns({
        "prob_alive": probability_alive(x, tx, tt, params.r, params.alpha, params.a, params.b),
        "predicted_purchases_bgnbd": purchases,
        "predicted_avg_value_ggf": value,
    }).withColumn("predicted_clv_bgnbd_ggf",
                  F.when(F.col(x) > 0, F.col("predicted_purchases_bgnbd")
                         * F.col("predicted_avg_value_ggf")))


def baseline_clv(cal: DataFrame, horizon: int = 162) -> DataFrame:
    """Naive value: calibration purchase rate x horizon x repeat-day spend."""
    x, big_t = F.col("frequency_cal"), F.col("T_cal")
    return cal.withColumn("baseline_clv", F.when(
        (x != 0) & (big_t != 0),
        x.cast("double") / big_t * float(horizon) * F.col("monetary_value_cal")))


def holdout_actuals(sales: DataFrame, cal: DataFrame,
                    calendar: Calendar = config.DEFAULT_CALENDAR) -> DataFrame:
    """Distinct invoices and revenue in the holdout window per calibration customer, 0 if none.

    Lines are aggregated per customer first; only the customer-level result
    meets the calibration table.
    """
    c = timestamp_literal(calendar.calibration_end)
    o = timestamp_literal(calendar.observation_end)
    hold = (sales.where((F.col("invoice_ts") > c) & (F.col("invoice_ts") <= o))
            .groupBy("customer_id")
            .agg(F.count_distinct("invoice").alias("_orders"), F.sum("line_value").alias("_rev")))
    return (cal.select("customer_id").join(hold, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("_orders", F.lit(0)).cast("long").alias("actual_holdout_orders"),
                    F.coalesce("_rev", F.lit(0)).cast("decimal(38,3)")
                    .alias("actual_holdout_revenue")))
