"""Stage invariants, revenue-chain reconciliation and headline figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config

MONEY = "decimal(38,3)"


def _checks(rows: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union one-row (v) frames into (check, violations, passed)."""
    out = None
    for name, frame in rows:
        f = frame.select(F.lit(name).alias("check"), F.col("v").cast("long").alias("violations"))
        out = f if out is None else out.unionByName(f)
    return out.withColumn("passed", F.col("violations") == 0)


def stage_invariants(rfm: DataFrame, seg: DataFrame, activity: DataFrame,
                     min_segment: int = 10) -> DataFrame:
    """Violations of the stage invariants, one row per check, never raised."""
    spark = rfm.sparkSession
    labels = spark.createDataFrame([(s,) for s in config.SEGMENTS], "segment string")
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    small = (labels.join(sizes, "segment", "left")
             .agg(F.count_if(F.coalesce(F.col("_n"), F.lit(0)) < min_segment).alias("v")))
    repeated = (activity.where(F.col("month_offset") == 0).groupBy("customer_id").count()
                .agg(F.count_if(F.col("count") > 1).alias("v")))
    return _checks([
        ("recency_below_1", rfm.agg(F.count_if(F.col("recency_days") < 1).alias("v"))),
        ("frequency_below_1", rfm.agg(F.count_if(F.col("frequency") < 1).alias("v"))),
        ("null_segment", seg.agg(F.count_if(F.col("segment").isNull()).alias("v"))),
        ("small_segment", small),
        ("customer_repeated_at_month_zero", repeated),
    ])


def reconcile_revenue_chain(txn: DataFrame, customers: DataFrame, rfm: DataFrame,
                            seg: DataFrame, cohorts: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Conservation of revenue and customers across four stage links."""
    ident = txn.where(F.col("customer_id").isNotNull()
                      & F.col("transaction_type").isin(config.SALE, config.CANCELLATION))
    t_sum = ident.agg(F.coalesce(F.sum("line_value"), F.lit(0)).alias("_a"))
    c_sum = customers.agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).alias("_b"))
    link1 = t_sum.crossJoin(c_sum).select(F.abs(F.col("_a") - F.col("_b")).cast(MONEY).alias("d"))
    link2 = (rfm.select("customer_id", "monetary")
             .join(customers.select("customer_id", "net_revenue"), "customer_id", "left")
             .agg(F.coalesce(F.sum(F.abs(F.col("monetary") - F.coalesce("net_revenue", F.lit(0)))),
                             F.lit(0)).cast(MONEY).alias("d")))
    r_agg = rfm.agg(F.coalesce(F.sum("monetary"), F.lit(0)).alias("_r"),
                    F.count(F.lit(1)).alias("_rn"))
    s_agg = seg.agg(F.coalesce(F.sum("monetary"), F.lit(0)).alias("_s"),
                    F.count(F.lit(1)).alias("_sn"),
                    F.count_distinct("customer_id").alias("_sd"))
    link3 = r_agg.crossJoin(s_agg).select(
        F.abs(F.col("_s") - F.col("_r")).cast(MONEY).alias("d"),
        ((F.col("_rn") == F.col("_sn")) & (F.col("_sn") == F.col("_sd"))).alias("counts_match"))
    with_cohort = seg.join(cohorts.select("customer_id", F.lit(True).alias("_has")),
                           "customer_id", "left")
    link4 = with_cohort.agg(
        F.abs(F.coalesce(F.sum("monetary"), F.lit(0))
              - F.coalesce(F.sum(F.when(F.col("_has"), F.col("monetary"))), F.lit(0)))
        .cast(MONEY).alias("d"),
        F.count_if(F.col("_has").isNull()).alias("missing_cohorts"))
    nb, nl = F.lit(None).cast("boolean"), F.lit(None).cast("long")
    out = (link1.select(F.lit("transactions_to_customers").alias("link"), "d",
                        nb.alias("counts_match"), nl.alias("missing_cohorts"))
           .unionByName(link2.select(F.lit("customers_to_rfm").alias("link"), "d",
                                     nb.alias("counts_match"), nl.alias("missing_cohorts")))
           .unionByName(link3.select(F.lit("rfm_to_segments").alias("link"), "d", "counts_match",
                                     nl.alias("missing_cohorts")))
           .unionByName(link4.select(F.lit("segments_to_cohorts").alias("link"), "d",
                                     nb.alias("counts_match"),
                                     F.col("missing_cohorts").cast("long"))))
    ok = ((F.col("d") < tolerance) & F.coalesce(F.col("counts_match"), F.lit(True))
          & F.coalesce(F.col("missing_cohorts") == 0, F.lit(True)))
    return out.select("link", F.col("d").alias("diff_value"), "counts_match", "missing_cohorts",
                      ok.alias("ok"))


def reconcile_clv_population(cohorts: DataFrame, cal: DataFrame, first_cohort: dt.date,
                             cutoff: dt.datetime) -> DataFrame:
    """Modelled customers are cohort customers; every excluded cohort customer is explained."""
    cut_month = dt.date(cutoff.year, cutoff.month, 1)
    subset = (cal.select("customer_id").join(cohorts, "customer_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("_outside")))
    excluded = cohorts.join(cal.select("customer_id"), "customer_id", "left_anti")
    cm = F.col("cohort_month")
    e = excluded.agg(F.count(F.lit(1)).alias("excluded_total"),
                     F.count_if(cm == F.lit(first_cohort)).alias("left_censored"),
                     F.count_if(cm > F.lit(cut_month)).alias("after_cutoff"),
                     F.count_if(cm == F.lit(cut_month)).alias("cutoff_month"))
    unexplained = (F.col("excluded_total") - F.col("left_censored") - F.col("after_cutoff")
                   - F.col("cutoff_month"))
    return e.crossJoin(subset).select(
        (F.col("_outside") == 0).alias("is_subset"), "excluded_total", "left_censored",
        "after_cutoff", "cutoff_month", unexplained.alias("unexplained"),
        ((F.col("_outside") == 0) & (unexplained == 0)).alias("ok"))


def headline_figures(lines: DataFrame, customers: DataFrame, rfm: DataFrame, seg: DataFrame,
                     risk: DataFrame) -> DataFrame:
    """The eight headline figures as (figure, value, is_money) rows."""
    raw = lines.agg(F.count(F.lit(1)).cast("double").alias("raw_rows"),
                    F.bround(F.count_if(F.col("customer_id").isNull()) * 100.0
                             / F.count(F.lit(1)), 2).alias("raw_missing_customerid_pct"))
    c = customers.agg(F.count(F.lit(1)).cast("double").alias("customers_total"))
    r = rfm.agg(F.count(F.lit(1)).cast("double").alias("rfm_valid_population"),
                F.bround(F.sum("monetary").cast("double"), 2).alias("total_historical_revenue"))
    s = seg.agg(F.count_distinct("segment").cast("double").alias("segments_count"),
                F.count_if(F.col("segment") == "Champions").cast("double").alias("champions_count"))
    k = risk.select(F.bround("revenue_at_risk_winsorized", 2).alias("revenue_at_risk_winsorized"))
    row = raw.crossJoin(c).crossJoin(r).crossJoin(s).crossJoin(k)
    figures = [("raw_rows", False), ("raw_missing_customerid_pct", True),
               ("customers_total", False), ("rfm_valid_population", False),
               ("segments_count", False), ("champions_count", False),
               ("total_historical_revenue", True), ("revenue_at_risk_winsorized", True)]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("figure"), F.col(n).cast("double").alias("value"),
                 F.lit(m).alias("is_money")) for n, m in figures])).alias("_f")).select("_f.*")


def compare_figures(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Flag drift: money within 0.01, counts exactly."""
    j = (expected.select("figure", F.col("value").alias("expected"), "is_money")
         .join(actual.select("figure", F.col("value").alias("actual")), "figure", "full"))
    diff = F.abs(F.col("actual") - F.col("expected"))
    ok = F.when(F.col("is_money"), diff < 0.01).otherwise(F.col("actual") == F.col("expected"))
    return j.select("figure", "expected", "actual", diff.alias("drift"),
                    F.coalesce(ok, F.lit(False)).alias("ok"))


DOCUMENT_TOTALS = ("overview struct<total_customers:double,total_revenue:double>, "
                   "segments array<struct<customers:bigint>>")


def document_totals(document: DataFrame) -> DataFrame:
    """One row of a dashboard document's totals: customers, revenue and segment_customers.

    ``document`` is its JSON text, a row per line. What can't be read is null.
    """
    parsed = F.from_json("value", DOCUMENT_TOTALS)
    summed = F.aggregate(F.col("d.segments.customers"), F.lit(0).cast("long"), lambda a, n: a + n)
    return document.select(parsed.alias("d")).agg(
        F.max("d.overview.total_customers").alias("customers"),
        F.max("d.overview.total_revenue").alias("revenue"),
        F.max(summed).cast("double").alias("segment_customers"))


def full_chain(revenue: DataFrame, rfm: DataFrame, seg: DataFrame, population: DataFrame,
               totals: DataFrame) -> DataFrame:
    """The six links in order: step, link, diff_value, diff_count and ok.

    ``revenue`` and ``population`` come from the two reconciliations above,
    ``totals`` from ``document_totals``.
    """
    steps = ["transactions_to_customers", "customers_to_rfm", "rfm_to_segments",
             "segments_to_cohorts"]
    counts = rfm.agg(F.count("*").alias("_rfm")).crossJoin(
        seg.agg(F.count_distinct("customer_id").alias("_seg")))
    count = F.when(F.col("link") == steps[2], F.abs(F.col("_rfm") - F.col("_seg"))) \
        .when(F.col("link") == steps[3], F.col("missing_cohorts"))
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("link")).cast("int")
    first = revenue.crossJoin(counts).select(
        step.alias("step"), "link", F.col("diff_value").cast(MONEY).alias("diff_value"),
        count.cast("long").alias("diff_count"), "ok")
    fifth = population.select(
        F.lit(5).alias("step"), F.lit("cohorts_to_clv").alias("link"),
        F.lit(None).cast(MONEY).alias("diff_value"),
        F.col("unexplained").cast("long").alias("diff_count"), "ok")
    table = seg.agg(F.count("*").alias("_n"),
                    F.coalesce(F.sum("monetary"), F.lit(0)).alias("_sum"))
    value = F.abs(F.round(F.col("revenue").cast(MONEY), 2) - F.round("_sum", 2)).cast(MONEY)
    missing = F.abs(F.col("customers") - F.col("_n")).cast("long")
    last = totals.crossJoin(table).select(
        F.lit(6).alias("step"), F.lit("tables_to_dashboard").alias("link"),
        value.alias("diff_value"), missing.alias("diff_count"),
        F.coalesce((missing == 0) & (value < 1.0), F.lit(False)).alias("ok"))
    return first.unionByName(fifth).unionByName(last).coalesce(1).orderBy("step")
