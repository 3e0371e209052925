"""Cohort and retention jobs.

Tables from the retention matrix onwards have one row per cohort and month
offset, bounded by the length of the history in months, so the small-sample
tests here run on tiny inputs whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.config import DEFAULT_CALENDAR, Calendar
from tillroll.functions.rules import month_start
from tillroll.operators import cohorts as coh_ops
from tillroll.operators import stats
from tillroll.plans import stages


def _first(calendar: Calendar) -> Column:
    """The left-censored first cohort month."""
    return F.lit(calendar.first_cohort).cast("date")


def _one_row_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a possibly empty one-row result to a one-row summary."""
    return left.join(right, on=F.lit(True), how="left")


def cohort_monthly_activity(spark: SparkSession, data_dir: str,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return stages.Chain(spark, data_dir, calendar).activity


def retention_matrix(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return stages.Chain(spark, data_dir, calendar).retention


def retention_matrix_wide(spark: SparkSession, data_dir: str,
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return coh_ops.retention_wide(stages.Chain(spark, data_dir, calendar).retention)


def retention_check(spark: SparkSession, data_dir: str,
                    calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    activity = stages.materialize(chain.activity)
    cohorts = chain.cohorts
    matrix = coh_ops.retention_matrix(activity, cohorts, chain.last_month)
    return coh_ops.retention_check(chain.classified, activity, cohorts, matrix)


def retention_curves(spark: SparkSession, data_dir: str,
                     cohorts=DEFAULT_CALENDAR.curve_cohorts,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return coh_ops.retention_curves(stages.Chain(spark, data_dir, calendar).retention, cohorts,
                                    calendar.first_cohort)


def retention_milestones(spark: SparkSession, data_dir: str, offsets=(1, 3, 6, 12),
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Unweighted mean and median retention over all observable cohorts at chosen offsets."""
    m = stages.Chain(spark, data_dir, calendar).retention.where(F.col("retention_pct").isNotNull())
    per = m.groupBy("month_offset").agg(F.count(F.lit(1)).alias("cohorts_observed"),
                                        F.avg("retention_pct").alias("mean_retention_pct"),
                                        F.median("retention_pct").alias("median_retention_pct"))
    wanted = spark.createDataFrame([(o,) for o in offsets], "month_offset int")
    return (wanted.join(per, "month_offset", "left")
            .select("month_offset",
                    F.coalesce("cohorts_observed", F.lit(0)).cast("long").alias("cohorts_observed"),
                    "mean_retention_pct", F.col("median_retention_pct").cast("double")
                    .alias("median_retention_pct")))


def _m1(chain: stages.Chain) -> DataFrame:
    return (chain.retention
            .where((F.col("month_offset") == 1) & F.col("retention_pct").isNotNull()
                   & (F.col("cohort_month") != _first(chain.calendar))))


def early_retention_drop(spark: SparkSession, data_dir: str,
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    m1 = _m1(stages.Chain(spark, data_dir, calendar))
    return m1.agg(F.count(F.lit(1)).alias("n_cohorts"), F.avg("retention_pct").alias("mean_m1"),
                  F.median("retention_pct").cast("double").alias("median_m1"),
                  F.min("retention_pct").alias("min_m1"), F.max("retention_pct").alias("max_m1"),
                  (F.lit(100.0) - F.avg("retention_pct")).alias("avg_drop_pts"))


def retention_decay_test(spark: SparkSession, data_dir: str, early: int = 1,
                         late: int = 12,
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Paired Wilcoxon signed-rank test of early against late retention across cohorts."""
    m = stages.Chain(spark, data_dir, calendar).retention.where(F.col("cohort_month") != _first(calendar))
    pairs = (m.where(F.col("month_offset").isin(early, late))
             .groupBy("cohort_month")
             .agg(F.max(F.when(F.col("month_offset") == early, F.col("retention_pct"))).alias("_e"),
                  F.max(F.when(F.col("month_offset") == late, F.col("retention_pct"))).alias("_l"))
             .where(F.col("_e").isNotNull() & F.col("_l").isNotNull()))
    summary = pairs.agg(F.count(F.lit(1)).alias("n_cohorts"), F.avg("_e").alias("mean_m1"),
                        F.avg("_l").alias("mean_m12"))
    test = stats.wilcoxon(pairs, "_e", "_l").select("statistic", "p_value")
    return (_one_row_left(summary, test)
            .withColumn("significant", F.col("p_value") < 0.05))


def retention_trend_test(spark: SparkSession, data_dir: str, offsets=(1, 3),
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Spearman correlation of cohort start month with retention at chosen offsets."""
    m = (stages.Chain(spark, data_dir, calendar).retention
         .where(F.col("month_offset").isin(*offsets) & F.col("retention_pct").isNotNull()
                & (F.col("cohort_month") != _first(calendar)))
         .withColumn("_month", F.unix_date("cohort_month")))
    res = stats.spearman(m, "_month", "retention_pct", by=["month_offset"])
    wanted = spark.createDataFrame([(o,) for o in offsets], "month_offset int")
    return (wanted.join(res, "month_offset", "left")
            .select("month_offset", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("rho").alias("spearman_rho"), "p_value",
                    (F.col("p_value") < 0.05).alias("significant")))


def retention_season_test(spark: SparkSession, data_dir: str, months=(10, 11, 12),
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Mann-Whitney test of month-one retention, holiday-season cohorts against the rest."""
    m1 = _m1(stages.Chain(spark, data_dir, calendar)).withColumn(
        "_holiday", F.month("cohort_month").isin(*months))
    summary = m1.agg(
        F.count_if(F.col("_holiday")).alias("n_holiday"),
        F.avg(F.when(F.col("_holiday"), F.col("retention_pct"))).alias("mean_holiday"),
        F.count_if(~F.col("_holiday")).alias("n_other"),
        F.avg(F.when(~F.col("_holiday"), F.col("retention_pct"))).alias("mean_other"))
    test = stats.mann_whitney(m1, "retention_pct", "_holiday", True).select("u_statistic", "p_value")
    return (_one_row_left(summary, test)
            .withColumn("significant", F.col("p_value") < 0.05))


def cohort_size_seasonality(spark: SparkSession, data_dir: str,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return coh_ops.cohort_size_seasonality(stages.Chain(spark, data_dir, calendar).retention,
                                           calendar.first_cohort)


def segment_cohort_mix(spark: SparkSession, data_dir: str,
                       calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return coh_ops.segment_cohort_mix(chain.segments, chain.cohorts,
                                      chain.last_month)


def cohort_age_confound(spark: SparkSession, data_dir: str, mature: int = 12,
                        calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Spearman of cohort age with the share of Champions and with mean value."""
    chain = stages.Chain(spark, data_dir, calendar)
    seg = chain.segments
    cohorts = chain.cohorts
    last = chain.last_month
    per = (seg.join(cohorts, "customer_id")
           .where(F.col("cohort_month") != _first(calendar))
           .groupBy("cohort_month")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.count_if(F.col("segment") == "Champions").alias("_champ"),
                F.avg(F.col("monetary").cast("double")).alias("avg_monetary"))
           .crossJoin(F.broadcast(last))
           .select("cohort_month", F.months_between("last_month", "cohort_month").cast("int")
                   .alias("cohort_age_months"),
                   (F.col("_champ") * 100.0 / F.col("_n")).alias("pct_champions"), "avg_monetary"))
    samples = per.withColumn("sample", F.explode(F.when(
        F.col("cohort_age_months") >= mature, F.array(F.lit("all"), F.lit("mature")))
        .otherwise(F.array(F.lit("all")))))
    champ = stats.spearman(samples, "cohort_age_months", "pct_champions", by=["sample"])
    money = stats.spearman(samples, "cohort_age_months", "avg_monetary", by=["sample"])
    wanted = spark.createDataFrame([("all",), ("mature",)], "sample string")
    counts = samples.groupBy("sample").agg(F.count(F.lit(1)).alias("_n"))
    return (wanted.join(counts, "sample", "left")
            .join(champ.select("sample", F.col("rho").alias("corr_champions"),
                               F.col("p_value").alias("p_champions")), "sample", "left")
            .join(money.select("sample", F.col("rho").alias("corr_monetary"),
                               F.col("p_value").alias("p_monetary")), "sample", "left")
            .select("sample", F.coalesce("_n", F.lit(0)).cast("long").alias("n"), "corr_champions",
                    "p_champions", "corr_monetary", "p_monetary"))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each cohort by month since the first purchase, running and per customer."""
    chain = stages.Chain(spark, data_dir)
    is_type = F.col("transaction_type")
    monthly = stages.materialize(
        chain.classified.where(F.col("customer_id").isNotNull()
                               & is_type.isin(config.SALE, config.CANCELLATION))
        .groupBy("customer_id", month_start("invoice_ts").alias("line_month"))
        .agg(F.sum(F.when(is_type == config.SALE, F.col("line_value"))).alias("gross"),
             F.sum(F.when(is_type == config.CANCELLATION, F.col("line_value"))).alias("cancelled"),
             F.max(F.when(is_type == config.SALE, month_start("invoice_ts")))
             .alias("activity_month")))
    bounds = stages.materialize(chain.lines.agg(
        F.max("invoice_ts").alias("invoice_ts"), month_start(F.min("invoice_ts")).alias("first_month")))
    cohorts = monthly.where("activity_month is not null").groupBy("customer_id").agg(
        F.min("activity_month").alias("cohort_month"))
    activity = coh_ops.activity_from_months(
        monthly.select("customer_id", "activity_month"), cohorts)
    return coh_ops.revenue_curve(monthly, cohorts, activity, bounds.select("invoice_ts"),
                                 bounds.select("first_month"))
