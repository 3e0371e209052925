"""Profiling and line-level revenue jobs over the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling as prof
from tillroll.operators import transactions as txn_ops
from tillroll.plans import stages


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_overview(stages.Chain(spark, data_dir).lines)


def approx_profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_profile_overview(stages.Chain(spark, data_dir).lines)


def profile_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_top_values(stages.Chain(spark, data_dir).lines, "country", 15)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_missing(stages.Chain(spark, data_dir).lines)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_duplicates(stages.Chain(spark, data_dir).lines, txn_ops.BUSINESS_KEY)


def profile_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_signs(stages.Chain(spark, data_dir).lines)


def profile_prefix_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_prefix_by_sign(stages.Chain(spark, data_dir).lines)


def profile_prefix_by_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_prefix_by_missing_customer(stages.Chain(spark, data_dir).lines)


def profile_negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_negative_prices(stages.Chain(spark, data_dir).lines)


def profile_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_code_format(stages.Chain(spark, data_dir).lines)


def profile_admin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_admin_codes(stages.Chain(spark, data_dir).lines)


def transaction_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.transaction_type_summary(stages.Chain(spark, data_dir).classified)


def revenue_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.revenue_tiers(stages.Chain(spark, data_dir).classified)


def duplicate_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.duplicate_revenue_impact(stages.Chain(spark, data_dir).classified)


def non_merchandise_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.non_merchandise_entities(stages.Chain(spark, data_dir).classified)


def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quintile edges of recency and value beside the exact interpolated ones."""
    from pyspark.sql import functions as F

    from tillroll.operators.segments import interior_probs
    from tillroll.operators.validation import long_metrics
    from tillroll.operators.ranks import quantiles_from_counts, value_counts
    rfm = stages.Chain(spark, data_dir).rfm
    probs = interior_probs(5)
    approx = prof.approx_quantile_edges(rfm, ["recency_days", "monetary"], probs)
    long = long_metrics(rfm, ["recency_days", "monetary"])
    exact = quantiles_from_counts(value_counts(long, "x", ["metric"]), "x", probs, ["metric"],
                                  name="_q")
    exact = exact.select("metric", F.posexplode("_q").alias("_i", "exact_edge")).select(
        "metric", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "exact_edge")
    return approx.join(exact, ["metric", "p"], "left").select("metric", "p", "edge", "exact_edge")
