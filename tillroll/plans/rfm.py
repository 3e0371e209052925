"""Jobs from raw lines to customers, RFM values and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers as cust_ops
from tillroll.operators import segments as seg_ops
from tillroll.operators import transactions as txn_ops
from tillroll.plans import stages
from tillroll.session import stage_path
from tillroll.sources import read_stage, write_stage


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every line with its type and value, store the labelled lines and return them.

    The value that no revenue tier can place is stored beside them, in the same run.
    """
    path = stage_path(spark, data_dir, "transactions")
    seen = Observation()
    write_stage(stages.Chain(spark, data_dir).classified.observe(seen, *txn_ops.tier_sums()), path)
    tiers = txn_ops.tiers_from_sums(spark.createDataFrame(
        [tuple(seen.get.values())], ", ".join(f"{name} decimal(38,3)" for name in seen.get)))
    write_stage(tiers.select("reconciliation_diff"), stage_path(spark, data_dir, "reconciliation_gap"))
    return read_stage(spark, path)


def reconciliation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value that the eight revenue tiers cannot place: that of unclassified lines."""
    return txn_ops.revenue_tiers(stages.Chain(spark, data_dir).classified).select("reconciliation_diff")


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll identified lines up to one row per customer, store and return the table."""
    path = stage_path(spark, data_dir, "customers")
    write_stage(stages.Chain(spark, data_dir).customers, path)
    return read_stage(spark, path)


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.Chain(spark, data_dir).rfm


def rfm_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust_ops.rfm_excluded(stages.Chain(spark, data_dir).customers)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.Chain(spark, data_dir).segments


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.segment_overview(stages.Chain(spark, data_dir).segments)


def segment_overview_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and net revenue of each of the eight segments, straight from raw lines."""
    return seg_ops.segment_overview(stages.Chain(spark, data_dir).segments, revenue_name="net_revenue",
                                    with_extras=False)


def segment_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.describe_metrics(stages.Chain(spark, data_dir).segments,
                                    ["recency_days", "frequency", "monetary"], by=["segment"])


def describe_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.describe_metrics(stages.Chain(spark, data_dir).rfm,
                                    ["recency_days", "frequency", "monetary"])


def winsorize_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = stages.Chain(spark, data_dir).rfm
    return (seg_ops.winsorize(r, "monetary", 0.99, out_name="monetary_capped")
            .select("customer_id", F.col("monetary").cast("double").alias("monetary"), "cap",
                    "monetary_capped"))


def quantile_bin_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.quantile_bin_diagnostics(stages.Chain(spark, data_dir).rfm)

