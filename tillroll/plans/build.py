"""Build jobs that store stage tables: segments and cohort retention.

Each job computes and checks everything before it writes, and every write
replaces its location, so a rerun after a stop leaves no half-old tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit
from tillroll.operators import cohorts as coh_ops
from tillroll.operators import customers as cust_ops
from tillroll.plans import stages
from tillroll.session import stage_path
from tillroll.sources import read_stage, write_stage


class StageCheckError(RuntimeError):
    """A build check failed; nothing was written."""


def build_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, RFM, excluded customers, segments and their invariant report, stored.

    Returns the stored segment table.
    """
    chain = stages.Chain(spark, data_dir)
    customers = chain.customers
    rfm = stages.materialize(cust_ops.rfm_table(customers, chain.snapshot))
    seg = chain.segments_full
    excluded = cust_ops.rfm_excluded(customers)
    invariants = audit.stage_invariants(rfm, seg, chain.activity)
    write_stage(customers, stage_path(spark, data_dir, "customers"))
    write_stage(rfm, stage_path(spark, data_dir, "rfm"))
    write_stage(excluded, stage_path(spark, data_dir, "rfm_excluded"))
    write_stage(invariants, stage_path(spark, data_dir, "segment_invariants"))
    path = stage_path(spark, data_dir, "segments")
    write_stage(seg, path)
    return read_stage(spark, path)


def build_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts, monthly activity and the retention matrix, verified by recount, then stored.

    A failed check raises before anything is written. Returns the stored long matrix.
    """
    chain = stages.Chain(spark, data_dir)
    cohorts = chain.cohorts
    activity = stages.materialize(chain.activity)
    matrix = stages.materialize(coh_ops.retention_matrix(activity, cohorts,
                                                         chain.last_month))
    checks = coh_ops.retention_check(chain.classified, activity, cohorts, matrix)
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        raise StageCheckError("retention checks failed: "
                              + ", ".join(f"{r['check']}={r['violations']}" for r in failed))
    write_stage(cohorts, stage_path(spark, data_dir, "cohort_assignment"))
    write_stage(activity, stage_path(spark, data_dir, "monthly_activity"))
    write_stage(coh_ops.retention_wide(matrix), stage_path(spark, data_dir, "retention_wide"))
    path = stage_path(spark, data_dir, "retention")
    write_stage(matrix, path)
    return read_stage(spark, path)
