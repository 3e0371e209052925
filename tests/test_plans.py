"""Physical-plan checks: pruned scans, pushed filters, no Python in the core paths."""

from __future__ import annotations

from tillroll.operators import customers as cust
from tillroll.plans import cohorts, profiling, rfm, stages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_paths_stay_on_the_jvm(spark, sf0001):
    for df in (rfm.rfm_segments(spark, sf0001), rfm.customer_table(spark, sf0001),
               cohorts.retention_matrix(spark, sf0001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(profiling.profile_prefix_by_sign(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<invoice:string,quantity:bigint>" in scan


def test_customer_rollup_pushes_the_null_filter_and_uses_no_window(spark, sf0001):
    plan = _plan(cust.customer_table(stages.Chain(spark, sf0001).classified))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "windowspecdefinition" not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from tillroll.plans import clv

    def run():
        return (profiling.profile_overview(spark, sf0001).collect(),
                sorted(clv.calibration_holdout(spark, sf0001).collect()))

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
