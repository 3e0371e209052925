"""Audit jobs: stage invariants, reconciliations and the headline-figure drift check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_CALENDAR, Calendar
from tillroll.operators import audit
from tillroll.operators import value as val_ops
from tillroll.plans import stages
from tillroll.plans.report import stored_document
from tillroll.plans.value import combined_pinned
from tillroll.session import stage_path
from tillroll.sources import read_stage, write_stage
from tillroll.sources.stages import read_stage_if_any


def stage_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = stages.Chain(spark, data_dir)
    return audit.stage_invariants(chain.rfm, chain.segments,
                                  chain.activity)


def reconcile_revenue_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check conservation across four stage links and store the result beside the stages."""
    chain = stages.Chain(spark, data_dir)
    result = audit.reconcile_revenue_chain(
        chain.classified, chain.customers,
        chain.rfm, chain.segments,
        chain.cohorts)
    path = stage_path(spark, data_dir, "reconciliation")
    write_stage(result, path)
    return read_stage(spark, path)


def reconcile_clv_population(spark: SparkSession, data_dir: str,
                             calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return audit.reconcile_clv_population(chain.cohorts, chain.calibration,
                                          calendar.first_cohort,
                                          calendar.calibration_end)


def headline_figures(chain: stages.Chain) -> DataFrame:
    """The eight headline figures, computed afresh from raw lines."""
    risk = val_ops.revenue_at_risk(combined_pinned(chain))
    return audit.headline_figures(chain.lines, chain.customers, chain.rfm, chain.segments, risk)


def headline_audit(spark: SparkSession, data_dir: str,
                   expected: DataFrame | None = None) -> DataFrame:
    """Recompute the eight headline figures and flag drift against the expected ones.

    ``expected`` has figure, value and is_money. Without it, the figures that an
    earlier run stored are expected; the first run stores them. Money may drift
    by less than 0.01, counts not at all.
    """
    actual = stages.materialize(headline_figures(stages.Chain(spark, data_dir)))
    if expected is None:
        path = stage_path(spark, data_dir, "headline_figures")
        expected = read_stage_if_any(spark, path)
        if expected is None:
            write_stage(actual, path)
            expected = actual
    return audit.compare_figures(expected, actual).orderBy("figure")


def reconcile_full_chain(spark: SparkSession, data_dir: str,
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Check all six links from invoice lines to the stored dashboard document; store the result.

    The document is checked as it was found. Only where none is stored yet is one
    written first.
    """
    chain = stages.Chain(spark, data_dir, calendar)
    document = stored_document(chain)
    revenue = audit.reconcile_revenue_chain(
        chain.classified, chain.customers, chain.rfm, chain.segments, chain.cohorts)
    population = audit.reconcile_clv_population(
        chain.cohorts, chain.calibration, calendar.first_cohort, calendar.calibration_end)
    result = audit.full_chain(revenue, chain.rfm, chain.segments, population,
                              audit.document_totals(document))
    path = stage_path(spark, data_dir, "full_reconciliation")
    write_stage(result, path)
    return read_stage(spark, path)
