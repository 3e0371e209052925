"""Ingest of the two-sheet text export into typed stage lines and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CALENDAR, calendar_of
from tillroll.operators import audit
from tillroll.operators import value as val_ops
from tillroll.operators import customers as cust_ops
from tillroll.operators.report import write_document
from tillroll.plans import stages
from tillroll.plans.report import dashboard_document
from tillroll.plans.value import combined_pinned
from tillroll.session import stage_path
from tillroll.sources import read_sheet_rows, read_stage, write_stage
from tillroll.sources import workbook
from tillroll.sources.tables import LINE_COLUMNS


def ingest_workbook_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, type and store the export; unparseable rows go to the quarantine table.

    Fails before writing on unexpected sheets or missing columns. Both stage
    tables are replaced on every run.
    """
    return _ingest(spark, data_dir, "")


def _ingest(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    rows = read_sheet_rows(spark, data_dir)
    workbook.check_export(rows)
    parsed = workbook.parse_export(rows)
    write_stage(workbook.quarantine(parsed),
                stage_path(spark, data_dir, f"{folder}ingest_quarantine"))
    path = stage_path(spark, data_dir, f"{folder}ingested_lines")
    write_stage(workbook.typed_lines(parsed), path)
    return read_stage(spark, path)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the export that do not parse, with the first failing column."""
    rows = read_sheet_rows(spark, data_dir)
    workbook.check_export(rows)
    return workbook.quarantine(workbook.parse_export(rows))


def refresh_from_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every stage from the text export in one run, and the dashboard document.

    All dates follow from the export's own lines. The stages lie in a folder of
    their own, and a rerun replaces them. Returns segmented customers with their
    cohort and predicted value.
    """
    lines = _ingest(spark, data_dir, "refresh/").select(*LINE_COLUMNS)
    first, last = lines.agg(F.min("invoice_ts"), F.max("invoice_ts")).first()
    calendar = calendar_of(first, last) if last else DEFAULT_CALENDAR
    chain = stages.Chain(spark, data_dir, calendar, lines)
    combined = combined_pinned(chain)
    audiences = val_ops.campaign_audiences(combined)
    tables = {
        "transactions": chain.classified, "customers": chain.customers, "rfm": chain.rfm,
        "rfm_excluded": cust_ops.rfm_excluded(chain.customers), "segments": chain.segments_full,
        "cohorts": chain.cohorts, "activity": chain.activity, "retention": chain.retention,
        "calibration": chain.calibration, "combined": combined,
        "campaign_audiences": audiences,
        "campaign_economics": val_ops.campaign_economics(audiences),
        "invariants": audit.stage_invariants(chain.rfm, chain.segments, chain.activity),
        "reconciliation": audit.reconcile_revenue_chain(
            chain.classified, chain.customers, chain.rfm, chain.segments, chain.cohorts),
        "customer_value": combined.join(chain.cohorts, "customer_id", "left").select(
            "customer_id", "country", "cohort_month", "recency_days", "frequency", "monetary",
            "r_score", "f_score", "m_score", "segment", "clv_coverage", "predicted_clv_final"),
    }
    place = lambda name: stage_path(spark, data_dir, f"refresh/{name}")
    for name, table in tables.items():
        write_stage(table, place(name))
    write_document(dashboard_document(chain), place("dashboard_document"))
    return read_stage(spark, place("customer_value"))
