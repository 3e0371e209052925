"""Report documents: the dashboard export, its read-back check and the data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators import audit
from tillroll.operators import profiling as prof
from tillroll.operators import report
from tillroll.operators import segments as seg_ops
from tillroll.operators import transactions as txn_ops
from tillroll.operators import value as val_ops
from tillroll.plans import stages
from tillroll.plans.value import combined_pinned
from tillroll.session import stage_path
from tillroll.sources.stages import materialize, path_exists

BASE_RATE = 0.20


def dashboard_document(chain: stages.Chain) -> DataFrame:
    """The nine-section dashboard document as one row."""
    comb = combined_pinned(chain)
    customers = chain.customers
    matrix = chain.retention
    overview = val_ops.overview_kpis(comb, customers)
    segs = seg_ops.segment_overview(comb).select("segment_order", "segment", "customers",
                                                 F.col("revenue").cast("double").alias("revenue"))
    miles = (matrix.where(F.col("month_offset").isin(1, 3, 6, 12) & F.col("retention_pct").isNotNull())
             .groupBy("month_offset").agg(F.avg("retention_pct").alias("mean"),
                                          F.count(F.lit(1)).alias("n_cohorts")))
    groups = val_ops.country_groups(chain.rfm, customers)
    countries = val_ops.country_summary(groups, comb).select(
        "country_group", "customers", F.col("total_revenue").cast("double").alias("revenue"),
        F.col("avg_recency_days").alias("avg_recency"))
    risk = val_ops.revenue_at_risk(comb)
    audiences = val_ops.campaign_audiences(comb)
    campaigns = val_ops.campaign_economics(audiences, rates=(BASE_RATE,))
    metrics = ["recency_days", "frequency", "monetary"]
    rfm_stats = seg_ops.describe_metrics(comb, metrics)
    seg_stats = seg_ops.describe_metrics(comb, metrics, by=["segment"])
    targets = val_ops.top_at_risk_targets(audiences, comb)
    return report.assemble({
        "overview": report.section_struct(overview, "overview"),
        "segments": report.section_array(segs, "segments", ["segment_order"]),
        "milestones": report.section_array(miles, "milestones", ["month_offset"]),
        "countries": report.section_array(countries, "countries", ["country_group"]),
        "risk": report.section_struct(risk, "risk"),
        "campaigns": report.section_array(campaigns, "campaigns", ["strategy"]),
        "rfm_stats": report.section_array(rfm_stats, "rfm_stats", ["metric"]),
        "stats_by_segment": report.section_array(seg_stats, "stats_by_segment",
                                                 ["segment", "metric"]),
        "top_targets": report.section_array(targets, "top_targets", ["rank"]),
    })


def export_dashboard_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard document as JSON and return it as read back."""
    path = stage_path(spark, data_dir, "dashboard_document")
    report.write_document(dashboard_document(stages.Chain(spark, data_dir)), path)
    return spark.read.json(path)


def stored_document(chain: stages.Chain) -> DataFrame:
    """The stored dashboard document as text, as it was found; written first only if there is none."""
    path = stage_path(chain.spark, chain.data_dir, "dashboard_document")
    if not path_exists(chain.spark, path):
        report.write_document(dashboard_document(chain), path)
    return chain.spark.read.text(path)


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the totals of the stored dashboard document with the segmented customers."""
    chain = stages.Chain(spark, data_dir)
    totals = audit.document_totals(stored_document(chain))
    table = chain.segments.agg(F.count(F.lit(1)).cast("double").alias("_n"),
                               F.sum("monetary").cast("double").alias("_sum"))
    rows = [("customer_count", "customers", "_n", 0.0), ("total_revenue", "revenue", "_sum", 0.01),
            ("segment_customer_sum", "segment_customers", "_n", 0.0)]
    return totals.crossJoin(table).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(found).alias("document_value"),
                 F.col(right).alias("table_value"),
                 F.coalesce(F.abs(F.col(found) - F.col(right)) <= tolerance, F.lit(False))
                 .alias("ok"))
        for name, found, right, tolerance in rows])).alias("_r")).select("_r.*")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiles of the raw extract in one written document.

    Profiles bounded by a code or label set are embedded in full; the lines
    with negative prices, and the stock codes that don't look like products, are
    stored as tables beside the document and summarised in it.
    """
    chain = stages.Chain(spark, data_dir)
    lines = chain.lines
    txn = chain.classified
    # Both sections on duplicates follow from the few lines that share their key.
    repeated = materialize(txn_ops.repeated_lines(txn))
    negative = prof.profile_negative_prices(lines)
    neg_path = stage_path(spark, data_dir, "dq_negative_price_lines")
    negative.write.mode("overwrite").parquet(neg_path)
    neg_summary = spark.read.parquet(neg_path).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("quantity") * F.col("price")).alias("value"),
        F.lit(neg_path).alias("stored_at"))
    code_path = stage_path(spark, data_dir, "dq_unusual_codes")
    prof.profile_code_format(lines).write.mode("overwrite").parquet(code_path)
    code_summary = spark.read.parquet(code_path).agg(
        F.count(F.lit(1)).alias("codes"), F.lit(code_path).alias("stored_at"))
    doc = report.assemble({
        "overview": report.section_struct(prof.profile_overview(lines), "overview"),
        "top_countries": report.section_array(prof.profile_top_values(lines), "top_countries",
                                              ["rank"]),
        "missing": report.section_array(prof.profile_missing(lines), "missing", ["column_name"]),
        "duplicates": report.section_array(
            prof.profile_duplicates(lines, txn_ops.BUSINESS_KEY, repeated), "duplicates", ["basis"]),
        "signs": report.section_array(prof.profile_signs(lines), "signs", ["measure"]),
        "prefix_by_sign": report.section_array(prof.profile_prefix_by_sign(lines),
                                               "prefix_by_sign", ["prefix"]),
        "prefix_by_missing_customer": report.section_array(
            prof.profile_prefix_by_missing_customer(lines), "prefix_by_missing_customer",
            ["prefix"]),
        "negative_prices": report.section_struct(neg_summary, "negative_prices"),
        "code_format": report.section_struct(code_summary, "code_format"),
        "admin_codes": report.section_array(prof.profile_admin_codes(lines, config.ADMIN_CODES),
                                            "admin_codes", ["stock_code"]),
        "transaction_types": report.section_array(txn_ops.transaction_type_summary(txn),
                                                  "transaction_types", ["transaction_type"]),
        "revenue_tiers": report.section_struct(txn_ops.revenue_tiers(txn), "revenue_tiers"),
        "duplicate_revenue": report.section_struct(txn_ops.duplicate_revenue_impact(txn, repeated),
                                                   "duplicate_revenue"),
    })
    path = stage_path(spark, data_dir, "data_quality_report")
    report.write_document(doc, path)
    return spark.read.json(path)
