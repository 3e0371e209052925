"""Jobs that join segments with lifetime value: coverage, risk, campaigns and countries.

Except in ``combined_value_view``, which scores with fitted parameters, predictions use
the fixed published parameters so results do not depend on a fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CALENDAR, PUBLISHED_CLV, SALE, Calendar
from tillroll.functions.rules import is_type
from tillroll.operators import value as val_ops
from tillroll.plans import clv as clv_plans
from tillroll.plans import stages
from tillroll.session import stage_path
from tillroll.sources import read_stage, write_stage


def combined_pinned(chain: stages.Chain) -> DataFrame:
    """Segments joined with predictions scored with the fixed published parameters."""
    val = clv_plans.validation_table(chain, PUBLISHED_CLV)
    return stages.materialize(val_ops.combined_value_view(chain.segments_full, val))


def combined_value_view(spark: SparkSession, data_dir: str,
                        calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Segments joined with predictions from the stored model parameters; stored as a stage table."""
    chain = stages.Chain(spark, data_dir, calendar)
    val = clv_plans.validation_table(chain, clv_plans.stored_params(chain))
    path = stage_path(spark, data_dir, "combined")
    write_stage(val_ops.combined_value_view(chain.segments_full, val), path)
    return read_stage(spark, path)


def segment_value_summary(spark: SparkSession, data_dir: str,
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.segment_value_summary(combined_pinned(stages.Chain(spark, data_dir, calendar)))


def value_mismatches(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.value_mismatches(combined_pinned(stages.Chain(spark, data_dir, calendar)))


def revenue_at_risk(spark: SparkSession, data_dir: str,
                    calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.revenue_at_risk(combined_pinned(stages.Chain(spark, data_dir, calendar)))


def model_at_risk(spark: SparkSession, data_dir: str,
                  calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.model_at_risk(combined_pinned(stages.Chain(spark, data_dir, calendar)))


def campaign_audiences(spark: SparkSession, data_dir: str,
                       calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.campaign_audiences(combined_pinned(stages.Chain(spark, data_dir, calendar)))


def campaign_economics(spark: SparkSession, data_dir: str,
                       calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.campaign_economics(val_ops.campaign_audiences(combined_pinned(stages.Chain(spark, data_dir, calendar))))


def campaign_results(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """What each audience of the extract bought according to the feed that came after it."""
    chain = stages.Chain(spark, data_dir, calendar)
    audiences = stages.materialize(val_ops.campaign_audiences(combined_pinned(chain)))
    later = (stages.delivered_lines(spark, data_dir).where(is_type(SALE))
             .join(F.broadcast(chain.latest.toDF("_extract_end")),
                   F.col("invoice_ts") > F.col("_extract_end")))
    return val_ops.campaign_results(audiences, later)


def top_at_risk_targets(spark: SparkSession, data_dir: str,
                        calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    comb = combined_pinned(stages.Chain(spark, data_dir, calendar))
    return val_ops.top_at_risk_targets(val_ops.campaign_audiences(comb), comb)


def overview_kpis(spark: SparkSession, data_dir: str,
                  calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.overview_kpis(chain.rfm, chain.customers)


def country_groups(spark: SparkSession, data_dir: str,
                   calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.country_groups(chain.rfm, chain.customers)


def country_summary(spark: SparkSession, data_dir: str,
                    calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    groups = val_ops.country_groups(chain.rfm, chain.customers)
    return val_ops.country_summary(groups, combined_pinned(chain))


def country_tests(spark: SparkSession, data_dir: str,
                  calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    groups = val_ops.country_groups(chain.rfm, chain.customers)
    return val_ops.country_tests(groups)


def segment_overlaps_by_country(spark: SparkSession, data_dir: str,
                                calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Which countries with enough customers differ in recency and value."""
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.country_overlaps(val_ops.country_groups(chain.rfm, chain.customers))
