"""Jobs comparing cleaning rules, dates and scoring variants, and checks of RFM and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_CALENDAR, Calendar
from tillroll.operators import compare as cmp_ops
from tillroll.operators import reversals
from tillroll.operators import validation as val_ops
from tillroll.plans import stages


def naive(chain: stages.Chain) -> DataFrame:
    return stages.materialize(cmp_ops.naive_rfm(chain.lines, chain.snapshot))


def naive_rfm(spark: SparkSession, data_dir: str,
              calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return naive(stages.Chain(spark, data_dir, calendar))


def naive_comparison(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return cmp_ops.naive_comparison(chain.segments, naive(chain))


def value_rank_shift(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return cmp_ops.value_rank_shift(chain.segments, naive(chain))


def migration(chain: stages.Chain) -> DataFrame:
    earlier = cmp_ops.segments_as_of(chain.classified, [chain.calendar.migration_cutoff])
    return stages.materialize(cmp_ops.segment_migration(earlier, chain.segments))


def segment_migration(spark: SparkSession, data_dir: str,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return migration(stages.Chain(spark, data_dir, calendar))


def transition_matrix(spark: SparkSession, data_dir: str,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return cmp_ops.transition_matrix(migration(stages.Chain(spark, data_dir, calendar)))


def transition_revenue(spark: SparkSession, data_dir: str,
                       calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return cmp_ops.transition_revenue(migration(stages.Chain(spark, data_dir, calendar)))


def segment_snapshots(spark: SparkSession, data_dir: str,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return cmp_ops.segments_as_of(stages.Chain(spark, data_dir, calendar).classified,
                                  calendar.quarter_cutoffs)


def segment_variants(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return cmp_ops.segment_variants(chain.segments, chain.customers)


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp_ops.segment_stability(stages.materialize(segment_variants(spark, data_dir)))


def snapshot_sensitivity(spark: SparkSession, data_dir: str,
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return cmp_ops.snapshot_sensitivity(stages.Chain(spark, data_dir, calendar).rfm)


def rfm_shape(spark: SparkSession, data_dir: str,
              calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.rfm_shape(stages.Chain(spark, data_dir, calendar).rfm)


def negative_monetary_audit(spark: SparkSession, data_dir: str,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.negative_monetary_audit(chain.rfm, chain.classified)


def returns_comparison(spark: SparkSession, data_dir: str,
                       calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.returns_comparison(chain.rfm, chain.customers)


def single_purchase_profile(spark: SparkSession, data_dir: str,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.single_purchase_profile(stages.Chain(spark, data_dir, calendar).rfm)


def extreme_customers(spark: SparkSession, data_dir: str,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return val_ops.extreme_customers(stages.Chain(spark, data_dir, calendar).rfm)


def segment_variance_test(spark: SparkSession, data_dir: str,
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.segment_variance_test(chain.segments, chain.customers)


def segment_difference_test(spark: SparkSession, data_dir: str,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.segment_difference_test(chain.segments, chain.customers)


def segment_overlaps(spark: SparkSession, data_dir: str,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return val_ops.segment_overlaps(chain.segments, chain.customers)


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancellation line with the earlier sale line that it reverses."""
    return reversals.match_cancellations(stages.Chain(spark, data_dir).classified,
                                         stages.materialize)
