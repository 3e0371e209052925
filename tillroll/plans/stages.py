"""The stage chain from raw lines to segments, cohorts and lifetime-value summaries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CALENDAR, Calendar
from tillroll.operators import clv as clv_ops
from tillroll.operators import cohorts as cohort_ops
from tillroll.operators import customers as cust_ops
from tillroll.operators import segments as seg_ops
from tillroll.operators.transactions import classify_transactions
from tillroll.sources import read_invoice_lines
from tillroll.sources.stages import materialize
from tillroll.sources.tables import read_line_feed
from tillroll.streaming.feed import first_deliveries, typed_feed_lines

SEGMENT_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_score_sum", "rfm_score_code", "segment")


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled lines of the whole feed, each counted once however often it was delivered."""
    return typed_feed_lines(first_deliveries(read_line_feed(spark, data_dir)))


class Chain:
    """The stages of one job, each computed at most once and handed on.

    The first stage that needs customers reads the lines once: that pass stores
    the invoice roll-up and notes the latest timestamp. Customers, RFM, segments,
    cohorts, activity and retention all follow from the roll-up.

    ``lines`` replaces the invoice lines of ``data_dir``, in the same columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR,
                 lines: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = calendar
        self._given = lines

    @cached_property
    def lines(self) -> DataFrame:
        return read_invoice_lines(self.spark, self.data_dir) if self._given is None else self._given

    @cached_property
    def classified(self) -> DataFrame:
        return classify_transactions(self.lines)

    @cached_property
    def _rolled(self) -> tuple[DataFrame, object]:
        """The stored invoice roll-up and the latest timestamp of any line."""
        seen = Observation()
        lines = self.classified.observe(seen, F.max("invoice_ts").alias("latest"))
        return materialize(cust_ops.customer_invoice_rollup(lines)), seen

    @cached_property
    def rollup(self) -> DataFrame:
        return self._rolled[0]

    @cached_property
    def latest(self) -> DataFrame:
        """One row: the latest timestamp of any line."""
        return self.spark.createDataFrame([(self._rolled[1].get["latest"],)],
                                          "invoice_ts timestamp_ntz")

    @cached_property
    def customers(self) -> DataFrame:
        return materialize(cust_ops.customers_from_rollup(self.rollup))

    @cached_property
    def snapshot(self) -> DataFrame:
        return cust_ops.snapshot_date(self.latest)

    @cached_property
    def rfm(self) -> DataFrame:
        return cust_ops.rfm_table(self.customers, self.snapshot)

    @cached_property
    def segments_full(self) -> DataFrame:
        """Segments with the country of the RFM table, as stored by the segment build."""
        return materialize(seg_ops.score_and_segment(self.rfm).select(
            "customer_id", "country", *SEGMENT_COLUMNS[1:]))

    @cached_property
    def segments(self) -> DataFrame:
        return self.segments_full.select(*SEGMENT_COLUMNS)

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohort_ops.cohort_assignment(self.customers)

    @cached_property
    def activity(self) -> DataFrame:
        return cohort_ops.activity_from_months(
            self.rollup.select("customer_id", F.col("sale_month").alias("activity_month")),
            self.cohorts)

    @cached_property
    def last_month(self) -> DataFrame:
        return cohort_ops.last_month(self.latest)

    @cached_property
    def retention(self) -> DataFrame:
        """The long retention matrix, stored: it feeds many small cohort reports."""
        return materialize(cohort_ops.retention_matrix(self.activity, self.cohorts,
                                                       self.last_month))

    @cached_property
    def modelled_sales(self) -> DataFrame:
        """Identified sale lines; calibration leaves out the left-censored cohort itself."""
        return clv_ops.identified_sales(self.classified)

    @cached_property
    def calibration(self) -> DataFrame:
        """Calibration and holdout summaries, stored: fits and scoring reuse them."""
        return materialize(clv_ops.calibration_holdout(self.modelled_sales, self.calendar))
