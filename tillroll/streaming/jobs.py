"""Streaming jobs that keep customer, revenue and activity tables current.

Each micro-batch is handled by a function of (batch, batch_id) that writes
only under names derived from the batch id, so replays after a restart
replace their own output and never double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import is_type, month_offset, month_start
from tillroll.operators.customers import customer_invoice_rollup, customers_from_rollup
from tillroll.sources.stages import materialize, read_stage_if_any
from tillroll.streaming.feed import batch_path, read_batches, run_deduplicated

# Rows of the invoice roll-up are merged by these keys.
ROLLUP_KEYS = ("customer_id", "invoice", "country", "sale_month")


def _merge_rollup(rollup: DataFrame) -> DataFrame:
    """Combine roll-up rows of the same key (sums, minima, maxima)."""
    return rollup.groupBy(*ROLLUP_KEYS).agg(
        F.sum("lines").alias("lines"), F.max("has_customer_type").alias("has_customer_type"),
        F.max("has_sale").alias("has_sale"), F.max("has_cancellation").alias("has_cancellation"),
        F.min("first_sale_ts").alias("first_sale_ts"), F.max("last_sale_ts").alias("last_sale_ts"),
        F.sum("items").alias("items"), F.sum("gross").alias("gross"),
        F.sum("cancelled").alias("cancelled"))


class CustomerUpsert:
    """The customer table kept current by recomputing the customers each batch touches.

    Each batch appends its own rows of the invoice roll-up and the customers
    recomputed from all roll-up rows stored so far, so it writes no more than what
    it touches. The initial build is batch -1. A customer's latest row counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rollup = f"{root}/rollup"
        self.customers = f"{root}/customers"

    def initial(self, txn: DataFrame) -> None:
        """Build from the extract, unless an earlier run has done so."""
        if read_stage_if_any(self.spark, batch_path(self.customers, -1)) is None:
            path = batch_path(self.rollup, -1)
            customer_invoice_rollup(txn).write.mode("overwrite").parquet(path)
            customers_from_rollup(self.spark.read.parquet(path)).write.mode("overwrite") \
                .parquet(batch_path(self.customers, -1))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        own = batch_path(self.rollup, batch_id)
        customer_invoice_rollup(classify_feed(batch)).write.mode("overwrite").parquet(own)
        touched = self.spark.read.parquet(own).select("customer_id").distinct()
        known = (self.spark.read.parquet(self.rollup).where(F.col("batch_id") <= batch_id)
                 .join(touched, "customer_id", "left_semi"))
        customers_from_rollup(_merge_rollup(known)).write.mode("overwrite") \
            .parquet(batch_path(self.customers, batch_id))

    def table(self, until: int | None = None) -> DataFrame:
        """The latest row of every customer, or the latest up to batch ``until``."""
        stored = self.spark.read.parquet(self.customers)
        if until is not None:
            stored = stored.where(F.col("batch_id") <= until)
        columns = [c for c in stored.columns if c not in ("customer_id", "batch_id")]
        return (stored.groupBy("customer_id")
                .agg(F.max_by(F.struct(*columns), "batch_id").alias("_latest"))
                .select("customer_id", "_latest.*"))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed lines back in the line layout the customer operators read."""
    return feed.select("invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
                       "customer_id", "country", "transaction_type", "line_value")


def incremental_customer_upsert(spark: SparkSession, txn: DataFrame, source: str, root: str,
                                checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Customer table over the extract plus every deduplicated feed line, merged per batch."""
    store = CustomerUpsert(spark, root)
    store.initial(txn)
    run_deduplicated(spark, source, checkpoint, store.merge, files_per_batch)
    return store.table()


DAILY_COLUMNS = ("invoice_date", "gross_sales", "returns", "net_sales", "on_time_lines",
                 "late_lines")


def _on_time(close_days: int):
    return F.col("first_arrived_at") < F.date_add(F.to_date("invoice_ts"), close_days) \
        .cast("timestamp_ntz")


def daily_revenue(spark: SparkSession, source: str, root: str, checkpoint: str,
                  close_days: int = 3, files_per_batch: int | None = 1) -> DataFrame:
    """Daily gross sales, returns and net sales of on-time feed lines.

    A line is on time when it arrives before its invoice date plus
    ``close_days``; later lines go to the late-line table, and so do lines that
    the feed hands over only after their day was emitted. A day is emitted once
    the feed has reached its closing time and is never revised; the
    returned table adds the days still open and the late-line counts.
    """
    tt = F.col("transaction_type")

    def partials(lines: DataFrame) -> DataFrame:
        return lines.groupBy(F.to_date("invoice_ts").alias("invoice_date")).agg(
            F.coalesce(F.sum(F.when(tt == config.SALE, F.col("line_value"))), F.lit(0))
            .alias("gross"),
            F.coalesce(F.sum(F.when(tt == config.CANCELLATION, F.col("line_value"))), F.lit(0))
            .alias("cancelled"),
            F.count(F.lit(1)).alias("lines"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        emitted = spark.createDataFrame([], "invoice_date date")
        closed = read_stage_if_any(spark, f"{root}/closed_days")
        if closed is not None:
            emitted = closed.where(F.col("batch_id") < batch_id).select("invoice_date")
        same_day = F.to_date("invoice_ts") == F.col("invoice_date")
        on_time = batch.where(_on_time(close_days)).join(emitted, same_day, "left_anti")
        batch.where(~_on_time(close_days)) \
            .unionByName(batch.where(_on_time(close_days)).join(emitted, same_day, "left_semi")) \
            .write.mode("overwrite").parquet(batch_path(f"{root}/late_lines", batch_id))
        partials(on_time) \
            .withColumn("max_arrival", F.lit(None).cast("timestamp_ntz")) \
            .unionByName(batch.agg(F.max("first_arrived_at").alias("max_arrival"))
                         .select(F.lit(None).cast("date").alias("invoice_date"),
                                 F.lit(None).cast("decimal(38,3)").alias("gross"),
                                 F.lit(None).cast("decimal(38,3)").alias("cancelled"),
                                 F.lit(None).cast("long").alias("lines"), "max_arrival"),
                         allowMissingColumns=True) \
            .write.mode("overwrite").parquet(batch_path(f"{root}/partials", batch_id))
        known = spark.read.parquet(f"{root}/partials").where(F.col("batch_id") <= batch_id)
        reached = known.agg(F.max("max_arrival").alias("_reached"))
        closing = (known.where(F.col("invoice_date").isNotNull())
                   .groupBy("invoice_date")
                   .agg(F.sum("gross").alias("gross"), F.sum("cancelled").alias("cancelled"),
                        F.sum("lines").alias("lines"))
                   .crossJoin(reached)
                   .where(F.date_add("invoice_date", close_days).cast("timestamp_ntz")
                          <= F.col("_reached"))
                   .join(emitted, "invoice_date", "left_anti"))
        closing.select(*_daily_columns()).write.mode("overwrite") \
            .parquet(batch_path(f"{root}/closed_days", batch_id))

    run_deduplicated(spark, source, checkpoint, on_batch, files_per_batch)
    return daily_view(spark, root, close_days)


def _daily_columns():
    gross = F.col("gross").cast("decimal(38,3)")
    returns = (-F.col("cancelled")).cast("decimal(38,3)")
    return ["invoice_date", gross.alias("gross_sales"), returns.alias("returns"),
            (gross - returns).cast("decimal(38,3)").alias("net_sales"),
            F.col("lines").cast("long").alias("on_time_lines")]


def daily_view(spark: SparkSession, root: str, close_days: int = 3) -> DataFrame:
    """Emitted closed days plus still-open days, with late-line counts per day."""
    partial = spark.read.parquet(f"{root}/partials").where(F.col("invoice_date").isNotNull())
    closed = spark.read.parquet(f"{root}/closed_days").drop("batch_id")
    open_days = (partial.groupBy("invoice_date")
                 .agg(F.sum("gross").alias("gross"), F.sum("cancelled").alias("cancelled"),
                      F.sum("lines").alias("lines"))
                 .join(closed.select("invoice_date"), "invoice_date", "left_anti")
                 .select(*_daily_columns()))
    on_time = closed.unionByName(open_days)
    late = (read_batches(spark, f"{root}/late_lines", ["invoice_ts"])
            .groupBy(F.to_date("invoice_ts").alias("invoice_date"))
            .agg(F.count(F.lit(1)).alias("late_lines")))
    zero = F.lit(0).cast("decimal(38,3)")
    return (on_time.join(late, "invoice_date", "full")
            .select("invoice_date",
                    F.coalesce("gross_sales", zero).alias("gross_sales"),
                    F.coalesce("returns", zero).alias("returns"),
                    F.coalesce("net_sales", zero).alias("net_sales"),
                    F.coalesce("on_time_lines", F.lit(0)).cast("long").alias("on_time_lines"),
                    F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines")))


def monthly_activity(spark: SparkSession, txn: DataFrame, source: str, root: str,
                     checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Distinct (customer, sale month) pairs over the extract and the feed, with cohorts.

    The stored table holds only the pairs, appended per batch after dropping
    pairs already stored; cohort months and offsets derive from them.
    """
    initial = f"{root}/pairs/batch_id=-1"

    def pairs(lines: DataFrame) -> DataFrame:
        return (lines.where(is_type(config.SALE)
                            & F.col("customer_id").isNotNull())
                .select("customer_id", month_start("invoice_ts").alias("activity_month"))
                .distinct())

    if read_stage_if_any(spark, initial) is None:
        pairs(txn).write.mode("overwrite").parquet(initial)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = materialize(pairs(batch))
        stored = (spark.read.parquet(f"{root}/pairs").where(F.col("batch_id") < batch_id)
                  .select("customer_id", "activity_month"))
        touched_stored = stored.join(new.select("customer_id").distinct(), "customer_id",
                                     "left_semi")
        (new.join(touched_stored, ["customer_id", "activity_month"], "left_anti")
         .write.mode("overwrite").parquet(batch_path(f"{root}/pairs", batch_id)))

    run_deduplicated(spark, source, checkpoint, on_batch, files_per_batch)
    return activity_view(spark, root)


def activity_view(spark: SparkSession, root: str) -> DataFrame:
    """Stored pairs with each customer's cohort (first sale month) and offsets."""
    pairs = spark.read.parquet(f"{root}/pairs").select("customer_id", "activity_month")
    cohorts = pairs.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return (pairs.join(cohorts, "customer_id")
            .select("customer_id", "activity_month", "cohort_month",
                    month_offset("activity_month", "cohort_month").alias("month_offset")))
