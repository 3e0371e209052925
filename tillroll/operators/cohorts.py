"""First-purchase cohorts, monthly activity and the retention matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import is_type, month_offset, month_start


def cohort_assignment(customers: DataFrame) -> DataFrame:
    """Month of each customer's first sale; customers without a sale get no row."""
    return (customers.where(F.col("first_purchase_date").isNotNull())
            .select("customer_id", month_start("first_purchase_date").alias("cohort_month")))


def monthly_activity(txn: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs of sale lines with the offset from the cohort month.

    Months holding only returns, free items or other types do not count.
    """
    sales = txn.where(is_type(config.SALE) & F.col("customer_id").isNotNull())
    return activity_from_months(
        sales.select("customer_id", month_start("invoice_ts").alias("activity_month")), cohorts)


def activity_from_months(months: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Monthly activity from (customer_id, activity_month) pairs; nulls and repeats don't count."""
    return (months.where(F.col("activity_month").isNotNull()).distinct()
            .join(cohorts, "customer_id")
            .select("customer_id", "activity_month", "cohort_month",
                    month_offset("activity_month", "cohort_month").alias("month_offset")))


def last_month(lines: DataFrame) -> DataFrame:
    """One row: the month of the latest line of any type."""
    return lines.agg(F.trunc(F.to_date(F.max("invoice_ts")), "month").alias("last_month"))


def retention_matrix(activity: DataFrame, cohorts: DataFrame, last: DataFrame,
                     max_offset: int = 24) -> DataFrame:
    """Cohort size, active customers and retention for every (cohort, offset 0..max_offset).

    A cell is 0 when observed and empty and null when its month lies after the
    last observed month.
    """
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (activity.where(F.col("month_offset").between(0, max_offset))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count_distinct("customer_id").alias("_active")))
    grid = (sizes.crossJoin(F.broadcast(last))
            .withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.lit(max_offset)))))
    cell_month = F.add_months("cohort_month", F.col("month_offset"))
    out = grid.join(active, ["cohort_month", "month_offset"], "left")
    active_col = F.when(cell_month > F.col("last_month"), F.lit(None).cast("long")) \
                  .otherwise(F.coalesce("_active", F.lit(0)).cast("long"))
    return (out.select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                       F.col("cohort_size").cast("long").alias("cohort_size"),
                       active_col.alias("active_customers"))
            .withColumn("retention_pct",
                        F.col("active_customers") * 100.0 / F.col("cohort_size")))


def retention_wide(matrix: DataFrame, max_offset: int = 24) -> DataFrame:
    """One row per cohort with a retention column m0..mN per offset."""
    offsets = list(range(max_offset + 1))
    wide = (matrix.groupBy("cohort_month", "cohort_size").pivot("month_offset", offsets)
            .agg(F.first("retention_pct")))
    return wide.select("cohort_month", "cohort_size",
                       *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets])


def retention_check(txn: DataFrame, activity: DataFrame, cohorts: DataFrame,
                    matrix: DataFrame) -> DataFrame:
    """Violations of four checks; each is a count, never raised.

    cell_recount recounts every observed cell directly from the sale lines.
    """
    first_sale = (txn.where(is_type(config.SALE)
                            & F.col("customer_id").isNotNull())
                  .groupBy("customer_id").agg(month_start(F.min("invoice_ts")).alias("_first")))
    recount_months = (txn.where(is_type(config.SALE)
                                & F.col("customer_id").isNotNull())
                      .select("customer_id", month_start("invoice_ts").alias("_month"))
                      .distinct()
                      .join(first_sale, "customer_id")
                      .groupBy(F.col("_first").alias("cohort_month"), "_month")
                      .agg(F.count(F.lit(1)).alias("_recount")))
    cells = (matrix.where(F.col("active_customers").isNotNull())
             .withColumn("_month", F.add_months("cohort_month", F.col("month_offset")))
             .join(recount_months, ["cohort_month", "_month"], "left"))
    cell_bad = cells.agg(F.count_if(
        F.col("active_customers") != F.coalesce("_recount", F.lit(0))).alias("v"))
    outside = (activity.join(cohorts.withColumnRenamed("cohort_month", "_assigned"),
                             "customer_id", "left")
               .agg(F.count_if(~F.col("cohort_month").eqNullSafe(F.col("_assigned"))).alias("v")))
    zero_bad = (matrix.where(F.col("month_offset") == 0)
                .agg(F.count_if(~F.coalesce(F.col("retention_pct") == 100.0, F.lit(False)))
                     .alias("v")))
    dup_zero = (activity.where(F.col("month_offset") == 0).groupBy("customer_id").count()
                .agg(F.count_if(F.col("count") > 1).alias("v")))
    parts = [("cell_recount", cell_bad), ("active_outside_cohort", outside),
             ("offset_zero_not_full", zero_bad), ("duplicate_customer_at_zero", dup_zero)]
    out = None
    for name, frame in parts:
        f = frame.select(F.lit(name).alias("check"), F.col("v").cast("long").alias("violations"))
        out = f if out is None else out.unionByName(f)
    return out.withColumn("passed", F.col("violations") == 0)


def retention_curves(matrix: DataFrame, cohorts: Sequence, first_cohort) -> DataFrame:
    """Observable retention points of chosen cohorts, flagging the left-censored first cohort."""
    chosen = [F.lit(c).cast("date") for c in cohorts]
    return (matrix.where(F.col("cohort_month").isin(*chosen) & F.col("retention_pct").isNotNull())
            .select("cohort_month", "month_offset", "retention_pct",
                    (F.col("cohort_month") == F.lit(first_cohort).cast("date"))
                    .alias("left_censored")))


def cohort_size_seasonality(matrix: DataFrame, first_cohort) -> DataFrame:
    """Mean cohort size per calendar month, without the left-censored first cohort."""
    sizes = (matrix.where(F.col("cohort_month") != F.lit(first_cohort).cast("date"))
             .select("cohort_month", "cohort_size").distinct())
    return (sizes.groupBy(F.month("cohort_month").cast("int").alias("calendar_month"))
            .agg(F.count(F.lit(1)).alias("cohorts"),
                 F.avg("cohort_size").alias("mean_cohort_size")))


def segment_cohort_mix(seg: DataFrame, cohorts: DataFrame, last: DataFrame) -> DataFrame:
    """Share of each cohort's customers in each of the eight segments, zeros filled."""
    spark = seg.sparkSession
    joined = seg.select("customer_id", "segment").join(cohorts, "customer_id")
    counts = joined.groupBy("cohort_month", "segment").agg(F.count(F.lit(1)).alias("_n"))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))
    labels = spark.createDataFrame([(s,) for s in config.SEGMENTS], "segment string")
    grid = sizes.crossJoin(F.broadcast(labels)).crossJoin(F.broadcast(last))
    return (grid.join(counts, ["cohort_month", "segment"], "left")
            .select("cohort_month", "segment",
                    month_offset("last_month", "cohort_month").alias("cohort_age_months"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("customers"),
                    (F.coalesce("_n", F.lit(0)) * 100.0 / F.col("_size")).alias("pct_of_cohort")))


def revenue_curve(rollup: DataFrame, cohorts: DataFrame, activity: DataFrame,
                  latest: DataFrame, first_month: DataFrame) -> DataFrame:
    """What each cohort is worth as it ages, for every month since its first purchase.

    ``rollup`` is the invoice roll-up with the month of each row's lines in
    ``line_month``. Cancellations dated before the cohort month count at offset 0.
    """
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (sizes.crossJoin(F.broadcast(last_month(latest)))
            .select("cohort_month", "cohort_size", F.explode(F.sequence(
                F.lit(0), month_offset("last_month", "cohort_month"))).alias("month_offset")))
    active = activity.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    offset = F.greatest(F.lit(0), month_offset("line_month", "cohort_month"))
    revenue = (rollup.join(cohorts, "customer_id")
               .groupBy("cohort_month", offset.alias("month_offset"))
               .agg(F.sum(F.coalesce("gross", F.lit(0)) + F.coalesce("cancelled", F.lit(0)))
                    .alias("net")))
    cell = ["cohort_month", "month_offset"]
    money = lambda c: c.cast("decimal(38,3)")
    so_far = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (grid.join(active, cell, "left").join(revenue, cell, "left")
            .crossJoin(F.broadcast(first_month))
            .withColumn("net_revenue", money(F.coalesce("net", F.lit(0))))
            .withColumn("active_customers", F.coalesce("active_customers", F.lit(0)))
            .withColumn("cumulative_revenue", money(F.sum("net_revenue").over(so_far)))
            .select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_size", "active_customers", "net_revenue", "cumulative_revenue",
                    (F.col("cumulative_revenue").cast("double") / F.col("cohort_size"))
                    .alias("cumulative_per_customer"),
                    F.try_divide(F.col("net_revenue").cast("double"),
                                 F.col("active_customers").cast("double"))
                    .alias("revenue_per_active"),
                    (F.col("cohort_month") == F.col("first_month")).alias("left_censored")))
