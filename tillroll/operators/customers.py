"""Customer roll-up, snapshot date and the RFM table.

The roll-up first groups lines to (customer, invoice, country, sale month), a
table far smaller than the lines, and derives three customer-level results
from that one shuffle: invoice counts and sums, the modal country and the
distinct sale months. Every shuffle keyed by customer alone happens after a
partial aggregation, so one customer with a tenth of all lines does not land
in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import month_start, timestamp_literal

MONEY = "decimal(38,3)"

CUSTOMER_COLUMNS = (
    "customer_id", "country", "first_purchase_date", "last_purchase_date", "order_count",
    "sale_order_count", "cancellation_order_count", "item_count", "gross_revenue",
    "return_value", "net_revenue", "active_months", "average_order_value",
)


def _money_sum(cond: Column, col: str) -> Column:
    return F.sum(F.when(cond, F.col(col)))


def customer_invoice_rollup(txn: DataFrame, keys: Sequence[Column] = ()) -> DataFrame:
    """Identified lines grouped to (keys..., customer, invoice, country, sale month)."""
    tt = F.col("transaction_type")
    is_sale = tt == config.SALE
    return (txn.where(F.col("customer_id").isNotNull())
            .groupBy(*keys, "customer_id", "invoice", "country",
                     F.when(is_sale, month_start("invoice_ts")).alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.max(tt.isin(*config.CUSTOMER_TYPES).cast("int")).alias("has_customer_type"),
                 F.max(is_sale.cast("int")).alias("has_sale"),
                 F.max((tt == config.CANCELLATION).cast("int")).alias("has_cancellation"),
                 F.min(F.when(is_sale, F.col("invoice_ts"))).alias("first_sale_ts"),
                 F.max(F.when(is_sale, F.col("invoice_ts"))).alias("last_sale_ts"),
                 F.sum(F.when(tt.isin(config.SALE, config.FREE_ITEM), F.col("quantity")))
                 .alias("items"),
                 _money_sum(is_sale, "line_value").alias("gross"),
                 _money_sum(tt == config.CANCELLATION, "line_value").alias("cancelled")))


def customers_from_rollup(rollup: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Customer measures from the invoice roll-up, per (keys..., customer)."""
    keys = list(keys)
    cust = [*keys, "customer_id"]
    invoices = (rollup.where(F.col("has_customer_type") == 1)
                .groupBy(*cust, "invoice")
                .agg(F.max("has_sale").alias("has_sale"),
                     F.max("has_cancellation").alias("has_cancellation"),
                     F.min("first_sale_ts").alias("first_sale_ts"),
                     F.max("last_sale_ts").alias("last_sale_ts"),
                     F.sum("items").alias("items"),
                     F.sum("gross").alias("gross"),
                     F.sum("cancelled").alias("cancelled")))
    # Lines without an invoice number add value but are no order.
    orders_with = lambda flag: F.count_if(F.col("invoice").isNotNull() & (F.col(flag) == 1))
    orders = invoices.groupBy(*cust).agg(
        F.min("first_sale_ts").alias("first_purchase_date"),
        F.max("last_sale_ts").alias("last_purchase_date"),
        F.count("invoice").alias("order_count"),
        orders_with("has_sale").alias("sale_order_count"),
        orders_with("has_cancellation").alias("cancellation_order_count"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(MONEY).alias("gross_revenue"),
        (-F.coalesce(F.sum("cancelled"), F.lit(0))).cast(MONEY).alias("return_value"))
    countries = (rollup.where(F.col("country").isNotNull()).groupBy(*cust, "country").agg(F.sum("lines").alias("n"))
                 .groupBy(*cust)
                 .agg(F.min_by("country", F.struct((-F.col("n")).alias("k"),
                                                   F.col("country").alias("c")))
                      .alias("country")))
    months = (rollup.where(F.col("sale_month").isNotNull())
              .groupBy(*cust).agg(F.count_distinct("sale_month").alias("active_months")))
    out = orders.join(countries, cust, "left").join(months, cust, "left")
    net = (F.col("gross_revenue") - F.col("return_value")).cast(MONEY)
    return out.select(
        *keys, "customer_id", "country", "first_purchase_date", "last_purchase_date",
        "order_count", "sale_order_count", "cancellation_order_count", "item_count",
        "gross_revenue", "return_value", net.alias("net_revenue"),
        F.coalesce("active_months", F.lit(0)).cast("long").alias("active_months"),
        F.when(F.col("sale_order_count") > 0,
               net.cast("double") / F.col("sale_order_count")).alias("average_order_value"))


def customer_table(txn: DataFrame) -> DataFrame:
    """One row per identified customer with a sale, cancellation or free-item line.

    Country is the most frequent over all the customer's lines of any type,
    ties to the smallest name. Counts of orders are distinct invoices; money
    sums are exact decimals and 0 when empty.
    """
    return customers_from_rollup(customer_invoice_rollup(txn))


def rfm_as_of(txn: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """Recency, frequency and value of customers, from the lines known at each cutoff (ts <= cutoff).

    Each line counts as a change at the first cutoff that knows it. Running totals of
    these changes give every cutoff, so more cutoffs add rows to the result but no
    work on the lines. Recency runs to the day after the cutoff's date.
    """
    ordered = sorted(cutoffs)
    since = F.lit(None).cast("int")
    for place, cutoff in reversed(list(enumerate(ordered))):
        since = F.when(F.col("invoice_ts") <= timestamp_literal(cutoff), place).otherwise(since)
    is_sale = F.col("transaction_type") == config.SALE
    invoices = (txn.where(F.col("customer_id").isNotNull()
                          & F.col("transaction_type").isin(config.SALE, config.CANCELLATION))
                .withColumn("since", since).where(F.col("since").isNotNull())
                .groupBy("customer_id", "invoice", "since")
                .agg(F.max(F.when(is_sale, F.col("invoice_ts"))).alias("last_sale"),
                     F.sum("line_value").alias("value")))
    # An invoice is an order from the first cutoff on that knows a sale of it.
    sold_since = F.min(F.when(F.col("last_sale").isNotNull(), F.col("since"))).over(
        Window.partitionBy("customer_id", "invoice"))
    changes = (invoices.withColumn("order", F.col("invoice").isNotNull()
                                   & (F.col("since") == sold_since))
               .groupBy("customer_id", "since")
               .agg(F.count_if("order").alias("orders"), F.max("last_sale").alias("last_sale"),
                    F.sum("value").alias("value")))
    by_time = Window.partitionBy("customer_id").orderBy("since")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.select(
        "customer_id", "since", F.lead("since", 1, len(ordered)).over(by_time).alias("until"),
        F.sum("orders").over(so_far).alias("frequency"),
        F.max("last_sale").over(so_far).alias("last_sale"),
        F.sum("value").over(so_far).cast(MONEY).alias("monetary")).where(F.col("frequency") > 0)
    dates = F.array(*[F.lit(c.date()) for c in ordered])
    return (known.withColumn("cutoff_date", F.explode(
        F.slice(dates, F.col("since") + 1, F.col("until") - F.col("since"))))
            .select("cutoff_date", "customer_id",
                    (F.datediff("cutoff_date", F.to_date("last_sale")) + 1).cast("int")
                    .alias("recency_days"), "frequency", "monetary"))


def snapshot_date(txn: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """One row: the date after the latest line of any type."""
    return txn.agg(F.date_add(F.to_date(F.max(ts)), 1).alias("snapshot_date"))


def rfm_table(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of customers with a sale order.

    ``snapshot`` is a one-row table, joined as a broadcast.
    """
    return (customers.where(F.col("sale_order_count") > 0)
            .crossJoin(F.broadcast(snapshot))
            .select("customer_id", "country", "first_purchase_date", "last_purchase_date",
                    F.datediff("snapshot_date", F.to_date("last_purchase_date"))
                    .cast("int").alias("recency_days"),
                    F.col("sale_order_count").alias("frequency"),
                    F.col("net_revenue").alias("monetary")))


def rfm_excluded(customers: DataFrame) -> DataFrame:
    """Customers with no sale order, labelled with the reason they are left out."""
    return (customers.where(F.col("sale_order_count") == 0)
            .select("customer_id", "country", "order_count", "cancellation_order_count",
                    "item_count", "return_value", "net_revenue",
                    F.lit(config.EXCLUSION_REASON).alias("exclusion_reason")))
