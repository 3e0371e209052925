"""Line classification, revenue tiers and line-level summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import is_type, line_value, transaction_type
from tillroll.operators.repeats import repeated_keys
from tillroll.sources.stages import materialize
from tillroll.sources.tables import LINE_COLUMNS

BUSINESS_KEY = ("invoice", "stock_code", "quantity", "invoice_ts", "price", "customer_id")


def classify_transactions(lines: DataFrame) -> DataFrame:
    """Add ``transaction_type`` and the signed ``line_value``; every row is kept."""
    return lines.withColumns({"transaction_type": transaction_type(), "line_value": line_value()})


def _zero_sum(cond, col: str = "line_value"):
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0).cast("decimal(38,3)"))


def tier_sums() -> list[Column]:
    """The sums over labelled lines that the revenue tiers follow from."""
    tt = F.col("transaction_type")
    return [
        F.coalesce(F.sum("line_value"), F.lit(0).cast("decimal(38,3)")).alias("naive_raw_total"),
        _zero_sum(tt == config.SALE).alias("gross_merchandise_sales"),
        (-_zero_sum(tt == config.CANCELLATION)).alias("returns"),
        _zero_sum(tt == "non_merchandise").alias("non_merchandise_charges"),
        _zero_sum(tt.isin(*config.EXCLUDED_TYPES)).alias("excluded_non_revenue_total"),
    ]


def revenue_tiers(txn: DataFrame) -> DataFrame:
    """Gross sales, returns, net, non-merchandise and excluded value, reconciled with the raw total.

    One aggregate pass; the reconciliation gap is the value of unclassified lines.
    """
    return tiers_from_sums(txn.agg(*tier_sums()))


def tiers_from_sums(agg: DataFrame) -> DataFrame:
    """The revenue tiers from one row of their sums."""
    dec = "decimal(38,3)"
    return agg.select(
        F.col("naive_raw_total").cast(dec).alias("naive_raw_total"),
        F.col("gross_merchandise_sales").cast(dec).alias("gross_merchandise_sales"),
        F.col("returns").cast(dec).alias("returns"),
        (F.col("gross_merchandise_sales") - F.col("returns")).cast(dec).alias("net_merchandise_sales"),
        F.col("non_merchandise_charges").cast(dec).alias("non_merchandise_charges"),
        F.col("excluded_non_revenue_total").cast(dec).alias("excluded_non_revenue_total"),
        (F.col("gross_merchandise_sales") - F.col("returns") + F.col("non_merchandise_charges")
         + F.col("excluded_non_revenue_total")).cast(dec).alias("reconciled_total"),
        (F.col("naive_raw_total") - (F.col("gross_merchandise_sales") - F.col("returns")
                                     + F.col("non_merchandise_charges")
                                     + F.col("excluded_non_revenue_total"))).cast(dec)
        .alias("reconciliation_diff"),
    )


def transaction_type_summary(txn: DataFrame) -> DataFrame:
    """Per type: lines, share, distinct invoices and customers, units and value."""
    # Lines shrink to invoices and customers once; the distinct counts follow from those.
    held = materialize(txn.groupBy("transaction_type", "invoice", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity"),
        F.sum("line_value").alias("value")))
    per_type = held.groupBy("transaction_type").agg(
        F.sum("rows").alias("rows"), F.sum("quantity").alias("total_quantity"),
        F.sum("value").cast("decimal(38,3)").alias("total_value"))
    for key, name in (("invoice", "invoices"), ("customer_id", "customers")):
        per_type = per_type.join(held.groupBy("transaction_type").agg(
            F.count_distinct(key).alias(name)), "transaction_type")
    total = held.agg(F.sum("rows").alias("_all"))
    return (per_type.crossJoin(total)
            .select("transaction_type", "rows",
                    (F.col("rows") * 100.0 / F.col("_all")).alias("pct_of_rows"),
                    "invoices", "customers", "total_quantity", "total_value"))


def repeated_lines(txn: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """The business keys that several labelled lines share, with the value of one line if it is a sale.

    Type and value of a line follow from its business key.
    """
    return repeated_keys(txn, BUSINESS_KEY, columns, F.when(is_type(config.SALE), F.col("line_value")))


def duplicate_revenue_impact(txn: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Sale revenue with every row against one row per business key (nulls equal).

    ``repeated`` may hold the repeated lines of ``txn``, where they are known already.
    """
    sales = txn.where(is_type(config.SALE))
    if repeated is None:
        repeated = repeated_lines(sales, BUSINESS_KEY)
    total = sales.agg(
        F.coalesce(F.sum("line_value"), F.lit(0)).cast("decimal(38,3)").alias("sale_revenue_all"))
    extra = F.col("key_rows") - 1
    surplus = repeated.where(F.col("key_value").isNotNull()).agg(
        F.coalesce(F.sum((extra.cast("decimal(20,0)") * F.col("key_value")).cast("decimal(38,3)")),
                   F.lit(0)).cast("decimal(38,3)").alias("gap"),
        F.coalesce(F.sum(extra), F.lit(0)).cast("long").alias("duplicate_sale_rows"))
    agg = total.crossJoin(surplus)
    gap = F.col("gap")
    return agg.select(
        "sale_revenue_all",
        (F.col("sale_revenue_all") - gap).cast("decimal(38,3)").alias("sale_revenue_dedup"), "gap",
        F.try_divide(gap.cast("double") * 100.0, F.col("sale_revenue_all").cast("double"))
        .alias("gap_pct"),
        "duplicate_sale_rows")


def non_merchandise_entities(txn: DataFrame) -> DataFrame:
    """Invoices and customers whose lines hold no sale, cancellation or free item."""
    merch = F.col("transaction_type").isin(*config.CUSTOMER_TYPES)

    def entities(kind: str, key) -> DataFrame:
        return (txn.where(key.isNotNull())
                .groupBy(key.alias("entity_id"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.max(merch.cast("int")).alias("_merch"),
                     F.sort_array(F.collect_set("transaction_type")).alias("types"))
                .where(F.col("_merch") == 0)
                .select(F.lit(kind).alias("entity_type"), "entity_id", "lines", "types"))

    return entities("invoice", F.col("invoice")).unionByName(
        entities("customer", F.col("customer_id").cast("string")))
