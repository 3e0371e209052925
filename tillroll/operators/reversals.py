"""Cancellation lines matched one to one with the sale lines they reverse.

Taken in order of time, each cancellation reverses the latest sale that is still
free, just as a closing bracket belongs to the latest open one. So the partner is
found by nesting depth: a running count that rises with each sale and falls with
each cancellation. A cancellation's sale is the event just before it at the same
depth. That needs only window functions within one customer's product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config

_SALE_FIELDS = ("invoice", "invoice_ts", "price")


def _pair(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``sale`` (the reversed line of a cancellation) and ``paired`` to each event.

    ``events`` has is_sale and _SALE_FIELDS. Sales come before cancellations of the
    same time.
    """
    order = ["invoice_ts", F.desc("is_sale"), "invoice", "price", "line"]
    before = Window.partitionBy(*keys).orderBy(*order)
    after = F.sum(F.when(F.col("is_sale"), 1).otherwise(-1)).over(
        before.rowsBetween(Window.unboundedPreceding, 0))
    # A sale opens the depth that it reaches; a cancellation closes the one that it leaves.
    leveled = events.withColumn("depth", F.when(F.col("is_sale"), after).otherwise(after + 1))
    level = Window.partitionBy(*keys, "depth").orderBy(*order)
    found = leveled.withColumns({
        "previous": F.lag(F.struct("is_sale", *_SALE_FIELDS)).over(level),
        "next_is_sale": F.lead("is_sale").over(level)})
    closes = ~F.col("is_sale") & F.coalesce(F.col("previous.is_sale"), F.lit(False))
    reversed_ = F.col("is_sale") & ~F.coalesce("next_is_sale", F.lit(True))
    return found.withColumn("sale", F.when(closes, F.struct(
        *(F.col(f"previous.{c}").alias(c) for c in _SALE_FIELDS)))) \
        .withColumn("paired", closes | reversed_).drop("depth", "previous", "next_is_sale")


def match_cancellations(txn: DataFrame, store) -> DataFrame:
    """One row per cancellation line with the sale line it reverses, if any.

    Sales of the same customer, product and quantity and no later time can be
    reversed, each at most once: first those of equal price, then any. ``store``
    keeps a table that two rounds read, such as ``materialize``.
    """
    is_sale = F.col("transaction_type") == config.SALE
    lines = (txn.where(F.col("transaction_type").isin(config.SALE, config.CANCELLATION))
             .select("invoice", "stock_code", "customer_id", "invoice_ts", "quantity", "price",
                     is_sale.alias("is_sale"), F.abs("quantity").alias("units")))
    can_match = F.col("customer_id").isNotNull() & (F.col("is_sale") | (F.col("quantity") < 0))
    product = ["customer_id", "stock_code", "units"]
    events = store(lines.where(can_match).withColumn("line", F.monotonically_increasing_id()))
    first = store(_pair(events, [*product, "price"]))
    rest = _pair(first.where(~F.col("paired")).drop("sale", "paired"), product)
    matched = first.where("paired and not is_sale").withColumn("match", F.lit("exact")) \
        .unionByName(rest.where("not is_sale").withColumn(
            "match", F.when(F.col("paired"), "price_differs")))
    others = lines.where(~F.col("is_sale") & ~can_match).withColumns({
        "line": F.lit(None).cast("long"), "sale": F.lit(None).cast(matched.schema["sale"].dataType),
        "paired": F.lit(False), "match": F.lit(None).cast("string")})
    earliest = (events.where("is_sale").groupBy("customer_id", "stock_code")
                .agg(F.min("invoice_ts").alias("first_sale")))
    bought = F.coalesce(F.col("first_sale") <= F.col("invoice_ts"), F.lit(False))
    gap = (F.col("units").cast("decimal(20,0)") * (F.col("sale.price") - F.col("price")))
    return matched.unionByName(others).join(earliest, ["customer_id", "stock_code"], "left").select(
        "invoice", "stock_code", "customer_id", "invoice_ts", "quantity", "price",
        F.coalesce("match", F.when(bought, "other_quantity").otherwise("no_sale")).alias("match"),
        F.col("sale.invoice").alias("sale_invoice"), F.col("sale.invoice_ts").alias("sale_ts"),
        F.col("sale.price").alias("sale_price"), gap.cast("decimal(38,3)").alias("value_gap"))
