"""Line classification and segment rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import config


def transaction_type(invoice: Column | str = "invoice", stock_code: Column | str = "stock_code",
                     quantity: Column | str = "quantity", price: Column | str = "price",
                     customer_id: Column | str = "customer_id") -> Column:
    """One of the eight transaction types; the first matching rule wins.

    Codes and prefixes match exactly: no trimming, case matters.
    """
    inv, code, qty, prc, cust = (F.col(c) if isinstance(c, str) else c
                                 for c in (invoice, stock_code, quantity, price, customer_id))
    return (F.when(code == config.BAD_DEBT_CODE, "bad_debt_adjustment")
            .when(code.isin(*config.NON_MERCHANDISE_CODES), "non_merchandise")
            .when(inv.startswith(config.CANCELLATION_PREFIX), "cancellation")
            .when((qty < 0) & (prc == 0), "stock_correction")
            .when((qty > 0) & (prc == 0) & cust.isNotNull(), "free_item")
            .when((qty > 0) & (prc > 0), "sale")
            .when((qty > 0) & (prc == 0), "stock_inbound_no_customer")
            .otherwise("unclassified"))


def line_value(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Signed, exact line value: quantity times price as decimal(38,3)."""
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    prc = F.col(price) if isinstance(price, str) else price
    return (qty.cast("decimal(20,0)") * prc).cast("decimal(38,3)")


def frequency_score(orders: Column | str, edges: tuple[int, ...] = config.FREQUENCY_EDGES) -> Column:
    """Fixed-edge frequency score: 1, 2, 3-4, 5-9 and 10 or more orders score 1 to 5.

    The top bin is open, so any number of orders scores.
    """
    col = F.col(orders) if isinstance(orders, str) else orders
    expr = F.lit(len(edges) + 1)
    for score in range(len(edges), 0, -1):
        expr = F.when(col <= edges[score - 1], F.lit(score)).otherwise(expr)
    return expr.cast("int")


def bins_below(value: Column, edges: Column) -> Column:
    """1 + number of edges strictly below ``value``; edges is an array of doubles.

    Equal values share a bin and a value on an edge takes the lower bin.
    """
    return (F.lit(1) + F.size(F.filter(edges, lambda e: e < value))).cast("int")


def segment_label(r: Column | str = "r_score", f: Column | str = "f_score",
                  m: Column | str = "m_score") -> Column:
    """Segment name from the three scores; the first matching rule wins."""
    r, f, m = (F.col(c) if isinstance(c, str) else c for c in (r, f, m))
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((f >= 4) & (m >= 3), "Loyal Customers")
            .when((r >= 4) & f.between(2, 3), "Potential Loyalists")
            .when((r >= 4) & (f == 1), "New Customers")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when(r.between(2, 3) & (f <= 2), "About To Sleep")
            .when((r == 1) & (f <= 2), "Hibernating")
            .otherwise("Need Attention"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: 12 x years + months."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def is_type(kind: str) -> Column:
    """``transaction_type == kind`` plus the plain column conditions that type implies.

    The extra conditions are redundant but can be pushed into the Parquet scan,
    where the type expression cannot, so row groups without such lines are skipped.
    """
    cond = F.col("transaction_type") == kind
    if kind == "sale":
        cond = cond & (F.col("quantity") > 0) & (F.col("price") > 0)
    elif kind == "cancellation":
        cond = cond & F.col("invoice").startswith(config.CANCELLATION_PREFIX)
    return cond


def timestamp_literal(value) -> Column:
    """A wall-clock timestamp literal, independent of the session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
