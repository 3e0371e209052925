"""Matching of cancellations against a plain greedy search; lines are made up for the test."""

from __future__ import annotations

import random

from tests.lines import frame, line
from tillroll.operators.reversals import match_cancellations
from tillroll.operators.transactions import classify_transactions
from tillroll.sources.stages import materialize


def greedy(rows: list[dict]) -> list[tuple]:
    sales = [r for r in rows if r["transaction_type"] == "sale"]
    cancelled = [r for r in rows if r["transaction_type"] == "cancellation"]
    free = {id(s) for s in sales}
    found = {}
    for same_price in (True, False):
        order = (lambda r: (r["invoice_ts"], r["invoice"])) if same_price else (
            lambda r: (r["invoice_ts"], r["invoice"], r["price"]))
        for c in sorted((c for c in cancelled if id(c) not in found), key=order):
            fits = [s for s in sales if id(s) in free and c["customer_id"] is not None
                    and (s["customer_id"], s["stock_code"]) == (c["customer_id"], c["stock_code"])
                    and s["quantity"] == -c["quantity"] and s["invoice_ts"] <= c["invoice_ts"]
                    and (not same_price or s["price"] == c["price"])]
            if fits:
                best = max(fits, key=lambda s: (s["invoice_ts"], s["invoice"], s["price"]))
                free.remove(id(best))
                found[id(c)] = ("exact" if same_price else "price_differs", best)
    result = []
    for c in cancelled:
        match, sale = found.get(id(c), (None, None))
        bought = any(s["customer_id"] == c["customer_id"] is not None
                     and s["stock_code"] == c["stock_code"] and s["invoice_ts"] <= c["invoice_ts"]
                     for s in sales)
        gap = -c["quantity"] * (sale["price"] - c["price"]) if sale else None
        result.append((c["invoice"], match or ("other_quantity" if bought else "no_sale"),
                       sale and sale["invoice"], sale and sale["price"], gap))
    return sorted(result, key=str)


def test_against_greedy_search(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        cancels = rng.random() < 0.45
        sign = -1 if cancels and rng.random() < 0.95 else 1
        rows.append(line(f"{'C' if cancels else ''}{1000 + i}", rng.choice(["10001", "10002"]),
                         sign * rng.choice([1, 2]), f"2010-02-{rng.randint(1, 20):02} 10:00",
                         rng.choice([1, 2]), rng.choice([1, 2, 3, None])))
    txn = classify_transactions(frame(spark, rows))
    got = match_cancellations(txn, materialize).collect()
    assert sorted(((r["invoice"], r["match"], r["sale_invoice"], r["sale_price"], r["value_gap"])
                   for r in got), key=str) == greedy([r.asDict() for r in txn.collect()])
