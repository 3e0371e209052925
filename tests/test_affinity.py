"""Product pairs against a count of every pair, on baskets made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import assert_same
from tests.lines import frame, line
from tillroll.operators.affinity import _pair_counts, product_affinity
from tillroll.operators.transactions import classify_transactions

COLUMNS = ["stock_code_a", "stock_code_b", "pair_invoices", "invoices_a", "invoices_b",
           "expected_invoices", "lift", "pct_a_with_b", "pct_b_with_a"]


def every_pair(baskets, least):
    pairs = Counter(p for codes in baskets.values() for p in combinations(sorted(codes), 2))
    held = Counter(c for codes in baskets.values() for c in codes)
    sizes = [len(codes) for codes in baskets.values()]
    chance = sum(s * (s - 1) for s in sizes) / sum(sizes) ** 2
    rows = []
    for (a, b), n in pairs.items():
        expected = held[a] * held[b] * chance
        if n >= least and n > expected:
            rows.append(dict(zip(COLUMNS, (a, b, n, held[a], held[b], expected, n / expected,
                                           100 * n / held[a], 100 * n / held[b]))))
    return rows


@pytest.mark.parametrize("block", [3, 200])
def test_matches_a_count_of_every_pair(spark, block):
    rng = random.Random(4)
    popular = [f"1000{i}" for i in range(9)] + ["1000a", "1000A"]
    baskets = {str(i): set(rng.sample(popular, rng.randint(1, 6))) for i in range(60)}
    baskets |= {f"pair{i}": {"30000", "30001", rng.choice(popular)} for i in range(12)}
    baskets["long"] = {f"2{i:04}" for i in range(15)} | set(popular)
    rows = [line(inv, code, 1, "2011-01-01 10:00", 2, None) for inv, codes in baskets.items()
            for code in codes]
    rows += rows[:20]  # repeated lines count once
    rows += [line("C1", "10000", -1, "2011-01-01 10:00", 2, 5), line("x", "POST", 1, "2011-01-01 10:00", 2, 5),
             line("y", "10000", 1, "2011-01-01 10:00", 0, 5)]
    got = product_affinity(classify_transactions(frame(spark, rows)), min_invoices=4, block=block)
    want = every_pair(baskets, 4)
    assert want
    assert_same([r.asDict() for r in got.collect()], want, COLUMNS)


def test_no_lines(spark):
    assert product_affinity(classify_transactions(frame(spark, []))).count() == 0


@pytest.mark.parametrize("frequent, block", [(2, 200), (8, 4), (4096, 4)])
def test_frequent_and_other_codes_are_counted_alike(spark, frequent, block):
    rng = random.Random(7)
    codes = [f"4{i:04}" for i in range(14)]
    baskets = {str(i): {c for k, c in enumerate(codes) if rng.random() < 2 / (2 + k)} or {codes[0]}
               for i in range(80)}
    rows = [line(inv, code, 1, "2011-01-01 10:00", 2, None) for inv, held in baskets.items()
            for code in held]
    txn = classify_transactions(frame(spark, rows))
    got = product_affinity(txn, min_invoices=3, block=block, frequent=frequent)
    want = every_pair(baskets, 3)
    assert want
    assert_same([r.asDict() for r in got.collect()], want, COLUMNS)


def test_counts_of_several_tasks_add_up(spark):
    baskets = spark.createDataFrame([(list(range(30)), 0)] * 6, "codes array<long>, own int").repartition(3)
    counts = _pair_counts(baskets, 20).collect()
    assert sorted(counts) == [(a, b, 6) for a, b in combinations(range(30), 2)]
