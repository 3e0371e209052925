"""Distributed ranks and exact quantiles against NumPy, at several partition counts."""

from __future__ import annotations

import bisect
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranks import exact_quantiles, value_counts, value_ranks, with_mid_ranks


def _data(seed, n, levels):
    rnd = random.Random(seed)
    return [(rnd.choice(["p", "q"]), float(rnd.randint(-levels, levels)) / 4) for _ in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_quantiles_match_numpy_with_ties(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = _data(11, 2000, 40)
        df = spark.createDataFrame(rows, "g string, x double")
        probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
        got = {r["g"]: r["q"] for r in exact_quantiles(df, "x", probs, ["g"], name="q").collect()}
        for g in ("p", "q"):
            xs = np.array([x for k, x in rows if k == g])
            assert got[g] == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12, abs=1e-12)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rows_below_and_ties(spark):
    rows = [(v,) for v in [3.0, 1.0, 3.0, 2.0, 3.0, 5.0, 1.0]]
    got = {r["x"]: (r["t"], r["below"]) for r in
           value_ranks(spark.createDataFrame(rows, "x double"), "x").collect()}
    assert got == {1.0: (2, 0), 2.0: (1, 2), 3.0: (3, 3), 5.0: (1, 6)}


def test_single_value_and_nulls(spark):
    df = spark.createDataFrame([(None,), (4.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.2, 0.8], name="q").first()["q"] == [4.0, 4.0]


def test_several_buckets_per_group_match_numpy(spark):
    rows = _data(23, 3000, 60)
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.2, 0.5, 0.8, 1.0]
    got = {r["g"]: r["q"] for r in exact_quantiles(df, "x", probs, ["g"], name="q").collect()}
    ranked = {(r["g"], r["x"]): (r["t"], r["below"])
              for r in value_ranks(df, "x", ["g"]).collect()}
    for g in ("p", "q"):
        xs = sorted(x for k, x in rows if k == g)
        assert got[g] == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12, abs=1e-12)
        for v in set(xs):
            assert ranked[(g, v)] == (xs.count(v), bisect.bisect_left(xs, v))


def test_rows_of_a_frequent_value_spread_over_tasks(spark):
    rows = [(0.0 if i % 10 else i / 7, i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "x double, i int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = with_mid_ranks(df, value_counts(df, "x"), "x", "rank")
        got = ranked.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    zeros = sum(x == 0 for x, _ in rows)
    place = {x: zeros + 1.0 + k for k, x in enumerate(sorted(x for x, _ in rows if x))}
    assert {r["i"]: r["rank"] for r in got} == {i: place.get(x, (zeros + 1) / 2) for x, i in rows}
    tasks = [sum(r["task"] == t for r in got) for t in range(8)]
    assert max(tasks) < 1.3 * len(rows) / 8
