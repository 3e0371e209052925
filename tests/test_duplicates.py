"""Duplicate lines are found by short digests that tell rows apart as exactly as their columns do."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.lines import frame, line
from tillroll.functions.digests import row_digest
from tillroll.operators.transactions import (
    BUSINESS_KEY, classify_transactions, duplicate_revenue_impact, repeated_lines,
)
from tillroll.sources.tables import LINE_COLUMNS


def _shuffled_by(df) -> set[str]:
    """The columns by which a plan deals rows over tasks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    return {column.split("#")[0].strip() for columns in found for column in columns.split(",")[:-1]}


def _lines(spark):
    one = line("800", "10001", 2, "2011-11-01 10:00", 3, 7)
    return frame(spark, [one, one, line("800", "10001", 2, "2011-11-01 10:00", 3, 7, desc="OTHER"),
                         line("800", "10001", 2, "2011-11-01 10:00", 3, None)])


def test_digests_tell_nulls_and_order_apart(spark):
    rows = spark.createDataFrame(
        [(None, "x"), ("x", None), (None, None), ("x", "x"), ("", "x"), (None, "x")], "a string, b string")
    groups = rows.groupBy(*row_digest(["a", "b"])).agg(F.count("*").alias("n")).collect()
    assert sorted(r["n"] for r in groups) == [1, 1, 1, 1, 2]


def test_repeated_sales_are_shuffled_as_digests(spark):
    found = duplicate_revenue_impact(classify_transactions(_lines(spark)))
    assert _shuffled_by(found).isdisjoint(LINE_COLUMNS)
    row = found.first()
    assert (row["sale_revenue_all"], row["sale_revenue_dedup"], row["duplicate_sale_rows"]) == (24, 12, 2)


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\(.*", plan)
