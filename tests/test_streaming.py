"""Feed jobs over several files with redeliveries and a restart, against batch results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.lines import frame, line
from tillroll.operators import customers as cust
from tillroll.operators.segments import rfm_segments
from tillroll.operators.transactions import classify_transactions
from tillroll.plans import rfm
from tillroll.sources.tables import FEED_SCHEMA, read_invoice_lines
from tillroll.streaming import feed, jobs, segments


def _delivery(did, ref, invoice, qty, ts, price, customer, arrived, code="10001"):
    ts = dt.datetime.fromisoformat(ts)
    return (did, ref, invoice, code, "ITEM", qty, ts, Decimal(str(price)), customer,
            "United Kingdom", dt.datetime.fromisoformat(arrived))


# Made-up deliveries: ln-2 is redelivered in the same file and again in a later file,
# ln-3 and ln-4 hold equal content under different refs, ln-5 arrives forty days late.
FILE_1 = [
    _delivery(1, "ln-1", "900", 2, "2011-12-10 09:00", 1.5, 7, "2011-12-10 09:01:00"),
    _delivery(2, "ln-2", "900", 1, "2011-12-10 09:00", 4.0, 7, "2011-12-10 09:02:00"),
    _delivery(3, "ln-2", "900", 1, "2011-12-10 09:00", 4.0, 7, "2011-12-10 11:00:00"),
    _delivery(4, "ln-3", "901", 3, "2011-12-11 10:00", 2.0, 8, "2011-12-11 10:00:30"),
    _delivery(5, "ln-4", "901", 3, "2011-12-11 10:00", 2.0, 8, "2011-12-11 10:00:40"),
]
FILE_2 = [
    _delivery(6, "ln-2", "900", 1, "2011-12-10 09:00", 4.0, 7, "2011-12-20 08:00:00"),
    _delivery(7, "ln-5", "C902", -1, "2011-12-12 12:00", 2.0, 8, "2012-01-21 12:00:00"),
    _delivery(8, "ln-6", "903", 5, "2012-01-05 12:00", 1.0, 99, "2012-01-05 12:05:00"),
]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, name))


def _glob(folder):
    return os.path.join(folder, "*", "*.parquet")


def _first_deliveries(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    return feed.typed_feed_lines(feed.first_deliveries(df))


def test_feed_lines_survive_restart_and_redelivery(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    stage, ck = os.path.join(scratch_dir, "stage"), os.path.join(scratch_dir, "ck")
    _write(spark, FILE_1, src, "part1")
    first = feed.append_feed_lines(spark, _glob(src), stage, ck)
    assert first.count() == 4
    _write(spark, FILE_2, src, "part2")
    out = feed.append_feed_lines(spark, _glob(src), stage, ck)   # a restart from stored progress
    again = feed.append_feed_lines(spark, _glob(src), stage, ck)  # nothing new
    want = _first_deliveries(spark, FILE_1 + FILE_2)
    cols = list(feed.FEED_LINE_COLUMNS)
    assert_same([r.asDict() for r in out.collect()], [r.asDict() for r in want.collect()], cols)
    assert again.count() == 6
    kept = {r["line_ref"]: r["first_arrived_at"] for r in out.collect()}
    assert kept["ln-2"] == dt.datetime(2011, 12, 10, 9, 2)


def test_customer_upsert_equals_batch_table(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    base = classify_transactions(frame(spark, [
        line("800", "10001", 2, "2011-11-01 10:00", 3, 7, country="France"),
        line("801", "10001", 1, "2011-11-02 10:00", 3, 8),
    ]))
    _write(spark, FILE_1, src, "part1")
    root, ck = os.path.join(scratch_dir, "up"), os.path.join(scratch_dir, "ck")
    jobs.incremental_customer_upsert(spark, base, _glob(src), root, ck)
    _write(spark, FILE_2, src, "part2")
    got = jobs.incremental_customer_upsert(spark, base, _glob(src), root, ck)
    feed_lines = _first_deliveries(spark, FILE_1 + FILE_2)
    union = base.unionByName(
        jobs.classify_feed(feed_lines).withColumn("source", F.lit("feed")).withColumn(
            "description", F.lit("ITEM")), allowMissingColumns=True)
    want = cust.customer_table(union)
    cols = list(cust.CUSTOMER_COLUMNS)
    assert_same([r.asDict() for r in got.collect()], [r.asDict() for r in want.collect()], cols)


def test_daily_revenue_routes_late_lines(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    _write(spark, FILE_1, src, "part1")
    _write(spark, FILE_2, src, "part2")
    root, ck = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ck")
    out = {r["invoice_date"]: r for r in jobs.daily_revenue(spark, _glob(src), root, ck).collect()}
    assert float(out[dt.date(2011, 12, 10)]["gross_sales"]) == 7.0
    assert out[dt.date(2011, 12, 12)]["late_lines"] == 1
    assert float(out[dt.date(2011, 12, 12)]["returns"]) == 0.0
    assert out[dt.date(2011, 12, 11)]["on_time_lines"] == 2
    late = spark.read.parquet(os.path.join(root, "late_lines"))
    assert [r["line_ref"] for r in late.collect()] == ["ln-5"]


def test_monthly_activity_adds_feed_months_and_new_cohorts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    base = classify_transactions(frame(spark, [line("800", "10001", 2, "2011-11-01 10:00", 3, 7)]))
    _write(spark, FILE_1, src, "part1")
    root, ck = os.path.join(scratch_dir, "act"), os.path.join(scratch_dir, "ck")
    jobs.monthly_activity(spark, base, _glob(src), root, ck)
    _write(spark, FILE_2, src, "part2")
    got = {(r["customer_id"], r["activity_month"]): (r["cohort_month"], r["month_offset"])
           for r in jobs.monthly_activity(spark, base, _glob(src), root, ck).collect()}
    assert got == {
        (7, dt.date(2011, 11, 1)): (dt.date(2011, 11, 1), 0),
        (7, dt.date(2011, 12, 1)): (dt.date(2011, 11, 1), 1),
        (8, dt.date(2011, 12, 1)): (dt.date(2011, 12, 1), 0),
        (99, dt.date(2012, 1, 1)): (dt.date(2012, 1, 1), 0),
    }


SEGMENT_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "segment"]


def _segments(txn):
    return rfm_segments(cust.rfm_table(cust.customer_table(txn), cust.snapshot_date(txn)))


def test_segments_follow_the_feed_in_any_batches(spark, scratch_dir, sf0001):
    """After each run, segments equal those of all lines, and the moves lead there."""
    base = classify_transactions(read_invoice_lines(spark, sf0001)).persist()
    deliveries = spark.read.parquet(f"{sf0001}/line_feed.parquet")
    src, root = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "seg")
    parts = deliveries.withColumn("part", F.ntile(4).over(Window.orderBy("delivery_id"))).persist()
    before = {r["customer_id"]: r["segment"] for r in _segments(base).collect()}
    for run, until in enumerate([1, 4]):  # the second run starts again and takes three batches
        for part in range(1 if run == 0 else 2, until + 1):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{src}/{part}")
        got = segments.customer_segments(spark, base, _glob(src), root, f"{scratch_dir}/ck").collect()
        known = feed.typed_feed_lines(feed.first_deliveries(parts.where(F.col("part") <= until)))
        want = _segments(base.unionByName(known, allowMissingColumns=True)).collect()
        assert_same([r.asDict() for r in got], [r.asDict() for r in want], SEGMENT_COLUMNS)
        assert {r["customer_id"]: r["segment_before"] for r in got} == {
            r["customer_id"]: before.get(r["customer_id"]) for r in want}
        followed = dict(before)
        for move in spark.read.parquet(f"{root}/moves").orderBy("batch_id").collect():
            assert followed.get(move["customer_id"]) == move["segment_from"]
            followed[move["customer_id"]] = move["segment_to"]
        assert followed == {r["customer_id"]: r["segment"] for r in want}
    assert any(r["moved"] for r in got)


def test_stored_counts_give_exact_quantiles(spark, scratch_dir):
    counts = segments.StoredCounts(spark, scratch_dir)
    frame = lambda rows: spark.createDataFrame(rows, "metric string, value double, n long")
    values = [float(v % 37) for v in range(250)]
    counts.start(frame([("a", v, 1) for v in values]).drop("n"))
    counts.add(frame([("a", 5.0, -3), ("a", 99.0, 40), ("b", 1.0, 1), ("a", -7.5, 2)]), 0)
    for _ in range(3):
        values.remove(5.0)
    values += [99.0] * 40 + [-7.5] * 2
    probs = [0.0, 0.2, 0.5, 0.83, 1.0]
    assert np.allclose(counts.quantiles("a", probs, 0), np.quantile(values, probs))
    assert counts.quantiles("b", probs, 0) == [1.0] * 5
    assert counts.quantiles("b", probs, -1) == []
