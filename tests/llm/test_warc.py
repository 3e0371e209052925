"""Archives read back exactly; the pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tillroll.llm import warc, web

PAGES = "page_id long, url string, html string, record_id string"


def test_pages_read_back(spark, scratch_dir):
    long, short = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20, "same"
    rows = [(5, "http://a", long), (3, "http://b\r\nX: 1", long), (9, None, long), (1, "u", short),
            (2, "u", short), (4, "u", None), (6, "u", ""), (7, "u", "x" * 3_000_000),
            (8, "u", "ab" * 50), (8, "u", "ab" * 50), (None, "u", long)]
    spark.createDataFrame([(*r, "x") for r in rows], PAGES).write.parquet(
        f"{scratch_dir}/pages.parquet")
    got = web.archive_pages(spark, scratch_dir).collect()
    assert len(got) == len(rows)
    for row in got:
        htmls = [(h or "").encode() for p, _, h in rows if p == row["page_id"]]
        assert row["payload_bytes"] == len(htmls[0])
        assert row["payload_digest"] == hashlib.sha256(htmls[0]).hexdigest()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in got
                   if r["record_type"] == "revisit")
    assert kinds == [(0, "revisit", 3), (5, "revisit", 3), (8, "revisit", 8), (9, "revisit", 3)]


def test_transactions_hold_all_records(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a", "x" * 200, ""), (2, "http://b", "x" * 200, "")],
                                  PAGES)
    warc.write_archives(warc.plan_captures(pages), f"{scratch_dir}/w")
    rows = warc.assemble_transactions(warc.read_archives(spark, f"{scratch_dir}/w")).orderBy(
        F.col("response.target_uri")).collect()
    assert [r["response"]["payload"] for r in rows] == ["x" * 200, ""]
    assert [r["requests"][0]["target_uri"] for r in rows] == ["http://a", "http://b"]
    assert [r["metadata"][0]["payload"] for r in rows] == ["page-id: 1\r\n", "page-id: 2\r\n"]


def test_plan_is_right_after_a_shuffle(spark):
    pages = spark.range(4000).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"),
        F.repeat(F.concat(F.lit("page "), (F.col("id") % 900).cast("string")), F.lit(30)).alias("html"))
    planned = warc.plan_captures(pages.repartition(7).join(pages.select("page_id"), "page_id")).collect()
    ids = {r["record_id"]: r["page_id"] for r in planned}
    assert len(ids) == 4000
    for r in planned:
        first = r["page_id"] % 900
        assert (r["refers_to"] is None) if r["page_id"] == first else ids[r["refers_to"]] == first


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], PAGES).write.parquet(f"{scratch_dir}/pages.parquet")
    assert web.archive_pages(spark, scratch_dir).count() == 0


def test_damaged_archive_is_reported():
    # A made-up record that ends before its stated length.
    broken = b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nabc"
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records(io.BytesIO(broken)))
