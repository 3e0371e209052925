"""Jobs on web pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import warc
from tillroll.llm.tables import read_table
from tillroll.session import checkpoint_dir


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC transactions and describe what reads back, per page.

    The archives go to a new folder below ``spark.checkpoint.dir``.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(warc.plan_captures(pages, stored=True), path)
    captures = warc.assemble_transactions(warc.read_archives(spark, path, with_payload=False))
    page_id = F.regexp_extract(F.col("metadata")[0]["payload"], r"page-id: (-?\d+)", 1)
    return captures.select(
        page_id.try_cast("bigint").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        warc.page_id_of(F.col("response.refers_to")).alias("refers_to"))
