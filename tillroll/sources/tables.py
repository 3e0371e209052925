"""Typed readers for the three source tables.

Readers only select and name columns; filters and projections applied later
are pushed into the Parquet scan by Catalyst, so a job that needs two columns
reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The typed invoice-line schema every operator works on.
LINE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("source", T.StringType()),
])
LINE_COLUMNS = tuple(f.name for f in LINE_SCHEMA.fields)

FEED_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("line_ref", T.StringType())]
    + [f for f in LINE_SCHEMA.fields if f.name != "source"]
    + [T.StructField("arrived_at", T.TimestampNTZType())])

SHEET_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("sheet", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in (
        "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
        "customer_id", "country")])


def table_path(data_dir: str, name: str) -> str:
    """Path of one table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed invoice-line extract, every row kept."""
    return spark.read.parquet(table_path(data_dir, "invoice_lines")).select(*LINE_COLUMNS)


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late line feed as a batch table."""
    return spark.read.parquet(table_path(data_dir, "line_feed")).select(*FEED_SCHEMA.fieldNames())


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The untyped two-sheet text export."""
    return spark.read.parquet(table_path(data_dir, "sheet_rows"))
