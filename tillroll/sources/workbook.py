"""Typing of the two-sheet text export, with a quarantine for rows that do not parse.

Every field is validated with a pattern before it is cast, so a bad value
sends its row to the quarantine instead of failing the job; nothing is
deduplicated, so rows that both sheets exported stay twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sheet names of the export and the columns it must carry.
EXPECTED_SHEETS = ("Year 2009-2010", "Year 2010-2011")
REQUIRED_COLUMNS = ("line_no", "sheet", "invoice", "stock_code", "description", "quantity",
                    "invoice_date", "price", "customer_id", "country")
# Text that stands for a missing value in the export.
MISSING_TEXT = "nan"

INTEGER = r"\A-?[0-9]+\z"
DECIMAL_3 = r"\A-?[0-9]+(\.[0-9]{1,3})?\z"
WHOLE_NUMBER = r"\A[0-9]+(\.0)?\z"
DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


class ExportSchemaError(ValueError):
    """The export has unexpected sheets or lacks required columns."""


def _nan_to_null(c: str) -> Column:
    return F.when(F.col(c) == MISSING_TEXT, F.lit(None).cast("string")).otherwise(F.col(c))


def _timestamp(c: Column) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(c.rlike(DATE_TIME), F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(c, 18, 2).cast("decimal(8,6)")))


def check_export(rows: DataFrame, sheets: Sequence[str] = EXPECTED_SHEETS) -> None:
    """Raise before anything is written when columns are missing or a sheet is unexpected."""
    missing = [c for c in REQUIRED_COLUMNS if c not in rows.columns]
    if missing:
        raise ExportSchemaError(f"export lacks required columns: {missing}")
    bad = (rows.where(~F.coalesce(F.col("sheet").isin(*sheets), F.lit(False)))
           .select("sheet").distinct().limit(5).collect())
    if bad:
        raise ExportSchemaError(f"unexpected sheets: {[r['sheet'] for r in bad]}")


def parse_export(rows: DataFrame) -> DataFrame:
    """Typed columns plus ``failing_column``: the first field that does not parse, or null."""
    qty_txt, price_txt, date_txt = F.col("quantity"), F.col("price"), F.col("invoice_date")
    cust_txt = F.col("customer_id")
    quantity = F.when(qty_txt.rlike(INTEGER), F.col("quantity").try_cast("long"))
    price = F.when(price_txt.rlike(DECIMAL_3), F.col("price").try_cast("decimal(18,3)"))
    ts = _timestamp(date_txt)
    cust_missing = cust_txt.isNull() | (cust_txt == MISSING_TEXT)
    customer = F.when(cust_txt.rlike(WHOLE_NUMBER),
                      F.regexp_replace(cust_txt, r"\.0$", "").try_cast("long"))
    failing = (F.when(quantity.isNull(), F.lit("quantity"))
               .when(ts.isNull(), F.lit("invoice_date"))
               .when(price.isNull(), F.lit("price"))
               .when(~cust_missing & customer.isNull(),
                     F.lit("customer_id")))
    return rows.select(
        "line_no",
        _nan_to_null("invoice").alias("invoice"), _nan_to_null("stock_code").alias("stock_code"),
        _nan_to_null("description").alias("description"), quantity.alias("quantity"),
        ts.alias("invoice_ts"), price.alias("price"),
        F.when(cust_missing, F.lit(None).cast("long")).otherwise(customer).alias("customer_id"),
        _nan_to_null("country").alias("country"),
        F.regexp_replace("sheet", "^Year ", "").alias("source"),
        failing.alias("failing_column"))


TYPED_COLUMNS = ("line_no", "invoice", "stock_code", "description", "quantity", "invoice_ts",
                 "price", "customer_id", "country", "source")


def typed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("failing_column").isNull()).select(*TYPED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("failing_column").isNotNull()).select("line_no", "failing_column")
