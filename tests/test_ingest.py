"""Typing of the text export: quarantine of bad rows and failure on unexpected sheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.sources import workbook
from tillroll.sources.tables import SHEET_SCHEMA

# Made-up export rows, some deliberately malformed.
ROWS = [
    (1, "Year 2009-2010", "489001", "10001", "MUG", "12", "2009-12-01 07:45:00", "2.95", "13085.0", "United Kingdom"),
    (2, "Year 2009-2010", "489001", "10002", "nan", "6", "2009-12-01 07:45:00", "18", "nan", "nan"),
    (3, "Year 2010-2011", "C489002", "POST", "POSTAGE", "-1", "2010-12-02 10:00:00", "-1126.53", "12345", "France"),
    (4, "Year 2010-2011", "489003", "10001", "MUG", "25 pcs", "2010-12-02 10:00:00", "2.95", "12345.0", "France"),
    (5, "Year 2010-2011", "489003", "10001", "MUG", "", "2010-12-02 10:00:00", "2.95", "12345.0", "France"),
    (6, "Year 2010-2011", "489003", "10001", "MUG", "3", "2011-02-30 10:00:00", "2.95", "12345.0", "France"),
    (7, "Year 2010-2011", "489003", "10001", "MUG", "3", "2011-02-03 10:00:00", "2,95", "12345.0", "France"),
    (8, "Year 2010-2011", "489003", "10001", "MUG", "3", "2011-02-03 10:00:00", "N/A", "12345.0", "France"),
    (9, "Year 2010-2011", "489003", "10001", "MUG", "3", "", "2.95", "12345.0", "France"),
    (10, "Year 2010-2011", "489003", "10001", "MUG", "3", "2011-02-03 10:00:00", "2.9555", "12345.0", "France"),
    (11, "Year 2010-2011", "489003", "10001", "MUG", "3", "2011-02-03 10:00:00", "2.95", "", "France"),
    (12, "Year 2010-2011", "489004", "10001", " MUG ", "3", "2011-02-03 10:00:00", "2.95", "12345.5", "France"),
    (13, "Year 2010-2011", "489005", "10001", "MUG", "3", "2011-02-03 10:00:59", "2.95", None, "France"),
    (14, "Year 2010-2011", "489005", "10001", "MUG", "3", "2011-02-03 10:00:60", "2.95", "12345", "France"),
    (15, "Year 2010-2011", "489005", "10001", "MUG", "3\n", "2011-02-03 10:00:00", "2.95", "12345", "France"),
    (16, "Year 2010-2011", "489005", "10001", "MUG", "3", "2011-02-03 10:00:00", "2.95", "12345\n", "France"),
]


def test_parse_and_quarantine(spark):
    parsed = workbook.parse_export(spark.createDataFrame(ROWS, SHEET_SCHEMA))
    good = {r["line_no"]: r for r in workbook.typed_lines(parsed).collect()}
    bad = {r["line_no"]: r["failing_column"] for r in workbook.quarantine(parsed).collect()}
    assert set(good) == {1, 2, 3, 13} and good[13]["customer_id"] is None
    assert bad == {4: "quantity", 5: "quantity", 6: "invoice_date", 7: "price", 8: "price",
                   9: "invoice_date", 10: "price", 11: "customer_id", 12: "customer_id",
                   14: "invoice_date", 15: "quantity", 16: "customer_id"}
    assert good[1]["customer_id"] == 13085 and good[1]["source"] == "2009-2010"
    assert good[1]["invoice_ts"] == dt.datetime(2009, 12, 1, 7, 45)
    assert good[2]["description"] is None and good[2]["customer_id"] is None
    assert good[2]["country"] is None and good[2]["price"] == Decimal("18.000")
    assert good[3]["price"] == Decimal("-1126.530") and good[3]["quantity"] == -1


def test_unexpected_sheet_fails_before_writing(spark):
    rows = ROWS[:2] + [(99, "Sheet1") + ROWS[0][2:]]
    with pytest.raises(workbook.ExportSchemaError):
        workbook.check_export(spark.createDataFrame(rows, SHEET_SCHEMA))


def test_missing_column_fails(spark):
    df = spark.createDataFrame(ROWS, SHEET_SCHEMA).drop("price")
    with pytest.raises(workbook.ExportSchemaError):
        workbook.check_export(df)
