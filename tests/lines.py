"""Builders of small invoice-line tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.tables import LINE_SCHEMA


def line(invoice, code, qty, ts, price, customer, country="United Kingdom", desc="ITEM",
         source="2010-2011"):
    when = ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(ts)
    return (invoice, code, desc, qty, when, Decimal(str(price)), customer, country, source)


def frame(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)
