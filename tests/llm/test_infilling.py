"""Infilling against a character-by-character version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.infilling import fill_in_middle, restore_text

TEXTS = ["one two  three\nfour", "", None, " ", "\t\n lead and trail \r\n", "größe 😀 naïve word",
         "has <P> inside", "<S>", "a<M", "word", "same text", "same text", "x " * 400_000,
         "y" * 300_000]


def arranged(doc_id, text, rate=50, suffix_first=80):
    """The expected result, unit by unit."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(p) for p in (units[:low], units[low:high], units[high:]))
    spm = draws[3] % 100 < suffix_first
    output = (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("options", [{}, {"rate": 100}, {"rate": 100, "suffix_first": 0}])
def test_matches_unit_by_unit_version(spark, options):
    rows = [(None if i == 7 else i, t, "x") for i, t in enumerate(TEXTS * 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    made = df.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id"), **options)
                     .alias("made"))
    got = made.select("doc_id", "text", "made.*",
                      restore_text(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == arranged(r["doc_id"], r["text"], **options)
        assert r["back"] == (r["text"] or "")


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert df.select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
