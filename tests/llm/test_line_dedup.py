"""Repeated three-line windows against a plain search; texts are made up for the tests."""

from __future__ import annotations

import random

from tillroll.llm import line_dedup

SCHEMA = "doc_id long, text string, n_lines string, start long"


def plain_removal(rows: list[tuple]) -> dict:
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[i].strip() for i in (a, b, c))
            if window in seen:
                gone.update(range(a, c + 1))
            seen.add(window)
        kept[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept


def run(spark, rows: list[tuple]) -> list:
    df = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(3)
    got = line_dedup.remove_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "n_lines", "start", "n_removed"]
    return got.collect()


def test_against_plain_removal(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["a", "b b", " c", "", "d"]) for _ in range(rng.randint(1, 9))))
            for i in range(150)]
    rows += [(200, "\n".join(str(i % 5_000) for i in range(12_000))), (201, "x\ny\nz"),
             (202, "x\ny\nz"), (203, "w\nx\ny\nz\nv")]
    got = run(spark, rows)
    assert {r["doc_id"]: r["text"] for r in got} == plain_removal(rows)
    originals = dict(rows)
    for r in got:
        assert r["n_lines"] == len(originals[r["doc_id"]].split("\n"))
        left = len(r["text"].split("\n")) if r["text"] or r["n_removed"] < r["n_lines"] else 0
        assert r["n_removed"] == r["n_lines"] - left


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None), (None, None), (2, ""), (3, "a\nb\nc"), (3, "a\nb\nc"), (4, "a\nb\nc\nd"),
            (None, "k\nl\nm")]
    got = sorted((r["doc_id"] or 0, r["text"] or "", r["n_removed"]) for r in run(spark, rows))
    assert got == [(0, "", 0), (0, "k\nl\nm", 0), (1, "", 0), (2, "", 0), (3, "a\nb\nc", 0),
                   (3, "a\nb\nc", 0), (4, "d", 3)]


def test_no_rows(spark):
    assert run(spark, []) == []
