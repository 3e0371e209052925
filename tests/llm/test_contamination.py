"""Benchmark windows in documents against a plain search; texts are made up for the tests."""

from __future__ import annotations

import random
import re

from tillroll.llm import contamination

DOCUMENTS = "doc_id long, text string, item_id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def compare(spark, texts: list, items: list[tuple]) -> None:
    documents = spark.createDataFrame([(*row, "x") for row in texts], DOCUMENTS)
    benchmark = spark.createDataFrame([(*item, "x") for item in items],
                                      "item_id long, text string, doc_id string")
    got = contamination.report_contamination(documents, benchmark).collect()
    found = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["item_ids"]) for r in got)
    assert found == sorted((str(d), *plain_search(t, items)) for d, t in texts)
    assert all(r["contaminated"] == (r["n_hit"] > 0) for r in got)
    assert contamination.drop_contaminated(documents, benchmark).count() == sum(
        r["n_hit"] == 0 for r in got)


def test_against_plain_search(spark, monkeypatch):
    monkeypatch.setattr(contamination, "find_windows", _in_small_blocks(contamination.find_windows))
    rng = random.Random(2)
    some = lambda n, vocabulary="abc": " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.choice([10, 12, 25]))) for i in range(12)]
    items += [(20, "Zwei, Wörter"), (21, "q"), (22, None), (23, "..."), (24, "x é-y"), (25, "q")]
    texts = [(i, some(60)) for i in range(40)]
    texts += [(i, f"{some(5)} {items[i % 12][1].upper()}! {some(20)} {items[(i + 1) % 12][1]}")
              for i in range(50, 70)]
    texts += [(80, None), (81, ""), (82, "zwei wörter"), (83, "Q"), (83, "q q q"), (83, "q q q"),
              (None, "x é y"), (84, " ".join(["lorem"] * 30_000 + [items[0][1]]))]
    compare(spark, texts, items)


def _in_small_blocks(find):
    return lambda documents, windows: find(documents, windows, block_windows=60)


def test_no_rows(spark):
    compare(spark, [], [(1, "a b")])
    compare(spark, [(1, "a b")], [])
