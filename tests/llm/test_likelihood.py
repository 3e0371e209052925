"""The byte model is a distribution, and scores match plain sums; texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import corpus, likelihood


def plain_log10(learnt: list[str], text: str) -> float:
    """Prediction by partial matching with exclusion, byte by byte and context by context."""
    pad = "\n" * likelihood.ORDER
    body = lambda t: (pad + " ".join(t.lower().split()) + "\n").encode()
    follows: dict[bytes, Counter] = {}
    for data in map(body, learnt):
        for i in range(likelihood.ORDER, len(data)):
            for order in range(likelihood.ORDER + 1):
                follows.setdefault(data[i - order:i], Counter())[data[i]] += 1
    total, data = 0.0, body(text)
    for i in range(likelihood.ORDER, len(data)):
        excluded: set[int] = set()
        for order in range(likelihood.ORDER, -1, -1):
            seen = follows.get(data[i - order:i])
            if not seen:
                continue
            room = len(seen) + sum(n for b, n in seen.items() if b not in excluded)
            if data[i] in seen:
                total += math.log10(seen[data[i]] / room)
                break
            total += math.log10(len(seen) / room)
            excluded |= set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("shared", [0, 40, 1_000_000])
def test_byte_model_against_a_plain_one(spark, monkeypatch, shared):
    monkeypatch.setattr(likelihood, "SHARED_GRAMS", shared)
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc dé") for _ in range(rng.randint(0, 60))) for _ in range(40)]
    rows = [*enumerate(texts), (90, "zebra  AB"), (91, "\x00 abc"), (92, "中文 ab"), (93, texts[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    learnt = [t for i, t in rows if i % 2]
    got = likelihood.score_documents(df, F.col("doc_id") % 2 == 1).collect()
    assert {r["doc_id"]: r["likelihood"]["score"] for r in got} == {
        i: pytest.approx(plain_log10(learnt, t)) for i, t in rows}


def test_probabilities_sum_to_one():
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc d") for _ in range(80)) for _ in range(30)] + ["", "é"]
    grams = likelihood.byte_grams([likelihood.words_of(t) for t in texts])[0]
    levels: list[likelihood.Level] = []
    for n_bytes in range(1, likelihood.ORDER + 2):
        levels = likelihood.longer_contexts(
            levels, *likelihood.count_endings(grams, np.ones(len(grams)), n_bytes))
    for context in (b"\n\n\n\n\n", b"\n\nabc", b"c d a", b"zzzzz", b"ab\xc3ab", b"zzzza"):
        after = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert np.power(10, likelihood.gram_log10(levels, after)).sum() == pytest.approx(1)


def plain_base(rows: list[tuple], training: list[str]) -> dict:
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for t in training for w in tokens(t))
    room = counts.total() + 0.5 * (len(counts) + 1)
    return {i: (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), counts.total(),
                pytest.approx(sum(math.log10((counts[w] + 0.5) / room) for w in tokens(t))))
            for i, t in rows}


@pytest.mark.parametrize("shared_words", [4, 10_000])
def test_base_score(spark, monkeypatch, shared_words):
    monkeypatch.setattr(likelihood, "SHARED_WORDS", shared_words)
    rows = [(1, "a b c a"), (2, "A d"), (3, None), (4, ""), (5, "new Words é"), (6, "a " * 30_000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, likelihood int")
    got = likelihood.score_documents(df, F.col("doc_id") < 5).collect()
    assert {r["doc_id"]: tuple(r["likelihood"])[:4] for r in got} == plain_base(
        rows, [t for i, t in rows if i < 5])
    assert all(r["likelihood"]["score"] < 0 for r in got)


def test_no_training_texts(spark):
    df = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = likelihood.score_documents(df, F.lit(False)).first()["likelihood"]
    assert row["n_known"] == 0 and row["train_tokens"] == 0
    assert row["score"] == pytest.approx(-3 * math.log10(256))


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert likelihood.score_documents(df, F.lit(True)).collect() == []


def test_held_out_texts_are_likelier_than_backwards(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select(
        "doc_id", "text", F.lit(False).alias("backwards"))
    held_out = F.col("doc_id") % 5 == 1
    reverse = documents.where(held_out).select("doc_id", F.reverse("text").alias("text"),
                                               F.lit(True).alias("backwards"))
    scored = likelihood.score_documents(documents.unionByName(reverse), ~held_out).where(held_out)
    score = lambda backwards: F.max(F.when(F.col("backwards") == backwards, F.col("likelihood.score")))
    better = scored.groupBy("doc_id").agg((score(False) > score(True)).alias("better"))
    assert better.agg(F.avg(F.col("better").cast("double"))).first()[0] > 0.95


def test_every_document_is_scored(spark, sf001):
    got = corpus.score_likelihoods(spark, sf001)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                           "base_score", "score"]
    assert got.where("score < 0 and base_score < 0").count() == 1000
